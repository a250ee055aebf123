"""Drop lines that many documents share, by a sharded minimal perfect hash over the repeated lines.

A first pass counts in how many documents each line stands and which of these has the largest id. Lines found often
enough go into shards: a perfect hash gives every line of a shard its own place in arrays of fingerprints, document
counts and last documents. A second pass probes these arrays for every line of every document, so texts are never
shuffled and lines never joined. One broadcast holds up to ``BLOCK_LINES`` lines; a larger index takes one pass over
the texts for each such block of shards.

Lines are told apart by 128 bits: both halves choose the place and the second one is the fingerprint.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.arrays import mix
from keyedflow.llm.tables import staged, unused_name

LEAST_CHARACTERS = 40
LEAST_DOCUMENTS = 5
SHARD_LINES = 1 << 18
BLOCK_LINES = 1 << 21
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FIRST_ID = -(1 << 63)


def _slots(level: int, first: np.ndarray, second: np.ndarray, words: int) -> np.ndarray:
    """The bit that a level of so many 64-bit words gives each key."""
    return (mix(first * np.uint64(2 * level + 1) + second) % np.uint64(64 * words)).astype(np.int64)


class PerfectHash:
    """A place of its own, from 0 on, for each of a fixed set of distinct keys; takes about six bits a key.

    Each level is a bit map twice as large as the keys left. Keys alone on their bit are settled there, and the number
    of bits set before it is their place; the others go on to the next level. A key is a pair of numbers; one that isn't
    in the set gets -1 or the place of another.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        settled = 0
        while len(first):
            slots = _slots(len(self.levels), first, second, words := len(first) // 32 + 1)
            alone = np.bincount(slots, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            ones = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            self.levels.append((bits, settled + np.append(0, ones[:-1])))
            settled += int(ones[-1])
            left = ~alone[slots]
            first, second = first[left], second[left]

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        places = np.full(len(first), -1, np.int64)
        left = np.arange(len(first))
        for level, (bits, before) in enumerate(self.levels):
            slots = _slots(level, first[left], second[left], len(bits))
            word, bit = bits[slots >> 6], (slots & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            places[left[here]] = (before[slots >> 6] + lower)[here]
            left = left[~here]
        return places


class Shard:
    """Repeated lines by place: fingerprint, number of documents, and the last document that holds the line."""

    def __init__(self, first: np.ndarray, second: np.ndarray, documents: np.ndarray, last: np.ndarray):
        self.places = PerfectHash(first, second)
        order = np.argsort(self.places.find(first, second))
        self.fingerprints, self.documents, self.last = second[order], documents[order].astype(np.uint32), last[order]

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The place of each line, or -1 for a line that is not repeated."""
        places = self.places.find(first, second)
        return np.where((places >= 0) & (self.fingerprints[places] == second), places, -1)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    first, second = (rows[c].to_numpy().view(np.uint64) for c in ("first", "second"))
    shard = Shard(first, second, rows["documents"].to_numpy(), rows["last"].to_numpy())
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "data": [pickle.dumps(shard)]})


def line_keys(text: Column, least_characters: int = LEAST_CHARACTERS) -> Column:
    """Per line of a text two hashes of the line without outer white space and with A-Z lower-cased; null if short."""
    plain = F.transform(_lines(text), lambda x: F.translate(F.btrim(x, F.lit(_WHITE_SPACE)), _UPPER, _UPPER.lower()))

    def hashes(line: Column) -> Column:
        return F.struct(F.xxhash64(line).alias("first"), F.xxhash64(F.lit(1), line).alias("second"))

    return F.transform(plain, lambda x: F.when(F.length(x) >= least_characters, hashes(x)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _id(doc_id: str) -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(_FIRST_ID))


def repeated_lines(docs: DataFrame, doc_id: str, text: str, least_characters: int, least_documents: int) -> DataFrame:
    """(first, second, documents, last): lines found in enough documents, with the largest id among these."""
    lines = docs.select(_id(doc_id).alias("id"), F.explode(F.array_distinct(line_keys(F.col(text), least_characters))).alias("line"))
    lines = lines.filter("line is not null").groupBy("line.first", "line.second")
    found = lines.agg(F.count_distinct("id").alias("documents"), F.max("id").alias("last"))
    return found.filter(F.col("documents") >= least_documents)


def _marks(spark: SparkSession, shards: DataFrame, total: int):
    """A function of line keys and document ids that marks the lines which another, later document keeps."""
    index = spark.sparkContext.broadcast({row["shard"]: pickle.loads(row["data"]) for row in shards.collect()})

    @F.arrow_udf("array<boolean>")
    def marks(keys: pa.Array, ids: pa.Array) -> pa.Array:
        first, second = keys.flatten().flatten()
        lines = np.flatnonzero(first.is_valid())
        one, two = (x.drop_null().to_numpy() for x in (first, second))
        offsets = keys.offsets.to_numpy() - keys.offsets[0].as_py()
        own = np.repeat(ids.to_numpy(), np.diff(offsets))[lines]
        drop = np.zeros(len(first), bool)
        shard = one % total
        for k, found in index.value.items():
            at = np.flatnonzero(shard == k)
            places = found.find(one[at].view(np.uint64), two[at].view(np.uint64))
            drop[lines[at]] = (places >= 0) & (found.last[places] != own[at])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(drop))

    return marks


def drop_repeated_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    least_characters: int = LEAST_CHARACTERS,
    least_documents: int = LEAST_DOCUMENTS,
) -> DataFrame:
    """The rows of ``docs`` with repeated lines taken out of ``text``, and columns ``n_lines`` (before) and ``n_dropped``.

    Lines end at a line feed. Two lines are equal if they are so without outer white space and with A-Z lower-cased.
    A line of at least ``least_characters`` code points that stands in ``least_documents`` or more documents stays only
    in the document with the largest id, there as often as before.

    A null or empty text is one empty line and becomes an empty text. Rows with equal ids count as one document and all
    keep their lines if theirs is the largest id; ids are whole numbers, and null stands for the smallest.
    """
    found = staged(repeated_lines(docs, doc_id, text, least_characters, least_documents), "repeated_lines")
    total = found.count() // SHARD_LINES + 1
    shards = found.withColumn("shard", F.pmod("first", F.lit(total))).groupBy("shard")
    shards = staged(shards.applyInPandas(_build, "shard long, data binary"), "line_shards")

    lines, dropped = unused_name(docs, "n_lines"), unused_name(docs, "n_dropped")
    out = docs.withColumns({lines: F.size(_lines(F.col(text))).cast("long"), dropped: F.lit(0).cast("long")})
    drop = unused_name(out, "drop")
    for start in range(0, total, BLOCK_LINES // SHARD_LINES):
        marks = _marks(docs.sparkSession, shards.filter(F.col("shard").between(start, start + BLOCK_LINES // SHARD_LINES - 1)), total)
        if start:
            out = staged(out, "fewer_lines")
        marked = out.withColumn(drop, marks(line_keys(F.col(text), least_characters), _id(doc_id)))
        kept = F.filter(_lines(F.col(text)), lambda x, i: ~F.get(drop, i))
        gone = F.size(F.filter(drop, lambda x: x)).cast("long")
        out = marked.withColumns({text: F.array_join(kept, "\n"), dropped: F.col(dropped) + gone}).drop(drop)
    return out
