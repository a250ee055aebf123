"""Classes of near-duplicate texts by ordered min-hashing and banded alignment.

Two texts are linked when at least 80% of the longer one's words survive an alignment of the two; classes are the
connected groups. Candidates come from sketches: a text's runs of five words, each labelled with how often it occurred
before, are hashed, and each of 32 sketches keeps the two smallest in text order, so texts agree where they share runs
in the same order. Texts that agree in a sketch and whose lengths may match form a bucket. A first round compares each
text only with the one it shares most buckets with, which joins most of a large group. Later rounds compare a bucket's
members with ``CENTRES`` of them, each round with others, as long as that still joins many classes. At the end every pair
that shares a bucket, is still in different classes and was not compared yet is compared. In large buckets, whose texts may
have no more than a frequent passage in common, blocks of texts are first compared by which words they have at all. That
rules out nearly all pairs, but never one that can be linked. The others are aligned where the blocks meet, and only links
that join two classes leave the task, so what it returns grows with the texts and not with their pairs.

Equal texts are one node from the start and are never compared. Null texts count as empty. Texts without words are
only ever equal to each other character by character. Repeated rows and ids each keep their own row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from keyedflow.llm.alignment import edits_in_band, edits_within
from keyedflow.llm.arrays import Words, mix, slices
from keyedflow.llm.tables import added, staged, unused_name
from keyedflow.session import fresh_dir

RUN_WORDS = 5
SKETCHES = 32
CENTRES = 4
# Rounds with centres end when fewer than one comparison in so many gives a link.
WORTHWHILE = 20
# The pairs of buckets of up to so many texts go straight to the alignment.
SMALL_BUCKET = 16
# Texts of larger buckets that one task compares with as many others.
BLOCK_TEXTS = 4096
# Bins that tell which words a text has: at least so many per word, and at most so many in all.
BINS_PER_WORD = 16
MOST_BINS = 1 << 16
TILE_CELLS = 1 << 22
# Links that one task joins into components.
TASK_LINKS = 1 << 19
# From so many words on, looking for a nearly straight alignment first is cheaper.
LONG_TEXT = 2000
LEAST_SIMILARITY = 0.8
_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def _numbered(runs: np.ndarray) -> np.ndarray:
    """Each value hashed with how often it occurred before, so that repeats differ."""
    order = np.argsort(runs, kind="stable")
    new = np.diff(runs[order], prepend=~runs[order[:1]]) != 0
    first = np.maximum.accumulate(np.where(new, np.arange(len(runs)), 0))
    out = runs.copy()
    out[order] += (np.arange(len(runs)) - first).astype(np.uint64)
    return mix(out)


def order_sketch(words: np.ndarray) -> np.ndarray:
    """The sketches of one text from its hashed words; none for a text without words."""
    if not len(words):
        return np.zeros(0, np.int64)
    size = min(RUN_WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = mix(runs + words[k : k + len(runs)])
    runs = _numbered(runs)
    ranks = runs[None, :] * _SEEDS[:, None]
    row = np.arange(SKETCHES)
    one = ranks.argmin(1)
    if len(runs) == 1:
        return mix(runs[one] ^ _SEEDS).view(np.int64)
    ranks[row, one] = np.iinfo(np.uint64).max
    two = ranks.argmin(1)
    return mix(mix(runs[np.minimum(one, two)] ^ _SEEDS) + runs[np.maximum(one, two)]).view(np.int64)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, run in slices(batch["text"].tolist()):
            words = Words(run)
            spans = list(zip(words.offsets[:-1], words.offsets[1:], strict=True))
            nodes = batch["node"].iloc[first : first + len(run)]
            yield pd.DataFrame({"node": nodes.array, "words": np.diff(words.offsets), "sketch": [order_sketch(words.hashes[a:b]) for a, b in spans]})


def _word_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, run in slices(batch["text"].tolist()):
            words = Words(run)
            codes = words.hashes.astype(np.uint32)
            ids = batch["id"].iloc[first : first + len(run)]
            yield pd.DataFrame({"id": ids.array, "codes": [codes[a:b].tobytes() for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]})


def alike(a: np.ndarray, b: np.ndarray, least: float = LEAST_SIMILARITY) -> bool:
    """Whether edits of at most ``1 - least`` of the longer text's words turn one into the other."""
    longest = max(len(a), len(b))
    most = int(longest * (1 - least) + 1e-9)
    if abs(len(a) - len(b)) > most:
        return False
    # In any alignment an edit changes at most one word and two pairs of neighbours.
    if _lacking(a, b) > most or _lacking(_neighbours(a), _neighbours(b)) > 2 * most:
        return False
    if longest > LONG_TEXT and edits_within(a, b, most, lag=30) is not None:
        return True
    return edits_in_band(a, b, most) is not None


class _Classes:
    """Nodes joined so far; each class goes by its least node."""

    def __init__(self) -> None:
        self.above: dict[int, int] = {}

    def top(self, node: int) -> int:
        above = self.above
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    def join(self, a: int, b: int) -> None:
        a, b = self.top(a), self.top(b)
        self.above[max(a, b)] = min(a, b)


def _neighbours(words: np.ndarray) -> np.ndarray:
    return words[:-1] * np.uint32(0x9E3779B1) + words[1:]


def _lacking(a: np.ndarray, b: np.ndarray) -> int:
    """At least how many items, counted with repeats, the other sequence lacks; the larger of both directions.

    Items are counted in hashed bins, so a few that differ may pass for equal, never the other way round.
    """
    bins = 1 << (2 * (len(a) + len(b))).bit_length()
    counts = np.bincount(a & np.uint32(bins - 1), minlength=bins) - np.bincount(b & np.uint32(bins - 1), minlength=bins)
    more, total = int(np.abs(counts).sum()), len(a) - len(b)
    return (more + abs(total)) // 2


def occupied_bins(words: np.ndarray) -> bytes:
    """A bit for each of at least ``BINS_PER_WORD`` bins per word: set where one of the words falls, repeats numbered."""
    size = min(MOST_BINS, 1 << max(3, (BINS_PER_WORD * len(words) - 1).bit_length()))
    bins = np.zeros(size, bool)
    bins[(_numbered(words.astype(np.uint64)) & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bins).tobytes()


def _folded(bins: pd.Series, size: int) -> np.ndarray:
    """The bins of several texts as rows of ``size`` bytes; wider ones are laid over each other."""
    return np.stack([np.bitwise_or.reduce(np.frombuffer(x, np.uint8).reshape(-1, size), axis=0) for x in bins])


def pairs_in_reach(one: pd.DataFrame, two: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """(a, root, b, other): the pairs of a text of ``one`` and a text of ``two``, of different classes, that may be linked.

    Each edit takes at most one word from a text. A bin that only one of two texts occupies stands for a word that the
    other lacks, so pairs with more such bins than edits allowed can't be linked; no other pair is left out. The bins in
    common are counted for many texts at once by a product of matrices of bounded size.
    """
    size = min(one["bins"].str.len().min(), two["bins"].str.len().min())
    step = max(1, TILE_CELLS // (8 * size))
    for i in range(0, len(one), step):
        left = one.iloc[i : i + step]
        x = np.unpackbits(_folded(left["bins"], size), axis=1).astype(np.float32)
        for j in range(0, len(two), step):
            right = two.iloc[j : j + step]
            y = np.unpackbits(_folded(right["bins"], size), axis=1).astype(np.float32)
            lacking = np.maximum(x.sum(1)[:, None], y.sum(1)[None, :]) - x @ y.T
            m, n = left["words"].to_numpy()[:, None], right["words"].to_numpy()[None, :]
            most = np.floor(np.maximum(m, n) * (1 - LEAST_SIMILARITY) + 1e-9)
            other_class = left["root"].to_numpy()[:, None] != right["root"].to_numpy()[None, :]
            a, b = np.nonzero((lacking <= most) & (np.abs(m - n) <= most) & other_class)
            a, b = left.iloc[a], right.iloc[b]
            yield pd.DataFrame({"a": a["id"].array, "root": a["root"].array, "b": b["id"].array, "other": b["root"].array})


def _block_links(rows: pd.DataFrame) -> pd.DataFrame:
    """(a, root, b, other): links between two blocks of a bucket, as many as it takes to join the classes they connect.

    A pair that shares several buckets is aligned in one of them only, which its ids choose.
    """
    bucket, low, high = rows[["bucket", "low", "high"]].iloc[0].tolist()
    codes = {i: np.frombuffer(x, np.uint32) for i, x in zip(rows["id"].tolist(), rows["codes"], strict=True)}
    buckets = {i: set(x.tolist()) for i, x in zip(rows["id"].tolist(), rows["buckets"], strict=True)}
    rows = rows[["id", "root", "block"]].assign(words=[len(x) for x in codes.values()], bins=[occupied_bins(x) for x in codes.values()])
    one, two = rows[rows["block"] == low], rows[rows["block"] == high]
    links = []
    if not one.empty and not two.empty:
        classes = _Classes()
        for pairs in pairs_in_reach(one, two):
            for a, root, b, other in pairs.itertuples(index=False, name=None):
                if (low == high and a > b) or classes.top(root) == classes.top(other):
                    continue
                shared = sorted(buckets[a] & buckets[b])
                if shared[(a + b) % len(shared)] == bucket and alike(codes[a], codes[b]):
                    classes.join(root, other)
                    links.append((a, root, b, other) if a < b else (b, other, a, root))
    return pd.DataFrame(links, columns=["a", "root", "b", "other"], dtype="int64")


def _size_class(words: Column) -> Column:
    """Texts that can be linked are in the same class of lengths or in neighbouring ones."""
    return F.floor(F.log(1 / LEAST_SIMILARITY, words)).cast("long")


def _open_pairs(rows: DataFrame, codes: DataFrame, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """(a, root, b, other): pairs of texts of different classes that share a bucket; all links are among them or follow from them.

    Large buckets are cut into blocks of about ``block_texts`` texts. Each task compares two blocks and returns links only.
    """
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("texts"))
    rows = staged(rows.join(sizes, "bucket"), "open_buckets")
    few = rows.filter(F.col("texts") <= SMALL_BUCKET)
    one = few.select("bucket", F.col("id").alias("a"), "root")
    two = few.select("bucket", F.col("id").alias("b"), F.col("root").alias("other"))
    pairs = one.join(two, "bucket").filter("a < b and root <> other").select("a", "root", "b", "other")

    many = rows.filter(F.col("texts") > SMALL_BUCKET)
    texts = codes.join(many.groupBy("id").agg(F.collect_set("bucket").alias("buckets")), "id")
    blocks = F.ceil(F.col("texts") / block_texts)
    many = many.withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    many = many.select("bucket", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "id", "root")
    links = many.join(texts, "id").groupBy("bucket", "low", "high").applyInPandas(_block_links, "a long, root long, b long, other long")
    return pairs.union(links).distinct()


@F.pandas_udf(BooleanType())
def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([alike(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) for x, y in zip(a, b, strict=True)], dtype=bool)


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(node, root) for the links of one task: the least node that these links lead to."""
    classes = _Classes()
    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            classes.join(a, b)
    yield pd.DataFrame([(node, classes.top(node)) for node in list(classes.above)], columns=["node", "root"], dtype="int64")


def connected(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """(node, root) for every node of the links (a, b): the least node that can be reached from it.

    Each task joins up to about ``task_links`` links. Where that takes several tasks, passes over their results follow:
    every node takes the least root among its neighbours and then its root's root, until nothing changes.
    """
    tasks = links.count() // task_links + 1
    roots = staged(links.select("a", "b").coalesce(tasks).mapInPandas(_joined, "node long, root long"), "components")
    if tasks == 1:
        return roots
    edges = roots.filter("node <> root").toDF("a", "b")
    edges = staged(edges.union(edges.select("b", "a")).distinct(), "component_links")
    roots = roots.groupBy("node").agg(F.min("root").alias("root"))
    while True:
        roots = staged(roots, "components")
        near = edges.join(roots, edges["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        moved = roots.join(near, roots["node"] == near["a"], "left").select("node", F.least("root", "near").alias("next"), F.col("root").alias("was"))
        jump = roots.select(F.col("node").alias("next"), F.col("root").alias("after"))
        moved = staged(moved.join(jump, "next").select("node", F.col("after").alias("root"), "was"), "components")
        if moved.filter("root <> was").isEmpty():
            return moved.select("node", "root")
        roots = moved.select("node", "root")


def near_duplicate_classes(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with two more columns: ``node``, equal for equal texts, and ``class``, equal within a class.

    Both are binary digests; a class goes by the least node in it.
    """
    node = F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))
    texts = docs.select(node.alias("node"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = texts.mapInPandas(_sketches, "node binary, words long, sketch array<long>").filter("words > 0")
    found = found.groupBy("node").agg(F.first("words").alias("words"), F.first("sketch").alias("sketch"))
    # The rounds use short numbers for the texts; sorting makes reruns number them alike.
    found = staged(found.sortWithinPartitions("node").withColumn("id", F.monotonically_increasing_id()), "sketches")
    # Most sketches stand alone; the others' texts are sorted into buckets by length, neighbouring classes overlapping.
    size = _size_class(F.col("words"))
    values = found.select("id", size.alias("size"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").count().filter("count > 1").select("value")
    sizes = F.explode(F.array(F.xxhash64("value", "size"), F.xxhash64("value", F.col("size") + 1)))
    rows = staged(values.join(common, "value").select("id", F.col("id").alias("root"), sizes.alias("bucket")), "buckets")
    classes = staged(rows.select("id", "root").distinct(), "classes")
    compared = found.select("node", "id").join(classes.select("id"), "id", "left_semi")
    codes = texts.join(compared, "node").dropDuplicates(["node"]).select("id", "text")
    codes = staged(codes.mapInPandas(_word_codes, "id long, codes binary"), "words")

    tried = fresh_dir(docs.sparkSession, "tried")
    turn = 0
    last = False
    while True:
        if last:
            pairs = _open_pairs(rows, codes)
            pairs = pairs.join(known, ["a", "b"], "left_anti")
        else:
            # Few orders of all texts a round, so that a text meets the same few centres in all its buckets.
            orders = [F.min_by(F.struct("id", "root"), F.xxhash64("id", F.lit(turn), F.lit(k))) for k in range(CENTRES)]
            centres = rows.groupBy("bucket").agg(F.array_distinct(F.array(*orders)).alias("c"))
            pairs = rows.join(centres, "bucket").select("id", "root", F.explode("c").alias("c")).filter("root <> c.root")
            pairs = pairs.select(F.col("id").alias("a"), "root", F.col("c.id").alias("b"), F.col("c.root").alias("other"))
            if turn:
                pairs = pairs.distinct().join(known, ["a", "b"], "left_anti")
            else:
                # The text that shares most buckets: large groups mostly join up after one comparison a text.
                pairs = pairs.groupBy("a", "root", "b", "other").count()
                pairs = pairs.groupBy("a").agg(F.max_by(F.struct("a", "root", "b", "other"), F.struct("count", "b")).alias("p")).select("p.*")
        pairs = staged(pairs, "candidates")
        left, right = codes.toDF("a", "left"), codes.toDF("b", "right")
        linked = pairs.join(left, "a").join(right, "b").withColumn("linked", _linked("left", "right"))
        links = staged(linked.filter("linked").select(F.col("root").alias("a"), F.col("other").alias("b")).distinct(), "links")
        # Links join classes of earlier rounds, so each round's graph holds only what is new.
        merged = connected(links).toDF("root", "next")
        moved = F.coalesce("next", "root").alias("root")
        classes = staged(classes.join(merged, "root", "left").select("id", moved), "classes")
        if last:
            break
        rows = _unsettled(rows.join(merged, "root", "left").select("id", moved, "bucket"))
        if rows.isEmpty():
            break
        known = added(pairs.select("a", "b").union(pairs.select("b", "a")), tried)
        last = turn > 0 and links.count() * WORTHWHILE <= pairs.count()
        turn += 1

    named = found.select("node", "id").join(classes, "id").select("node", "root")
    names = named.groupBy("root").agg(F.min("node").alias("name"))
    out = docs.withColumn(key := unused_name(docs, "node"), node)
    own, name = unused_name(out, "own_node"), unused_name(out, "name")
    named = named.join(names, "root").select(F.col("node").alias(own), F.col("name").alias(name))
    joined = out.join(named, out[key] == named[own], "left")
    return joined.withColumn(unused_name(out, "class"), F.coalesce(name, key)).drop(own, name)


def _unsettled(rows: DataFrame) -> DataFrame:
    """The rows of buckets that hold more than one class; the others can give no new link in any later round."""
    several = rows.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).filter("x <> y")
    return staged(rows.join(several.select("bucket"), "bucket", "left_semi"), "buckets")
