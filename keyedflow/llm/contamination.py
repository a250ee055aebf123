"""Benchmark passages inside documents, found by counting shared character q-grams.

Benchmark texts are cut into overlapping segments. A segment of m characters that stands in a document with at most k
edits shares at least m + 1 - q(k + 1) of its q-grams with it, all within k diagonals of each other. So hits are counted
per segment in overlapping bands of diagonals, bands below that count are dropped, and the rest are verified by banded
alignment. Case, punctuation and spacing don't count. Benchmark texts of fewer than 12 letters and
digits can't be found; null texts on either side match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.alignment import edits_within
from keyedflow.llm.arrays import WORD_BYTES, HashIndex, slices

Q = 12
SEGMENT = 80
EDIT_RATE = 0.06
BLOCK_BYTES = 8 << 20
_SLOT = np.uint64(44)
MATCHES = "array<struct<item_id:bigint,start:bigint,end:bigint,edits:int>>"


def plain_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The text with one space for each run of other signs, and each byte's place in ``data``."""
    raw = np.frombuffer(data, np.uint8)
    word = WORD_BYTES[raw]
    kept = np.flatnonzero(word | np.concatenate([[False], word[:-1]]))
    return np.where(word[kept], raw[kept], np.uint8(32)), kept


def _grams(plain: np.ndarray) -> np.ndarray:
    """A 64-bit code for the 12 bytes from each position."""
    n = len(plain) - 7
    if n <= Q - 8:
        return np.zeros(0, np.uint64)
    eight = np.empty(n, np.uint64)
    for k in range(min(8, n)):
        part = plain[k : k + (n - k + 7) // 8 * 8]
        eight[k::8] = part.view(np.uint64)
    codes = (eight[: 8 - Q] ^ (eight[Q - 8 :] * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


class Segments:
    """The segments of a block of benchmark texts, indexed by q-gram."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.items: list[int | None] = []
        self.parts: list[np.ndarray] = []
        for item, text in items:
            plain = plain_bytes(text.lower().encode())[0]
            plain = plain[: len(plain) - (len(plain) > 0 and plain[-1] == 32)]
            last = max(0, len(plain) - SEGMENT)
            for start in sorted({*range(0, last, SEGMENT // 2), last}) if len(plain) >= Q else ():
                self.items.append(item)
                self.parts.append(plain[start : start + SEGMENT])
        sizes = np.array([len(p) for p in self.parts], np.int64)
        self.edits = np.minimum((sizes * EDIT_RATE).astype(np.int64), sizes // Q - 1)
        self.least = sizes + 1 - Q * (self.edits + 1)
        codes = [_grams(p) if len(p) > Q else _grams(np.append(p, 32).astype(np.uint8))[:1] for p in self.parts]
        owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        places = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(c)) for c in codes)])
        codes = np.concatenate([np.zeros(0, np.uint64), *codes])
        order = np.argsort(codes, kind="stable")
        self.owner, self.places = owner[order], places[order]
        keys, self.first, self.count = np.unique(codes[order], return_index=True, return_counts=True)
        self.index = HashIndex(keys)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[keys >> _SLOT] = True

    def search(self, run: list[bytes]) -> list[list[tuple[int | None, int, int, int]]]:
        """For each text its benchmark items: item, first and last byte around the best segment, and its edits."""
        out: list[dict[int | None, tuple[int, int, int]]] = [{} for _ in run]
        plain, kept = plain_bytes(b"\n".join([*run, b""]))
        bounds = np.cumsum([0, *(len(x) + 1 for x in run)])
        limits = np.searchsorted(kept, bounds)
        codes = _grams(plain)
        at = np.flatnonzero(self.maybe[codes >> _SLOT])
        found = self.index.find(codes[at])
        at, found = at[found >= 0], found[found >= 0]
        count = self.count[found]
        posting = np.repeat(self.first[found] - np.cumsum(count) + count, count) + np.arange(count.sum())
        segment = self.owner[posting]
        # Diagonal: where the segment would start. Bands are 2k + 2 wide and overlap by half.
        diagonal = np.repeat(at, count) - self.places[posting] + SEGMENT
        band = diagonal // (self.edits[segment] + 1) + 1
        span = len(plain) + 2 * SEGMENT
        keys, hits = np.unique(np.concatenate([segment * span + band, segment * span + band - 1]), return_counts=True)
        for key in keys[hits >= self.least[keys // span]].tolist():
            s, b = divmod(key, span)
            k, part = int(self.edits[s]), self.parts[s]
            start = (b - 1) * (k + 1) - SEGMENT - k
            middle = min(max(0, start + k + (len(part) + k) // 2), len(plain) - 1)
            text = int(np.searchsorted(limits, middle, "right")) - 1
            start = max(start, int(limits[text]))
            region = plain[start : min((b + 1) * (k + 1) - SEGMENT + len(part) + k, int(limits[text + 1]))]
            edits = 0 if part.tobytes() in region.tobytes() else edits_within(part, region, k, free_ends=True)
            best = out[text].get(self.items[s])
            if edits is not None and (best is None or edits < best[2]):
                offset = int(bounds[text])
                out[text][self.items[s]] = int(kept[start]) - offset, int(kept[start + len(region) - 1]) - offset, edits
        return [[(item, *match) for item, match in found.items()] for found in out]


def _blocks(benchmark: DataFrame) -> Iterator[Segments]:
    """The benchmark in blocks of bounded size, each small enough to send to every executor."""
    texts = benchmark.select(F.col("item_id").cast("long"), "text").filter(F.col("text").isNotNull())
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    for k in range(blocks):
        own = texts.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        yield Segments([(r[0], r[1]) for r in own.collect()])


def _search(text: Column, shared: Broadcast) -> Column:
    @F.pandas_udf(MATCHES)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("item_id", "start", "end", "edits")
        for texts in batches:
            lowered = [t.lower() if t else "" for t in texts]
            runs = (m for _, run in slices(lowered) for m in shared.value.search(run))
            yield pd.Series([[dict(zip(names, m, strict=True)) for m in found] for found in runs], dtype=object)

    return search(text)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> Column:
    """For each document the benchmark items it holds, as an array column of ``docs``.

    ``start`` and ``end`` are byte offsets in the lower-cased text's UTF-8 form around the best matching segment.
    """
    found = [_search(F.col(text), docs.sparkSession.sparkContext.broadcast(block)) for block in _blocks(benchmark)]
    return F.concat(*found) if len(found) > 1 else found[0]
