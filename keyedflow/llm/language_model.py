"""Code length of texts under a byte model by partial matching, next to a smoothed word-frequency baseline.

The model is a trie of byte contexts up to four bytes long with the counts of the bytes that follow. A byte seen after
the longest known context is coded there; otherwise an escape is paid, the context loses its first byte, and the bytes
already ruled out are excluded from the shorter context's counts. The counts come from all training texts, and no node
is left out.

What a byte costs depends only on itself and the four bytes before it, so the trie is never held whole: it is split by
the last two context bytes, and each part costs its own distinct windows of five bytes. The most used windows and words
travel to the tasks that score texts; all others are looked up by a join. How many travel changes the speed alone.

Texts are coded as UTF-8 with one end sign; null texts count as empty, so only their end is coded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.arrays import NON_SPACE_BYTES, HashIndex, Words, slices
from keyedflow.llm.tables import staged, unused_name

ORDER = 4
SHARED_WINDOWS = 1 << 19
SHARED_WORDS = 1 << 17
PART_WINDOWS = 1 << 18
HELD_COUNTS = 1 << 21
END_OF_TEXT = np.uint64(0x5BD1E9955BD1E995)


def byte_windows(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and end of each text a number made of it and the four bytes before, and where each text starts.

    Before a text stand zero bytes; the end sign is a zero byte too.
    """
    gap = b"\0" * ORDER
    data = np.frombuffer(gap.join([b"", *run, b""]), np.uint8)
    codes = np.zeros(len(data), np.uint64)
    for k in range(ORDER + 1):
        codes[k:] |= data[: len(data) - k].astype(np.uint64) << np.uint64(8 * k)
    sizes = np.array([len(x) for x in run])
    starts = np.cumsum([ORDER, *(sizes[:-1] + ORDER)])
    firsts = np.cumsum([0, *(sizes[:-1] + 1)])
    places = np.arange(firsts[-1] + sizes[-1] + 1) + np.repeat(starts - firsts, sizes + 1)
    return codes[places], firsts


def word_tokens(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words in ASCII lower case with one end sign after them, and where each text starts."""
    words = Words(run, NON_SPACE_BYTES)
    out = np.full(len(words.hashes) + len(run), END_OF_TEXT)
    out[np.arange(len(words.hashes)) + words.texts()] = words.hashes
    return out, words.offsets[:-1] + np.arange(len(run))


def _add_up(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, and for each the sum of its rows of counts."""
    codes, counts = np.concatenate(codes), np.concatenate(counts)
    if not len(codes):
        return codes, counts
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return codes[first], np.add.reduceat(counts, first)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of words and of byte windows, added up in the task and handed on when they grow too many.

    ``n`` counts the texts to learn from, ``uses`` all texts. Words are counted in the former only.
    """
    held: dict[str, tuple[list, list]] = {"word": ([], []), "bytes": ([], [])}

    def flush(kind: str, most: int) -> Iterator[pd.DataFrame]:
        codes, counts = held[kind]
        if sum(map(len, codes)) > most:
            total = _add_up(codes, counts)
            if len(total[0]) > most // 2:
                for k in range(0, len(total[0]), 1 << 18):
                    part = slice(k, k + (1 << 18))
                    n, uses = total[1][part].T
                    yield pd.DataFrame({"kind": kind, "code": total[0][part].view(np.int64), "n": n, "uses": uses})
                held[kind] = [], []
            else:
                held[kind] = [total[0]], [total[1]]

    for batch in batches:
        for learn, rows in batch.groupby("learn")["text"]:
            for _, run in slices(rows.tolist(), 1 << 20):
                for kind, tokens in (("word", word_tokens), ("bytes", byte_windows)):
                    if learn or kind == "bytes":
                        codes, counts = np.unique(tokens(run)[0], return_counts=True)
                        held[kind][0].append(codes)
                        held[kind][1].append(np.stack([counts * int(learn), counts], 1))
                        yield from flush(kind, HELD_COUNTS)
    for kind in held:
        yield from flush(kind, 0)


class PartialMatching:
    """The trie: per context length the known (context, byte) pairs, and what it costs to code or to escape."""

    def __init__(self, orders: list[tuple[np.ndarray, np.ndarray]]):
        """``orders[k]``: sorted codes of k context bytes and the next byte, with counts; suffixes must be there too."""
        self.pairs, self.counts, self.contexts, self.facts = [], [], [], []
        for k, (codes, counts) in enumerate(orders):
            self.pairs.append(HashIndex(codes))
            self.counts.append(counts.astype(np.float64))
            contexts, first = np.unique(codes >> np.uint64(8), return_index=True)
            total = np.add.reduceat(self.counts[k], first) if len(first) else np.zeros(0)
            kinds = np.diff(first, append=len(codes)).astype(np.float64)
            # What stays of the next shorter context once the bytes known here are excluded.
            rest, left = np.zeros(len(first)), np.zeros(len(first))
            if k and len(first):
                shorter = codes & np.uint64((1 << 8 * k) - 1)
                known = self.counts[k - 1][self.pairs[k - 1].find(shorter)]
                at = self.contexts[k - 1].find(contexts & np.uint64((1 << 8 * (k - 1)) - 1))
                rest = self.facts[k - 1][0][at] - np.add.reduceat(known, first)
                left = self.facts[k - 1][1][at] - kinds
            self.contexts.append(HashIndex(contexts))
            self.facts.append(np.stack([total, kinds, rest, left]))
        # The usual case in one lookup: a byte known after the longest context.
        top = self.facts[-1][:2, self.contexts[-1].find(self.pairs[-1].keys >> np.uint64(8))].sum(0)
        self.usual = np.log10(self.counts[-1] / top) if len(top) else np.zeros(0)

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """log10 of the probability of each byte after the bytes before it."""
        out = np.zeros(len(codes))
        found = self.pairs[-1].find(codes)
        known = found >= 0
        out[known] = self.usual[found[known]]
        open_ = np.flatnonzero(~known)
        total, kinds = np.full(len(open_), np.nan), np.full(len(open_), np.nan)
        for k in range(len(self.pairs) - 1, -1, -1):
            own = codes[open_] & np.uint64((1 << 8 * (k + 1)) - 1)
            context, pair = self.contexts[k].find(own >> np.uint64(8)), self.pairs[k].find(own)
            seen = context >= 0
            facts = self.facts[k][:, context] if len(self.facts[k][0]) else np.zeros((4, len(own)))
            total = np.where(np.isnan(total), facts[0], total)
            kinds = np.where(np.isnan(kinds), facts[1], kinds)
            coded = pair >= 0
            weight = np.where(coded, self.counts[k][pair] if len(self.counts[k]) else 1, kinds)
            pays = seen & (coded | (total > 0))
            out[open_[pays]] += np.log10(weight[pays] / (total + kinds)[pays])
            # Without this context the next shorter one is used whole, unless a longer one has excluded something.
            total, kinds = (np.where(seen, facts[2], np.nan)[~coded], np.where(seen, facts[3], np.nan)[~coded])
            open_ = open_[~coded]
        first = self.facts[0][1][0] if len(self.facts[0][1]) else 0
        out[open_] -= np.log10(256 - first)
        return out


def window_costs(windows: DataFrame) -> DataFrame:
    """From rows of (code, n, uses), one per distinct window of five bytes: code, uses, and its log10 probability ``value``.

    Contexts of two and more bytes lie in the part of their last two bytes, which has 16.8 million windows at most.
    The counts of shorter contexts, 65,536 at most, go to every part.
    """
    pairs = windows.groupBy(F.col("code").bitwiseAND(F.lit(0xFFFF)).alias("code")).agg(F.sum("n").alias("n"))
    pairs = pairs.filter("n > 0").orderBy("code").toPandas()
    pair_codes, pair_counts = pairs["code"].to_numpy(np.uint64), pairs["n"].to_numpy(np.int64)
    parts = windows.count() // PART_WINDOWS + 1

    def cost(part: pd.DataFrame) -> pd.DataFrame:
        codes = part["code"].to_numpy(np.uint64)
        learnt = part["n"].to_numpy() > 0
        orders = [_add_up([pair_codes & np.uint64(0xFF)], [pair_counts]), (pair_codes, pair_counts)]
        for k in range(2, ORDER + 1):
            own = codes[learnt] & np.uint64((1 << 8 * (k + 1)) - 1)
            orders.append(_add_up([own], [part["n"].to_numpy()[learnt]]))
        return pd.DataFrame({"code": part["code"], "uses": part["uses"], "value": PartialMatching(orders).log_probabilities(codes)})

    place = F.pmod(F.hash(F.shiftright("code", 8).bitwiseAND(F.lit(0xFFFF))), F.lit(parts))
    return windows.groupBy(place.alias("part")).applyInPandas(cost, "code long, uses long, value double")


def most_used(values: DataFrame, most: int) -> tuple[HashIndex, np.ndarray]:
    """The codes used most, about ``most`` of them at most, and their values. Equally used codes are in or out together."""
    step = F.floor(F.log2("uses") * 4)
    last, total = None, 0
    for row in values.groupBy(step.alias("step")).agg(F.count("*").alias("codes")).orderBy(F.desc("step")).collect():
        total += row["codes"]
        if total > most:
            break
        last = row["step"]
    found = values.filter(step >= last if last is not None else F.lit(False)).select("code", "value").toPandas()
    codes = found["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    return HashIndex(codes[order]), found["value"].to_numpy(np.float64)[order]


def text_probabilities(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without their text, with n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the rows where ``training`` holds. ``score`` is the log10 probability of the text. The
    baseline adds log10((c + 0.5) / (N + 0.5 (V + 1))) over words and end sign. Names that ``docs`` has already get
    underscores. Without training texts every byte is as likely as any other.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit("")).alias("text")
    learn = F.coalesce(training, F.lit(False)).alias("learn")
    counts = docs.select(content, learn).mapInPandas(_count, "kind string, code long, n long, uses long")
    counts = staged(counts.groupBy("kind", "code").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "counts")
    words = counts.filter("kind = 'word'").select("code", "n", "uses", F.log10(F.col("n") + 0.5).alias("value"))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    windows = staged(window_costs(counts.filter("kind = 'bytes'").drop("kind")), "windows")
    shared = spark.sparkContext.broadcast((*most_used(windows, SHARED_WINDOWS), *most_used(words, SHARED_WORDS)))

    @F.pandas_udf("n_tokens long, n_known long, base double, score double, words array<long>, windows array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        window_index, costs, word_index, logs = shared.value

        def add_up(index: HashIndex, values: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> tuple:
            """For each text the sum of the values found, how many these are, and the codes without one."""
            at = index.find(codes)
            known = at >= 0
            missing = np.split(codes[~known].view(np.int64), np.cumsum(~known)[starts[1:] - 1])
            sums = np.add.reduceat(np.where(known, np.append(values, 0)[at], 0), starts)
            return sums, np.add.reduceat(known.astype(np.int64), starts), missing

        for texts in batches:
            parts = []
            for _, run in slices(texts.tolist()):
                sums, _, windows = add_up(window_index, costs, *byte_windows(run))
                tokens, starts = word_tokens(run)
                base, known, words = add_up(word_index, logs, tokens, starts)
                part = {"n_tokens": np.diff(starts, append=len(tokens)), "n_known": known, "base": base, "score": sums}
                parts.append(pd.DataFrame(part | {"words": words, "windows": windows}))
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({k: [] for k in ("n_tokens", "n_known", "base", "score", "words", "windows")})

    # Written before use: row numbers must not change when a task is repeated.
    scored = docs.select(F.struct(*(F.col(c) for c in docs.columns if c != text), F.lit(0).alias(unused_name(docs, "_"))).alias("doc"), score(content).alias("found"))
    scored = staged(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = [scored.select("row", F.lit(kind).alias("kind"), F.explode(f"found.{kind}").alias("code")) for kind in ("words", "windows")]
    values = [table.select(F.lit(kind).alias("kind"), "code", "value") for kind, table in (("words", words), ("windows", windows))]
    rare = rare[0].union(rare[1]).join(values[0].union(values[1]), ["kind", "code"], "left")
    is_word = F.col("kind") == "words"
    rare = rare.groupBy("row").agg(
        F.sum(F.when(is_word, F.coalesce("value", F.log10(F.lit(0.5))))).alias("base"),
        F.count(F.when(is_word, F.col("value"))).alias("known"),
        F.sum(F.when(~is_word, F.col("value"))).alias("score"),
    )
    per_token = float(np.log10(total + 0.5 * (distinct + 1)))
    added = {
        "n_tokens": F.col("found.n_tokens"),
        "n_known": F.col("found.n_known") + F.coalesce("known", F.lit(0)),
        "train_tokens": F.lit(int(total)).cast("long"),
        "base_score": F.col("found.base") + F.coalesce("base", F.lit(0.0)) - F.col("found.n_tokens") * per_token,
        "score": F.col("found.score") + F.coalesce("score", F.lit(0.0)),
    }
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != text]
    return scored.join(rare, "row", "left").select(*kept, *(c.alias(unused_name(docs, name)) for name, c in added.items()))
