"""Toxicity scores from a small convolutional text classifier.

Words are hashed and looked up in a table of embeddings; a word's vector is that of the whole word plus that of its
stem (its first four bytes), so inflected forms share what is learnt. Filters over one, two and three neighbouring words are
max-pooled over the whole text and feed a logistic output. A first model from a bounded sample is only where training
starts: blocks of all labelled documents are then learnt in parallel and their models averaged, and the documents kept
back from that set the output's scale and the thresholds. The response of each filter to each word is worked out once,
so scoring a text only adds up table rows.

Null and empty texts, and texts without any known word, get the score of a text on which no filter fires.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.arrays import Words, slices
from keyedflow.llm.samples import Sample, labelled_sample
from keyedflow.llm.tables import fold

WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 16
STEM = 4
# Rows of the word table; words that share a row share what is learnt.
SLOTS = 1 << 17
# Documents, labelled or not, that one task takes at a time in training.
BLOCK = 1 << 14
# Averages are taken over whole multiples of this, so that their order doesn't matter.
UNIT = 2.0**-24


def _rows(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the words and stems of a run (row 0: blank), and where each text starts.

    Each text is followed by two blanks, so that no filter reaches into the next text.
    """
    words = Words(run)
    blanks = 2 * np.arange(len(run) + 1)
    rows = np.zeros((2, len(words.hashes) + blanks[-1]), np.int32)
    at = np.arange(len(words.hashes)) + 2 * words.texts()
    rows[0, at], rows[1, at] = words.hashes % SLOTS + 1, words.stems(STEM) % SLOTS + 1
    return rows, (words.offsets + blanks)[:-1]


@dataclass
class ToxicityModel:
    """Trained filters; ``thresholds`` holds the score from which a text of a language counts as toxic.

    ``places`` tells where in ``responses`` a row of the word table stands; rows without any response share the first place.
    """

    places: np.ndarray
    responses: list[np.ndarray]
    weights: np.ndarray
    bias: float
    threshold: float = 0.5
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, texts: list[str | None]) -> np.ndarray:
        out = np.empty(len(texts))
        for first, run in slices(texts):
            rows, starts = _rows(run)
            rows = self.places[rows]
            fired = self.responses[0][rows[0]] + self.responses[0][rows[1]]
            for k in (1, 2):
                for part in rows:
                    fired[:-k, k * FILTERS :] += self.responses[k][part[k:]]
            pooled = np.maximum.reduceat(fired, starts, axis=0)
            out[first : first + len(run)] = 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -40, 40)))
        return out


@dataclass
class _Network:
    """What is learnt, and the sum of squared gradients of each number."""

    table: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    squares: list[np.ndarray]
    square_w: np.ndarray
    square_b: float

    @staticmethod
    def new(rng: np.random.Generator, known: np.ndarray) -> _Network:
        """Small random numbers; words whose row is not ``known`` start, like blanks, without any response."""
        table = rng.normal(0, 0.1, (SLOTS + 1, DIMENSIONS)).astype(np.float32)
        table[~known] = 0
        filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        weights = np.full(len(WIDTHS) * FILTERS, 0.3)
        weights[1::2] *= -1
        squares = [np.full(x.shape, 1e-2, np.float32) for x in (table, *filters)]
        return _Network(table, filters, weights, 0.0, squares, np.full(len(weights), 1e-2), 1e-2)

    def model(self) -> ToxicityModel:
        used = self.table.any(axis=1)
        used[0] = True
        table, places = self.table[used], np.where(used, np.cumsum(used) - 1, 0).astype(np.int32)
        responses = [np.hstack([table @ f[k] for f in self.filters if len(f) > k]) for k in range(3)]
        return ToxicityModel(places, responses, self.weights, self.bias)

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, order: np.ndarray, balance: float, rate: float) -> None:
        """One pass of AdaGrad over the texts in this order; ``balance``, the share of label 1, evens out the classes."""
        table, filters, weights, squares = self.table, self.filters, self.weights, self.squares
        for i in order:
            rows = texts[i]
            vectors = table[rows[0]] + table[rows[1]]
            tops = []
            for f in filters:
                fired = vectors @ f[0]
                for k in range(1, len(f)):
                    fired[:-k] += vectors[k:] @ f[k]
                tops.append(fired.argmax(0))
                tops.append(fired.max(0))
            pooled = np.concatenate(tops[1::2])
            p = 1 / (1 + np.exp(-np.clip(pooled @ weights + self.bias, -40, 40)))
            error = (p - labels[i]) * (0.5 / balance if labels[i] else 0.5 / (1 - balance))
            to_filters = error * weights
            gradient = error * pooled + 1e-4 * weights
            self.square_w += gradient**2
            weights -= rate * gradient / np.sqrt(self.square_w)
            self.square_b += error**2
            self.bias -= rate * error / np.sqrt(self.square_b)
            for j, f in enumerate(filters):
                g = to_filters[j * FILTERS : (j + 1) * FILTERS].astype(np.float32)
                for k in range(len(f)):
                    at = np.minimum(tops[2 * j] + k, rows.shape[1] - 1)
                    for_filter = (vectors[at] * g[:, None]).T
                    for_words = f[k].T * g[:, None]
                    squares[j + 1][k] += for_filter**2
                    f[k] -= rate * for_filter / np.sqrt(squares[j + 1][k])
                    for part in rows[:, at]:
                        np.add.at(squares[0], part, for_words**2)
                        np.subtract.at(table, part, rate * for_words / np.sqrt(squares[0][part]))
                    table[0] = 0

    def others(self) -> np.ndarray:
        """Filters, weights and bias as rows of the word table's width."""
        flat = np.concatenate([*(f.ravel() for f in self.filters), self.weights, [self.bias]])
        return np.pad(flat, (0, -len(flat) % DIMENSIONS)).reshape(-1, DIMENSIONS)

    def set_others(self, rows: np.ndarray) -> None:
        flat, at = rows.ravel(), 0
        for f in self.filters:
            f[:] = flat[at : at + f.size].reshape(f.shape)
            at += f.size
        self.weights[:] = flat[at : at + len(self.weights)]
        self.bias = float(flat[at + len(self.weights)])


def _documents_by_row(texts: list[np.ndarray]) -> np.ndarray:
    """For each table row the number of texts with a word there."""
    counts = np.zeros(SLOTS + 1, np.int64)
    for rows in texts:
        counts[np.unique(rows)] += 1
    return counts


def _constant(share: float) -> ToxicityModel:
    none = [np.zeros((1, FILTERS * (3 - k)), np.float32) for k in range(3)]
    return ToxicityModel(np.zeros(SLOTS + 1, np.int32), none, np.zeros(3 * FILTERS), float(np.log(share / (1 - share))))


def _bounded(share: float) -> float:
    return min(max(share, 1e-3), 1 - 1e-3)


def _start(
    texts: list[np.ndarray], labels: np.ndarray, used: np.ndarray, rng: np.random.Generator, updates: int, rate: float, least: int
) -> _Network:
    """A network that has passed the ``used`` texts 3 to 20 times, as ``updates`` allows; rare words count as blanks."""
    known = _documents_by_row(texts) >= least
    texts = [np.where(known[rows], rows, 0) for rows in texts]
    network = _Network.new(rng, known)
    for _ in range(min(20, max(3, updates // max(1, len(used))))):
        network.learn(texts, labels, rng.permutation(used), labels[used].mean(), rate)
    return network


def train(sample: Sample, updates: int = 12_000, rate: float = 0.1, least_documents: int = 2) -> ToxicityModel:
    """Fit a model to texts in memory; a fifth of them sets the output's scale and thresholds.

    Words in fewer than ``least_documents`` texts count as blanks. With one class only, every score is that class's share.
    """
    share = _bounded(sample.share)
    if len(set(sample.labels)) < 2:
        return _constant(share)
    rng = np.random.default_rng(11)
    labels = np.array(sample.labels, float)
    order = rng.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    texts = [_rows([t.encode()])[0] for t in sample.texts]
    model = _start(texts, labels, used, rng, updates, rate, least_documents).model()
    margins = _margins(model, [sample.texts[i] for i in held])
    _calibrate(model, margins, labels[held], np.array([sample.langs[i] or "" for i in held]), np.ones(len(held)), share)
    return model


def _margins(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    p = np.clip(model.score(texts), 1e-9, 1 - 1e-9)
    return np.log(p / (1 - p))


def _calibrate(model: ToxicityModel, margins: np.ndarray, y: np.ndarray, langs: np.ndarray, counts: np.ndarray, share: float) -> None:
    """Fit slope and intercept of the output, at the classes' true shares, and the thresholds to documents kept back.

    Each entry stands for ``counts`` documents with this margin, label and language.
    """
    total, toxic = counts.sum(), counts @ y
    if 0 < toxic < total:
        slope, shift = scale_margins(margins, y, share, counts)
        model.weights, model.bias = model.weights * slope, model.bias * slope + shift
        margins = margins * slope + shift
    scores = 1 / (1 + np.exp(-np.clip(margins, -40, 40)))
    mean = toxic / max(total, 1)
    weight = counts * np.where(y > 0, share / max(mean, 1e-9), (1 - share) / max(1 - mean, 1e-9))
    for lang in sorted(set(langs.tolist()) - {""}):
        own = langs == lang
        if min(counts[own & (y > 0)].sum(), counts[own & (y == 0)].sum()) >= 20:
            steps = np.linspace(0.1, 0.9, 17)
            wrong = [(weight[own] * ((scores[own] >= t) != (y[own] > 0))).sum() for t in steps]
            best = np.flatnonzero(np.isclose(wrong, min(wrong)))
            model.thresholds[lang] = float(steps[best[np.argmin(abs(steps[best] - 0.5))]])


def scale_margins(margins: np.ndarray, y: np.ndarray, share: float, counts: np.ndarray | None = None) -> tuple[float, float]:
    """Slope and intercept that turn margins into log odds, with label 1 weighted to its true ``share``.

    An entry stands for one text, or for as many as ``counts`` says.
    """
    counts = np.ones(len(y)) if counts is None else counts
    total, ones = counts.sum(), counts @ y
    weight = counts * np.where(y > 0, share / (ones / total), (1 - share) / (1 - ones / total))
    target = np.where(y > 0, (ones + 1) / (ones + 2), 1 / (total - ones + 2))
    x = np.stack([margins / (spread := max(1e-9, np.abs(margins).max())), np.ones(len(y))])
    theta = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(theta @ x, -40, 40)))
        slope = x @ (weight * (p - target)) + 1e-3 * theta * [1, 0]
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-6))) @ x.T + np.diag([1e-3, 1e-9])
        step = np.linalg.solve(curve, slope)
        theta = theta - step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    return (theta[0] / spread, theta[1]) if theta[0] > 0 else (1.0, 0.0)


def toxicity_score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """The score from 0 to 1 of each text, as a column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()))

    return score(F.col(text))


def toxicity_threshold(model: ToxicityModel, lang: Column) -> Column:
    """The score from which a text of this language counts as toxic."""
    out = F.lit(model.threshold)
    for name, value in model.thresholds.items():
        out = F.when(lang == name, value).otherwise(out)
    return out


def _labelled_blocks(docs: DataFrame, labels: DataFrame, blocks: int, part: Column, step, schema: str) -> DataFrame:
    """``step(block, texts, labels, langs)`` for each block of the labelled documents in ``part``, ordered by their id."""
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")

    def merged(key: tuple, texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        texts = texts[texts["doc_id"].isin(found["doc_id"])]
        texts = texts.sort_values(["doc_id", "text", "lang"], na_position="first").drop_duplicates("doc_id")
        rows = texts.merge(found, on="doc_id").sort_values("doc_id")
        return step(int(key[0]), rows["text"].tolist(), rows["y"].to_numpy(float), rows["lang"].tolist())

    texts = docs.filter(part).select("doc_id", "text", "lang", block).groupBy("block")
    return texts.cogroup(labels.filter(part).select("doc_id", "y", block).groupBy("block")).applyInPandas(merged, schema)


def _learn_all(docs: DataFrame, labels: DataFrame, blocks: int, part: Column, network: _Network, share: float, rate: float) -> None:
    """Continue ``network`` on every block of the documents in parallel and take the average of what they learnt."""
    names = [f"v{i}" for i in range(DIMENSIONS)]
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def learn(block: int, texts: list[str], y: np.ndarray, langs: list) -> pd.DataFrame:
        own = copy.deepcopy(shared.value)
        rows = [_rows([t.encode()])[0] for t in texts]
        if rows:
            own.learn(rows, y, np.random.default_rng(block).permutation(len(rows)), share, rate)
        counts = _documents_by_row(rows)
        counts[0] = 0
        at, others = np.flatnonzero(counts), own.others() if rows else np.zeros((0, DIMENSIONS))
        out = pd.DataFrame(np.rint(np.vstack([own.table[at], others]) / UNIT).astype(np.int64), columns=names)
        out.insert(0, "documents", np.concatenate([counts[at], np.full(len(others), len(rows))]))
        out.insert(0, "at", np.concatenate([at, SLOTS + 1 + np.arange(len(others))]))
        return out

    schema = "at long, documents long, " + ", ".join(f"{x} long" for x in names)
    found = _labelled_blocks(docs, labels, blocks, part, learn, schema).groupBy("at")
    found = found.agg(F.sum("documents").alias("documents"), F.count("*").alias("n"), *(F.sum(x).alias(x) for x in names))
    # Words in one document only count as blanks: they needn't reach the driver.
    found = found.filter((F.col("at") > SLOTS) | (F.col("documents") > 1)).drop("documents").toPandas().sort_values("at")
    at, means = found["at"].to_numpy(), found[names].to_numpy() * UNIT / found[["n"]].to_numpy()
    words = at <= SLOTS
    network.table[:] = 0
    network.table[at[words]] = means[words]
    if not words.all():
        network.set_others(means[~words])


def train_on(docs: DataFrame, labels: DataFrame, per_class: int = 2500, updates: int = 12_000, rate: float = 0.1) -> ToxicityModel:
    """Train on all labelled documents but the fold held out for testing, which is never read.

    Training starts from up to ``per_class`` documents of each label. Then four fifths of all labelled documents teach
    the words and filters, and the last fifth sets the output's scale and thresholds. An id with several labels counts by
    the largest, one with several texts by the least text. Words in one document only count as blanks.
    """
    if "lang" not in docs.columns:
        docs = docs.withColumn("lang", F.lit(None).cast("string"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("lang").cast("string"))
    doc_id = F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    usable = labels.filter(F.col("toxic").isin(0, 1)).groupBy(doc_id).agg(F.max("toxic").cast("int").alias("y"))
    open_fold, kept_back = fold(F.col("doc_id")) != 0, fold(F.col("doc_id"), 25) < 5
    sample = labelled_sample(docs, usable.filter(~kept_back), "y", per_class)
    share = _bounded(sample.share)
    if len(set(sample.labels)) < 2:
        return _constant(share)
    rng, y = np.random.default_rng(11), np.array(sample.labels, float)
    network = _start([_rows([t.encode()])[0] for t in sample.texts], y, np.arange(len(y)), rng, updates, rate, 2)
    blocks = -(-docs.count() // BLOCK)
    _learn_all(docs, usable, blocks, open_fold & ~kept_back, network, share, rate)
    model = network.model()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def margins(block: int, texts: list[str], y: np.ndarray, langs: list) -> pd.DataFrame:
        hundredths = np.rint(100 * _margins(shared.value, texts)).astype(np.int64)
        return pd.DataFrame({"lang": [x or "" for x in langs], "y": y, "margin": hundredths})

    found = _labelled_blocks(docs, usable, blocks, open_fold & kept_back, margins, "lang string, y double, margin long")
    found = found.groupBy("lang", "y", "margin").count().orderBy("lang", "y", "margin").toPandas()
    columns = (found["margin"].to_numpy(float) / 100, found["y"].to_numpy(float), found["lang"].to_numpy(str), found["count"].to_numpy(float))
    _calibrate(model, *columns, share)
    return model
