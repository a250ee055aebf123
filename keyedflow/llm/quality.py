"""Quality scores from a linear classifier over n-gram indicators (support vectors on naive Bayes features).

A text's features are the hashed words and word pairs it holds, and the runs of up to three word shapes: case, ending,
length class, and whether the word repeats the one before. Each indicator is scaled by the log ratio of its smoothed
frequencies in the two classes; a hinge-loss model is then fitted by dual coordinate descent in numpy on a bounded
labelled sample. Texts without words (null, empty, white space) hold no feature and get the score of the intercept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.arrays import ASCII_LOWER, ASCII_UPPER, NON_SPACE_BYTES, Words, mix, slices
from keyedflow.llm.samples import Sample, labelled_sample
from keyedflow.llm.toxicity import scale_margins

BITS = 20
# How a word ends: letter or digit, full stop, comma, exclamation mark, or another sign.
_ENDINGS = np.full(256, 4)
_ENDINGS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 0
_ENDINGS[[46, 44, 33]] = 1, 2, 3


def _earlier(x: np.ndarray, k: int) -> np.ndarray:
    """Each item's k-th predecessor; 0 for the first k."""
    out = np.zeros_like(x)
    out[k:] = x[:-k]
    return out


def _features(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of every n-gram of a run, with repeats."""
    words = Words(run, NON_SPACE_BYTES, fold_case=False)
    if not len(words.hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    texts, h = words.texts(), words.hashes
    upper, lower = (np.concatenate([[0], np.cumsum(kind[words.data])]) for kind in (ASCII_UPPER, ASCII_LOWER))
    has_upper = upper[words.ends] > upper[words.starts]
    has_lower = lower[words.ends] > lower[words.starts]
    # joined[k]: whether the k words before a word stand in its own text.
    joined = [np.arange(len(h)) >= words.offsets[texts] + k for k in (0, 1, 2)]
    same = (h == _earlier(h, 1)) & joined[1]
    length = np.minimum(np.log2(words.ends - words.starts).astype(np.int64), 5)
    shape = (((same * 2 + has_upper) * 2 + has_lower) * 5 + _ENDINGS[words.data[words.ends - 1]]) * 6 + length + 1
    shape = shape.astype(np.uint64)
    shapes = [shape, shape + (_earlier(shape, 1) << np.uint64(10))]
    shapes.append(shapes[1] + (_earlier(shape, 2) << np.uint64(20)))
    grams = [(h, 0), (mix(h + _earlier(h, 1) * np.uint64(3)), 1), *((mix(x), k) for k, x in enumerate(shapes))]
    which = np.concatenate([texts[joined[k]] for _, k in grams])
    return which, np.concatenate([(g[joined[k]] >> np.uint64(64 - BITS)).astype(np.int64) for g, k in grams])


@dataclass
class QualityModel:
    """One weight for each feature number; a text's margin is the sum over the distinct features it holds."""

    weights: np.ndarray
    slope: float
    shift: float

    def margins(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros(len(texts))
        for first, run in slices(texts):
            which, features = _features(run)
            keep = self.weights[features] != 0
            held = np.sort((which[keep] << BITS) | features[keep])
            held = held[np.diff(held, prepend=-1) != 0]
            sums = np.bincount(held >> BITS, self.weights[held & ((1 << BITS) - 1)], len(run))
            size = np.sqrt(np.maximum(1, np.bincount(held >> BITS, minlength=len(run))))
            out[first : first + len(run)] = sums / size
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -40, 40)))


def _fit(rows: list[np.ndarray], y: np.ndarray, cost: float = 1.0, passes: int = 12) -> np.ndarray:
    """Weights of the scaled indicators by dual coordinate descent on the squared hinge loss."""
    p, q = (np.ones(1 << BITS), np.ones(1 << BITS))
    for row, label in zip(rows, y, strict=True):
        (p if label > 0 else q)[row] += 1
    seen = p + q > 3
    ratio = np.where(seen, np.log(p / ((y > 0).sum() + 2)) - np.log(q / ((y < 0).sum() + 2)), 0)
    rows = [row[seen[row]] for row in rows]
    values = [ratio[row] / np.sqrt(max(1, len(row))) for row in rows]
    own_cost = np.where(y > 0, len(y) / (2 * (y > 0).sum()), len(y) / (2 * (y < 0).sum())) * cost
    curve = [v @ v + 1 / (2 * c) for v, c in zip(values, own_cost, strict=True)]
    w, dual, rng = np.zeros(1 << BITS), np.zeros(len(y)), np.random.default_rng(5)
    for _ in range(passes):
        for i in rng.permutation(len(y)):
            gradient = y[i] * (w[rows[i]] @ values[i]) - 1 + dual[i] / (2 * own_cost[i])
            now = max(0.0, dual[i] - gradient / curve[i])
            w[rows[i]] += (now - dual[i]) * y[i] * values[i]
            dual[i] = now
    return w * ratio


def train(sample: Sample) -> QualityModel:
    """Fit on four fifths of the sample; the rest turns margins into probabilities at the classes' true shares.

    With one class only, every score is that class's share.
    """
    share = min(max(sample.share, 1e-3), 1 - 1e-3)
    y = np.where(np.array(sample.labels) > 0, 1.0, -1.0)
    order = np.random.default_rng(3).permutation(len(y))
    held, used = order[: len(y) // 5], order[len(y) // 5 :]
    if len(set(y[used])) < 2:
        return QualityModel(np.zeros(1 << BITS), 1.0, float(np.log(share / (1 - share))))
    rows = [np.unique(_features([sample.texts[i].encode()])[1]) for i in used]
    model = QualityModel(_fit(rows, y[used]), 1.0, 0.0)
    if len(set(y[held])) == 2:
        margins = model.margins([sample.texts[i] for i in held])
        model.slope, model.shift = scale_margins(margins, (y[held] > 0).astype(float), share)
    return model


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """The score from 0 to 1 of each text, as a column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()))

    return score(F.col(text))


def train_on(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> QualityModel:
    """Train on up to ``per_class`` documents of each label; the fold held out for testing is never drawn."""
    return train(labelled_sample(docs, labels, "quality", per_class))
