"""Text quality by a generalised additive model with pairwise interactions.

A text becomes a few measures of its form. Each measure has its own lookup
table over quantile bins, and the strongest pairs of measures share tables of
two dimensions. All tables grow by cyclic boosting: round after round, each in
turn takes a small step along a shallow tree fitted to what is still
unexplained. A score is the sum of the table entries of a text's bins.

Only the fit, on a bounded sample of labelled rows, runs in one place. Measures
and scores are computed where the documents are.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("words", "word_length", "distinct", "repeated", "capitals", "digits", "marks", "symbols", "exclaims",
            "line_words", "plain_ends")
TRAINING_ROWS = 60_000
BINS = 32
ROUNDS = 150
STEP = 0.1
PAIRS = 5
THRESHOLD = 0.3

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = b"0123456789"
_MARKS = b".,;:?'\"()-"
_BLANKS = b" \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (b".", b"?", b":", b";", b",")


def measure(text: bytes | None) -> tuple[float, ...]:
    """The ``MEASURES`` of one whole text; all zero for null, empty and blank texts."""
    text = text or b""
    words = text.split()
    if not words:
        return (0.0,) * len(MEASURES)

    def count(chars: bytes) -> int:
        return len(text) - len(text.translate(None, chars))

    size, letters = len(text) - count(_BLANKS), max(1, count(_LETTERS))
    digits, marks, exclaims = count(_DIGITS), count(_MARKS), text.count(b"!")
    symbols = size - count(_LETTERS) - digits - marks - exclaims
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (np.log1p(len(words)), size / len(words), len(set(words)) / len(words),
            sum(map(eq, words, words[1:])) / len(words), count(_UPPER) / letters, digits / size, marks / size,
            symbols / size, exclaims / size, np.log1p(len(words) / len(lines)),
            sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines) / len(lines))


@dataclass
class AdditiveModel:
    """Bin edges for each measure, a table for each, and tables for some pairs of measures."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Chance of good quality, from 0 to 1, for rows of measures."""
        bins, total = self.bins(values), np.full(len(values), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope ** 2 / (weight + 1.0)


def tree_step(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Value for each bin from the best tree of ``depth`` cuts along one axis."""
    left_s, left_w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    if depth and len(slope) > 1:
        gains = _gain(left_s, left_w) + _gain(slope.sum() - left_s, weight.sum() - left_w)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(slope.sum(), weight.sum()) + 1e-9:
            return np.concatenate([tree_step(slope[:cut], weight[:cut], depth - 1),
                                   tree_step(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), slope.sum() / (weight.sum() + 1.0))


def quadrant_step(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Value for each cell from the best cut along each of two axes, and its gain over no cut."""
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def parts(c: np.ndarray) -> list[np.ndarray]:
        low, left, top = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        return [low, left - low, top - low, c[-1, -1] - left - top + low]

    gains = sum(_gain(a, b) for a, b in zip(parts(s), parts(w)))
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    values = [a[i, j] / (b[i, j] + 1.0) for a, b in zip(parts(s), parts(w))]
    step = np.empty_like(slope)
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1], step[i + 1:, j + 1:] = values
    return step, float(gains[i, j] - _gain(s[-1, -1], w[-1, -1]))


def fit(values: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Fit the tables to rows of measures and their labels (1 good, 0 bad).

    Without rows every score is 0.5. Labels of one kind alone give one score to all.
    """
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(column, cuts)) if len(good) else np.empty(0) for column in values.T]
    share = (good.sum() + 1) / (len(good) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(good)) < 2:
        return model
    bins, total = model.bins(values), np.full(len(good), model.base)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return good - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            slope, weight = (np.bincount(bins[:, i], x, len(table)) for x in unexplained())
            step = STEP * tree_step(slope, weight)
            table += step
            total += step[bins[:, i]]

    shapes = {(i, j): (len(model.tables[i]), len(model.tables[j])) for i, j in combinations(range(len(edges)), 2)}
    shapes = {pair: shape for pair, shape in shapes.items() if min(shape) > 1}
    cells = {(i, j): bins[:, i] * shape[1] + bins[:, j] for (i, j), shape in shapes.items()}

    def pair_step(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        shape = shapes[pair]
        return quadrant_step(*(np.bincount(cells[pair], x, shape[0] * shape[1]).reshape(shape) for x in unexplained()))

    strongest = sorted(shapes, key=lambda pair: -pair_step(pair)[1])[:PAIRS]
    model.pairs = {pair: np.zeros(shapes[pair]) for pair in strongest}
    for _ in range(ROUNDS):
        for pair, table in model.pairs.items():
            step = STEP * pair_step(pair)[0]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def measures_column(text: Column) -> Column:
    """The measures of ``text`` as an array."""

    @F.pandas_udf("array<double>")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(t) for t in texts])

    return compute(text.cast("binary"))


def score_column(measures: Column, model: AdditiveModel) -> Column:
    """Score of an array of measures."""

    @F.pandas_udf("double")
    def compute(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_numpy())) if len(rows) else [], dtype="float64")

    return compute(measures)


def train(measured: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
          most: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on the rows of ``measured`` (key, measures) that ``labels`` marks 0 or 1.

    Of more than ``most`` such rows, a hashed sample of about that many is used.
    """
    rows = measured.select(F.col(key).alias("key"), "measures").join(
        labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).alias("good")), "key")
    share = most / max(most, labels.count())
    rows = rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000).orderBy("key", "good").toPandas()
    values = np.array(rows["measures"].tolist(), dtype=float).reshape(len(rows), len(MEASURES))
    return fit(values, rows["good"].to_numpy(dtype=float))
