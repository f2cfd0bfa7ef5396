"""Text quality by a generalised additive model with pairwise interactions."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.held_out import held_out
from monthwise.runtime import read_table

#: Labelled documents that the model is fitted on, at most; those with the smallest hash of their id.
SAMPLE = 20_000
BINS = 32
ROUNDS = 150
RATE = 0.1
PAIRS = 6
PENALTY = 5.0
#: Documents that score lower are rejected.
THRESHOLD = 0.3

UPPER, LOWER, DIGITS = (slice(*map(ord, x)) for x in ("A[", "a{", "0:"))
SYMBOLS = np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8)
STOPS = np.frombuffer(b".,;:?", np.uint8)
FEATURES = (
    "log_bytes", "upper", "digits", "symbols", "bars", "exclamations", "stops", "not_ascii", "line_breaks",
    "word_bytes", "distinct_words", "distinct_lines",
)


def features(text: bytes | None) -> np.ndarray:
    """Measures of a whole text in the order of ``FEATURES``; shares are of its bytes, words or lines."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, words, lines = max(1, len(text)), text.split(), text.split(b"\n")
    n = max(1, len(words))
    return np.array([
        np.log1p(len(text)), counts[UPPER].sum() / max(1, counts[UPPER].sum() + counts[LOWER].sum()),
        counts[DIGITS].sum() / size, counts[SYMBOLS].sum() / size, counts[ord("|")] / size, counts[ord("!")] / size,
        counts[STOPS].sum() / n, counts[128:].sum() / size, counts[10] / n,
        sum(map(len, words)) / n, len(set(words)) / n, len(set(lines)) / len(lines),
    ])


@dataclass
class AdditiveModel:
    """Lookup tables over feature bins, one per feature and one per chosen pair; a score adds them up."""

    edges: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        if self.edges and len(x):
            at = self.bins(x)
            for i, table in enumerate(self.single):
                total += table[at[:, i]]
            for (i, j), table in self.pairs.items():
                total += table[at[:, i], at[:, j]]
        return 1 / (1 + np.exp(-total))


def _cut(g: np.ndarray, h: np.ndarray, lo: int, hi: int) -> tuple[float, int]:
    """The best place to split bins lo..hi in two, with its gain; (0, hi) if none helps."""
    left_g, left_h = np.cumsum(g[lo:hi])[:-1], np.cumsum(h[lo:hi])[:-1]
    if not len(left_g):
        return 0.0, hi
    all_g, all_h = g[lo:hi].sum(), h[lo:hi].sum()
    gain = left_g**2 / (left_h + PENALTY) + (all_g - left_g) ** 2 / (all_h - left_h + PENALTY) - all_g**2 / (all_h + PENALTY)
    at = int(np.argmax(gain))
    return (float(gain[at]), lo + at + 1) if gain[at] > 0 else (0.0, hi)


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree of depth two over one feature's bins, as the value of each bin."""
    n = len(g)
    _, middle = _cut(g, h, 0, n)
    ends = sorted({0, _cut(g, h, 0, middle)[1], middle, _cut(g, h, middle, n)[1] if middle < n else n, n})
    out = np.zeros(n)
    for lo, hi in zip(ends, ends[1:], strict=False):
        out[lo:hi] = g[lo:hi].sum() / (h[lo:hi].sum() + PENALTY)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best split of a grid of bins into four corners: its gain and the value of each cell."""

    def corners(x: np.ndarray) -> np.ndarray:
        low = x.cumsum(0).cumsum(1)
        rows, columns, total = low[:, -1:], low[-1:, :], low[-1, -1]
        return np.stack([low, rows - low, columns - low, total - rows - columns + low])

    cg, ch = corners(g), corners(h)
    gain = (cg**2 / (ch + PENALTY)).sum(0)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    value = cg[:, i, j] / (ch[:, i, j] + PENALTY)
    out = np.empty_like(g)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = value
    return float(gain[i, j]), out


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boosts shallow trees on one feature after the other, in turns, then on the strongest pairs.

    Without rows every score is a half; with a single class, scores lean to it.
    """
    model = AdditiveModel(base=float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    if not len(y):
        return model
    model.edges = [np.unique(np.quantile(c, np.arange(1, BINS) / BINS)) for c in x.T]
    at = model.bins(x)
    sizes = [len(e) + 1 for e in model.edges]
    model.single = [np.zeros(n) for n in sizes]
    total = np.full(len(y), model.base)

    def slopes(cell: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, y - p, n), np.bincount(cell, p * (1 - p), n)

    for _ in range(ROUNDS):
        for i, n in enumerate(sizes):
            step = RATE * _tree(*slopes(at[:, i], n))
            model.single[i] += step
            total += step[at[:, i]]
    grids = {(i, j): at[:, i] * sizes[j] + at[:, j] for i, j in combinations(range(len(sizes)), 2)}

    def grown(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        shape = sizes[pair[0]], sizes[pair[1]]
        return _pair_tree(*(s.reshape(shape) for s in slopes(grids[pair], shape[0] * shape[1])))

    chosen = sorted(grids, key=lambda p: -grown(p)[0])[:PAIRS]
    model.pairs = {(i, j): np.zeros((sizes[i], sizes[j])) for i, j in chosen}
    for _ in range(ROUNDS // 3):
        for pair in chosen:
            step = RATE * grown(pair)[1]
            model.pairs[pair] += step
            total += step.ravel()[grids[pair]]
    return model


def _features_of(texts: pd.Series) -> np.ndarray:
    return np.stack([features(t) for t in texts]) if len(texts) else np.empty((0, len(FEATURES)))


def learn(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> AdditiveModel:
    """Fits the model on documents with a label of 0 or 1 that are not held out."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_features_of(texts)))

    known = labels.where(F.col(label_col).isin(0, 1) & ~held_out(id_col)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    known = known.orderBy(F.xxhash64("id"), "id", "label").limit(SAMPLE)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    # at most SAMPLE rows of two numbers are broadcast; the second limit holds if ids repeat
    rows = texts.join(F.broadcast(known), "id").select("id", "label", measured("text").alias("x"))
    rows = rows.orderBy(F.xxhash64("id"), "id", "label").limit(SAMPLE).toPandas()
    x = np.stack(rows["x"]) if len(rows) else np.empty((0, len(FEATURES)))
    return fit(x, rows["label"].to_numpy(float))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Column of scores from 0 to 1 over whole texts; a null text counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(_features_of(texts)), dtype="float64")

    return scored(text.cast("binary"))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones.

    Columns: doc_id, held_out (never learned from), score (0 to 1), predicted (1 from 0.3 up).
    """
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs, read_table(spark, data_dir, "labels"), "doc_id", "text", "quality")
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose text scores below the threshold."""
    model = learn(docs, labels, "doc_id", "text", "quality")
    return docs.where(quality_score(model, F.col("text")) >= THRESHOLD)
