"""Learns from labelled documents which are worth training on, and scores any text.

The features of a text are indicators of its words and word pairs, of runs of up to three of its
punctuation marks and of words that follow themselves, hashed into a fixed number of buckets. Each is scaled by the log ratio of its frequency
in good and in poor documents (Naive Bayes), and a linear hinge-loss model is fitted to them by dual
coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.words import ALPHANUMERIC, NOT_SPACE, mix, split_words, windows
from loglens.plans.iterate import Checkpointer

BUCKETS = 1 << 18
MARKS = NOT_SPACE & ~ALPHANUMERIC


def text_features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct feature numbers of each text, in order. Few texts at a time have their words in memory."""
    return [x for i in range(0, len(texts), 128) for x in _features(texts.slice(i, 128))]


def _features(texts: pa.Array) -> list[np.ndarray]:
    found: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
    for in_word, sizes, salt in ((ALPHANUMERIC, (1, 2), 1), (MARKS, (1, 2, 3), 2)):
        for part in split_words(texts, in_word):
            for row in range(len(part.splits) - 1):
                own = part.hashes[part.splits[row] : part.splits[row + 1]]
                for size in sizes:
                    if len(own) >= size:
                        found[part.first_row + row].append(windows(own, size) + np.uint64(salt * 16 + size))
                if salt == 1:
                    again = own[1:] == own[:-1]
                    repeats = [again.any(), (again[1:] & again[:-1]).any()]
                    found[part.first_row + row].append(np.flatnonzero(repeats).astype(np.uint64))
    none = np.zeros(0, np.uint64)
    return [np.unique(mix(np.concatenate(x or [none])) % np.uint64(BUCKETS)).astype(np.int32) for x in found]


@dataclass
class QualityModel:
    """Weights of the features, and the line that turns a margin into the log odds of a good text."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[x].sum() for x in rows], float)

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(rows) + self.shift, -50, 50)))


def log_count_ratios(good: np.ndarray, poor: np.ndarray, least: int = 5) -> np.ndarray:
    """How much more frequent each feature is in good texts, as a logarithm; 0 for features seen in few texts."""
    ratio = np.log((good + 1) / (good + 1).sum()) - np.log((poor + 1) / (poor + 1).sum())
    return np.where(good + poor >= least, ratio, 0.0)


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Feature weights that minimise the squared norm plus cost times the hinge losses.

    Dual coordinate descent: each row's multiplier in turn takes its best value between 0 and cost. Weights
    are kept multiplied by the ratios, so that a margin is a plain sum.
    """
    squares = ratios**2
    norms = np.array([squares[x].sum() for x in rows])
    weights, alpha = np.zeros(len(ratios)), np.zeros(len(rows))
    rng = np.random.default_rng(7)
    for _ in range(rounds):
        moved = 0.0
        for i in rng.permutation(np.flatnonzero(norms)).tolist():
            own = rows[i]
            better = min(max(alpha[i] - (signs[i] * weights[own].sum() - 1) / norms[i], 0.0), cost)
            if better != alpha[i]:
                weights[own] += (better - alpha[i]) * signs[i] * squares[own]
                moved = max(moved, abs(better - alpha[i]))
                alpha[i] = better
        if moved < 1e-3 * cost:
            break
    return weights


def fit_odds(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through margins of rows that the weights weren't fitted to."""
    if not len(margins) or good.all() or not good.any():
        return 1.0, 0.0
    x = np.column_stack((margins, np.ones(len(margins))))
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -50, 50)))
        slope = x.T @ (p - target) + 1e-3 * line
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), slope)
        line -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(line[0]), float(line[1])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for good, own in zip(batch.column(1).to_pylist(), text_features(batch.column(0))):
            counts[int(good), own] += 1
    seen = np.flatnonzero(counts.any(0))
    yield pa.record_batch([pa.array(seen, pa.int32()), pa.array(counts[1, seen]), pa.array(counts[0, seen])], ["feature", "good", "poor"])


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    good: str = "good",
    count_rows: int = 20_000,
    fit_rows: int = 8000,
    cost: float = 0.1,
    rounds: int = 20,
) -> QualityModel:
    """The model from documents and labels (doc_id, good): good is true, false or null (not used).

    A sample of at most count_rows labels, spread evenly by a hash of the doc_id, goes to the documents, so
    that no text of the others moves. Its texts give the frequencies of the features; the weights are fitted
    on the driver to at most fit_rows of them, a fifth of those held back to turn margins into odds. With
    labels of one class only, or none, every text gets the score 0.5.
    """
    chosen = labels.select(F.col(doc_id).alias("id"), F.col(good).cast("boolean").alias("good")).dropna().distinct()
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("id"), "id", "good").limit(count_rows))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(chosen, "id").select("text", "good")
    rows = Checkpointer(docs.sparkSession).cut(rows)
    counted = rows.mapInArrow(_count_features, "feature int, good bigint, poor bigint").groupBy("feature")
    counted = counted.agg(F.sum("good").alias("good"), F.sum("poor").alias("poor")).toArrow()
    counts = np.zeros((2, BUCKETS))
    for i, name in enumerate(("good", "poor")):
        counts[i, counted["feature"].to_numpy()] = counted[name].to_numpy()
    if not counts.any(1).all():
        return QualityModel(np.zeros(BUCKETS))

    features = F.arrow_udf(_feature_lists, "array<int>")("text")
    sample = rows.select("good", features.alias("features"), F.xxhash64("text").alias("order"))
    sample = sample.orderBy("order", "good").limit(fit_rows).toArrow()
    own = [x.values.to_numpy() for x in sample["features"]]
    signs = np.where(sample["good"].to_numpy(zero_copy_only=False), 1.0, -1.0)
    held = np.arange(len(own)) % 5 == 4
    fitted = [x for x, h in zip(own, held) if not h]
    model = QualityModel(fit_hinge(fitted, signs[~held], log_count_ratios(*counts), cost, rounds))
    model.slope, model.shift = fit_odds(model.margins([x for x, h in zip(own, held) if h]), signs[held] > 0)
    return model


def _feature_lists(texts: pa.Array) -> pa.Array:
    rows = text_features(texts)
    splits = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(splits, pa.int32()), pa.array(np.concatenate(rows) if rows else [], pa.int32()))


def quality_score(text: Column, model: QualityModel, spark) -> Column:
    """The probability from 0 to 1 that a text is good; null and empty texts get that of a text without features."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(text_features(texts)), pa.float64())

    return F.arrow_udf(score, "double")(text)
