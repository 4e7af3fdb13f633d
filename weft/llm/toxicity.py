"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

One set of weights scores a text, and ordered thresholds on that score separate the
grades of severity: P(grade <= k) = sigmoid(threshold_k - score).  Features are words'
beginnings of several lengths and whole words, so inflected and compounded forms of a
known word count as well.  Labels only say whether a text is toxic; toxic texts are
graded by how many telling words they hold.

The model is fitted on a bounded sample of labelled rows; every document is scored on its
whole text in one pass without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.stored import stored

PREFIXES = (4, 5, 6)


def word_features(word: str) -> tuple[str, ...]:
    """What a word counts as: its beginnings, marked by ``*``, and itself."""
    word = "".join(c for c in word.lower() if c.isalnum())
    return (*(word[:n] + "*" for n in PREFIXES if len(word) >= n), word) if word else ()


def feature_counts(text: str | None, known: dict[str, tuple]) -> Counter:
    """How often each feature occurs in a text.  ``known`` maps a word to its features
    and fills itself if it has a ``__missing__``."""
    counts: Counter = Counter()
    for features, n in Counter(map(known.__getitem__, (text or "").split())).items():
        for feature in features:
            counts[feature] += n
    return counts


class _WordFeatures(dict):
    """Features by word, worked out when a word is first seen; bounded in size."""

    def __init__(self, keep: dict[str, int] | None = None):
        self._keep = keep

    def __missing__(self, word: str) -> tuple:
        if len(self) > 500_000:
            self.clear()
        features = word_features(word)
        if self._keep is not None:
            features = tuple(self._keep[f] for f in features if f in self._keep)
        self[word] = features
        return features


@dataclass
class OrdinalModel:
    """Shared feature weights and ordered thresholds between grades."""

    weights: dict[str, float]
    thresholds: list[float]

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Probability of every grade, one row per score."""
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - np.array(self.thresholds)[None, :], -50, 50)))
        return np.diff(below, axis=1, prepend=0.0, append=1.0)


def fit_cumulative_link(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, width: int,
    penalty: float = 1e-6, steps: int = 600, rate: float = 0.1,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximize the penalized likelihood of ``grades``.

    The features are given as entries of a sparse matrix.  The first threshold and the
    logarithms of the gaps between thresholds are what is fitted, so they stay in order.
    """
    n, k = len(grades), int(grades.max()) + 1
    parameters = np.concatenate([np.zeros(width), [1.0], np.zeros(k - 2)])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    at = np.arange(n)
    for step in range(1, steps + 1):
        weights, first, gaps = parameters[:width], parameters[width], np.exp(parameters[width + 1 :])
        thresholds = first + np.concatenate([[0.0], np.cumsum(gaps)])
        scores = np.bincount(rows, weights[columns] * values, minlength=n)
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - thresholds[None, :], -50, 50)))
        slope = np.pad(below * (1 - below), ((0, 0), (1, 1)))
        below = np.pad(below, ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1)))
        chance = np.maximum(below[at, grades + 1] - below[at, grades], 1e-12)
        upper, lower = slope[at, grades + 1] / chance / n, slope[at, grades] / chance / n
        by_threshold = np.bincount(grades, -upper, minlength=k)[: k - 1] + np.bincount(grades, lower, minlength=k)[1:]
        by_weight = np.bincount(columns, (upper - lower)[rows] * values, minlength=width) + penalty * weights
        by_gap = gaps * np.cumsum(by_threshold[::-1])[::-1][1:]
        gradient = np.concatenate([by_weight, [by_threshold.sum()], by_gap])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return parameters[:width], parameters[width] + np.concatenate([[0.0], np.cumsum(np.exp(parameters[width + 1 :]))])


def _telling_features(labelled: DataFrame, max_features: int, min_documents: int) -> list[tuple[str, float]]:
    """Features whose share of toxic documents tells most, with their log odds."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, seen = _WordFeatures(), {True: Counter(), False: Counter()}
        for f in frames:
            for text, toxic in zip(f["text"], f["toxic"]):
                seen[bool(toxic)].update(feature_counts(text, known).keys())
        for toxic, counts in seen.items():
            if counts:
                yield pd.DataFrame({"feature": list(counts), "toxic": toxic, "n": list(counts.values())})

    totals = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(totals) < 2:
        return []
    found = labelled.select("text", "toxic").mapInPandas(count, "feature string, toxic boolean, n long")
    found = found.groupBy("feature").agg(
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("a"),
        F.sum(F.when(~F.col("toxic"), F.col("n")).otherwise(0)).alias("b"),
    )
    odds = F.log((F.col("a") + 0.5) / (totals[True] + 1)) - F.log((F.col("b") + 0.5) / (totals[False] + 1))
    found = found.where(F.col("a") + F.col("b") >= min_documents).select("feature", "a", odds.alias("odds")).where("odds > 1")
    best = found.orderBy((F.col("odds") * F.sqrt(F.col("a") + 0.5)).desc(), "feature").limit(max_features)
    return [(r["feature"], r["odds"]) for r in best.collect()]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    max_features: int = 2_000,
    min_documents: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> OrdinalModel:
    """Fit grades 0 (clean), 1 and 2 (toxic, by number of telling words).

    At most ``max_labelled`` labelled rows are used, chosen by a hash of their id.  Rows
    with a null label or id are left out.  Labels of one kind only, or none, give a model
    that grades every text 0.
    """
    labels = labels.select(F.col(id_col).alias("doc_id"), (F.col(label_col) > 0).alias("toxic"))
    chosen = labels.where("doc_id is not null and toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    labelled = stored(texts.join(F.broadcast(chosen.limit(max_labelled)), "doc_id"), "toxicity-labelled")
    telling = _telling_features(labelled, max_features, min_documents)
    if not telling:
        return OrdinalModel({}, [50.0, 51.0])
    number = {feature: i for i, (feature, _) in enumerate(telling)}

    def entries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordFeatures(number)
        for f in frames:
            counts = [feature_counts(text, known) for text in f["text"]]
            yield pd.DataFrame({"toxic": f["toxic"], "i": [list(c) for c in counts], "n": [list(c.values()) for c in counts]})

    found = labelled.mapInPandas(entries, "toxic boolean, i array<int>, n array<int>").toPandas()
    rows = np.repeat(np.arange(len(found)), found["i"].str.len())
    columns = np.concatenate([*found["i"], np.zeros(0)]).astype(int)
    counts = np.concatenate([*found["n"], np.zeros(0)])
    clearly = np.array([odds > 3 for _, odds in telling])
    amount = np.bincount(rows, clearly[columns] * counts, minlength=len(found))
    toxic = found["toxic"].to_numpy(dtype=bool)
    grades = np.where(toxic, 1 + (amount > np.median(amount[toxic])), 0)
    weights, thresholds = fit_cumulative_link(rows, columns, 1 + np.log(counts), grades, len(telling))
    return OrdinalModel(dict(zip(number, weights.tolist())), thresholds.tolist())


def _scores(texts: pa.Array, known: _WordFeatures, weights: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(texts))
    for row, text in enumerate(texts):
        counts = feature_counts(text.as_py(), known)
        if counts:
            scores[row] = weights[list(counts)] @ (1 + np.log(list(counts.values())))
    return scores


def score_toxicity(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, severity`` (the expected grade), ``toxic_probability`` and ``toxic``.

    Null and empty texts hold no features and count as clean.  Rows with null or repeated
    ids are scored each on its own text; other columns are not read.
    """
    number = {feature: i for i, feature in enumerate(model.weights)}
    weights = np.array([*model.weights.values(), 0.0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordFeatures(number)
        for batch in batches:
            chance = model.probabilities(_scores(batch.column(1), known, weights))
            toxic = 1 - chance[:, 0]
            columns = [batch.column(0), pa.array(chance @ np.arange(chance.shape[1])), pa.array(toxic), pa.array(toxic > 0.5)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "severity", "toxic_probability", "toxic"])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(score, "doc_id long, severity double, toxic_probability double, toxic boolean")


def drop_toxic(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model doesn't find toxic, with all their columns."""
    number = {feature: i for i, feature in enumerate(model.weights)}
    weights, at = np.array([*model.weights.values(), 0.0]), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordFeatures(number)
        for batch in batches:
            yield batch.filter(pa.array(model.probabilities(_scores(batch.column(at), known, weights))[:, 0] >= 0.5))

    return docs.mapInArrow(keep, docs.schema)
