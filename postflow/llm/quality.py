"""Quality scores by naive Bayes support vectors.

Indicators of byte n-grams, and of words said again and again, are scaled by the log-ratio of
their frequency in good and bad documents; a linear hinge-loss model is fitted on them by dual
coordinate descent, and its margins are turned into probabilities on rows kept back from the fit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.features import Features, gram_presence
from postflow.llm.samples import sample_labelled
from postflow.llm.storage import text_slices, wider_schema
from postflow.llm.words import hash_words

GRAM_SIZES = (1, 2, 3)
GRAM_BITS = 16
#: Runs of one word repeated this many times have an indicator each.
REPEATS = (2, 3, 4, 8)


class QualityModel(NamedTuple):
    weights: np.ndarray
    slope: float
    intercept: float


def indicators(texts: pa.Array) -> np.ndarray:
    """0/1 features of each text: hashed byte n-grams, then repeated-word runs."""
    words = hash_words(texts)
    said = np.zeros((len(texts), len(REPEATS)), dtype=np.uint8)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    again = np.zeros(len(text), dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    breaks = np.flatnonzero(np.append(~again, True))
    runs = np.diff(breaks)
    for i, n in enumerate(REPEATS):
        said[text[breaks[:-1][runs >= n]], i] = 1
    return np.hstack([gram_presence(texts, GRAM_SIZES, GRAM_BITS), said])


def _scale(n_found: np.ndarray) -> np.ndarray:
    """Texts of any length get vectors of like size."""
    return 1 / np.sqrt(np.maximum(n_found, 1))


def fit(found: Features, good: np.ndarray, cost: float = 1.0, epochs: int = 10, seed: int = 0) -> QualityModel:
    """Fit on indicators and labels; with a single class, every score is that class's rate."""
    width = (1 << GRAM_BITS) + len(REPEATS)
    rng = np.random.default_rng(seed)
    if not len(good) or good.all() or not good.any():
        rate = (good.sum() + 0.5) / (len(good) + 1)
        return QualityModel(np.zeros(width), 0.0, float(np.log(rate / (1 - rate))))
    kept_back = np.arange(len(good)) % 5 == 0
    if len(np.unique(good[kept_back])) < 2 or len(np.unique(good[~kept_back])) < 2:
        kept_back[:] = False
    rows = np.flatnonzero(~kept_back)
    columns = np.split(found.columns, found.bounds[1:-1])
    counts = [1.0 + np.bincount(np.concatenate([columns[i] for i in rows[good[rows] == side]]), minlength=width)
              for side in (True, False)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    scale = _scale(np.diff(found.bounds))

    values = [ratio[columns[i]] * scale[i] for i in rows]
    sizes = [v @ v for v in values]
    side = np.where(good[rows], 1.0, -1.0)
    weights, dual = np.zeros(width), np.zeros(len(rows))
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            if not sizes[k]:
                continue
            own = columns[rows[k]]
            slack = side[k] * (weights[own] @ values[k]) - 1
            moved = min(max(dual[k] - slack / sizes[k], 0.0), cost)
            if moved != dual[k]:
                weights[own] += (moved - dual[k]) * side[k] * values[k]
                dual[k] = moved
    weights *= ratio

    judged = np.flatnonzero(kept_back if kept_back.any() else ~kept_back)
    margin = np.array([weights[columns[i]].sum() for i in judged]) * scale[judged]
    slope, intercept = _logistic(margin, good[judged])
    return QualityModel(weights, slope, intercept)


def _logistic(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the probability of ``good`` given the margin, by Newton's method."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.column_stack([margin, np.ones(len(margin))])
    coefficients = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 1e-3 * np.eye(2),
                               x.T @ (p - target) + 1e-3 * coefficients)
        coefficients -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(coefficients[0]), float(coefficients[1])


def score(model: QualityModel, texts: pa.Array) -> np.ndarray:
    present = indicators(texts)
    margin = present @ model.weights.astype(np.float32) * _scale(present.sum(axis=1, dtype=np.int64))
    return 1 / (1 + np.exp(-np.clip(model.slope * margin + model.intercept, -30, 30)))


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> QualityModel:
    """Fit on the texts of at most ``per_class`` documents of either label.

    ``labels`` has ``doc_id`` and ``label`` (1 for good); rows with a null are passed over.
    """

    def featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, rows=128):
            text, column = np.nonzero(indicators(batch.column("text")))
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(column, pa.int32()))],
                names=["label", "found"])

    sample = (sample_labelled(docs, labels.withColumn("label", F.col("label").cast("int")), per_class)
              .mapInArrow(featurise, "label int, found array<int>").toArrow())
    # The order of rows from Spark may differ between runs.
    columns = np.split(np.asarray(sample["found"].combine_chunks().flatten()),
                       np.cumsum(np.asarray(sample["found"].combine_chunks().value_lengths()))[:-1]) if len(sample) else []
    rows = sorted(zip(sample["label"].to_pylist(), columns), key=lambda row: (row[0], row[1].tobytes()))
    rows = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
    found = Features(np.concatenate([c for _, c in rows]) if rows else np.zeros(0, dtype=np.int32),
                     np.cumsum([0, *(len(c) for _, c in rows)]))
    return fit(found, np.array([label == 1 for label, _ in rows], dtype=bool))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to documents, from the whole of ``text``.

    A null text is scored as an empty one. A column already named ``score`` is replaced.
    """

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, rows=128):
            yield batch.append_column("score", pa.array(score(model, batch.column("text")), pa.float64()))

    docs = docs.drop("score")
    return docs.mapInArrow(scored, wider_schema(docs, score="double"))
