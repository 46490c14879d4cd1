"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic documents carry a label; all other training texts are taken as unlabelled. The
linear model on word indicators minimises the risk estimate for such data: the toxic class's share
of the unlabelled risk is subtracted by the class prior, and the rest is kept from falling below
zero, where a model would only be fitting noise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.features import Features, word_presence
from postflow.llm.samples import sample_labelled
from postflow.llm.storage import text_slices, wider_schema

WORD_BITS = 18
#: Inflected forms of a word share so many leading bytes.
HEAD_BYTES = 5
#: Standard errors by which a word's rate in confirmed texts must differ from that in the others;
#: nearer words say nothing, and together would drown the telling ones in long texts.
LEAST_DEVIATION = 4.0


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    intercept: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(found: Features, toxic: np.ndarray, prior: float, epochs: int = 400, rate: float = 0.1,
        decay: float = 1e-5) -> ToxicityModel:
    """Fit on word indicators; ``toxic`` marks the confirmed texts, the others are unlabelled.

    ``prior`` is the share of toxic documents among all. Without confirmed or unlabelled texts the
    score of every text is the prior.
    """
    prior = min(max(prior, 1e-4), 0.99)
    weights, intercept = np.zeros(1 << WORD_BITS), float(np.log(prior / (1 - prior)))
    if not toxic.any() or toxic.all():
        return ToxicityModel(weights.astype(np.float32), intercept)
    text = np.repeat(np.arange(len(toxic)), np.diff(found.bounds))
    confirmed, rest = toxic.sum(), (~toxic).sum()
    held = [np.bincount(found.columns[toxic[text] == side], minlength=len(weights)) for side in (True, False)]
    overall = (held[0] + held[1] + 1) / (len(toxic) + 2)
    error = np.sqrt(overall * (1 - overall) * (1 / confirmed + 1 / rest))
    known = np.flatnonzero(np.abs(held[0] / confirmed - held[1] / rest) > LEAST_DEVIATION * error)
    number = np.full(len(weights), -1)
    number[known] = np.arange(len(known))
    column = number[found.columns]
    text, column = text[column >= 0], column[column >= 0]

    share = np.where(toxic, 1 / confirmed, 1 / rest)
    w = np.zeros(len(known) + 1)
    w[-1] = intercept
    first, second = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, epochs + 1):
        margin = np.bincount(text, w[column], len(toxic)) + w[-1]
        p = _sigmoid(margin)
        loss = np.logaddexp(0, margin) * share
        rest_risk = loss[~toxic].sum() - prior * loss[toxic].sum()
        from_rest = np.where(toxic, -prior, 1) * p * share
        # Below zero, step back on the unlabelled part alone.
        pull = from_rest - np.where(toxic, prior * (1 - p) * share, 0) if rest_risk >= 0 else -from_rest
        gradient = np.append(np.bincount(column, pull[text], len(known)), pull.sum())
        gradient[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w -= rate * first / (1 - 0.9**t) / (np.sqrt(second / (1 - 0.999**t)) + 1e-9)
    weights[known] = w[:-1]
    return ToxicityModel(weights.astype(np.float32), float(w[-1]))


def score(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    found = word_presence(texts, WORD_BITS, HEAD_BYTES)
    text = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    return _sigmoid(np.bincount(text, model.weights[found.columns], len(texts)) + model.intercept)


def train_toxicity(docs: DataFrame, labels: DataFrame, confirmed: int = 3000, unlabelled: int = 8000) -> ToxicityModel:
    """Fit on at most ``confirmed`` toxic documents and ``unlabelled`` others.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic); rows with a null are passed over. The
    class prior is the toxic share of all labels. Unlabelled texts are drawn from the labelled
    documents, toxic ones included, without looking at their label.
    """

    def featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, rows=4096):
            found = word_presence(batch.column("text"), WORD_BITS, HEAD_BYTES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.ListArray.from_arrays(pa.array(found.bounds, pa.int32()), pa.array(found.columns))],
                names=["label", "words"])

    labels = labels.where("doc_id is not null and label is not null")
    prior = labels.agg(F.avg((F.col("label") == 1).cast("double"))).first()[0] or 0.0
    parts = [sample_labelled(docs, labels.where("label = 1").select("doc_id", F.lit(1).alias("label")), confirmed),
             sample_labelled(docs, labels.select("doc_id", F.lit(0).alias("label")), unlabelled)]
    sample = parts[0].unionByName(parts[1]).mapInArrow(featurise, "label int, words array<int>").toArrow()
    words = sample["words"].combine_chunks()
    bounds = np.asarray(words.offsets, dtype=np.int64)
    return fit(Features(np.asarray(words.values), bounds), np.asarray(sample["label"]) == 1, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) to documents, from the whole of ``text``.

    A null text is scored as an empty one. A column already named ``score`` is replaced.
    """

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, rows=4096):
            yield batch.append_column("score", pa.array(score(model, batch.column("text")), pa.float64()))

    docs = docs.drop("score")
    return docs.mapInArrow(scored, wider_schema(docs, score="double"))
