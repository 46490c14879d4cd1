"""Language identification with a string kernel.

The blended-spectrum kernel of two texts counts the n-grams of all sizes that both hold, over the
geometric mean of how many each holds. A few landmark texts span its feature space (Nystroem), in
which one kernel ridge regression per language tells it from the rest. As kernel values are
products of 0/1 matrices, landmarks and coefficients fold into one matrix of n-grams by languages,
and a batch of texts is scored by a single product with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from postflow.llm.features import gram_presence
from postflow.llm.samples import sample_labelled
from postflow.llm.storage import text_slices, wider_schema

GRAM_SIZES = (1, 2, 3, 4)
GRAM_BITS = 15
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray


def _grams(texts: pa.Array) -> np.ndarray:
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    return gram_presence(lowered, GRAM_SIZES, GRAM_BITS)


def _unit(present: np.ndarray) -> np.ndarray:
    """Scale rows so that their products are normalised kernel values."""
    size = np.sqrt(np.maximum(present.sum(axis=1, dtype=np.int64), 1))
    return present.astype(np.float32) / size[:, None].astype(np.float32)


def fit(packed: np.ndarray, languages: np.ndarray, landmarks: int = 256, ridge: float = 1e-2,
        seed: int = 0) -> LanguageModel:
    """Fit on n-gram presence, packed eight to a byte, and the language of each row."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((8 * packed.shape[1], 0), dtype=np.float32))
    # The same number of landmarks from every language, as far as they go.
    order = np.random.default_rng(seed).permutation(len(packed))
    turn = np.empty(len(packed), dtype=np.int64)
    for name in names:
        own = order[languages[order] == name]
        turn[own] = np.arange(len(own))
    chosen = _unit(np.unpackbits(packed[np.argsort(turn, kind="stable")[:landmarks]], axis=1))
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    kept = values > 1e-6 * values.max(initial=1e-12)
    root = vectors[:, kept] / np.sqrt(values[kept])
    mapped = np.concatenate([_unit(np.unpackbits(packed[i : i + 256], axis=1)) @ chosen.T
                             for i in range(0, len(packed), 256)]).astype(np.float64) @ root
    target = np.where(languages[:, None] == np.array(names, dtype=object)[None, :], 1.0, -1.0)
    weight = (1 / np.array([(languages == n).sum() for n in names]))[np.searchsorted(names, languages)]
    weighted = mapped * (weight / weight.mean())[:, None]
    coefficients = np.linalg.solve(weighted.T @ mapped + ridge * len(packed) / len(names) * np.eye(kept.sum()),
                                   weighted.T @ target)
    return LanguageModel(names, (chosen.T @ (root @ coefficients)).astype(np.float32))


def predict(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language of each text and its score from 0 to 1."""
    wordy = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False))
    if not model.languages:
        return np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
    scores = _unit(_grams(texts)) @ model.weights
    best = scores.argmax(axis=1)
    names = np.where(wordy, np.array(model.languages, dtype=object)[best], UNDETERMINED)
    return names, np.where(wordy, np.clip((scores.max(axis=1) + 1) / 2, 0, 1), 0.0)


def train_language(docs: DataFrame, labels: DataFrame, per_language: int = 500) -> LanguageModel:
    """Fit on the texts of at most ``per_language`` documents of each language.

    ``labels`` has ``doc_id`` and ``label`` (the language); rows with a null are passed over.
    """

    def featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, rows=128):
            packed = np.packbits(_grams(batch.column("text")), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([row.tobytes() for row in packed], pa.binary())],
                names=["label", "present"])

    sample = sample_labelled(docs, labels, per_language).mapInArrow(featurise, "label string, present binary").toArrow()
    rows = sorted(zip(sample["label"].to_pylist(), sample["present"].to_pylist()))
    bits = np.frombuffer(b"".join(row[1] for row in rows), dtype=np.uint8).reshape(len(rows), (1 << GRAM_BITS) // 8)
    return fit(bits, np.array([row[0] for row in rows], dtype=object))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, from the whole of ``text``.

    A text that is null or has no letter gets ``und`` with score 0. Columns already so named are
    replaced.
    """

    def labelled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, rows=128):
            names, scores = predict(model, batch.column("text"))
            yield (batch.append_column("lang_pred", pa.array(names, pa.string()))
                   .append_column("score", pa.array(scores, pa.float64())))

    docs = docs.drop("lang_pred", "score")
    return docs.mapInArrow(labelled, wider_schema(docs, lang_pred="string", score="double"))
