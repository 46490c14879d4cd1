"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash of the last few bytes ends a piece wherever its low bits are zero, so pieces depend
on their own bytes only and an edit changes few of them. Each piece gives one character. The number
of low bits (the block size, a power of two) is chosen to give at most 64 pieces, and a second
signature is made at twice that size, so texts of nearly the same length remain comparable. A
fingerprint reads ``block size:signature:signature at twice the size``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.storage import partitions, stored, text_slices, wider_schema
from postflow.llm.words import mix, utf8

#: Bytes that decide whether a piece ends.
WINDOW = 7
#: Most characters in a signature.
MOST_PIECES = 64

_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
_LETTER_CODE = np.zeros(256, dtype=np.int64)
_LETTER_CODE[_LETTERS] = np.arange(64)


def _rolling(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of the last ``WINDOW`` bytes at every byte, as if zeros preceded each text."""
    sizes = np.diff(offsets)
    place = np.arange(len(raw)) + np.repeat(np.arange(1, len(sizes) + 1) * WINDOW, sizes)
    spaced = np.zeros(len(raw) + WINDOW * (len(sizes) + 1), dtype=np.uint32)
    spaced[place] = raw
    rolled = spaced[: len(spaced) - WINDOW + 1].copy()
    for k in range(1, WINDOW):
        rolled *= np.uint32(0x01000193)
        rolled += spaced[k : len(spaced) - WINDOW + 1 + k]
    rolled = rolled[place - WINDOW + 1]
    rolled ^= rolled >> np.uint32(15)
    rolled *= np.uint32(0x2C1B3C6D)
    return rolled ^ (rolled >> np.uint32(13))


def _signatures(ends: np.ndarray, text: np.ndarray, sums: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One character for each piece; ``ends`` are positions after its last byte, in order."""
    begins = np.empty_like(ends)
    begins[1:] = ends[:-1]
    first = np.ones(len(ends), dtype=bool)
    first[1:] = text[1:] != text[:-1]
    begins[first] = offsets[text[first]]
    letters = _LETTERS[(mix(sums[ends] - sums[begins]) >> np.uint64(58)).astype(np.int64)]
    bounds = np.searchsorted(text, np.arange(len(offsets)))
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters))


def fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprint of every text; null counts as empty."""
    raw, offsets = utf8(texts)
    sizes = np.diff(offsets)
    n = len(sizes)
    rolled = _rolling(raw, offsets)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(rolled, dtype=np.uint64)])
    # The least number of low bits that can leave few enough pieces, then the actual one.
    least = np.maximum(np.frexp((sizes // MOST_PIECES).astype(np.float64))[1] - 1, 0)
    ends = np.flatnonzero(rolled & np.repeat(((1 << least) - 1).astype(np.uint32), sizes) == 0)
    text = np.repeat(np.arange(n), sizes)[ends]
    low = rolled[ends].astype(np.int64) | (1 << 32)
    zeros = np.frexp((low & -low).astype(np.float64))[1] - 1
    ends = ends + 1
    inner = ends < offsets[text + 1]
    ends, text, zeros = ends[inner], text[inner], zeros[inner]
    by_zeros = np.bincount(text * 33 + zeros, minlength=33 * n).reshape(n, 33)
    left = by_zeros[:, ::-1].cumsum(axis=1)[:, ::-1]
    fits = (left < MOST_PIECES) & (np.arange(33) >= least[:, None])
    bits = np.where(fits.any(axis=1), fits.argmax(axis=1), 33)

    whole = np.flatnonzero(sizes)
    parts = []
    for more in (0, 1):
        kept = zeros >= bits[text] + more
        at = np.concatenate([ends[kept], offsets[whole + 1]])
        of = np.concatenate([text[kept], whole])
        order = np.lexsort((at, of))
        parts.append(_signatures(at[order], of[order], sums, offsets).to_pylist())
    return pa.array([f"{1 << b}:{one}:{two}" for b, one, two in zip(bits.tolist(), *parts)], pa.string())


def edit_distances(left: list[str], right: list[str]) -> np.ndarray:
    """Levenshtein distances of pairs of signatures of at most 64 characters, all pairs at once.

    The rows of the edit matrix are kept as bits that say whether neighbours rise or fall.
    """
    n = len(left)
    one = np.uint64(1)

    def codes(signatures: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(s) for s in signatures], dtype=np.int64)
        flat = _LETTER_CODE[np.frombuffer("".join(signatures).encode(), dtype=np.uint8)]
        table = np.zeros((n, MOST_PIECES), dtype=np.int64)
        table[np.arange(MOST_PIECES) < lengths[:, None]] = flat
        return table, lengths

    (a, rows), (b, columns) = codes(left), codes(right)
    at = np.arange(n)
    where = np.zeros((n, 64), dtype=np.uint64)
    for j in range(int(rows.max(initial=0))):
        live = j < rows
        where[at[live], a[live, j]] |= one << np.uint64(j)
    rises, falls = np.full(n, ~np.uint64(0)), np.zeros(n, dtype=np.uint64)
    last = np.maximum(rows - 1, 0).astype(np.uint64)
    distance = rows.copy()
    for j in range(int(columns.max(initial=0))):
        match = where[at, b[:, j]] | falls
        diagonal = ((rises + (match & rises)) ^ rises) | match
        right_falls, right_rises = rises & diagonal, falls | ~(rises | diagonal)
        step = ((right_rises >> last) & one).astype(np.int64) - ((right_falls >> last) & one).astype(np.int64)
        distance += np.where(j < columns, step, 0)
        shifted = (right_rises << one) | one
        falls, rises = shifted & diagonal, (right_falls << one) | ~(shifted | diagonal)
    return np.where(rows == 0, columns, distance)


def likeness(left: pa.Array, right: pa.Array) -> np.ndarray:
    """How alike pairs of fingerprints are, from 0 to 1.

    Signatures of the same block size are compared by edit distance over the longer length; the
    better of two common sizes counts. Fingerprints without a common size have likeness 0.
    """
    pairs: list[tuple[int, str, str]] = []
    for i, (x, y) in enumerate(zip(left.to_pylist(), right.to_pylist())):
        size_x, *of_x = x.split(":")
        size_y, *of_y = y.split(":")
        shift = int(size_x).bit_length() - int(size_y).bit_length()
        if shift == 0:
            pairs += [(i, of_x[0], of_y[0]), (i, of_x[1], of_y[1])]
        elif shift == 1:
            pairs.append((i, of_x[0], of_y[1]))
        elif shift == -1:
            pairs.append((i, of_x[1], of_y[0]))
    out = np.zeros(len(left))
    if pairs:
        index, a, b = map(list, zip(*pairs))
        longest = np.array([max(len(s), len(t)) for s, t in zip(a, b)])
        np.maximum.at(out, np.array(index), np.where(longest, 1 - edit_distances(a, b) / np.maximum(longest, 1), 1.0))
    return out


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint`` to documents, from the whole of ``text``; a null text counts as empty."""

    def fingerprinted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.append_column("fingerprint", fingerprints(batch.column("text")))

    docs = docs.drop("fingerprint")
    return docs.mapInArrow(fingerprinted, wider_schema(docs, fingerprint="string"))


_REPORT = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _edit_report(doc_ids: pa.Array, texts: list[str], following: list[str]) -> list[pa.Array]:
    edited = []
    for text, other in zip(texts, following):
        swapped = len(text) // 3
        edited.append(text[: len(text) - swapped] + other[:swapped])
    own, after = fingerprints(pa.array(texts, pa.string())), fingerprints(pa.array(edited, pa.string()))
    return [doc_ids, pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), own, after,
            pa.array(likeness(own, after))]


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, its text with the last third swapped, and its successor.

    Documents are taken in descending order of ``doc_id`` (nulls last, repeated ids by a hash of
    the text); the last is followed by the first. In the edited text the last third of the code
    points is replaced by as many from the start of the next document, or by all it has. Returns
    the fingerprints and how alike they are.
    """
    names = [field.split()[0] for field in _REPORT.split(", ")]

    def report(doc_ids: pa.Array, texts: list[str], following: list[str]) -> list[pa.Array]:
        columns = _edit_report(doc_ids, texts, following)
        return [*columns, pa.array(likeness(columns[3], fingerprints(pa.array(following, pa.string()))))]

    def in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows whose successor is in the same partition, then one row with the partition's ends."""
        part, head, held_id, held = TaskContext.get().partitionId(), None, None, None
        for batch in text_slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = batch.column("doc_id").to_pylist()
            if held is None:
                head = texts[0]
            else:
                texts, ids = [held, *texts], [held_id, *ids]
            held_id, held = ids[-1], texts[-1]
            if len(texts) > 1:
                nothing = pa.nulls(len(texts) - 1, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*report(pa.array(ids[:-1], pa.int64()), texts[:-1], texts[1:]),
                     pa.nulls(len(texts) - 1, pa.int32()), nothing, nothing], names=[*names, "part", "head", "tail"])
        if held is not None:
            blank = {"part": part, "head": head, "tail": held, "doc_id": held_id}
            yield pa.RecordBatch.from_pylist(
                [blank], schema=pa.schema([(n, pa.float64() if n.startswith("near") else pa.int64() if n in ("doc_id", "n_chars")
                                            else pa.int32() if n == "part" else pa.string()) for n in [*names, "part", "head", "tail"]]))

    def at_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "tail"):
            yield pa.RecordBatch.from_arrays(
                report(batch.column("doc_id"), batch.column("tail").to_pylist(), batch.column("following").to_pylist()), names=names)

    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    rows = stored(docs.select("doc_id", "text")
                  .repartitionByRange(partitions(docs.sparkSession), *order).sortWithinPartitions(*order)
                  .mapInArrow(in_order, f"{_REPORT}, part int, head string, tail string"), "fingerprints")
    # One row for each partition of the sort.
    parts = Window.orderBy("part")
    ends = (rows.where("part is not null")
            .withColumn("following", F.coalesce(F.lead("head").over(parts), F.first("head").over(parts)))
            .select("doc_id", "tail", "following").mapInArrow(at_ends, _REPORT))
    return rows.where("part is null").select(*names).unionByName(ends)
