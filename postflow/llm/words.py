"""Vectorised word hashing for Arrow text columns.

A word is a maximal run of letters and digits in the lower-cased text (every character outside
ASCII counts as a letter). Words are hashed to 64 bits straight from the UTF-8 buffer of an Arrow
batch, so no Python string is made for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the working memory for very long texts.
SLICE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = True
_WORD_BYTE[128:] = True


class Words(NamedTuple):
    """Hashes of all words of a batch; text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the start of each text (plus the end); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, _MULTIPLIER, dtype=np.uint64))


def _word_slices(raw: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the buffer into pieces of about ``SLICE_BYTES`` that end between words."""
    start = 0
    while start < len(raw):
        end = min(start + SLICE_BYTES, len(raw))
        while end < len(raw) and _WORD_BYTE[raw[end]]:
            gap = np.flatnonzero(~_WORD_BYTE[raw[end : end + 4096]])
            end = end + int(gap[0]) if len(gap) else min(end + 4096, len(raw))
        yield start, end
        start = end


def hash_words(texts: pa.Array, head: int | None = None) -> Words:
    """Hash the lower-cased words of every text of an Arrow string column.

    With ``head``, only so many leading bytes of each word count.
    """
    raw, offsets = utf8(pc.utf8_lower(pc.fill_null(texts, "")))
    first = np.zeros(len(raw) + 1, dtype=bool)
    first[offsets] = True
    hashes, begins = [], []
    powers = _powers(256)
    for start, end in _word_slices(raw):
        piece = raw[start:end]
        inside = _WORD_BYTE[piece]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | first[start + 1 : end]
        at = np.flatnonzero(inside)
        if not len(at):
            continue
        heads = np.flatnonzero(opens[at])
        lengths = np.diff(heads, append=len(at))
        if lengths.max() > len(powers):
            powers = _powers(int(lengths.max()))
        place = np.arange(len(at)) - np.repeat(heads, lengths)
        values = (piece[at].astype(np.uint64) + np.uint64(1)) * powers[place]
        if head is not None:
            values[place >= head] = 0
        hashes.append(mix(np.add.reduceat(values, heads)))
        begins.append(at[heads] + start)
    if not hashes:
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64))
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets))


def shingles(words: Words, n: int) -> Words:
    """Hash every run of ``n`` words within a text; a text of 1 to ``n - 1`` words is one shingle."""
    hashes, bounds = words
    counts = np.diff(bounds)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    new_bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    total = int(new_bounds[-1])
    starts = np.arange(total) + np.repeat(bounds[:-1] - new_bounds[:-1], sizes)
    ends = np.minimum(starts + n, np.repeat(bounds[1:], sizes))
    out = np.zeros(total, dtype=np.uint64)
    for k in range(n):
        at = starts + k
        live = at < ends
        out = out * _MULTIPLIER + np.where(live, hashes[np.minimum(at, max(len(hashes) - 1, 0))], np.uint64(k)) if total else out
    return Words(mix(out), new_bounds)
