"""Presence features of whole texts in hashed buckets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from postflow.llm.words import hash_words, mix, utf8

#: Bytes turned into n-grams at a time.
_SLICE_BYTES = 1 << 20


class Features(NamedTuple):
    """Distinct feature numbers per text; text ``i`` owns ``columns[bounds[i]:bounds[i + 1]]``."""

    columns: np.ndarray
    bounds: np.ndarray


def word_presence(texts: pa.Array, bits: int, head: int) -> Features:
    """Hashed buckets of the distinct lower-case words of each text, and of their first ``head`` bytes."""
    hashes, bounds = hash_words(texts)
    text = np.tile(np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds)), 2)
    hashes = np.concatenate([hashes, mix(~hash_words(texts, head).hashes)])
    keys = np.unique((text << np.uint64(bits)) | (hashes >> np.uint64(64 - bits)))
    return Features((keys & np.uint64((1 << bits) - 1)).astype(np.int32),
                    np.searchsorted(keys, np.arange(len(bounds), dtype=np.uint64) << np.uint64(bits)))


def gram_presence(texts: pa.Array, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """A 0/1 matrix telling which hashed n-grams of UTF-8 bytes each text holds.

    ``sizes`` are the lengths in bytes, up to 4. Grams never span two texts.
    """
    raw, offsets = utf8(texts)
    present = np.zeros((len(offsets) - 1, 1 << bits), dtype=np.uint8)
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        row = present[i]
        for at in range(start, end, _SLICE_BYTES):
            piece = raw[at : min(at + _SLICE_BYTES + max(sizes) - 1, end)].astype(np.uint32)
            code = np.zeros(len(piece), dtype=np.uint32)
            for n in range(1, max(sizes) + 1):
                if len(piece) < n:
                    break
                code = (code[: len(piece) - n + 1] << np.uint32(8)) | piece[n - 1 :]
                if n in sizes:
                    row[((code + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)] = 1
    return present


