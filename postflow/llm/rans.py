"""Entropy coding of integer ids with a static range asymmetric numeral system (rANS).

A segment is a self-contained byte string:

* header: magic, number of ids, precision in bits, number of distinct ids;
* one frequency table, shared by all blocks of the segment;
* a checkpoint per block: where its words begin and the CRC-32 of its ids;
* per block the final states of its interleaved coders and its 32-bit words.

Blocks decode independently, so readers can decode any of them in parallel or alone.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1 << 16
LANES = 256

_MAGIC = b"RANS0002"
_HEADER = "<8sQIIQ"
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class CorruptSegment(ValueError):
    """The bytes are no segment, or a block fails its checksum."""


def scaled_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale positive counts to whole frequencies of at least 1 that sum to ``2**bits``."""
    total = 1 << bits
    spare = total - len(counts)
    share = counts / counts.sum() * spare
    out = np.floor(share).astype(np.int64)
    most = np.argsort(out - share, kind="stable")[: spare - int(out.sum())]
    out[most] += 1
    return out + 1


def _tables(symbols: np.ndarray, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    frequency = frequencies.astype(np.uint64)
    return frequency, np.cumsum(frequency) - frequency


def encode(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids to a segment."""
    ids = np.ascontiguousarray(ids, dtype=np.uint32)
    if not len(ids):
        return struct.pack(_HEADER, _MAGIC, 0, 0, 0, 0)
    symbols, ranks, counts = np.unique(ids, return_inverse=True, return_counts=True)
    bits = max(16, int(len(symbols) - 1).bit_length() + 2)
    frequencies = scaled_frequencies(counts, bits)
    frequency, below = _tables(symbols, frequencies)

    blocks = -(-len(ids) // BLOCK_IDS)
    steps = -(-min(len(ids), BLOCK_IDS) // LANES)
    padded = np.full(blocks * steps * LANES, -1, dtype=np.int64)
    padded[: len(ids)] = ranks
    lanes = padded.reshape(blocks, steps, LANES)
    state = np.full((blocks, LANES), _LOW, dtype=np.uint64)
    words = np.zeros((blocks, steps, LANES), dtype=np.uint32)
    sent = np.zeros((blocks, steps, LANES), dtype=bool)
    limit_shift = np.uint64(63 - bits)
    for t in range(steps - 1, -1, -1):
        rank = lanes[:, t]
        live = rank >= 0
        f, c = frequency[rank], below[rank]
        full = live & (state >= f << limit_shift)
        words[:, t], sent[:, t] = state, full
        lowered = np.where(full, state >> _WORD, state)
        quotient, rest = np.divmod(lowered, f)
        state = np.where(live, (quotient << np.uint64(bits)) + rest + c, state)

    sizes = sent.sum(axis=(1, 2))
    ends = np.cumsum(sizes)
    sums = [zlib.crc32(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    table = zlib.compress(np.diff(symbols, prepend=np.uint32(0)).astype("<u4").tobytes()
                          + frequencies.astype("<u4").tobytes())
    return b"".join([
        struct.pack(_HEADER, _MAGIC, len(ids), bits, len(symbols), len(table)), table,
        (ends - sizes).astype("<u8").tobytes(), np.array(sums, dtype="<u4").tobytes(),
        state.astype("<u8").tobytes(), words[sent].astype("<u4").tobytes()])


def count(data: bytes) -> int:
    """Number of ids in a segment."""
    magic, n, *_ = struct.unpack_from(_HEADER, data)
    if magic != _MAGIC:
        raise CorruptSegment("not a segment")
    return n


def decode(data: bytes, first_block: int = 0, end_block: int | None = None) -> np.ndarray:
    """Decode the ids of a segment, or of its blocks ``first_block`` to ``end_block - 1`` only."""
    n = count(data)
    if not n:
        return np.zeros(0, dtype=np.uint32)
    _, _, bits, distinct, table_size = struct.unpack_from(_HEADER, data)
    at = struct.calcsize(_HEADER)
    table = np.frombuffer(zlib.decompress(data[at : at + table_size]), dtype="<u4")
    symbols = np.cumsum(table[:distinct], dtype=np.uint32)
    frequency, below = _tables(symbols, table[distinct:])
    at += table_size
    blocks = -(-n // BLOCK_IDS)
    starts = np.frombuffer(data, "<u8", blocks, at).astype(np.int64)
    sums = np.frombuffer(data, "<u4", blocks, at + 8 * blocks)
    states = np.frombuffer(data, "<u8", blocks * LANES, at + 12 * blocks).reshape(blocks, LANES)
    words = np.frombuffer(data, "<u4", offset=at + 12 * blocks + 8 * blocks * LANES)
    words = np.append(words, np.uint32(0))

    chosen = slice(first_block, blocks if end_block is None else min(end_block, blocks))
    state, place = states[chosen].copy(), starts[chosen].copy()
    steps = -(-min(n, BLOCK_IDS) // LANES)
    lengths = np.minimum(n - np.arange(blocks)[chosen] * BLOCK_IDS, BLOCK_IDS)
    slots = np.repeat(np.arange(distinct, dtype=np.uint32), table[distinct:])
    out = np.zeros((len(state), steps, LANES), dtype=np.uint32)
    mask, shift = np.uint64((1 << bits) - 1), np.uint64(bits)
    lane = np.arange(LANES)
    for t in range(steps):
        live = t * LANES + lane < lengths[:, None]
        slot = state & mask
        rank = slots[slot]
        out[:, t] = symbols[rank]
        after = frequency[rank] * (state >> shift) + slot - below[rank]
        short = live & (after < _LOW)
        taken = np.cumsum(short, axis=1)
        word = words[np.minimum(place[:, None] + taken - short, len(words) - 1)]
        state = np.where(live, np.where(short, after << _WORD | word, after), state)
        place += taken[:, -1]
    decoded = [row.reshape(-1)[:size] for row, size in zip(out, lengths)]
    # Coders that have read all their words right are back where encoding began.
    if (state != _LOW).any():
        raise CorruptSegment("a block does not end where it should")
    for row, want in zip(decoded, sums[chosen]):
        if zlib.crc32(row) != want:
            raise CorruptSegment("a block fails its checksum")
    return np.concatenate(decoded) if decoded else np.zeros(0, dtype=np.uint32)
