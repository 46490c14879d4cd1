"""Tokenising whole Arrow text columns with a vocabulary file of the ``tokenizers`` library.

Byte-level BPE never merges across the pieces its split pattern makes. Texts are therefore cut at
places where such a piece is sure to begin, each distinct piece is encoded once by the library,
and the ids are gathered back in text order. The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postflow.llm.words import utf8

#: Pieces remembered by a worker before it drops those that came once.
PIECE_MEMORY = 300_000
#: Pieces handed to the library as one text.
_RUN_PIECES = 2048

# Kinds of bytes: a space, other ASCII white space, ASCII letters, digits and punctuation,
# lead bytes of characters that cannot be white space, and everything else.
_SPACE, _BLANK, _LETTER, _DIGIT, _MARK, _SOLID, _OTHER = range(7)
_KIND = np.full(256, _OTHER, dtype=np.uint8)
_KIND[33:127] = _MARK
_KIND[[*b"\t\n\v\f\r"]] = _BLANK
_KIND[32] = _SPACE
_KIND[[*b"0123456789"]] = _DIGIT
_KIND[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = _LETTER
_KIND[0xC3:0xF5] = _SOLID
_KIND[0xE1:0xE4] = _OTHER
_PLAIN = np.isin(np.arange(7), [_LETTER, _DIGIT, _MARK])


class Tokens(NamedTuple):
    """Token ids of a batch; text ``i`` owns ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


def piece_starts(raw: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where a piece of the byte-level split pattern is sure to begin, text starts included.

    Texts marked in ``whole`` are left uncut.
    """
    kind = _KIND[raw]
    plain = _PLAIN[kind]
    cut = np.zeros(len(raw) + 1, dtype=bool)
    before, here = kind[:-1], kind[1:]
    after_plain, is_plain = plain[:-1], plain[1:]
    # White space after a letter, digit or mark; a change between those three.
    inner = after_plain & (~is_plain & (here <= _BLANK) | is_plain & (before != here) & (raw[:-1] != ord("'")))
    # A letter, digit or mark after a single line break or tab.
    inner[1:] |= plain[:-2] & (before[1:] == _BLANK) & is_plain[1:]
    # A space opens a piece if something other than white space follows it in the same text.
    followed = np.zeros(len(raw), dtype=bool)
    followed[:-1] = is_plain | (here == _SOLID)
    followed[offsets[1:][offsets[1:] > 0] - 1] = False
    inner |= (here == _SPACE) & followed[1:]
    cut[1:-1] = inner
    for i in np.flatnonzero(whole):
        cut[offsets[i] : offsets[i + 1]] = False
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class TextEncoder:
    """Encodes Arrow string columns to token ids, remembering the pieces seen so far."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        added = {i: t.content for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._added = list(added.values())
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        # A character of a byte-level token stands for one byte.
        self._width = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self._width[i] = len(added[i].encode()) if i in added else len(token)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ends = np.zeros(1, dtype=np.int32)
        self._ids = np.zeros(0, dtype=np.uint32)
        self._again = np.zeros(0, dtype=bool)

    def _lists(self, numbers: np.ndarray) -> pa.ListArray:
        """The ids of pieces, a list for each."""
        return pa.ListArray.from_arrays(pa.array(self._ends), pa.array(self._ids)).take(pa.array(numbers))

    def _forget_rare(self) -> None:
        """Keep only pieces that came again, or none if those alone fill half of the memory."""
        kept = np.flatnonzero(self._again)
        if 2 * len(kept) > PIECE_MEMORY:
            return self._forget()
        names, lists = list(self._known), self._lists(kept)
        self._known = {names[i]: number for number, i in enumerate(kept.tolist())}
        self._ends, self._ids = np.array(lists.offsets), np.array(lists.values)
        self._again = np.zeros(len(kept), dtype=bool)

    def _encode_pieces(self, words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces and the place after the last id of each.

        ``words``, pieces of a space and letters, are joined and encoded as one text; the byte width of every
        id tells which piece it belongs to.
        """
        runs = ["".join(words[i : i + _RUN_PIECES]) for i in range(0, len(words), _RUN_PIECES)] + others
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(runs, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(encoded), dtype=np.uint32, count=sum(map(len, encoded)))
        ends = np.cumsum(np.asarray(pc.binary_length(pa.array(words + others, pa.large_string()))))
        return ids, np.searchsorted(np.cumsum(self._width[ids]), ends, side="right")

    def _number(self, pieces: pa.LargeStringArray) -> np.ndarray:
        """Numbers of distinct pieces, encoding those not seen before."""
        if len(self._known) > PIECE_MEMORY:
            self._forget_rare()
        known, texts = self._known, pieces.to_pylist()
        numbers = np.fromiter(map(known.get, texts, repeat(-1)), dtype=np.int32, count=len(texts))
        self._again[numbers[numbers >= 0]] = True
        new = np.flatnonzero(numbers < 0)
        if len(new):
            fresh = pieces.take(pa.array(new))
            joinable = np.asarray(pc.match_substring_regex(fresh, r"^ \pL+$"))
            new = np.concatenate([new[joinable], new[~joinable]])
            named, words = [texts[i] for i in new.tolist()], int(joinable.sum())
            ids, ends = self._encode_pieces(named[:words], named[words:])
            numbers[new] = np.arange(len(known), len(known) + len(new), dtype=np.int32)
            known.update(zip(named, range(len(known), len(known) + len(new))))
            self._ends = np.concatenate([self._ends, (len(self._ids) + ends).astype(np.int32)])
            self._ids = np.concatenate([self._ids, ids])
            self._again = np.concatenate([self._again, np.zeros(len(new), dtype=bool)])
        return numbers

    def encode(self, texts: pa.Array) -> Tokens:
        """Token ids of every text; null counts as empty."""
        raw, offsets = utf8(texts)
        if not len(raw):
            return Tokens(np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64))
        whole = np.zeros(len(offsets) - 1, dtype=bool)
        for special in self._added:
            whole |= np.asarray(pc.fill_null(pc.match_substring(texts, special), False))
        starts = piece_starts(raw, offsets, whole)
        pieces = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(raw))), pa.py_buffer(raw)).dictionary_encode()
        numbers = self._number(pieces.dictionary)[np.asarray(pieces.indices)]
        lists = self._lists(numbers)
        return Tokens(np.asarray(lists.values), np.asarray(lists.offsets)[np.searchsorted(starts, offsets)].astype(np.int64))

    def encode_ended(self, texts: pa.Array, end_id: int) -> Tokens:
        """As ``encode``, with ``end_id`` appended to every text."""
        ids, bounds = self.encode(texts)
        n = len(bounds) - 1
        out = np.full(len(ids) + n, end_id, dtype=np.uint32)
        out[np.arange(len(ids)) + np.repeat(np.arange(n), np.diff(bounds))] = ids
        return Tokens(out, bounds + np.arange(n + 1))


def encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this worker process for a vocabulary file.

    The package's code is shipped to the workers anew with every task, and its globals with it.
    What is to outlive a task is therefore kept on the installed library's module.
    """
    import tokenizers

    held = vars(tokenizers).setdefault("_postflow_encoders", {})
    if tokenizer_file not in held:
        held[tokenizer_file] = TextEncoder(tokenizer_file)
    return held[tokenizer_file]
