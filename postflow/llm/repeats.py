"""Removing repeated passages with a distributed, common-prefix-aware merge sort of suffixes.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier in the corpus.
Sorting every suffix would be wasteful, so suffixes start only at anchors: of the 32-byte grams in
any string of ``length`` bytes, the one with the least hash (the first of equals). Equal strings
have their anchor at the same place, so none is missed, and an anchor stands for the run of strings
that it is the least gram of.

1. Documents are packed into slices. Grams of anchors that occur once in the corpus are ruled out
   by their hashes.
2. Each slice sorts the rest as suffixes: the gram first, then what else its strings cover. Sorted
   runs are front-coded (only bytes that differ from the previous suffix are sent).
3. A task per range of gram hashes merges its runs with a loser tree that carries the length of
   known common prefixes and never compares those bytes again. Equal suffixes and groups of equal
   grams can be read off the prefix lengths; in groups with several contexts, single strings decide.
   A gram that very many suffixes start with, as in a line that many documents share, would be too
   much for one task: its strings are sent one by one instead, spread by their own hashes, after each
   slice has kept the first of equal ones.
4. The spans found return to their slice, where they are cut out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.storage import partitions, row_keys, stored, text_slices
from postflow.llm.words import mix, utf8

GRAM = 32
HASHED_BYTES = 1 << 19
#: Text for which there is one group of suffixes to merge; more text makes more groups, not larger ones.
GROUP_TEXT = 16 << 20
#: From about so many suffixes on, a gram's strings are compared one by one in many groups.
CROWDED = 1 << 13
STRING_GROUPS_BITS = 10
#: Anchors of such grams that a slice takes apart at a time.
_CROWDED_ANCHORS = 1 << 14
#: Rank of a null id: after all others.
_LAST = np.iinfo(np.int64).max
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Anchors(NamedTuple):
    """Anchors of a slice: hash and place of the gram, and the first and last string start."""

    prints: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray


class _Hasher:
    """Hashes of all strings of one length in a buffer."""

    def __init__(self, raw: np.ndarray):
        n = len(raw) + 1
        powers = np.multiply.accumulate(np.full(n, _MULTIPLIER, dtype=np.uint64))
        self._sums = np.zeros(n, dtype=np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self._sums[1:])
        self._back = np.multiply.accumulate(np.full(n, _INVERSE, dtype=np.uint64))

    def of(self, length: int) -> np.ndarray:
        n = max(len(self._sums) - length, 0)
        return mix((self._sums[length:] - self._sums[:n]) * self._back[:n])


def find_anchors(raw: np.ndarray, offsets: np.ndarray, length: int) -> Anchors:
    """The anchors of all strings of ``length`` bytes that lie within one text.

    Texts are taken about ``HASHED_BYTES`` at a time, as hashing needs many times their size.
    """
    found, first = [], 0
    while first < len(offsets) - 1:
        last = max(int(np.searchsorted(offsets, offsets[first] + HASHED_BYTES, side="right")) - 1, first + 1)
        start = offsets[first]
        part = _anchors_of(raw[start : offsets[last]], offsets[first : last + 1] - start, length)
        found.append(Anchors(part.prints, part.place + start, part.first + start, part.last + start))
        first = last
    return Anchors(*map(np.concatenate, zip(*found))) if found else _anchors_of(raw, offsets, length)


def _anchors_of(raw: np.ndarray, offsets: np.ndarray, length: int) -> Anchors:
    nothing = np.zeros(0, dtype=np.int64)
    if len(raw) < length:
        return Anchors(nothing.astype(np.uint64), nothing, nothing, nothing)
    grams = _Hasher(raw).of(GRAM)
    bits = np.uint64(max(int(len(grams)).bit_length(), 1))
    # Place in the low bits: the least value is the first gram of the least hash.
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    span, width = length - GRAM + 1, 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # Strings start in a text no later than its length allows.
    room = np.repeat(offsets[1:] - length, np.diff(offsets))[: len(place)]
    starts = np.flatnonzero(np.arange(len(place)) <= room)
    if not len(starts):
        return Anchors(nothing.astype(np.uint64), nothing, nothing, nothing)
    own = place[starts]
    new = np.flatnonzero(np.diff(own, prepend=-1) != 0)
    return Anchors(grams[own[new]], own[new], starts[new], starts[np.append(new[1:], len(starts)) - 1])


def suffix_rows(raw: np.ndarray, anchors: Anchors, length: int) -> np.ndarray:
    """Each anchor's suffix in a row of equal width.

    The gram, its distance from the first string's start, the number of strings less one, then the
    bytes before the gram and those after it; zeros fill the row.
    """
    width = 2 * length - GRAM + 2
    before, more = anchors.place - anchors.first, anchors.last - anchors.first
    rows = np.zeros((len(before), width), dtype=np.uint8)
    rows[:, :GRAM] = raw[anchors.place[:, None] + np.arange(GRAM)]
    rows[:, GRAM], rows[:, GRAM + 1] = before, more
    at = np.arange(width - GRAM - 2)
    source = anchors.first[:, None] + at + np.where(at >= before[:, None], GRAM, 0)
    inside = at < (more + length - GRAM)[:, None]
    rows[:, GRAM + 2 :] = np.where(inside, raw[np.minimum(source, len(raw) - 1)], 0)
    return rows


def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """Bytes that each row shares with the one before it; 0 for the first."""
    out = np.zeros(len(rows), dtype=np.uint8)
    for i in range(1, len(rows), 1 << 14):
        ahead = rows[i : i + (1 << 14)]
        differ = ahead != rows[i - 1 : i - 1 + len(ahead)]
        out[i : i + len(ahead)] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return out


def front_code(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix lengths of sorted rows and the bytes that remain."""
    shared = common_prefixes(rows)
    return shared, rows[np.arange(rows.shape[1]) >= shared[:, None]]


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge front-coded runs with a loser tree.

    Returns the rows in order as numbers (counting through all runs), the bytes each shares with
    its predecessor, and all rows by number. A head that shares more with the last row put out is
    the smaller one; only heads that share the same number of bytes are compared, from there on.
    """
    decoded, heads, keys, shares = [], [], [], []
    first = 0
    for shared, rest in runs:
        data, at, row = rest.tobytes(), 0, b"\0" * width
        own = []
        for n in shared.tolist():
            row = row[:n] + data[at : at + width - n]
            at += width - n
            own.append(row)
        decoded.extend(own)
        keys.append([int.from_bytes(r, "big") for r in own])
        shares.append(shared.tolist())
        heads.append(first)
        first += len(own)

    n_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    ended = -1
    key = [k[0] if k else ended for k in keys] + [ended] * (n_leaves - len(runs))
    known = [0] * n_leaves
    at = [0] * len(runs)

    def smaller(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if key[a] == ended or key[b] == ended:
            return (b, a) if key[a] == ended else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if key[a] > key[b]:
            a, b = b, a
        known[b] = width - (((key[a] ^ key[b]).bit_length() + 7) >> 3)
        return a, b

    losers = [0] * n_leaves
    round_ = list(range(n_leaves))
    while len(round_) > 1:
        size = len(round_) // 2
        played = [smaller(round_[2 * i], round_[2 * i + 1]) for i in range(size)]
        losers[size : 2 * size] = [loser for _, loser in played]
        round_ = [winner for winner, _ in played]
    winner = round_[0]
    order, prefixes = [], []
    while runs and key[winner] != ended:
        place = at[winner]
        order.append(heads[winner] + place)
        prefixes.append(known[winner])
        place += 1
        at[winner] = place
        if place < len(keys[winner]):
            key[winner], known[winner] = keys[winner][place], shares[winner][place]
        else:
            key[winner] = ended
        node = (winner + n_leaves) >> 1
        while node:
            other = losers[node]
            # The usual case is decided without a call: one of the two shares more.
            if key[other] != ended and (key[winner] == ended or known[other] > known[winner]):
                losers[node], winner = winner, other
            elif key[other] != ended and known[other] == known[winner]:
                winner, losers[node] = smaller(winner, other)
            node >>= 1
    rows = np.frombuffer(b"".join(decoded), dtype=np.uint8).reshape(-1, width)
    return np.array(order, dtype=np.int64), np.array(prefixes, dtype=np.int64), rows


def later_than_equals(start: np.ndarray, doc: np.ndarray, value: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Numbers of the strings that do not start where the first one of the same hash and gram does."""
    by = np.lexsort((start, doc, value, gram))
    opens = np.ones(len(by), dtype=bool)
    opens[1:] = (value[by][1:] != value[by][:-1]) | (gram[by][1:] != gram[by][:-1])
    origin = by[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
    return by[(start[by] != start[origin]) | (doc[by] != doc[origin])]


def string_hashes(raw: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the strings at ascending ``starts``, of which a part of the buffer is hashed at a time."""
    out = np.zeros(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        begin = int(starts[done])
        end = int(np.searchsorted(starts, begin + HASHED_BYTES))
        hashes = _Hasher(raw[begin : int(starts[end - 1]) + length]).of(length)
        out[done:end] = hashes[starts[done:end] - begin]
        done = end
    return out


def crowded_grams(grams: np.ndarray, slices: np.ndarray, limit: int) -> np.ndarray:
    """Grams with about ``limit`` suffixes or more; a slice that has n of them sent 1 + log2(n) rows."""
    if not len(grams):
        return grams
    opens = np.ones(len(grams), dtype=bool)
    opens[1:] = (grams[1:] != grams[:-1]) | (slices[1:] != slices[:-1])
    begins = np.flatnonzero(opens)
    own, sent = grams[begins], np.diff(begins, append=len(grams))
    heads = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
    return own[heads][np.add.reduceat(1 << (sent - 1), heads) >= limit]


def string_spans(found: np.ndarray, length: int) -> tuple[np.ndarray, list[bytes]]:
    """Join strings (run, document, start) at successive places to spans, packed for each run."""
    found = found[np.lexsort(found.T[::-1])]
    opens = np.ones(len(found), dtype=bool)
    opens[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1) | (found[1:, 2] > found[:-1, 2] + 1)
    begins = np.flatnonzero(opens)
    last = np.append(begins, len(found))[1:] - 1
    spans = np.column_stack([found[begins, 1:], found[last, 2] + length]).astype(np.int32)
    names, starts = np.unique(found[begins, 0], return_index=True)
    return names, [s.tobytes() for s in np.split(spans, starts[1:])][: len(names)]


def repeated_strings(rows: np.ndarray, prefixes: np.ndarray, doc: np.ndarray, first: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings that also start earlier, for sorted suffix rows.

    ``doc`` ranks the document of each row and ``first`` is where its first string starts. Returns
    row numbers and string starts relative to ``first``; a row that equals an earlier one has all.
    """
    n, width = rows.shape
    same = prefixes == width
    context = np.cumsum(~same) - 1
    group = np.cumsum(prefixes < GRAM) - 1
    order = np.lexsort((first, doc, context))
    lead = np.ones(n, dtype=bool)
    lead[1:] = context[order][1:] != context[order][:-1]
    leaders = order[lead]
    # Copies at the very same place (repeated document rows) are no earlier than their leader.
    leader = leaders[context]
    later = np.flatnonzero((doc != doc[leader]) | (first != first[leader]))
    count = rows[:, GRAM + 1].astype(np.int64) + 1
    row = np.repeat(later, count[later])
    offset = np.arange(len(row)) - np.repeat(np.cumsum(count[later]) - count[later], count[later])

    # Leaders of different contexts around the same gram share some strings and not others.
    contexts = np.bincount(group[leaders])
    mixed = leaders[contexts[group[leaders]] > 1]
    found_rows, found_offsets = [row], [offset]
    cut = np.flatnonzero(np.diff(group[mixed], prepend=-1))
    # Parts end between groups; the last group may reach beyond the last place to cut.
    places = np.searchsorted(cut, np.arange(20_000, len(mixed), 20_000))
    for part in np.split(mixed, cut[places[places < len(cut)]]):
        if not len(part):
            continue
        before, sizes = rows[part, GRAM].astype(np.int64), count[part] + length - 1
        at = np.arange(width - 2)
        # Put the gram back in its place.
        source = np.where(at < before[:, None], at + GRAM + 2, np.where(
            at < before[:, None] + GRAM, at - before[:, None], np.minimum(at + 2, width - 1)))
        whole = np.take_along_axis(rows[part], source, axis=1)
        hashes = _Hasher(whole.ravel()).of(length)
        strings = count[part]
        of = np.repeat(np.arange(len(part)), strings)
        shift = np.arange(len(of)) - np.repeat(np.cumsum(strings) - strings, strings)
        value = hashes[of * (width - 2) + shift]
        later_ones = later_than_equals(first[part][of] + shift, doc[part][of], value, group[part][of])
        found_rows.append(part[of[later_ones]])
        found_offsets.append(shift[later_ones])
    return np.concatenate(found_rows), np.concatenate(found_offsets)


def _pack(values: np.ndarray) -> bytes:
    import zstandard

    return zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(values).tobytes())


def _unpack(data: bytes, dtype: type) -> np.ndarray:
    import zstandard

    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=dtype)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut out every byte covered by a string of ``length`` bytes that starts earlier as well.

    Earlier means in a document of smaller ``doc_id`` (null ids come last), or before it in the
    same one; texts are taken as UTF-8, null as empty. Rows of the same id do not precede each
    other at the same place, so an exactly repeated row keeps what its double keeps. Returns per
    row ``doc_id``, the hashes of :func:`~postflow.llm.storage.row_keys`, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal runs removed) and ``kept``, the bytes that remain.
    """
    if not GRAM < length <= 128:
        raise ValueError(f"length must be from {GRAM + 1} to 128 bytes")
    spark = docs.sparkSession
    crowded_from = CROWDED
    width = 2 * length - GRAM + 2

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(text_slices(batches)):
            raw, offsets = utf8(batch.column("text"))
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array([(part << 32) | number], pa.int64()),
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                **{f"{c}s": pa.array([batch.column(c).to_pylist()], pa.list_(pa.int64())) for c in ("row_key", "text_key")},
                "sizes": pa.array([np.diff(offsets)], pa.list_(pa.int64())), "texts": pa.array([_pack(raw)], pa.binary())})

    def texts_of(table: pa.Table | pa.RecordBatch, i: int = 0) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.asarray(table.column("sizes")[i].values)
        return _unpack(table.column("texts")[i].as_py(), np.uint8), np.concatenate([[0], np.cumsum(sizes)])

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = np.unique(find_anchors(*texts_of(batch, i), length).prints, return_counts=True)
                # A gram that one slice has n times is sent 1 + log2(n) times.
                own = np.repeat(found[0], np.frexp(found[1].astype(np.float64))[1]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.repeat(batch.column("slice")[i], len(own))],
                                                 names=["print", "slice"])

    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.asarray(b.column("print")), np.asarray(b.column("slice"))) for b in batches]
        if not held:
            return
        grams, slices = (np.concatenate(column) for column in zip(*held))
        order = np.lexsort((slices, grams))
        grams, slices = grams[order], slices[order]
        twice = np.zeros(len(grams), dtype=bool)
        twice[1:] = grams[1:] == grams[:-1]
        twice[:-1] |= twice[1:]
        grams, slices = grams[twice], slices[twice]
        crowded = crowded_grams(grams, slices, crowded_from)
        order = np.argsort(slices, kind="stable")
        names, starts = np.unique(slices[order], return_index=True)
        for name, own in zip(names.tolist(), np.split(grams[order], starts[1:])):
            own = np.unique(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name], pa.int64()), *(pa.array([g.tobytes()], pa.binary()) for g in (own, own[np.isin(own, crowded)]))],
                names=["slice", "prints", "crowded"])

    def single_strings(raw: np.ndarray, offsets: np.ndarray, ranks: np.ndarray, anchors: Anchors,
                       name: int) -> Iterator[dict[str, int | bytes]]:
        """Strings of crowded grams for their groups, and the spans of those that start earlier in this slice."""
        count = anchors.last - anchors.first + 1
        start = np.repeat(anchors.first - np.cumsum(count) + count, count) + np.arange(count.sum())
        gram, value = np.repeat(anchors.prints, count), string_hashes(raw, start, length)
        doc = np.searchsorted(offsets, start, side="right") - 1
        start, rank = start - offsets[doc], ranks[doc]
        later = later_than_equals(start, rank, value, gram)
        for spans in string_spans(np.column_stack([np.zeros_like(later), doc[later], start[later]]), length)[1]:
            yield {"task": tasks + (1 << STRING_GROUPS_BITS) + name % (1 << STRING_GROUPS_BITS), "spans": spans}
        leads = np.ones(len(start), dtype=bool)
        leads[later] = False
        leads = np.flatnonzero(leads)
        group = (value[leads] >> np.uint64(64 - STRING_GROUPS_BITS)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        for own in np.split(leads[order], np.flatnonzero(np.diff(group[order])) + 1):
            yield {"task": tasks + int(value[own[0]] >> np.uint64(64 - STRING_GROUPS_BITS)), "shared": _pack(gram[own]), "rest": _pack(value[own]),
                   "doc": _pack(doc[own].astype(np.int32)), "rank": _pack(rank[own]), "first": _pack(start[own].astype(np.int32))}

    def runs(texts: pa.Table, answers: pa.Table) -> pa.Table:
        columns: dict[str, list] = {name: [] for name in _RUNS}

        def send(**values: int | bytes) -> None:
            for name, column in columns.items():
                column.append(values.get(name))

        if texts.num_rows and answers.num_rows:
            raw, offsets = texts_of(texts)
            ids = texts["doc_ids"][0].as_py()
            ranks = np.array([_LAST if i is None else i for i in ids], dtype=np.int64)
            name = texts["slice"][0].as_py()
            wanted, crowded = (np.unique(np.frombuffer(b"".join(answers[c].to_pylist()), dtype=np.uint64)) for c in ("prints", "crowded"))
            anchors = find_anchors(raw, offsets, length)
            kept = np.flatnonzero(np.isin(anchors.prints, wanted))
            anchors = Anchors(*(column[kept] for column in anchors))
            many = np.isin(anchors.prints, crowded)
            for own in np.split(np.flatnonzero(many), np.arange(_CROWDED_ANCHORS, many.sum(), _CROWDED_ANCHORS)):
                if len(own):
                    for values in single_strings(raw, offsets, ranks, Anchors(*(column[own] for column in anchors)), name):
                        send(slice=name, **values)
            anchors = Anchors(*(column[~many] for column in anchors))
            doc = np.searchsorted(offsets, anchors.place, side="right") - 1
            task = (anchors.prints % np.uint64(tasks)).astype(np.int64)
            by_task = np.argsort(task, kind="stable")
            for own in np.split(by_task, np.flatnonzero(np.diff(task[by_task])) + 1) if len(by_task) else ():
                rows = suffix_rows(raw, Anchors(*(column[own] for column in anchors)), length)
                keys = rows.view(f"V{width}").ravel().tolist()
                order = np.array(sorted(range(len(keys)), key=keys.__getitem__), dtype=np.int64)
                shared, rest = front_code(rows[order])
                own = own[order]
                send(task=int(task[own[0]]), slice=name, shared=_pack(shared), rest=_pack(rest), doc=_pack(doc[own].astype(np.int32)),
                     rank=_pack(ranks[doc[own]]), first=_pack((anchors.first[own] - offsets[doc[own]]).astype(np.int32)))
        return pa.table({name: pa.array(columns[name], kind) for name, kind in _RUNS.items()})

    def merged(table: pa.Table) -> pa.Table:
        def column(name: str, dtype: type) -> list[np.ndarray]:
            return [_unpack(data, dtype) for data in table[name].to_pylist()]

        def spans_of(found: np.ndarray) -> pa.Table:
            names, spans = string_spans(found, length)
            return pa.table({"slice": table["slice"].take(pa.array(names, pa.int64())), "spans": pa.array(spans, pa.binary())})

        if table["spans"].null_count == 0:
            return table.select(["slice", "spans"])
        if table["task"][0].as_py() >= tasks:
            docs_of = column("doc", np.int32)
            run = np.repeat(np.arange(len(docs_of)), [len(d) for d in docs_of])
            first = np.concatenate(column("first", np.int32))
            later = later_than_equals(first, *(np.concatenate(column(c, t)) for c, t in (("rank", np.int64), ("rest", np.uint64), ("shared", np.uint64))))
            return spans_of(np.column_stack([run[later], np.concatenate(docs_of)[later], first[later]]))
        shared = column("shared", np.uint8)
        order, prefixes, rows = merge_runs(list(zip(shared, column("rest", np.uint8))), width)
        run = np.repeat(np.arange(len(shared)), [len(s) for s in shared])[order]
        doc, rank, first = (np.concatenate(column(c, t))[order] for c, t in (("doc", np.int32), ("rank", np.int64), ("first", np.int32)))
        row, offset = repeated_strings(rows[order], prefixes, rank, first, length)
        return spans_of(np.column_stack([run[row], doc[row], first[row] + offset]))

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in _CUT.items()})
        raw, offsets = texts_of(texts)
        spans = np.frombuffer(b"".join(found["spans"].to_pylist()), dtype=np.int32).reshape(-1, 3).astype(np.int64)
        change = np.zeros(len(raw) + 1, dtype=np.int32)
        np.add.at(change, offsets[spans[:, 0]] + spans[:, 1], 1)
        np.add.at(change, offsets[spans[:, 0]] + spans[:, 2], -1)
        gone = np.cumsum(change[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        heads = offsets[:-1][np.diff(offsets) > 0]
        opens[heads] = gone[heads]
        totals = [np.concatenate([[0], np.cumsum(mask)])[offsets] for mask in (gone, opens)]
        removed, n_spans = np.diff(totals[0]), np.diff(totals[1])
        kept = np.append(offsets[0], np.cumsum(np.diff(offsets) - removed))
        return pa.table({
            "doc_id": texts["doc_ids"].combine_chunks().flatten(), **{c: texts[f"{c}s"].combine_chunks().flatten() for c in ("row_key", "text_key")},
            "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(removed), "n_spans": pa.array(n_spans),
            "kept": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(removed), [
                None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(raw[~gone])]).cast(pa.binary())})

    slices = stored(docs.select("doc_id", "text", *row_keys()).mapInArrow(
        packed, "slice bigint, doc_ids array<bigint>, row_keys array<bigint>, text_keys array<bigint>, sizes array<bigint>, texts binary"), "repeats",
        compression="uncompressed")
    # Suffixes are dealt to groups by their first gram. A worker holds one group at a time, so its size must not grow.
    n_bytes = slices.select(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda total, size: total + size))).first()[0] or 0
    tasks = max(partitions(spark), -(-n_bytes // GROUP_TEXT))
    answers = (slices.select("slice", "sizes", "texts").mapInArrow(prints, "print bigint, slice bigint")
               .repartition(tasks, "print").mapInArrow(repeated, "slice bigint, prints binary, crowded binary"))
    by_slice = slices.groupBy("slice")
    spans = (by_slice.cogroup(answers.groupBy("slice"))
             .applyInArrow(runs, "task int, slice bigint, shared binary, rest binary, doc binary, rank binary, first binary, spans binary")
             .groupBy("task").applyInArrow(merged, "slice bigint, spans binary"))
    return by_slice.cogroup(stored(spans, "repeats").groupBy("slice")).applyInArrow(
        cut, "doc_id bigint, row_key bigint, text_key bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


_RUNS = {"task": pa.int32(), "slice": pa.int64(), **dict.fromkeys(("shared", "rest", "doc", "rank", "first", "spans"), pa.binary())}
_CUT = {**dict.fromkeys(("doc_id", "row_key", "text_key", "n_bytes", "n_removed", "n_spans"), pa.int64()), "kept": pa.binary()}


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Documents with repeated passages cut from ``text``; all other columns stay.

    A character of which only some bytes are left goes as well. Documents of which nothing is left
    are dropped; texts that were empty stay. ``n_chars`` is brought up to date if there is one.
    """

    def as_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "kept"):
            texts = [data.decode("utf-8", "ignore") for data in batch.column("kept").to_pylist()]
            yield batch.drop_columns(["kept"]).append_column("kept_text", pa.array(texts, pa.string()))

    changed = (remove_repeats(docs, length).where("n_removed > 0").select("row_key", "text_key", "kept")
               .mapInArrow(as_text, "row_key bigint, text_key bigint, kept_text string")
               .dropDuplicates(["row_key", "text_key"]))
    row_key, text_key = row_keys()
    # Only cut documents are looked up; the others keep their text.
    joined = docs.join(changed, (changed["row_key"] == row_key) & (changed["text_key"] == text_key), "left")
    text = F.coalesce(changed["kept_text"], docs["text"])
    kept = joined.where(changed["kept_text"].isNull() | (changed["kept_text"] != ""))
    columns = {"text": text, "n_chars": F.char_length(text).cast("bigint")}
    return kept.select(*(columns[c].alias(c) if c in columns else docs[c] for c in docs.columns))
