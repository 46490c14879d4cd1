"""Packing tokenised documents into training sequences of a fixed capacity.

Documents longer than a sequence are cut into full pieces with the rest first. The pieces are then
packed through their length histogram, whose size the capacity bounds however many documents there
are: pairs that provably dominate every other set with the longer piece are fixed first
(Martello-Toth reduction), the remainder goes best-fit by decreasing length. Ranks within a length
tell each piece its place in the plan, so no task ever holds all pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.storage import stored, text_slices
from postflow.llm.tokens import encoder

_PIECES = "part int, rank bigint, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_PLACES = pa.schema([(name, pa.int64()) for name in
                     ("length", "first_rank", "end_rank", "first_sequence", "per_sequence", "first_offset")])


class Bins(NamedTuple):
    """``n`` sequences with the same contents: (length, pieces of that length) in order."""

    n: int
    contents: tuple[tuple[int, int], ...]


def reduce_by_dominance(counts: np.ndarray, capacity: int) -> list[Bins]:
    """Fix sets that some best packing contains, taking their pieces out of ``counts``.

    For the longest piece left, with room ``r`` beside it: if nothing fits, it stays alone; if the
    longest piece that fits fills ``r``, or no two pieces fit in ``r`` together, that pair
    dominates every other set with the longest piece. The scan passes over a length otherwise.
    """
    fixed = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            room = capacity - length
            counts[length] -= 1
            fitting = np.flatnonzero(counts[: room + 1])
            counts[length] += 1
            if not len(fitting):
                fixed.append(Bins(int(counts[length]), ((length, 1),)))
                counts[length] = 0
                break
            partner = int(fitting[-1])
            shortest = int(fitting[0])
            second = shortest if counts[shortest] > 1 + (shortest == length) else int(fitting[1]) if len(fitting) > 1 else room + 1
            if partner < room and shortest + second <= room:
                break
            if partner == length:
                n = int(counts[length]) // 2
                fixed.append(Bins(n, ((length, 2),)))
            else:
                # Pieces of the partner's length run out, or leave two that fit together no more than now.
                n = int(min(counts[length], counts[partner]))
                fixed.append(Bins(n, ((length, 1), (partner, 1))))
                counts[partner] -= n
            counts[length] -= n * (1 + (partner == length))
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[Bins]:
    """Put the pieces, longest first, each into the fullest sequence with room for it."""
    by_room: dict[int, list[Bins]] = {}
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r in by_room if r >= length), default=capacity)
            bins = by_room[room].pop() if room in by_room else Bins(left, ())
            if room in by_room and not by_room[room]:
                del by_room[room]
            each = room // length
            full, rest = divmod(min(left, bins.n * each), each)
            left -= full * each + rest
            for n, more in ((full, each), (1 if rest else 0, rest)):
                if n:
                    by_room.setdefault(room - more * length, []).append(Bins(n, (*bins.contents, (length, more))))
            if bins.contents and (unused := bins.n - full - bool(rest)):
                by_room.setdefault(room, []).append(Bins(unused, bins.contents))
    return [b for bins in by_room.values() for b in bins]


def plan_bins(counts: np.ndarray, capacity: int) -> list[Bins]:
    """Pack ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    counts = np.array(counts, dtype=np.int64)
    return reduce_by_dominance(counts, capacity) + best_fit(counts, capacity)


def _places(bins: list[Bins]) -> pa.Table:
    """Rows telling the piece of a given rank within its length where it goes."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for n, contents in bins:
        offset = 0
        for length, each in contents:
            rank = used.get(length, 0)
            used[length] = rank + n * each
            rows.append((length, rank, used[length], sequence, each, offset))
            offset += length * each
        sequence += n
    return pa.Table.from_pylist([dict(zip(_PLACES.names, row)) for row in rows], _PLACES)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack whole documents (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    A null text is empty and still yields its end token; a repeated row is packed once per copy.
    Returns per piece ``doc_id``, ``piece``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in text_slices(batches):
            ids, bounds = encoder(tokenizer_file).encode_ended(batch.column("text"), end_id)
            totals = np.diff(bounds)
            pieces = -(-totals // capacity)
            doc = np.repeat(np.arange(len(totals)), pieces)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = totals - (pieces - 1) * capacity
            start = np.where(number, first[doc] + (number - 1) * capacity, 0)
            length = np.where(number, capacity, first[doc])
            begin = bounds[doc] + start
            sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(begin, length)]
            order = np.argsort(length, kind="stable")
            sizes = np.bincount(length, minlength=capacity + 1)
            rank = np.empty(len(doc), dtype=np.int64)
            rank[order] = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            rank += seen[length]
            seen += sizes
            yield pa.RecordBatch.from_arrays([
                pa.repeat(pa.scalar(part, pa.int32()), len(doc)), pa.array(rank),
                batch.column("doc_id").take(pa.array(doc)), pa.array(number, pa.int32()), pa.array(start),
                pa.array(length), pa.array(sums, pa.int64())],
                names=["part", "rank", "doc_id", "piece", "start", "length", "ids_crc32"])

    spark = docs.sparkSession
    pieces = stored(docs.select("doc_id", "text").mapInArrow(cut, _PIECES), "packing")
    sizes = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    # An Arrow table needs no Python worker on its way to Spark, while a list takes a pool of them of its own.
    places = spark.createDataFrame(_places(plan_bins(counts, capacity)))
    before = sizes.select("part", "length", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("earlier"))
    ranked = (pieces.join(before, ["part", "length"])
              .withColumn("rank", F.col("rank") + F.col("earlier")).alias("p"))
    at = F.col("rank") - F.col("first_rank")
    # The plan has a few rows per length, whatever the number of documents.
    return (ranked.join(F.broadcast(places.alias("q")),
                        (F.col("p.length") == F.col("q.length"))
                        & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
            .select("doc_id", "piece", "start", "p.length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(at / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("first_offset") + at % F.col("per_sequence") * F.col("p.length")).alias("offset")))
