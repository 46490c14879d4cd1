"""Rankings of windowed counts: final ones once a window has closed, provisional ones until then."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from postflow.operators.ranking import check_rank_size, top_n_per_group
from postflow.streaming.runner import StreamRun, run_available
from postflow.streaming.sinks import Versions, read_epochs, write_epoch
from postflow.streaming.state import read_state


def check_board(n: int, emit_seconds: int | None) -> None:
    """Refuse a board without ranks or an interval that never passes, before any input is read."""
    check_rank_size(n)
    if emit_seconds is not None and emit_seconds < 1:
        raise ValueError("the publishing interval must be at least 1 second")


def boards_of(run: StreamRun, schema: str) -> Versions:
    """The boards of open windows that a run has published last."""
    return Versions(run.spark, run.sub("boards"), schema)


def publish_boards(run: StreamRun, name: str, counts: DataFrame, held: str, board: Callable[[DataFrame], DataFrame], schema: str,
                   emit_seconds: int | None = None) -> DataFrame:
    """Run a count per window and publish a board for each window.

    ``counts`` is grouped by event time in append mode and ``held`` names its keys and counts in the state. ``board`` turns such rows into
    rows of ``schema``. The final board of a window is published once, when the watermark passes it. Returns all
    final boards and, for the windows still open, what they have come to, read from the state of the
    stream: none is closed early. With ``emit_seconds`` boards of the open windows are also published at that interval
    while the stream runs, whatever the number of messages; ``boards_of`` has the newest.
    """
    spark, boards = run.spark, boards_of(run, schema)
    still_open = lambda: board(read_state(spark, run.checkpoint, held))
    writer = counts.writeStream.outputMode("append").foreachBatch(lambda df, epoch: write_epoch(board(df), run.out, epoch))
    run_available(writer, name, run.checkpoint, spark, meanwhile_seconds=emit_seconds or 1,
                  meanwhile=None if emit_seconds is None else lambda: boards.write(still_open(), time.time_ns() // 1_000_000))
    return read_epochs(spark, run.out, schema).drop("epoch").unionByName(still_open())


def publish_rankings(run: StreamRun, name: str, counts: DataFrame, key: str, n: int, emit_seconds: int | None = None) -> DataFrame:
    """window_end, rank, ``key``, count: publish the top ``n`` of each window, see ``publish_boards``.

    ``counts`` has ``window_end``, ``key`` and ``count``.
    """
    def ranked(rows: DataFrame) -> DataFrame:
        return top_n_per_group(rows, ["window_end"], key=key, count="count", n=n).select("window_end", "rank", key, "count")

    return publish_boards(run, name, counts, f"window_end timestamp, {key} string, count bigint", ranked, ranking_schema(key), emit_seconds)


def ranking_schema(key: str) -> str:
    return f"window_end timestamp, rank int, {key} string, count bigint"
