"""Rows that a stream holds back until its time has passed them.

A micro-batch takes the rows held so far together with its own, works on them as one table and holds back what later
ones may still need. Time passes as far as the newest row of the input that is furthest behind, less the lateness
allowed. As only recent rows are held, a long backlog goes through as fast as a table does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.streaming.runner import run_available
from postflow.streaming.sinks import Versions
from postflow.streaming.state import held_path

#: Before all events.
NEVER = -(1 << 62)


class HeldRows:
    """The held rows of the stream with this ``checkpoint``, by a name, and how far the time of its ``inputs`` has come."""

    def __init__(self, spark: SparkSession, checkpoint: str, name: str, schema: str, lateness_seconds: int = 0, inputs: int = 1):
        self.rows = Versions(spark, held_path(checkpoint, name), schema)
        self.times = Versions(spark, held_path(checkpoint, "times"), "input int, newest_us bigint")
        self.lateness_us, self.inputs = lateness_seconds * 1_000_000, inputs

    def _passed(self, newest: dict[int, int]) -> int:
        return min(newest.values()) - self.lateness_us if len(newest) == self.inputs else NEVER

    def passed(self) -> int:
        """What time has passed after the last micro-batch, in microseconds."""
        return self._passed(dict(map(tuple, self.times.latest().collect())))  # a row for each input

    def advance(self, times: DataFrame, epoch: int) -> tuple[int, int]:
        """What time has passed before micro-batch ``epoch`` and with it; ``times`` has its ``input`` and ``at_us``."""
        before = dict(map(tuple, self.times.before(epoch).collect()))
        now = before | {i: max(at, before.get(i, at)) for i, at in times.groupBy("input").agg(F.max("at_us")).collect() if at is not None}
        self.times.write(self.times.spark.createDataFrame(list(now.items()), self.times.schema).coalesce(1), epoch)
        return self._passed(before), self._passed(now)


def run_held(writer, name: str, checkpoint: str, spark: SparkSession, **options) -> None:
    """``run_available`` for micro-batches that hold rows back: no state fixes the number of their tasks."""
    run_available(writer, name, checkpoint, spark, state_partitions=int(spark.conf.get("spark.sql.shuffle.partitions")), **options)
