"""Replayable batches over a partitioned log.

Within each log partition, rows in offset order are cut into batches of ``take`` rows:
``batch_id = (row number - 1) div take`` with row numbers counted from 1. The same rows always
get the same batch id, so a batch can be replayed. Row numbers come from a blocked running
count, so a partition holding most of the log is still numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.counting import floor_div
from postflow.operators.prefix import running_count


def assign_batches(log: DataFrame, take: int = 3, partition: str = "log_partition", offset: str = "log_offset",
                   block_rows: int = 65_536) -> DataFrame:
    """Add ``batch_id`` to every row of the log."""
    if take < 1:
        raise ValueError("take must be at least 1")
    numbered = running_count(log, [partition], [offset], floor_div(F.col(offset), block_rows), "_rn")
    return numbered.withColumn("batch_id", floor_div(F.col("_rn") - 1, take)).drop("_rn")
