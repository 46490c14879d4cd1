"""Positions of rows within their group, also where one group holds a large part of all rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.storage import partitions, stored, wider_schema


def _differs(values: pa.Array, before: pa.Array) -> np.ndarray:
    """Whether a value differs from the one before it; nulls are equal to each other."""
    unequal = pc.fill_null(pc.not_equal(values, before), False)
    return pc.or_(unequal, pc.xor(values.is_null(), before.is_null())).to_numpy(zero_copy_only=False)


def place_in_groups(rows: DataFrame, group: str, order: list[str], job: str) -> DataFrame:
    """Store ``rows`` with ``place``, 0, 1, 2, ... within each value of ``group`` by ``order``.

    Nulls come first and null groups are one group; equal rows take places next to each other. Rows
    are dealt out by ranges of the order, so a large group spreads over many tasks: each counts its own
    part, and the few groups that go on in a later part get the sum of the earlier ones added.
    ``rows`` must not have columns named ``part``, ``run`` or ``tie``.
    """

    columns = rows.columns

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, held = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            values, index = batch.column(group), np.arange(batch.num_rows)
            first = last is None or bool(_differs(values[:1], last)[0])
            new = np.concatenate([[first], _differs(values[1:], values[:-1])])
            run = index - np.maximum.accumulate(np.where(new, index, -held))
            # A copy of the last value alone, so that the batch itself can be let go.
            last, held = pa.array([values[-1].as_py()], values.type), int(run[-1]) + 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.repeat(pa.scalar(part, pa.int32()), len(run)), pa.array(run, pa.int64())],
                names=[*columns, "part", "run"])

    ordering = [F.col(c).asc_nulls_first() for c in (group, *order, "tie")]
    counted = stored(rows.withColumn("tie", F.monotonically_increasing_id())
                     .repartitionByRange(partitions(rows.sparkSession), *ordering)
                     .sortWithinPartitions(*ordering)
                     .mapInArrow(count, wider_schema(rows, part="int", run="bigint")), job)
    earlier = Window.partitionBy("of").orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first group of a part can have begun before it: a row for each part at most.
    begun = (counted.groupBy(F.col(group).alias("of"), F.col("part").alias("of_part")).agg((F.max("run") + 1).alias("n"))
             .withColumn("before", F.sum("n").over(earlier)).where("before > 0").drop("n"))
    return (counted.join(F.broadcast(begun), (F.col("part") == F.col("of_part")) & F.col(group).eqNullSafe(F.col("of")), "left")
            .select(*columns, (F.col("run") + F.coalesce("before", F.lit(0))).alias("place")))
