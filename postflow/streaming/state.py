"""Live state of a stateful stream, read from its checkpoint while the stream runs or rests.

A windowed count holds its open windows in the state store until the watermark closes them. Reading them
there shows counts up to the newest row without closing a window early, so late rows still count.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.streaming.sinks import committed_epochs, epoch_path

#: The state that a grouped count keeps.
GROUPED = "stateStoreSave"


def read_state(spark: SparkSession, checkpoint: str, schema: str, operator: str = GROUPED) -> DataFrame:
    """The keys and values that ``operator`` held after the last finished micro-batch, as columns.

    ``schema`` names the key columns and then the value columns. Spark names the values after the functions that
    make them, so those must differ: a sum and a count can be told apart, two sums cannot. A stream that has not finished a
    micro-batch holds nothing yet.
    """
    empty = spark.createDataFrame([], schema)
    found = spark.read.format("state-metadata").load(checkpoint).where(F.col("operatorName") == operator).first()
    if found is None:
        return empty
    try:
        held = spark.read.format("statestore").option("operatorId", found["operatorId"]).load(checkpoint)
    except PySparkException as e:
        if e.getCondition() == "STDS_COMMITTED_BATCH_UNAVAILABLE":
            return empty
        raise
    if held.schema["value"].dataType.names == ["groupState"]:  # what user code keeps for a key
        held = held.withColumn("value", F.col("value.groupState"))
    values = held.schema["value"].dataType.names
    if len(set(values)) < len(values):
        raise ValueError(f"values of the same name in the state cannot be told apart: {values}")
    return held.select("key.*", "value.*").toDF(*empty.columns).select(*(F.col(c).cast(t) for c, t in empty.dtypes))


def held_path(checkpoint: str, name: str) -> str:
    """Where a stream with this checkpoint keeps the rows that it holds back."""
    return f"{checkpoint}/held/{name}"


def read_list_state(spark: SparkSession, checkpoint: str, name: str, schema: str) -> DataFrame:
    """The key and the elements of the list that a stream holds back for each key, a row for each element."""
    empty = spark.createDataFrame([], schema)
    path = held_path(checkpoint, name)
    epochs = committed_epochs(spark, path)
    return spark.read.parquet(epoch_path(path, epochs[-1])).toDF(*empty.columns) if epochs else empty


def open_windows(spark: SparkSession, checkpoint: str, key: str) -> DataFrame:
    """window_end, ``key``, count of the windows that a windowed count has not closed yet."""
    held = read_state(spark, checkpoint, f"window struct<start: timestamp, end: timestamp>, {key} string, count bigint")
    return held.select(F.col("window.end").alias("window_end"), key, "count")
