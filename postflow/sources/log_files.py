"""A partitioned message log kept as files, read as a stream by offsets.

``keep_messages`` appends messages (of a broker or a table) to a folder, a set of Parquet files for each topic and log partition.
``log_stream`` follows such a folder: its checkpoint holds the next offset of every partition, so
a restart goes on exactly there, and a message that is delivered again has an offset already passed.
The footer of each file tells which offsets it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from postflow.streaming.sinks import commit_epoch, committed_epochs, epoch_path

MESSAGES = "topic string, log_partition int, log_offset bigint, msg_key string, msg_ts timestamp, value string"
_ARROW = pa.schema([("topic", pa.string()), ("log_partition", pa.int32()), ("log_offset", pa.int64()), ("msg_key", pa.string()),
                    ("msg_ts", pa.timestamp("us", "UTC")), ("value", pa.string())])


@dataclass
class _Range(InputPartition):
    """Offsets ``first`` to before ``end`` in one file."""

    path: str
    first: int
    end: int


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


class _Reader(DataSourceStreamReader):
    """Next offsets by ``topic/partition``; a partition that is not named yet starts at its first message."""

    def __init__(self, folder: str):
        self.folder = folder
        self.files: dict[str, tuple[str, int, int]] = {}

    def _look(self) -> None:
        """Read the footers of files that were added since the last look."""
        system, folder = _opened(self.folder)
        loads = {f.path.rpartition("/")[0] for f in system.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True))
                 if f.path.endswith("/_COMMITTED")}
        for load in loads:
            for found in system.get_file_info(fs.FileSelector(load, recursive=True)):
                if found.path in self.files or not found.path.endswith(".parquet"):
                    continue
                parts = dict(p.split("=", 1) for p in found.path.removeprefix(load).split("/") if "=" in p)
                with system.open_input_file(found.path) as file:
                    footer = pq.ParquetFile(file).metadata
                at = footer.schema.names.index("log_offset")
                ranges = [footer.row_group(i).column(at).statistics for i in range(footer.num_row_groups)]
                if ranges:
                    self.files[found.path] = (f"{unquote(parts['of_topic'])}/{parts['of_partition']}", min(r.min for r in ranges), max(r.max for r in ranges) + 1)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        self._look()
        ends: dict[str, int] = {}
        for partition, _, end in self.files.values():
            ends[partition] = max(end, ends.get(partition, 0))
        return ends

    def partitions(self, start: dict, end: dict) -> list[_Range]:
        if not self.files:
            self._look()
        ranges = (_Range(path, max(first, start.get(partition, 0)), min(after, end.get(partition, 0)))
                  for path, (partition, first, after) in self.files.items())
        return [r for r in ranges if r.first < r.end]

    def read(self, partition: _Range) -> Iterator[pa.RecordBatch]:
        system, _ = _opened(self.folder)
        with system.open_input_file(partition.path) as file:
            for batch in pq.ParquetFile(file).iter_batches(batch_size=4096, columns=_ARROW.names):
                offset = batch.column("log_offset")
                batch = batch.filter(pc.and_(pc.greater_equal(offset, partition.first), pc.less(offset, partition.end)))
                if batch.num_rows:
                    yield pa.RecordBatch.from_arrays([_utc(batch.column(f.name)).cast(f.type) for f in _ARROW], schema=_ARROW)


def _utc(values: pa.Array) -> pa.Array:
    """Times that Spark writes without a zone are in UTC."""
    if pa.types.is_timestamp(values.type) and values.type.tz is None:
        return pc.assume_timezone(values.cast(pa.timestamp("us")), "UTC")
    return values


class LogFiles(DataSource):
    """``spark.readStream.format("log_files").load(folder)``"""

    @classmethod
    def name(cls) -> str:
        return "log_files"

    def schema(self) -> str:
        return MESSAGES

    def streamReader(self, schema) -> _Reader:
        return _Reader(self.options["path"])


def log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """All topics of the log in ``folder`` as a stream, with the columns of ``message_stream``."""
    spark.dataSource.register(LogFiles)
    return spark.readStream.format("log_files").load(folder)


def keep_messages(messages: DataFrame, folder: str) -> None:
    """Append the messages to the log in ``folder`` that come after those it holds.

    Each file has consecutive offsets of one partition. A load that breaks off is not read and is
    loaded again the next time.
    """
    spark = messages.sparkSession
    held = [(*key.rsplit("/", 1), end) for key, end in _Reader(folder).latestOffset().items()]
    ends = spark.createDataFrame([(topic, int(partition), end) for topic, partition, end in held], "of_topic string, of_partition int, held bigint")
    # One row for each partition of the log.
    fresh = (messages.withColumns({"of_topic": F.col("topic"), "of_partition": F.col("log_partition")})
             .join(F.broadcast(ends), ["of_topic", "of_partition"], "left").where("held is null or log_offset >= held"))
    order = ["of_topic", "of_partition", "log_offset"]
    load = max(committed_epochs(spark, folder), default=-1) + 1
    (fresh.select("of_topic", "of_partition", *_ARROW.names).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("of_topic", "of_partition").parquet(epoch_path(folder, load)))
    commit_epoch(spark, folder, load)
