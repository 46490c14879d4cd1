"""Idempotent sinks and versioned state for ``foreachBatch``.

``foreachBatch`` runs at least once per micro-batch, one micro-batch after the other. Every write here
targets a folder named after the micro-batch id (``epoch=<id>``) and replaces it; a marker file is added
last. Micro-batches up to the newest marked one are committed. Readers see those only, so a write that
broke off half-way is neither read nor taken for a finished one, and running a micro-batch again adds
nothing twice. The newest one is found by the names of the folders, without opening a file.

Of a versioned state only the newest versions are needed. ``Versions`` removes the older ones that it wrote
itself, so the number of files does not grow with the number of micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


_MARKER = "_COMMITTED"


def epoch_path(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/epoch={epoch}"


def _folder(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path in its terms."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def write_epoch(df: DataFrame, root: str, epoch: int, fmt: str = "parquet", **options) -> None:
    """Replace the output of micro-batch ``epoch`` under ``root``, then commit it."""
    df.write.mode("overwrite").format(fmt).options(**options).save(epoch_path(root, epoch))
    commit_epoch(df.sparkSession, root, epoch)


def commit_epoch(spark: SparkSession, root: str, epoch: int) -> None:
    """Record that the output of micro-batch ``epoch`` and of all before it is whole."""
    files, at = _folder(spark, f"{epoch_path(root, epoch)}/{_MARKER}")
    files.create(at, True).close()


def committed_epochs(spark: SparkSession, root: str) -> list[int]:
    """The micro-batches whose output under ``root`` is committed, in order."""
    files, at = _folder(spark, root)
    if not files.exists(at):
        return []
    names = [status.getPath().getName() for status in files.listStatus(at)]
    epochs = sorted(int(name.removeprefix("epoch=")) for name in names if name.startswith("epoch="))
    while epochs and not files.exists(_folder(spark, f"{epoch_path(root, epochs[-1])}/{_MARKER}")[1]):
        epochs.pop()
    return epochs


def epoch_exists(spark: SparkSession, root: str, epoch: int) -> bool:
    """True when micro-batch ``epoch`` has been written whole."""
    return epoch <= max(committed_epochs(spark, root), default=-1)


def read_epochs(spark: SparkSession, root: str, schema: str, fmt: str = "parquet", after: int = -1, **options) -> DataFrame:
    """All outputs under ``root`` of committed micro-batches later than ``after``, with an ``epoch`` column."""
    epochs = [epoch for epoch in committed_epochs(spark, root) if epoch > after]
    full = schema + ", epoch bigint"
    if not epochs:
        return spark.createDataFrame([], full)
    return (spark.read.format(fmt).schema(full).options(basePath=root, **options)
            .load([epoch_path(root, epoch) for epoch in epochs]))


def latest_version(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest committed snapshot, or the newest with epoch < ``before``; empty if there is none."""
    epochs = [e for e in committed_epochs(spark, root) if before is None or e < before]
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(epoch_path(root, epochs[-1]))


class Versions:
    """Snapshots of a state, of which this run keeps the newest ``keep``.

    Two are the least: a micro-batch that runs again starts from the version before its own. More give readers
    of an older version time to finish.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keep: int = 4):
        if keep < 2:
            raise ValueError("at least two versions must be kept")
        self.spark, self.root, self.schema, self.keep = spark, root, schema, keep
        self._own: list[int] = []

    def before(self, epoch: int) -> DataFrame:
        """The state that micro-batch ``epoch`` starts from."""
        return latest_version(self.spark, self.root, self.schema, before=epoch)

    def latest(self) -> DataFrame:
        return latest_version(self.spark, self.root, self.schema)

    def write(self, state: DataFrame, epoch: int) -> None:
        write_epoch(state, self.root, epoch)
        self._own.append(epoch)
        while len(self._own) > self.keep:
            files, at = _folder(self.spark, epoch_path(self.root, self._own.pop(0)))
            files.delete(at, True)


def drain(df: DataFrame) -> None:
    """Compute a micro-batch without keeping its rows.

    Used when a replayed micro-batch's output already exists: stateful operators upstream
    must still run so that their state store commits the version for this batch.
    """
    df.write.format("noop").mode("overwrite").save()
