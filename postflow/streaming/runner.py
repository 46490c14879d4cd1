"""Running a streaming job to the end of the input there is."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from postflow.session import new_state_dir


class StreamRun:
    """Folders of one run of a streaming job, below the shared state root.

    ``checkpoint`` holds the query checkpoint (offsets, commits and operator state), ``out`` the
    sink and ``state`` any versioned snapshots. Passing the same ``root`` again restarts the job
    from its checkpoint, and it then reads what is new in its input.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = (root or new_state_dir(spark, job)).rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.out = f"{self.root}/out"
        self.state = f"{self.root}/state"
        self.rejects = f"{self.root}/rejects"

    def sub(self, name: str) -> str:
        return f"{self.root}/{name}"


def run_available(writer, name: str, checkpoint: str, spark: SparkSession, state_partitions: int | None = None,
                  interval_seconds: int | None = None, meanwhile: Callable[[], None] | None = None,
                  meanwhile_seconds: int = 2):
    """Start a query that processes everything available, one trigger group at a time, and wait.

    Stateful operators keep as many state partitions as ``spark.sql.shuffle.partitions`` had
    when the query first started (the checkpoint fixes it afterwards). The query starts with
    ``state_partitions`` (default: the cluster's default parallelism) and the session's own
    setting is restored right after, since a started query keeps its own copy of the settings.
    With ``interval_seconds`` the query goes on at that pace until someone stops it.
    ``meanwhile`` is called every ``meanwhile_seconds`` as long as the query runs.
    Scheduled runs of the same job pick up only new input: a standard incremental pattern.
    """
    parts = state_partitions or max(1, spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.shuffle.partitions": str(parts)}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        trigger = {"processingTime": f"{interval_seconds} seconds"} if interval_seconds else {"availableNow": True}
        query = writer.queryName(name).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    if meanwhile is None:
        query.awaitTermination()
    else:
        while not query.awaitTermination(meanwhile_seconds):
            meanwhile()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")
    return query
