"""Session settings and the shared state folder used for checkpoints and snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC time, adaptive execution with skew-join splitting,
# and Arrow for the few pandas-backed operators.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "postflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (time zone above all)."""
    for k, v in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # static settings cannot change on a running session
            pass


def state_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, index snapshots and other durable state live below it, so that
    a job survives the loss of any executor. The folder must be on storage every node can
    reach; it is never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder for checkpoints and state")
    return root.rstrip("/")


def new_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared state root."""
    return f"{state_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared state root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{state_root(spark)}/rdd-checkpoints")


def computed_once(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep its rows below the shared state root, for plans that use it several times."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def dealt_once(df: DataFrame, key: str) -> DataFrame:
    """``computed_once`` with the rows dealt and sorted by ``key``: joins of such tables on their keys need no shuffle.

    Adaptive plans do not tell how their rows are dealt, so this one is fixed.
    """
    spark = df.sparkSession
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return computed_once(df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), key).sortWithinPartitions(key))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
