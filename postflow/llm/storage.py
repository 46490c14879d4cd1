"""Reading documents and keeping intermediate tables where every node can read them."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from postflow.session import new_state_dir

#: Rows that Spark hands to a Python worker at a time while a table is stored. Its default suits
#: narrow rows; whole documents fill much memory on both sides.
BATCH_ROWS = 1000
#: Text handed to one vectorised step at a time.
SLICE_BYTES = 4 << 20


def stored(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Write a table below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a re-read, not the work before it. The files stay
    until the user clears the folder, as results may still read them.
    """
    spark, key = df.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch"
    path, before = new_state_dir(spark, job), spark.conf.get(key)
    spark.conf.set(key, str(BATCH_ROWS))
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.set(key, before)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES, rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text, or a single row.

    ``rows`` bounds the rows of a slice, for steps that need a wide matrix row for each.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and (held + size > limit or i - start == rows):
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
        # Workers live on after a task; what this batch took goes back to the system.
        del batch
        pa.default_memory_pool().release_unused()


def wider_schema(df: DataFrame, **types: str) -> StructType:
    """The schema of ``df`` with more columns, given as name and type."""
    return StructType([*df.schema.fields, *(StructField(name, DataType.fromDDL(t)) for name, t in types.items())])


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_keys() -> list[Column]:
    """Two hashes that together name a document row, also where ids repeat or are null."""
    return [F.xxhash64("doc_id", "text").alias("row_key"), F.xxhash64("text").alias("text_key")]
