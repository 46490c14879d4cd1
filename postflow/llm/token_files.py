"""Binary token files: whole texts as entropy-coded token ids in document order.

Documents are put in ascending order of ``doc_id`` (nulls first, repeated ids in order of a text
hash), tokenised and written as rows of one binary segment each (see :mod:`postflow.llm.rans`)
with the ids and token counts of its documents. Each row decodes on its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm import rans
from postflow.llm.storage import partitions, text_slices
from postflow.llm.tokens import encoder

#: Ids after which a segment is closed; a document is never split, so a long one may exceed it.
SEGMENT_IDS = 1 << 21

_SEGMENTS = "part int, segment int, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, data binary"
_DOCUMENTS = "part int, segment int, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) below ``path`` in document order.

    Every text is encoded whole and followed by ``end_id``; a null text is empty.
    """

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            ids = np.concatenate([ids for _, _, ids in held])
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)], pa.int64()),
                pa.array([[d for docs_, _, _ in held for d in docs_]], pa.list_(pa.int64())),
                pa.array([np.concatenate([n for _, n, _ in held])], pa.list_(pa.int64())),
                pa.array([rans.encode(ids)], pa.binary())],
                names=["part", "segment", "n_ids", "doc_ids", "lengths", "data"])

        for batch in text_slices(batches):
            ids, bounds = encoder(tokenizer_file).encode_ended(batch.column("text"), end_id)
            held.append((batch.column("doc_id").to_pylist(), np.diff(bounds), ids))
            if sum(len(ids) for _, _, ids in held) >= SEGMENT_IDS:
                yield close()
                number, held = number + 1, []
        if held:
            yield close()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (docs.select("doc_id", "text")
     .repartitionByRange(partitions(docs.sparkSession), *order)
     .sortWithinPartitions(*order)
     .mapInArrow(segments, _SEGMENTS)
     .write.option("compression", "uncompressed").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files to one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    (of its ids as little-endian unsigned 32-bit integers).
    """

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                part, segment, doc_ids, lengths, data = (row.column(c)[0] for c in (
                    "part", "segment", "doc_ids", "lengths", "data"))
                ids = rans.decode(data.as_py())
                lengths = np.asarray(lengths.values)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - n : end]) for end, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(part, len(lengths)), pa.repeat(segment, len(lengths)), doc_ids.values,
                    pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["part", "segment", "doc_id", "place", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(path)
    # Ids before each segment: totals of whole parts (a row per writing task), then within the part.
    sizes = files.select("part", "segment", "n_ids")
    parts = (sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(
                 Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("part_start")))
    firsts = (sizes.withColumn("in_part", F.coalesce(F.sum("n_ids").over(
        Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("in_part")).alias("first")))
    return (files.select("part", "segment", "doc_ids", "lengths", "data").mapInArrow(documents, _DOCUMENTS)
            .join(firsts, ["part", "segment"])
            .select("doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"))
