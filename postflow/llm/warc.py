"""WARC archives of web pages: written, brought into a form that can be read at any record, and read.

Some crawlers compress a whole archive as one gzip stream, which can only be read from its start.
``normalise_archives`` inflates such a stream once, writes every record as a gzip member of its own and
lists the members in an index beside the archive, so that ``read_records`` can start anywhere.

Archives lie in any file system that Arrow can open by address (local or mounted folders, HDFS, S3,
GCS). A task writes under a name of its own and renames the file when it is complete; a task that runs
twice replaces its file by an equal one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.storage import stored

#: Payloads from this size on are stored once; smaller ones are not worth a reference.
REVISIT_BYTES = 1000
#: Bytes of an archive that one reading task takes at a time, and of a record copied in one step.
RANGE_BYTES, COPY_BYTES = 8 << 20, 1 << 20
#: Compression of single records.
LEVEL = 4

INDEX = ("archive string, position bigint, length bigint, record_id string, record_type string, target_uri string, "
         "date string, payload_digest string, refers_to string")
RECORDS = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
           "payload_bytes bigint, payload_digest string, payload binary")
_WRITTEN = "archive string, n_records bigint, error string"


class CorruptArchive(ValueError):
    """An archive that does not hold what its headers say."""


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


@contextmanager
def _new_file(path: str) -> Iterator[BinaryIO]:
    """A file that gets its name once it is complete."""
    system, name = _located(path)
    folder, _, last = name.rpartition("/")
    system.create_dir(folder, recursive=True)
    own = f"{folder}/.{last}.{uuid.uuid4().hex}"
    with system.open_output_stream(own) as out:
        yield out
    system.move(own, name)


def _headers(lines: Iterable[tuple[str, str | None]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines if value is not None).encode()


def _digest_label(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _digest_hex(label: str | None) -> str | None:
    """The SHA-1 of a digest label; null for other algorithms."""
    algorithm, _, value = (label or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def _record(record_id: str, target: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response, or a revisit without its payload, as HTTP messages in WARC/1.1."""
    response = refers_to is None
    block = (b"HTTP/1.1 200 OK\r\n" + _headers([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))])
             + b"\r\n" + payload * response)
    head = _headers([
        ("WARC-Type", "response" if response else "revisit"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date),
        ("WARC-Target-URI", None if target is None else quote(target, safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Payload-Digest", _digest_label(hashlib.sha1(payload).digest())),
        ("WARC-Refers-To", refers_to and f"<{refers_to}>"),
        ("WARC-Profile", None if response else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))])
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def mark_revisits(captures: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: the ``record_id`` of the capture that keeps the payload of this one, or null.

    ``captures`` has ``record_id``, ``rank`` and ``payload`` (a string, null for an empty one). Of captures with equal payloads of
    at least ``least`` bytes the one of the greatest ``rank`` keeps it (nulls are least; if several have that rank, the
    greatest id, and every row with this id).
    """
    digest = F.struct(F.sha1(F.col("payload").cast("binary")).alias("sha1"), F.octet_length("payload").alias("bytes"))
    captures = captures.withColumn("digest", digest)
    kept = (captures.where(F.col("digest.bytes") >= least).groupBy("digest")
            .agg(F.max(F.struct("rank", "record_id")).alias("keeper"), F.count("*").alias("copies"))
            .where("copies > 1").select(F.col("digest").alias("of"), F.col("keeper.record_id").alias("keeper")))
    return (captures.join(kept, F.col("digest") == F.col("of"), "left")
            .withColumn("refers_to", F.when(F.col("keeper") != F.col("record_id"), F.col("keeper"))).drop("digest", "of", "keeper"))


def write_archives(captures: DataFrame, path: str, date: str) -> DataFrame:
    """Write ``captures`` as WARC archives, each a single gzip stream, one for each partition.

    ``captures`` has ``record_id`` (an URI), ``target_uri``, ``payload`` (a string, null for an empty one) and ``refers_to`` (null
    for a response). ``date`` is their WARC-Date. Returns the archives with their number of records.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, n = f"{path.rstrip('/')}/part-{TaskContext.get().partitionId():05d}.warc.gz", 0
        with _new_file(archive) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as packed:
            for batch in batches:
                for record_id, target, payload, refers_to in zip(*(batch.column(c) for c in ("record_id", "target_uri", "payload", "refers_to"))):
                    packed.write(_record(record_id.as_py(), target.as_py(), (payload.as_py() or "").encode(), refers_to.as_py(), date))
                    n += 1
        yield pa.RecordBatch.from_pylist([{"archive": archive, "n_records": n, "error": None}], pa.schema(
            [("archive", pa.string()), ("n_records", pa.int64()), ("error", pa.string())]))

    return stored(captures.select("record_id", "target_uri", "payload", "refers_to").mapInArrow(write, _WRITTEN), "archives-written")


def _read_headers(stream: BinaryIO, first: bytes) -> tuple[bytes, dict[str, str]]:
    """The header lines that follow ``first``, as they are and by lower-case name."""
    raw, found, line = [first], {}, b""
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise CorruptArchive("the archive ends inside a header")
        raw.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return b"".join([*raw, line]), found


def _members(stream: BinaryIO, out: BinaryIO) -> Iterator[dict]:
    """Copy each record of an inflated archive to a gzip member of its own; yields index lines."""
    position = 0
    while first := stream.readline():
        if first in (b"\r\n", b"\n"):  # the lines between records
            continue
        if not first.startswith(b"WARC/"):
            raise CorruptArchive("a record does not begin with its version")
        head, fields = _read_headers(stream, first)
        left = int(fields.get("content-length", "-1"))
        if left < 0:
            raise CorruptArchive("a record has no length")
        packer = zlib.compressobj(LEVEL, wbits=31)
        member = [packer.compress(head)]
        while left:
            if not (part := stream.read(min(left, COPY_BYTES))):
                raise CorruptArchive("the archive ends inside a record")
            left -= len(part)
            member.append(packer.compress(part))
        member.append(packer.compress(b"\r\n\r\n") + packer.flush())
        # Only complete records reach the new archive.
        length = sum(map(out.write, member))
        yield {"position": position, "length": length, "record_id": fields.get("warc-record-id", "").strip("<>"),
               "record_type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
               "payload_digest": _digest_hex(fields.get("warc-payload-digest")), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
        position += length


def normalise_archives(archives: DataFrame, path: str) -> DataFrame:
    """Rewrite gzip archives with a member for each record, and an index beside each.

    ``archives`` has a column ``archive`` with the addresses. Each is inflated once; a task
    holds one compressed record. Returns ``archive`` (the new address), ``n_records`` and ``error``: what ended an
    archive that is damaged. The records before the damage are kept.
    """

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("archive").to_pylist():
                # Archives of the same name from different folders must not meet.
                name = f"{hashlib.sha1(source.encode()).hexdigest()[:12]}-{source.rpartition('/')[2]}"
                target, error, n = f"{path.rstrip('/')}/{name}", None, 0
                system, at = _located(source)
                with system.open_input_file(at) as packed, gzip.GzipFile(fileobj=packed) as stream, \
                        _new_file(target) as out, _new_file(f"{target}.index.json") as index:
                    try:
                        for line in _members(stream, out):
                            index.write((json.dumps({"archive": target} | line) + "\n").encode())
                            n += 1
                    except (CorruptArchive, EOFError, zlib.error, gzip.BadGzipFile, ValueError) as e:
                        error = str(e) or type(e).__name__
                yield pa.RecordBatch.from_pylist([{"archive": target, "n_records": n, "error": error}], pa.schema(
                    [("archive", pa.string()), ("n_records", pa.int64()), ("error", pa.string())]))

    system, folder = _located(path)
    system.create_dir(folder, recursive=True)
    archives = archives.select("archive").repartition(max(1, archives.count()))
    return stored(archives.mapInArrow(rewrite, _WRITTEN), "archives-normalised")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The records that the indexes of normalised archives below ``path`` list."""
    return spark.read.schema(INDEX).option("pathGlobFilter", "*.index.json").json(path)


def _payload(record: bytes) -> tuple[int | None, bytes]:
    """The payload of a record, after the length that its HTTP headers state; other blocks are payloads themselves."""
    stream = io.BytesIO(record)
    _, fields = _read_headers(stream, stream.readline())
    if not fields.get("content-type", "").startswith("application/http"):
        return None, stream.read(int(fields["content-length"]))
    block = io.BytesIO(stream.read(int(fields["content-length"])))
    _, fields = _read_headers(block, block.readline())
    return (int(fields["content-length"]) if "content-length" in fields else None), block.read()


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists, or any selection of its rows, in parallel.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``date``, ``refers_to``, ``payload_bytes``, ``payload_digest`` (SHA-1 in lower-case hex)
    and ``payload``, which is null for a revisit; its size and digest are those of the payload it refers to. A payload
    that does not have the digest of its header is an error. The payload of an HTTP message is its body as it was sent.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.string()) for c in ("record_id", "record_type", "target_uri", "date", "refers_to")]
                           + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for archive, members in zip(batch.column("archive").to_pylist(), batch.column("members").to_pylist()):
                system, at = _located(archive)
                rows, held = [], 0
                with system.open_input_file(at) as opened, io.BufferedReader(opened, COPY_BYTES) as file:
                    for member in members:
                        file.seek(member["position"])
                        size, payload = _payload(gzip.decompress(file.read(member["length"])))
                        digest = member["payload_digest"]
                        if member["record_type"] == "revisit":
                            payload = None
                        else:
                            size, found = len(payload), hashlib.sha1(payload).hexdigest()
                            if digest not in (None, found):
                                raise CorruptArchive(f"{archive} at {member['position']}: the payload does not match its digest")
                            digest = found
                        rows.append({k: member[k] for k in schema.names[:5]} | {"payload_bytes": size, "payload_digest": digest, "payload": payload})
                        held += len(payload or b"")
                        if held >= COPY_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    member = F.struct("position", *(c for c in index.columns if c not in ("archive", "position")))
    ranges = index.groupBy("archive", F.floor(F.col("position") / RANGE_BYTES).alias("range")).agg(F.sort_array(F.collect_list(member)).alias("members"))
    return ranges.select("archive", "members").mapInArrow(read, RECORDS)
