"""WARC archives: round trips of small made-up pages, and archives that are damaged."""

import gzip
import hashlib
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postflow.llm.jobs import archived_pages
from postflow.llm.warc import CorruptArchive, mark_revisits, normalise_archives, read_index, read_records, write_archives

LONG = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
PAGES = [(1, "http://a/1", LONG), (2, "http://a/2 x\r\ny", "short"), (3, None, LONG), (4, "http://a/4", None), (5, "", ""), (6, "http://ä/6", "short"),
         (7, "http://a/7", LONG + "\n"), (8, "http://a/8", "x" * 3_000_000), (9, "http://a/9", LONG), (9, "http://a/9", LONG), (None, "http://a/0", LONG),
         (None, None, None), (10, "u", "y" * 999), (11, "u", "y" * 999), (12, "u", "y" * 1000), (13, "u", "y" * 1000)]


@pytest.fixture
def base(spark, tmp_path):
    def write(pages):
        # Extra columns whose names the library also uses for its own.
        rows = [(*page, "x", 7) for page in pages]
        spark.createDataFrame(rows, "page_id bigint, url string, html string, payload string, rank int").repartition(3).write.parquet(
            str(tmp_path / "pages.parquet"))
        return str(tmp_path)

    return write


def test_pages_come_back_from_their_archives(spark, base):
    keeper = {}
    for page_id, _, html in PAGES:
        if len((html or "").encode()) >= 1000:
            keeper[html] = max(keeper.get(html, -1), -1 if page_id is None else page_id)
    want = Counter()
    for page_id, _, html in PAGES:
        payload, kept = (html or "").encode(), keeper.get(html)
        revisit = kept is not None and kept != page_id
        want[page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", kept if revisit else None] += 1
    assert Counter(tuple(r) for r in archived_pages(spark, base(PAGES)).collect()) == want


def test_no_pages_make_no_records(spark, base):
    assert archived_pages(spark, base([])).collect() == []


def archives_of(spark, paths):
    return spark.createDataFrame([(str(p),) for p in paths], "archive string")


def test_every_record_is_a_gzip_member_at_its_place(spark, tmp_path):
    captures = mark_revisits(spark.createDataFrame([(f"urn:x:{i}", f"http://a/{i}", LONG if i % 3 else f"p{i}", i) for i in range(40)],
                                                   "record_id string, target_uri string, payload string, rank int")).coalesce(1)
    whole = write_archives(captures, f"file://{tmp_path}/whole", "2026-01-01T00:00:00Z")
    assert [r["n_records"] for r in whole.collect()] == [40]
    normalised = normalise_archives(whole, f"file://{tmp_path}/records").first()
    assert (normalised["n_records"], normalised["error"]) == (40, None)
    path = normalised["archive"].removeprefix("file://")
    data = open(path, "rb").read()
    lines = [json.loads(line) for line in open(f"{path}.index.json")]
    at = 0
    for line in lines:
        assert line["position"] == at
        record = gzip.decompress(data[at : at + line["length"]])
        assert record.startswith(b"WARC/1.1\r\n") and f"<{line['record_id']}>".encode() in record and record.endswith(b"\r\n\r\n")
        at += line["length"]
    assert at == len(data)
    # All members in a row are the archive as it was.
    assert gzip.decompress(data) == gzip.open(whole.first()["archive"].removeprefix("file://")).read()
    chosen = read_records(read_index(spark, f"file://{tmp_path}/records").where(F.col("record_id") == "urn:x:39")).collect()
    assert [(r["payload"], r["payload_bytes"], r["refers_to"]) for r in chosen] == [(b"p39", 3, None)]


def record(kind, body, length=None):
    """A record made up for the test."""
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{kind}>\r\nContent-Type: text/plain\r\n"
            f"content-length: {len(body) if length is None else length}\r\n\r\n{body}\r\n\r\n").encode()


def test_damaged_archives_keep_the_records_before_the_damage(spark, tmp_path):
    good = record("warcinfo", "software: none") + record("metadata", "a\r\n\r\nb")
    whole = gzip.compress(good + record("resource", " ".join(map(str, range(50_000)))), mtime=0)
    cases = {"good": gzip.compress(good), "short": whole[:-2000], "cut": gzip.compress(good + record("resource", "text", 50)), "none": b"",
             "noise": gzip.compress(good + b"noise\r\n"), "plain": b"not gzip at all", "members": gzip.compress(good[:100]) + gzip.compress(good[100:]),
             "number": gzip.compress(good + record("resource", "text", "x"))}
    for name, data in cases.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(data)
    found = normalise_archives(archives_of(spark, [tmp_path / f"{n}.warc.gz" for n in cases]), str(tmp_path / "out")).collect()
    by_name = {os.path.basename(r["archive"]).partition("-")[2].partition(".")[0]: r for r in found}
    assert {n: (r["n_records"], r["error"] is None) for n, r in by_name.items()} == {
        "good": (2, True), "short": (2, False), "cut": (2, False), "none": (0, True), "noise": (2, False), "plain": (0, False), "members": (2, True), "number": (2, False)}
    records = read_records(read_index(spark, str(tmp_path / "out"))).collect()
    assert Counter((r["record_type"], r["payload"]) for r in records) == {("warcinfo", b"software: none"): 6, ("metadata", b"a\r\n\r\nb"): 6}


def test_a_payload_that_changed_is_an_error(spark, tmp_path):
    body = "HTTP/1.1 200 OK\r\n\r\ntext"
    changed = record("response", body).replace(b"text/plain", b"application/http\r\nWARC-Payload-Digest: sha1:" + b"A" * 32)
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(changed))
    normalise_archives(archives_of(spark, [tmp_path / "a.warc.gz"]), str(tmp_path / "out"))
    with pytest.raises(Exception, match=CorruptArchive.__name__):
        read_records(read_index(spark, str(tmp_path / "out"))).collect()
