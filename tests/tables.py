"""Write small hand-made tables as a dataset folder, so jobs can run on them unchanged."""

from __future__ import annotations

import datetime as dt
import json
import os

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 4, tzinfo=UTC)


def write_tables(spark, folder, tables: dict) -> str:
    """``tables`` maps a table name to (rows, DDL schema); returns the folder."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(str(folder), f"{name}.parquet"))
    return str(folder)


def post(post_id, user, tags, created_ms=None, text=None):
    """A post message as JSON text; ``user`` None leaves the user out, tags None leaves entities out."""
    doc = {"id": post_id}
    if created_ms is not None:
        doc["created_at"] = created_ms
    if text is not None:
        doc["text"] = text
    if user is not None:
        doc["user"] = {"screen_name": user}
    if tags is not None:
        doc["entities"] = {"hashtags": [{"text": t} for t in tags]}
    return json.dumps(doc)


LOG_SCHEMA = "topic string, log_partition int, log_offset bigint, msg_key string, msg_ts timestamp, value string"
STOP_SCHEMA = "line_no int, word string"
REQUEST_SCHEMA = "request_id bigint, args string, requested_at timestamp"
