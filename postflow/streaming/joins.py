"""One-to-one join of any number of streams on a key, with a timeout.

A key's events are taken in event-time order; at equal times in the order of the inputs, then by value:

* an event opens a group if none is open;
* an event more than ``timeout_seconds`` after the opening drops the group and opens a new one;
* any other event joins the group, or is ignored if the group has one of its input;
* a group with an event of every input is complete: it gives one row and closes.

As the inputs run apart, events wait until the time of all inputs has passed them, see ``HeldRows``. A group that is still
open waits as well, also between runs, and completes when its missing event comes. Each micro-batch takes the
events of a key in one go, so the cost follows the events and not the number of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.streaming.held import HeldRows, run_held
from postflow.streaming.runner import StreamRun
from postflow.streaming.sinks import epoch_exists, read_epochs, write_epoch

#: ``number`` orders events before ``value`` does, for values that are numbers.
_EVENT = "at_us bigint, input int, number bigint, value string"
GROUPS = "key string, opened_at timestamp, completed_at timestamp, vals array<string>"
_FIELDS = ("at_us", "input", "number", "value")
_FOREVER = (1 << 63) - 1
_MATCHED = pa.schema([("key", pa.string()), ("at_us", pa.int64()), ("input", pa.int32()), ("number", pa.int64()), ("value", pa.string()),
                      ("opened_us", pa.int64()), ("completed_us", pa.int64()), ("vals", pa.list_(pa.string()))])

Event = tuple[int, int, int | None, str | None]


def event_stream(stream: DataFrame, key: str, at: str, value: Column, number: Column | None = None) -> DataFrame:
    """One input of the join: its key, event time and the value to hand on."""
    number = F.lit(None) if number is None else number
    return stream.select(F.col(key).cast("string").alias("key"), F.unix_micros(at).alias("at_us"),
                         number.cast("bigint").alias("number"), value.cast("string").alias("value"))


def _order(event: Event) -> tuple:
    at, source, number, value = event
    return at, source, number is not None, number or 0, value is not None, value or ""


def match_events(events: Iterable[Event], until_us: int, inputs: int, timeout_us: int) -> tuple[list[tuple[int, int, list]], list[Event]]:
    """Groups that events up to ``until_us`` complete (opened, completed, values), and the events to keep."""
    complete, group, waiting = [], {}, sorted(events, key=_order)
    opened, done = 0, 0
    for event in waiting:
        at, source, _, value = event
        if at > until_us:
            break
        done += 1
        if group and at > opened + timeout_us:
            group = {}
        if not group:
            opened = at
        group.setdefault(source, event)
        if len(group) == inputs:
            complete.append((opened, at, [group[i][3] for i in range(inputs)]))
            group = {}
    if group and opened + timeout_us < until_us:  # whatever comes next is too late for it
        group = {}
    return complete, [*group.values(), *waiting[done:]]


def _match(inputs: int, timeout_us: int, until_us: int, distinct: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Match events that come sorted by key; gives the complete groups and, with null ``vals``, the events to keep."""

    def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("key", *_FIELDS)))

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for key, rows in groupby(rows_of(batches), itemgetter(0)):
            events = (row[1:] for row in rows)
            complete, kept = match_events(set(events) if distinct else events, until_us, inputs, timeout_us)
            out += [(key, None, None, None, None, *group) for group in complete]
            out += [(key, *event, None, None, None) for event in kept]
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _MATCHED)], schema=_MATCHED)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _MATCHED)], schema=_MATCHED)

    return match


def match_keys(events: DataFrame, inputs: int, timeout_seconds: int, distinct: bool = False, until_us: int = _FOREVER) -> DataFrame:
    """Groups that the events of each key complete up to ``until_us``, and the events that may still complete one."""
    return (events.repartition("key").sortWithinPartitions("key")
            .mapInArrow(_match(inputs, timeout_seconds * 1_000_000, until_us, distinct), f"key string, {_EVENT}, opened_us bigint, completed_us bigint, vals array<string>"))


def groups_of(matched: DataFrame) -> DataFrame:
    """The complete groups among the rows of ``match_keys``."""
    return matched.where("vals is not null").select("key", F.timestamp_micros("opened_us").alias("opened_at"),
                                                    F.timestamp_micros("completed_us").alias("completed_at"), "vals")


def one_to_one(streams: list[DataFrame], timeout_seconds: int, distinct: bool = False, lateness_seconds: int = 0,
               run: StreamRun | None = None, name: str = "one_to_one") -> DataFrame:
    """Bring the join of ``event_stream`` inputs up to date and return all its groups, those of waiting events included.

    A group is written once its last event is certain. With ``distinct`` equal events count once. Null keys are one key.
    """
    if len(streams) < 2:
        raise ValueError("a join needs at least two inputs")
    if timeout_seconds < 0:
        raise ValueError("the timeout must not be negative")
    spark = streams[0].sparkSession
    run = run or StreamRun(spark, name)
    held = HeldRows(spark, run.checkpoint, "events", f"key string, {_EVENT}", lateness_seconds, len(streams))

    def publish(batch: DataFrame, epoch: int) -> None:
        if epoch_exists(spark, run.out, epoch):
            return
        before, now = held.advance(batch, epoch)
        events = batch.where(F.col("at_us") > before).unionByName(held.rows.before(epoch))
        matched = match_keys(events, len(streams), timeout_seconds, distinct, now).persist()
        held.rows.write(matched.where("vals is null").select("key", *_FIELDS), epoch)
        write_epoch(groups_of(matched), run.out, epoch)
        matched.unpersist()

    events = reduce(DataFrame.unionByName, (s.withColumn("input", F.lit(i)) for i, s in enumerate(streams)))
    run_held(events.writeStream.foreachBatch(publish), name, run.checkpoint, spark)
    waiting = groups_of(match_keys(held.rows.latest(), len(streams), timeout_seconds, distinct))
    return read_epochs(spark, run.out, GROUPS).drop("epoch").unionByName(waiting)
