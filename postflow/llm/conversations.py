"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

``place_turns`` puts the turns in order, ``plan_repairs`` finds the faults of each conversation and its cheapest
edits, ``repaired_turns`` applies them and ``conversation_digests`` sums the result up. Turns are taken by ``turn``,
nulls first, and those of the same number by role and text. A null role or text counts as empty, a
null ``conv_id`` as one conversation, and other columns do not matter.

A conversation may hold many of all turns. Its turns are spread over tasks, and only a letter for each comes
together to find the edits; the digest alone reads its texts in one task, one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.edits import INITIALS, cheapest_edits, kept_turns, out_of_order, short_edits, turn_code
from postflow.llm.places import place_in_groups
from postflow.llm.storage import partitions, stored, wider_schema

#: White space that does not count as text: the space and U+0009 to U+000D.
SPACE = " \t\n\v\f\r"
#: Letters gathered into one string at a time, and rows handed on at a time.
_BLOCK, _ROWS = 4096, 1 << 14
#: Conversations of up to so many turns are looked up among those already repaired.
_SHORT = 16

_LETTERS = "".join(turn_code(initial, fault) for initial in range(len(INITIALS) + 1) for fault in range(3))


def place_turns(turns: DataFrame) -> DataFrame:
    """Store the turns (``conv_id``, ``turn``, ``role``, ``text``) with their ``place`` in the conversation."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = turns.withColumns({"begin": F.substring("text", 1, 64), "hash": F.xxhash64("text")})
    return place_in_groups(keyed, "conv_id", ["turn", "role", "begin", "hash"], "conversation-turns").drop("begin", "hash")


def _faults(placed: DataFrame) -> DataFrame:
    """The first fault of each turn: no text, said before in the conversation, or no mark at its end."""
    inner = F.rtrim("text", F.lit(SPACE))
    said = F.struct("conv_id", F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    rows = placed.select("conv_id", "turn", "place", said.alias("said"), (inner == "").alias("blank"),
                         (~F.right(inner, F.lit(1)).isin(".", "!", "?")).alias("open"),
                         F.when(F.col("role") == "", 0).otherwise(F.instr(F.lit(INITIALS), F.substring("role", 1, 1))).alias("initial"))
    repeated = (rows.groupBy("said").agg(F.min("place").alias("first"), F.count("*").alias("times"))
                .where("times > 1").select(F.col("said").alias("of"), "first"))
    rows = rows.join(repeated, F.col("said") == F.col("of"), "left")
    again = ~F.col("blank") & F.coalesce(F.col("place") > F.col("first"), F.lit(False))
    rows = rows.withColumn("duplicate", again).withColumn("truncated", ~F.col("blank") & ~F.col("duplicate") & F.col("open"))
    fault = F.when(F.col("blank") | F.col("duplicate"), 2).when(F.col("truncated"), 1).otherwise(0)
    letter = F.substring(F.lit(_LETTERS), (F.col("initial") + 3) % 4 * 3 + fault + 1, F.lit(1))
    return rows.select("conv_id", "turn", "place", "blank", "duplicate", "truncated", letter.alias("letter"))


def plan_repairs(placed: DataFrame) -> DataFrame:
    """The faults of each conversation of ``place_turns`` and its cheapest edits, stored.

    Returns ``conv_id``; ``gaps``, the numbers missing between its first and last turn; ``blank``, ``duplicate`` and ``truncated``
    turns; ``illegal``, how often a role follows one that it may not follow; the ``cost`` of the repair; ``audit``, a letter for each
    edit (see ``postflow.llm.edits``); and ``codes``, a letter for each turn.
    """
    rows = _faults(placed)
    join = lambda parts: F.array_join(F.transform(F.sort_array(F.collect_list(parts)), lambda part: part["letters"]), "")
    codes = (rows.groupBy("conv_id", F.floor(F.col("place") / _BLOCK).alias("block"))
             .agg(join(F.struct("place", F.col("letter").alias("letters"))).alias("letters"),
                  *(F.sum(F.col(c).cast("bigint")).alias(c) for c in ("blank", "duplicate", "truncated")))
             .groupBy("conv_id").agg(join(F.struct("block", "letters")).alias("codes"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated"))))
    # One row for each number first, so that a long conversation is counted in many tasks.
    numbers = (rows.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id")
               .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
               .select(F.struct("conv_id").alias("of"), "gaps"))
    found = codes.join(numbers, F.struct("conv_id") == F.col("of")).drop("of")
    columns = found.columns

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("codes").to_pylist()
            edits = [short_edits(c) if len(c) <= _SHORT else cheapest_edits(c) for c in codes]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array([out_of_order(c) for c in codes], pa.int64()),
                 pa.array([cost for cost, _ in edits], pa.int64()), pa.array([audit for _, audit in edits], pa.string())],
                names=[*columns, "illegal", "cost", "audit"])

    return stored(found.mapInArrow(repair, wider_schema(found, illegal="bigint", cost="bigint", audit="string")), "conversation-plans")


def repaired_turns(placed: DataFrame, plans: DataFrame) -> DataFrame:
    """Apply the edits of ``plan_repairs`` to the turns of ``place_turns``.

    Returns ``conv_id``, ``position`` (0, 1, 2, ...), ``role``, ``text``, ``turn`` (null for an inserted turn) and ``edit``.
    """
    def edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []

            def taken() -> pa.RecordBatch:
                which, *values = zip(*rows)
                rows.clear()
                return pa.RecordBatch.from_arrays(
                    [batch.column("conv_id").take(pa.array(which)), *(pa.array(v, t) for v, t in zip(values, types))], names=names)

            for i, (codes, audit) in enumerate(zip(batch.column("codes").to_pylist(), batch.column("audit").to_pylist())):
                for position, turn in enumerate(kept_turns(codes, audit)):
                    rows.append((i, position, *turn))
                    if len(rows) == _ROWS:
                        yield taken()
            if rows:
                yield taken()

    names, types = ["conv_id", "position", "place", "edit", "new_role"], [pa.int64(), pa.int64(), pa.string(), pa.string()]
    plans = plans.select("conv_id", "codes", "audit")
    chosen = plans.mapInArrow(edits, wider_schema(plans.select("conv_id"), position="bigint", place="bigint", edit="string", new_role="string"))
    own = placed.select(F.struct("conv_id", "place").alias("of"), "turn", "role", "text")
    return (chosen.join(own, F.struct("conv_id", "place") == F.col("of"), "left")
            .select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "turn", "edit"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the turns of each conversation, as lines of role, colon and text in order of ``position``.

    The texts of a conversation pass through one task, as each digest goes on from the text before; they
    are never held together.
    """

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([last, pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

        for batch in batches:
            ended = []
            for conv_id, line in zip(batch.column("conv_id"), batch.column("line").to_pylist()):
                if last is not None and conv_id.as_py() == last[0].as_py():
                    digest.update(b"\n")
                else:
                    if last is not None:
                        ended.append(row())
                    last, digest = pa.array([conv_id.as_py()], conv_id.type), hashlib.sha256()
                digest.update(line.encode())
            yield from ended
        if last is not None:
            yield row()

    lines = turns.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    schema = wider_schema(turns.select("conv_id"), sha256="string")
    return (lines.repartition(partitions(turns.sparkSession), "conv_id").sortWithinPartitions("conv_id", "position")
            .mapInArrow(digests, schema))
