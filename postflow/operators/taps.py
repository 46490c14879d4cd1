"""Labelled taps that print a bounded number of rows or all of them, and delimited text files."""

from __future__ import annotations

import bz2
from collections.abc import Iterable, Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postflow.operators.extend import escape_line

#: How delimited files are written and read: spaces at the ends of a value stay.
DELIMITED = {"sep": ",", "nullValue": "\\N",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def tap(df: DataFrame, name: str, max_rows: int = 20) -> DataFrame:
    """Print at most ``max_rows`` rows under a label (only those are computed) and return ``df``."""
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    print(f"--- {name} (at most {max_rows} rows)")
    df.show(max_rows, truncate=80)
    return df


def delimited_lines(df: DataFrame) -> DataFrame:
    """Make every text field safe for one line: backslashes and line breaks become escapes."""
    return df.select(*[escape_line(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema])


def _packed_lines(rows: Iterable[Row]) -> Iterator[bytes]:
    """The rows as lines of text, compressed together: text shrinks several times more than row by row."""
    yield bz2.compress("".join("\t".join(map(str, row)) + "\n" for row in rows).encode())


def print_all(df: DataFrame, name: str, rows_at_a_time: int = 10_000) -> None:
    """Print every row, whole and on a line of its own, under a label.

    However many rows there are, only about ``rows_at_a_time`` of them are on the driver at once. They travel compressed.
    ``df`` is read twice, so it should be a stored table. Nothing is printed if it is empty.
    """
    n = df.count()
    if n:
        print(f"--- {name} ({n} rows)")
        parts = delimited_lines(df).repartition(-(-n // rows_at_a_time)).rdd.mapPartitions(_packed_lines)
        parts = parts.persist(StorageLevel.MEMORY_AND_DISK)
        parts.count()  # all tasks compress at once; the parts are then fetched one by one
        for lines in parts.toLocalIterator():
            print(bz2.decompress(lines).decode(), end="")
        parts.unpersist()


def records_per_file(df: DataFrame, file_bytes: int) -> int:
    """Rows that fill about ``file_bytes`` of delimited text, from the average line length."""
    widths = sum(F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns)
    return max(1, int(file_bytes // (df.agg(F.avg(widths + F.lit(len(df.columns)))).first()[0] or 32.0)))


def write_delimited(df: DataFrame, fields: list[str], path: str, sep: str = ",", file_bytes: int = 100_000,
                    mode: str = "append") -> None:
    """Append the chosen fields as delimited text files that roll at about ``file_bytes``."""
    rows = delimited_lines(df.select(*fields))
    (rows.write.mode(mode).options(**{**DELIMITED, "sep": sep}).option("maxRecordsPerFile", records_per_file(rows, file_bytes))
     .csv(path))
