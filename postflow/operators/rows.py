"""Row-level helpers: projections, null and keyword filters, positional unions, slot pruning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import alnum_runs


def project_fields(df: DataFrame, derived: dict[str, Column], keep: list[str]) -> DataFrame:
    """Append computed fields while keeping the existing ones, then narrow to ``keep``."""
    return df.withColumns(derived).select(*keep)


def filter_not_null(df: DataFrame, fields: list[str]) -> DataFrame:
    """Drop rows where any chosen field is null; repeats stay."""
    return df.dropna(how="any", subset=list(fields))


def filter_keywords(df: DataFrame, text: str, keywords: list[str]) -> DataFrame:
    """Rows whose lower-cased text has an ASCII letter/digit run equal to a keyword.

    An empty keyword list applies no filter.
    """
    kw = [k.lower() for k in keywords]
    if not kw:
        return df
    return df.where(F.arrays_overlap(alnum_runs(text), F.array(*[F.lit(k) for k in kw])))


def filter_keyword_table(df: DataFrame, text: str, keywords: DataFrame, keyword_col: str = "keyword",
                         key: str | None = None) -> DataFrame:
    """As ``filter_keywords`` with keywords in a table of any size: a semi join on the tokens.

    ``key`` names a column that identifies a row, so that a row matching several keywords is
    kept once; without it every column identifies the row.
    """
    tokens = df.withColumn("_tok", F.explode(F.array_distinct(alnum_runs(text))))
    kw = keywords.select(F.lower(F.col(keyword_col)).alias("_tok")).distinct()
    matched = tokens.join(kw, "_tok", "left_semi").drop("_tok")
    return matched.dropDuplicates([key]) if key else matched.dropDuplicates()


def union_by_position(*frames: DataFrame) -> DataFrame:
    """Bag union by column position (inputs may name their columns differently)."""
    return reduce(lambda a, b: a.union(b), frames)


def drop_slots(slot_counts: DataFrame, slots: list[int], slot_col: str = "slot") -> DataFrame:
    """Remove the counts of the given slots; keys left without any slot disappear."""
    return slot_counts.where(~F.col(slot_col).isin(list(slots)))
