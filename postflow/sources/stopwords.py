"""Stop-word lists read from a table of raw file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postflow.functions.text import clean_stop_entry


def stop_entries(stop_words: DataFrame, column: str = "word") -> DataFrame:
    """Distinct entries of a stop-word file: each line without a leading BOM and trailing CR.

    Entries are not normalised further, so ``she'll`` never bans ``shell``.
    """
    return stop_words.select(clean_stop_entry(column).alias("entry")).dropDuplicates(["entry"])
