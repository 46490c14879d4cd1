"""Jobs that run user code: a row-to-rows function and a program in another language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.extend import flat_map, pipe_records
from postflow.sources.sentences import distinct_sentences
from postflow.sources.tables import read_table


class SentencePieces:
    """User code: one row per non-empty space-separated piece, with its position and length."""

    def eval(self, sentence):
        if sentence is None:
            return
        pos = 0
        for piece in sentence.split(" "):
            if piece:
                yield pos, piece, len(piece)
                pos += 1


def user_flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """sentence_id, pos, word, n_chars: the sentences turned into word rows by user code."""
    s = distinct_sentences(read_table(spark, base_dir, "sentences")).select("sentence_id", "sentence")
    return flat_map(spark, s, SentencePieces, "pos int, word string, n_chars int", ["sentence"],
                    "sentence_pieces", ["sentence_id"])


USER_FLAT_MAP_SQL = """
WITH s AS (SELECT DISTINCT sentence_id, sentence FROM sentences WHERE sentence IS NOT NULL),
p AS (SELECT sentence_id, unnest(string_split(sentence, ' ')) AS word,
             generate_subscripts(string_split(sentence, ' '), 1) AS i FROM s),
w AS (SELECT sentence_id, word, i FROM p WHERE word <> '')
SELECT sentence_id, CAST(row_number() OVER (PARTITION BY sentence_id ORDER BY i) - 1 AS INTEGER) AS pos, word,
       CAST(length(word) AS INTEGER) AS n_chars FROM w"""

# An awk program: for each "id<TAB>text" line, print the id and the number of pieces of the
# text split on single spaces (an empty text is one piece).
AWK_COUNT_PIECES = ["awk", "-F", "\t", "{ n = split($2, parts, \"[ ]\"); if (n == 0) n = 1; print $1 \"\\t\" n }"]


def user_external_transform(spark: SparkSession, base_dir: str, command=None) -> DataFrame:
    """sentence_id, pieces: rows piped through an external program (awk by default)."""
    s = distinct_sentences(read_table(spark, base_dir, "sentences")).where(F.col("sentence").isNotNull())
    return pipe_records(spark, s, ["sentence_id", "sentence"], command or AWK_COUNT_PIECES,
                        "sentence_id long, pieces int")


USER_EXTERNAL_TRANSFORM_SQL = """
WITH s AS (SELECT DISTINCT sentence_id, sentence FROM sentences WHERE sentence IS NOT NULL)
SELECT sentence_id, CAST(len(string_split(sentence, ' ')) AS INTEGER) AS pieces FROM s"""
