"""Text column functions.

Every function returns a native Spark ``Column`` so that it runs inside whole-stage code
generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Java's String.trim removes and that count as blank: U+0000 .. U+0020.
_CONTROL_OR_SPACE = r"[\x00-\x20]"
# Java's \s class: space, tab, newline, vertical tab, form feed, carriage return.
_JAVA_WHITESPACE = r"[ \t\n\x0B\f\r]"

SPLIT_MODES = ("keep", "drop_trailing", "drop_empty", "whitespace")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Delete every character outside A-Z, a-z, 0-9, then lower-case.

    Accented letters are deleted rather than folded ('Café' -> 'caf'); the result may be empty.
    """
    return F.lower(F.regexp_replace(_col(c), "[^A-Za-z0-9]", ""))


def java_trim(c) -> Column:
    """Strip every character up to U+0020 at both ends (Spark's ``trim`` only strips spaces)."""
    return F.regexp_replace(_col(c), rf"^{_CONTROL_OR_SPACE}+|{_CONTROL_OR_SPACE}+\z", "")


def is_blank(c) -> Column:
    """True when the value is null, empty, or only characters up to U+0020 (tabs, newlines...).

    A no-break space (U+00A0) is not blank.
    """
    col = _col(c)
    return col.isNull() | ~col.rlike(rf"[^\x00-\x20]")


def split_tokens(c, mode: str = "drop_empty") -> Column:
    """Split text into an array of tokens.

    Modes differ only in what they do with empty pieces:

    * ``keep``: split on U+0020 and keep every piece (``''`` gives one empty piece);
    * ``drop_trailing``: as ``keep`` without trailing empty pieces;
    * ``drop_empty``: non-empty pieces only;
    * ``whitespace``: maximal runs of non-whitespace (space, tab, newline, CR, FF, VT).
    Case and every other character are kept.
    """
    col = _col(c)
    if mode == "keep":
        return F.split(col, " ", -1)
    if mode == "drop_trailing":
        stripped = F.regexp_replace(col, r" +\z", "")
        return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, " ", -1))
    if mode == "drop_empty":
        return F.filter(F.split(col, " ", -1), lambda x: x != "")
    if mode == "whitespace":
        return F.filter(F.split(col, f"{_JAVA_WHITESPACE}+", -1), lambda x: x != "")
    raise ValueError(f"unknown split mode {mode!r}; expected one of {SPLIT_MODES}")


def split_literal(c, delimiter: str) -> Column:
    """Split on a literal delimiter (regex characters are escaped), keeping empty pieces."""
    import re

    return F.split(_col(c), re.escape(delimiter), -1)


def post_key(post_id, username) -> Column:
    """Archive key ``<id>_<username>``; only the first underscore separates, names may hold more."""
    return F.concat(_col(post_id).cast("string"), F.lit("_"), _col(username))


def append_suffix(c, suffix: str) -> Column:
    """Append a fixed suffix; a null input stays null."""
    return F.concat(_col(c), F.lit(suffix))


def clean_stop_entry(c) -> Column:
    """A stop-word file line without its leading byte-order mark and trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(_col(c), "^﻿", ""), r"\r\z", "")


def alnum_runs(c) -> Column:
    """Maximal runs of ASCII letters and digits of the lower-cased text, as an array."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit("[a-z0-9]+"), 0)


def utc_micros(text: str) -> Column:
    """Epoch microseconds of a ``YYYY-MM-DD[ HH:MM[:SS]]`` UTC time, independent of the session zone."""
    import datetime as _dt

    t = _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)
    return F.lit(int(t.timestamp()) * 1_000_000 + t.microsecond).cast("bigint")
