"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a pandas-based CSV reader treats as missing; the quality gate
# reads the checked columns the same way, matching whole values exactly.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# JSON white space, the only characters skipped between and around objects.
JSON_SPACE = " \t\n\r"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: str | Column) -> Column:
    """Null when the value is null or exactly one of NULL_TOKENS."""
    c = as_column(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def title_case_words(c: str | Column) -> Column:
    """Upper-case the first character of each space-separated word and
    lower-case the rest; nothing is trimmed and only ' ' separates words."""
    return F.initcap(as_column(c))


def strip_space(c: str | Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(as_column(c), r"^\s+|\s+$", "")


def utf8_length(c: str | Column) -> Column:
    """Length of the text in UTF-8 bytes."""
    return F.octet_length(as_column(c)).cast("bigint")
