"""Expressions for measuring, normalizing and joining strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    trim,
    when,
)

LIST_SEPARATOR = ", "


def utf16_length_sql(expr: str) -> str:
    """Return SQL for a string's length in UTF-16 code units, which is how databases count it."""
    return f"octet_length(encode({expr}, 'UTF-16LE')) DIV 2"


def exceeds_length_sql(expr: str, limit: int) -> str:
    """Return a SQL predicate for a string exceeding a database length limit in UTF-16 code units.

    A string never has more UTF-16 code units than UTF-8 bytes, so short strings skip re-encoding.
    """
    return f"(octet_length({expr}) > {limit} AND {utf16_length_sql(expr)} > {limit})"


def folded(text: Column | str) -> Column:
    """Lowercase a string and trim trailing spaces, to match a case-insensitive database collation."""
    return lower(rtrim(text))


def normalize_text(text: Column | str) -> Column:
    """Lowercase a string and trim leading and trailing spaces."""
    return lower(trim(text))


def parse_digits(text: Column) -> Column:
    """Parse a string of ASCII digits as a 32-bit integer. Return null on overflow or other input."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))


def listed(texts: Column) -> Column:
    """Sort an array of strings by code point and join with commas. Return null if it is empty."""
    return when(size(texts) > 0, array_join(sort_array(texts), LIST_SEPARATOR))


def trigrams(text: Column | str) -> Column:
    """Return the distinct trigrams (three consecutive code points) of a string."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(...))."), 1))
