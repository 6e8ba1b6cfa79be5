"""Measure definitions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, lit, when, xxhash64

MIN_RATING = 1
MAX_RATING = 5


def stars() -> Column:
    """Return an item's rating, or null if it is unrated (zero or otherwise out of range)."""
    rating = col("rating")
    return when(rating.between(MIN_RATING, MAX_RATING), rating)


def known_release_year() -> Column:
    """Return the release year if it is positive, otherwise null. Zero means unknown."""
    return when(col("year") > 0, col("year"))


def set_fingerprint(column: Column | str) -> Column:
    """Aggregate distinct values into an order-independent 128-bit fingerprint of their set.

    Unlike a sorted list, it has a fixed size and supports partial aggregation before the shuffle.
    """
    high, low = (bit_xor(xxhash64(column, lit(seed))) for seed in (1, 2))
    return concat_ws("-", F.hex(high), F.hex(low))
