"""Control over when an expression is evaluated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def evaluate_once(value: Column) -> Column:
    """A costly value as a generator of one row.

    The optimizer copies a plain expression into every filter on it and pushes those down, below
    joins and aggregates that would have left fewer rows. It does neither with a generator.
    """
    return explode_outer(array(value))
