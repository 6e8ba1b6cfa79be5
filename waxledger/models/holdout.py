"""Define the holdout set: rows excluded from training so that model accuracy can be evaluated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

HOLDOUT_MODULUS = 5


def is_held_out(id_column: str, modulus: int | None) -> Column:
    """Return whether the id is divisible by ``modulus``. None disables the holdout."""
    return lit(False) if modulus is None else col(id_column) % modulus == 0
