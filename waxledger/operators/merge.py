"""Keyed batch merges that give the same result as merging the rows one at a time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, count_if, expr, get, isnull, lit, struct

from waxledger.functions.dates import utc_literal
from waxledger.runtime.scratch import materialize
from waxledger.runtime.sizes import has_small_input, is_broadcastable
from waxledger.schema import LAST_UPDATED_COLUMN, Table

# Bloom filter sizing, in 64-bit words. The false positive rate is about 4% up to the size cap.
_KEYS_PER_WORD = 8
_MOST_WORDS = 2**20


def get_last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], *totals: Column
) -> DataFrame:
    """Return the last row for each key, plus any ``totals`` aggregated over the key's rows.

    Uses an aggregation, so hot keys are reduced map-side before the shuffle.
    """
    return _pick_per_key("max_by", rows, key, order_by, totals)


def get_first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], *totals: Column
) -> DataFrame:
    """Return the first row for each key, plus any ``totals`` aggregated over the key's rows."""
    return _pick_per_key("min_by", rows, key, order_by, totals)


def _pick_per_key(
    agg_function: str,
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    totals: Sequence[Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in key]
    selected_row = expr(
        f"{agg_function}(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS picked"
    )
    aggregated = rows.groupBy(*key).agg(selected_row, *totals)
    return aggregated.select(*key, "picked.*", *aggregated.columns[len(key) + 1 :])


def absent_from(rows: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``stored`` (a left anti join)."""
    return rows.join(stored.selectExpr(*key), list(key), "left_anti").selectExpr(
        *rows.columns
    )


def lookup_stored_rows(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``stored`` rows whose key is in ``batch`` (a left semi join).

    If the batch is within Spark's broadcast threshold, its keys are broadcast and ``stored`` is not
    shuffled.
    """
    return stored.join(batch.selectExpr(*key), list(key), "left_semi")


def filter_new_rows(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``batch`` rows whose key is not in ``stored``, optimized for a much smaller batch."""
    return absent_from(batch, lookup_stored_rows(stored, batch, key), key)


def untouched_by(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``stored`` rows whose key is not in ``batch``, without shuffling most of them.

    If the batch has too many keys to broadcast, a size-capped Bloom filter is used instead. Only
    rows that match the filter are materialized and checked with an exact anti join. In that case,
    both DataFrames are read more than once.
    """
    batch_keys = batch.selectExpr(*key)
    key_types_match = batch_keys.dtypes == stored.selectExpr(*key).dtypes
    if is_broadcastable(batch_keys) or has_small_input(stored) or not key_types_match:
        return absent_from(stored, batch_keys, key)
    hash_sql = f"xxhash64({', '.join(key)})"
    num_words = min(batch_keys.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    word_index = expr(f"int(pmod({hash_sql}, {num_words}))")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    empty_words = batch_keys.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    word_masks = empty_words.union(batch_keys.select(word_index, bitmask))
    filter_words = word_masks.groupBy("word").agg(bit_or("bits").alias("bits"))
    bloom_filter = filter_words.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    might_contain = (
        get(bloom_filter, word_index).bitwiseAND(bitmask).eqNullSafe(bitmask)
    )
    candidates = materialize(stored.where(might_contain))
    return stored.where(~might_contain).unionByName(
        absent_from(candidates, batch_keys, key)
    )


def upsert(stored: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``stored``. Matched rows are fully overwritten, even with nulls."""
    return untouched_by(stored, incoming, key).unionByName(incoming)


def stamped(rows: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Select the table's columns, setting the last-updated column to ``load_time`` if it has one."""
    if table.stamped:
        rows = rows.withColumn(LAST_UPDATED_COLUMN, utc_literal(load_time))
    return rows.selectExpr(*table.columns)


def count_merge_effects(
    stored: DataFrame, incoming: DataFrame, table: Table
) -> DataFrame:
    """Return one row counting the keys an upsert would insert, update, rewrite as is or not touch."""
    before = stored.select(*table.key, struct(*table.values).alias("before"))
    after = incoming.select(*table.key, struct(*table.values).alias("after"))
    return before.join(after, list(table.key), "full").select(
        lit(table.name).alias("table_name"),
        count_if(isnull("before")).alias("to_insert"),
        count_if(col("before") != col("after")).alias("to_change"),
        count_if(col("before") == col("after")).alias("unchanged"),
        count_if(isnull("after")).alias("untouched"),
    )
