"""Normalize nested items into rows for the eight warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, max_by, min_by, struct

from waxledger.operators.items import POSITION_KEY
from waxledger.operators.merge import get_last_per_key, lookup_stored_rows
from waxledger.schema import ARTISTS, RELEASE_ARTISTS, TAG_KINDS, Table, TagKind

ARRIVAL_ORDER = [*POSITION_KEY, "list_pos"]

# Normalizes a text key column for comparison, e.g. a case-folding function from ``functions.text``.
KeyNormalizer = Callable[[str], Column]

_TAG_KIND_BY_TABLE = {
    table: kind for kind in TAG_KINDS for table in (kind.names, kind.bridge)
}


def credit_rows(items: DataFrame) -> DataFrame:
    """Return one row per credit with an id, including ``list_pos``. Null strings become empty."""
    return (
        items.selectExpr(
            *POSITION_KEY, "release_id", "posexplode(credits) AS (list_pos, credit)"
        )
        .where("credit.id IS NOT NULL")
        .selectExpr(
            *ARRIVAL_ORDER,
            "release_id",
            "credit.id AS artist_id",
            "coalesce(credit.name, '') AS name",
            "coalesce(credit.role, '') AS role",
            "coalesce(credit.join, '') AS join_text",
            "coalesce(credit.anv, '') AS anv",
        )
    )


def tag_rows(items: DataFrame, kind: TagKind) -> DataFrame:
    """Return one row per non-null, non-empty genre or style, including ``list_pos``."""
    explode_expr = f"posexplode({kind.list_column}) AS (list_pos, {kind.column})"
    return items.selectExpr(*POSITION_KEY, "release_id", explode_expr).where(
        f"{kind.column} != ''"
    )


def extract_table_rows(items: DataFrame, table: Table) -> DataFrame:
    """Extract a table's rows and their arrival order from the items, without deduplicating."""
    if table in (ARTISTS, RELEASE_ARTISTS):
        rows = credit_rows(items)
    elif table in _TAG_KIND_BY_TABLE:
        rows = tag_rows(items, _TAG_KIND_BY_TABLE[table])
    else:
        rows = items.selectExpr("*", "0 AS list_pos")
    return rows.selectExpr(*ARRIVAL_ORDER, *table.key, *table.values)


def get_latest_rows(items: DataFrame, table: Table, *extra_aggs: Column) -> DataFrame:
    """Deduplicate a table's rows by key, keeping the entire latest row, including its nulls.

    ``extra_aggs`` are additional aggregates computed over all rows with the same key.
    """
    rows = extract_table_rows(items, table)
    if not table.values and not extra_aggs:
        return rows.select(*table.key).distinct()
    return get_last_per_key(rows, table.key, ARRIVAL_ORDER, *extra_aggs).drop(
        *ARRIVAL_ORDER
    )


def get_latest_rows_by_normalized_key(
    items: DataFrame, table: Table, normalizer: KeyNormalizer, *extra_aggs: Column
) -> DataFrame:
    """Like ``get_latest_rows``, but group by normalized key and keep its first-seen spelling."""
    normalized_keys = _normalized_key_columns(table, normalizer)
    grouped = (
        extract_table_rows(items, table)
        .withColumns(normalized_keys)
        .groupBy(*normalized_keys)
        .agg(
            min_by(struct(*table.key), struct(*ARRIVAL_ORDER)).alias("key"),
            *(
                max_by(name, struct(*ARRIVAL_ORDER)).alias(name)
                for name in table.values
            ),
            *extra_aggs,
        )
    )
    return grouped.select("key.*", *grouped.columns[len(normalized_keys) + 1 :])


def apply_stored_spelling(
    batch: DataFrame, table: Table, stored: DataFrame, normalizer: KeyNormalizer
) -> DataFrame:
    """Replace each batch key with the ``stored`` key that matches it after normalization.

    A row is repeated for each matching spelling. Unmatched rows keep their own key.
    """
    normalized_keys = _normalized_key_columns(table, normalizer)
    incoming = batch.withColumns(normalized_keys)
    stored_keys = stored.withColumns(normalized_keys).select(
        *normalized_keys, struct(*table.key).alias("stored_key")
    )
    return (
        incoming.join(
            lookup_stored_rows(stored_keys, incoming, list(normalized_keys)).distinct(),
            list(normalized_keys),
            "left",
        )
        .withColumn("key", coalesce("stored_key", struct(*table.key)))
        .select("key.*", *(name for name in batch.columns if name not in table.key))
    )


def _normalized_key_columns(
    table: Table, normalizer: KeyNormalizer
) -> dict[str, Column]:
    return {
        f"alike_{name}": normalizer(name) if table.field(name).is_text else col(name)
        for name in table.key
    }
