"""Incrementally updates the eight warehouse tables as page files arrive, in any order.

A late page can invalidate earlier writes: a lower attempt replaces the items of a higher one, and
a lower closing page puts loaded pages out of range (``stray``). The job therefore logs the pages
and decoded items it has seen, and tracks the position (``place``) of the winning item for each
key, so a new item only needs to be compared with that position. The item log is scanned only when
a page is invalidated, and then once, to recompute the keys whose winner came from that page. A key
that no longer appears on any active page reverts to its baseline state from when the stream first
started. Only the affected keys are written.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from waxledger.operators.frames import union_all
from waxledger.operators.items import (
    ITEM_TYPES,
    decode_pages,
    filter_valid_items,
    is_invalid_item,
)
from waxledger.operators.merge import (
    absent_from,
    get_last_per_key,
    lookup_stored_rows,
    stamped,
)
from waxledger.operators.normalize import ARRIVAL_ORDER, extract_table_rows
from waxledger.operators.pages import ATTEMPT_KEY, PAGE_KEY
from waxledger.operators.skew import join_skewed
from waxledger.runtime.scratch import materialize, materialize_all
from waxledger.runtime.settings import require_settings
from waxledger.schema import (
    API_PAGES,
    QUARANTINED_ITEMS,
    RELEASE_ARTISTS,
    RELEASE_GENRES,
    RELEASE_STYLES,
    LAST_UPDATED_COLUMN,
    STORED_TABLES,
    Table,
    define_table,
)
from waxledger.sources.landing import LandingZone
from waxledger.sources.rehearsal import (
    REPLAY_LOAD_TIME,
    get_table_landing_zone,
    create_scratch_warehouse,
)
from waxledger.sources.warehouse import Warehouse, TableWrite
from waxledger.streaming.runs import define_page_log, reclassify_pages
from waxledger.streaming.sink import start_stream

STREAMED_PAGES = define_page_log("streamed_pages")

STREAMED_ITEMS = define_table(
    "streamed_items",
    (*ATTEMPT_KEY, "pos"),
    run_id="bigint",
    page="int",
    attempt="int",
    pos="int",
    **ITEM_TYPES,
)

_STREAM_NAME = "refresh"
_MAINTAINED_TABLES = (*STORED_TABLES, QUARANTINED_ITEMS)
_POSITION_TYPE = "struct<run_id: bigint, page: int, pos: int, list_pos: int>"
_WINNER_TABLES = {
    table: define_table(
        f"streamed_{table.name}",
        table.key,
        **{name: table.field(name).type for name in table.key},
        place=_POSITION_TYPE,
    )
    for table in _MAINTAINED_TABLES
}

# Maps each table's first key column to a SQL expression for the array of its values in an item.
_LOOKUP_KEY_EXPRS = {
    "collection_instance_id": "array(collection_instance_id)",
    "release_id": "array(release_id)",
    "artist_id": "credits.id",
    "genre_name": "genres",
    "style_name": "styles",
}
_PAGE_LOOKUP_KEY_EXPR = "xxhash64(run_id, page, attempt)"

_LINK_COUNT_TABLES = {
    "credit_count": RELEASE_ARTISTS,
    "genre_count": RELEASE_GENRES,
    "style_count": RELEASE_STYLES,
}


def start_refresh(
    spark: SparkSession,
    landing: LandingZone,
    warehouse: str,
    interval: str | None = None,
    load_time: datetime | None = None,
) -> StreamingQuery:
    """Merge incoming pages into the eight tables and invalid items into ``quarantined_items``.

    Rows are timestamped with ``load_time``, which defaults to each batch's processing time. Once
    first started, the stream must be the only writer to these tables.
    """
    require_settings(landing=landing, warehouse=warehouse)
    tables = [
        *_MAINTAINED_TABLES,
        *_WINNER_TABLES.values(),
        STREAMED_PAGES,
        STREAMED_ITEMS,
    ]
    baseline = Warehouse.open(spark, warehouse).create(tables).baseline(_STREAM_NAME)

    def build_writes(batch: DataFrame, snapshot: Warehouse) -> list[TableWrite]:
        return _build_batch_writes(
            batch, snapshot, baseline, load_time or datetime.now(timezone.utc)
        )

    return start_stream(
        landing.stream(spark, API_PAGES),
        warehouse,
        _STREAM_NAME,
        build_writes,
        interval,
    )


def stream_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Replay ``start_refresh`` and return each item with its release details and link counts."""
    warehouse = create_scratch_warehouse(spark, location)
    landing = get_table_landing_zone(spark, location, API_PAGES)
    start_refresh(
        spark, landing, warehouse, load_time=REPLAY_LOAD_TIME
    ).awaitTermination()
    snapshot = Warehouse.open(spark, warehouse)

    links = union_all(
        snapshot.read_once(table).select("release_id", lit(1).alias(name))
        for name, table in _LINK_COUNT_TABLES.items()
    )
    link_counts = links.groupBy("release_id").agg(
        *(count(name).alias(name) for name in _LINK_COUNT_TABLES)
    )
    releases = snapshot.releases.select("release_id", "title", "year")
    items = snapshot.collection_items.drop("notes", LAST_UPDATED_COLUMN)
    enriched_items = join_skewed(
        items, releases.join(link_counts, "release_id", "full"), "release_id", "left"
    )
    items_with_counts = enriched_items.fillna(0, list(_LINK_COUNT_TABLES))
    return items_with_counts.select(
        *items.columns, "title", "year", *_LINK_COUNT_TABLES
    )


def _build_batch_writes(
    attempts: DataFrame, snapshot: Warehouse, baseline: Warehouse, load_time: datetime
) -> list[TableWrite]:
    decoded = decode_pages(attempts, keep_json=True, session=snapshot.spark)
    pages = reclassify_pages(decoded.verdicts, snapshot.read(STREAMED_PAGES))
    revised_pages = materialize(pages.where("revised"))
    revised_count, has_invalidated_pages = revised_pages.selectExpr(
        "count(*)", "bool_or(NOT logged_stray)"
    ).first()
    if not revised_count:
        return []

    unlogged_items = decoded.items_on(
        revised_pages.where("NOT attempt <=> logged_attempt")
    )
    new_items = materialize(unlogged_items.select(*STREAMED_ITEMS.columns))
    items = lookup_stored_rows(new_items, revised_pages.where("NOT stray"), ATTEMPT_KEY)
    invalidated_keys: Mapping[Table, DataFrame] = {}
    if has_invalidated_pages:
        invalidated_keys = _get_keys_won_on_pages(
            revised_pages.where("NOT logged_stray"), snapshot
        )
        items = items.unionByName(
            _get_items_to_reprocess(invalidated_keys, revised_pages, snapshot)
        )

    candidates = materialize_all(
        snapshot.spark,
        {table: _get_latest_rows(table, items) for table in _MAINTAINED_TABLES},
    )
    if not snapshot.read(STREAMED_PAGES).isEmpty():
        candidates = _filter_superseding_candidates(
            candidates, invalidated_keys, snapshot
        )
    writes = [
        TableWrite.patch(STREAMED_PAGES, revised_pages),
        TableWrite.append(STREAMED_ITEMS, new_items),
    ]
    for table, winners in candidates.items():
        upserts = stamped(winners, table, load_time)
        unmatched_keys = None
        deletes = None
        if invalidated_keys:
            unmatched_keys = absent_from(invalidated_keys[table], winners, table.key)
            baseline_rows = lookup_stored_rows(
                baseline.read(table), unmatched_keys, table.key
            ).distinct()
            upserts = upserts.unionByName(baseline_rows)
            deletes = absent_from(unmatched_keys, baseline_rows, table.key)
        writes += [
            TableWrite.patch(table, upserts, deletes),
            TableWrite.patch(_WINNER_TABLES[table], winners, unmatched_keys),
        ]
    return writes


def _get_latest_rows(table: Table, items: DataFrame) -> DataFrame:
    """Extract the latest row per key of ``table`` from ``items``, with its position as ``place``."""
    if table is QUARANTINED_ITEMS:
        rows = items.where(is_invalid_item()).selectExpr(
            *table.columns, "0 AS list_pos"
        )
    else:
        rows = get_last_per_key(
            extract_table_rows(filter_valid_items(items), table),
            table.key,
            ARRIVAL_ORDER,
        )
    return rows.select(*table.key, *table.values, struct(*ARRIVAL_ORDER).alias("place"))


def _filter_superseding_candidates(
    candidates: Mapping[Table, DataFrame],
    invalidated_keys: Mapping[Table, DataFrame],
    snapshot: Warehouse,
) -> dict[Table, DataFrame]:
    """Keep candidates whose key has no stored winner, an invalidated one or an earlier one."""

    def filter_table_candidates(table: Table, rows: DataFrame) -> DataFrame:
        stored_winners = lookup_stored_rows(
            snapshot.read(_WINNER_TABLES[table]), rows, table.key
        )
        if invalidated_keys:
            stored_winners = absent_from(
                stored_winners, invalidated_keys[table], table.key
            )
        joined = rows.join(
            stored_winners.withColumnRenamed("place", "standing"), [*table.key], "left"
        )
        return joined.where("standing IS NULL OR place > standing").drop("standing")

    superseding_rows = {
        table: filter_table_candidates(table, rows)
        for table, rows in candidates.items()
    }
    return materialize_all(snapshot.spark, superseding_rows)


def _get_keys_won_on_pages(
    pages: DataFrame, snapshot: Warehouse
) -> dict[Table, DataFrame]:
    """Return, for each table, the keys whose winning row came from one of ``pages``."""

    def get_table_keys(table: Table) -> DataFrame:
        winners = snapshot.read(_WINNER_TABLES[table])
        winners_with_page = winners.withColumns(
            {name: col("place")[name] for name in PAGE_KEY}
        )
        return lookup_stored_rows(winners_with_page, pages, PAGE_KEY).select(*table.key)

    return materialize_all(
        snapshot.spark, {table: get_table_keys(table) for table in _MAINTAINED_TABLES}
    )


def _get_items_to_reprocess(
    invalidated_keys: Mapping[Table, DataFrame],
    revised_pages: DataFrame,
    snapshot: Warehouse,
) -> DataFrame:
    """Return active logged items that may match an invalidated key or whose page is back in range."""
    reactivated_pages = revised_pages.where("NOT stray AND attempt = logged_attempt")
    lookup_keys = [
        reactivated_pages.selectExpr(f"{_PAGE_LOOKUP_KEY_EXPR} AS handle")
    ] + [
        invalidated_keys[table].selectExpr(
            f"xxhash64('{table.key[0]}', {table.key[0]}) AS handle"
        )
        for table in STORED_TABLES
    ]
    key_hash_exprs = ", ".join(
        f"transform(coalesce({values_expr}, array()), one -> xxhash64('{name}', one))"
        for name, values_expr in _LOOKUP_KEY_EXPRS.items()
    )
    exploded_log = snapshot.read(STREAMED_ITEMS).selectExpr(
        "*",
        f"explode(concat(array({_PAGE_LOOKUP_KEY_EXPR}), {key_hash_exprs})) AS handle",
    )
    matches = join_skewed(
        exploded_log,
        materialize(union_all(lookup_keys).distinct()),
        "handle",
        "left_semi",
    )
    matched_items = materialize(
        matches.drop("handle").dropDuplicates(list(STREAMED_ITEMS.key))
    )
    unchanged_pages = absent_from(
        lookup_stored_rows(snapshot.read(STREAMED_PAGES), matched_items, PAGE_KEY),
        revised_pages,
        PAGE_KEY,
    )
    active_pages = union_all([unchanged_pages, revised_pages]).where("NOT stray")
    return materialize(lookup_stored_rows(matched_items, active_pages, ATTEMPT_KEY))
