"""Streaming jobs over the item feed: latest items, load progress, new releases and genre counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_distinct,
    expr,
    shiftright,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from waxledger.operators.items import (
    POSITION_KEY,
    validate_feed_items,
    filter_valid_items,
    is_invalid_item,
)
from waxledger.operators.merge import (
    get_first_per_key,
    get_last_per_key,
    lookup_stored_rows,
    filter_new_rows,
    upsert,
)
from waxledger.operators.normalize import get_latest_rows
from waxledger.operators.skew import join_skewed
from waxledger.runtime.scratch import materialize
from waxledger.runtime.settings import require_settings
from waxledger.schema import (
    COLLECTION_ITEMS,
    ITEM_FEED,
    RELEASE_GENRES,
    RELEASES,
    Table,
    define_table,
)
from waxledger.sources.landing import LandingZone
from waxledger.sources.rehearsal import get_table_landing_zone, create_scratch_warehouse
from waxledger.sources.warehouse import Warehouse, TableWrite
from waxledger.streaming.sink import start_stream

LATEST_ITEMS = define_table(
    "latest_items",
    COLLECTION_ITEMS.key,
    collection_instance_id="bigint",
    run_id="bigint",
    folder_id="bigint",
    release_id="bigint",
    date_added="string",
    rating="int",
    notes="string",
)

PAGE_COUNTS = define_table(
    "page_tallies",
    ("hour_start", "run_id", "page", "word"),
    hour_start="timestamp_ntz",
    run_id="bigint",
    page="int",
    word="int",
    items_read="int",
    items_bad="int",
)

LOAD_PROGRESS = define_table(
    "load_progress",
    ("hour_start",),
    hour_start="timestamp_ntz",
    items_read="bigint",
    items_bad="bigint",
    run_count="bigint",
)

NEW_RELEASES = define_table(
    "new_releases",
    RELEASES.key,
    release_id="bigint",
    run_id="bigint",
    account="string",
    fetched_at="timestamp_ntz",
    title="string",
    page="int",
    pos="int",
)

ADDED_RELEASE_GENRES = Table(
    "added_release_genres", RELEASE_GENRES.key, RELEASE_GENRES.fields
)

GENRE_COUNTS = define_table(
    "genre_counts",
    ("genre_name",),
    genre_name="string",
    release_count="bigint",
    added_count="bigint",
)


def start_latest_items(
    spark: SparkSession,
    landing: LandingZone,
    warehouse: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``latest_items``: the last valid item per ID by feed position, not arrival time.

    The state store holds the latest row per key, and each micro-batch upserts only its own IDs.
    """
    require_settings(landing=landing, warehouse=warehouse)
    Warehouse.open(spark, warehouse).create([LATEST_ITEMS])
    items = filter_valid_items(validate_feed_items(landing.stream(spark, ITEM_FEED)))
    item_versions = items.select(
        *POSITION_KEY, *COLLECTION_ITEMS.key, *COLLECTION_ITEMS.values
    )
    return start_stream(
        get_last_per_key(item_versions, LATEST_ITEMS.key, POSITION_KEY),
        warehouse,
        LATEST_ITEMS.name,
        lambda latest_items, _: [TableWrite.patch(LATEST_ITEMS, latest_items)],
        interval,
    )


def start_load_progress(
    spark: SparkSession,
    landing: LandingZone,
    warehouse: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``load_progress``: counts of items, invalid items and runs per fetch hour.

    Duplicate rows must be counted once, however late they arrive. Each page's positions are
    tracked as a bitmap of 64-bit words, which needs two state rows per page instead of a hundred.
    """
    require_settings(landing=landing, warehouse=warehouse)
    Warehouse.open(spark, warehouse).create([PAGE_COUNTS, LOAD_PROGRESS])
    pos_mask = expr("shiftleft(1L, pos & 63)")
    page_counts = (
        validate_feed_items(landing.stream(spark, ITEM_FEED))
        .withColumn("word", shiftright("pos", 6))
        .groupBy(window("fetched_at", "1 hour"), "run_id", "page", "word")
        .agg(
            bit_count(bit_or(pos_mask)).alias("items_read"),
            bit_count(bit_or(when(is_invalid_item(), pos_mask).otherwise(0))).alias(
                "items_bad"
            ),
        )
        .withColumn("hour_start", col("window.start"))
        .select(*PAGE_COUNTS.columns)
    )

    def build_writes(batch: DataFrame, snapshot: Warehouse) -> list[TableWrite]:
        updated_counts = materialize(batch, spark)
        affected_hours = updated_counts.select("hour_start").distinct()
        stored_counts = join_skewed(
            snapshot.read(PAGE_COUNTS), affected_hours, "hour_start", "left_semi"
        )
        progress = (
            upsert(stored_counts, updated_counts, PAGE_COUNTS.key)
            .groupBy("hour_start")
            .agg(
                F.sum("items_read").alias("items_read"),
                F.sum("items_bad").alias("items_bad"),
                count_distinct("run_id").alias("run_count"),
            )
        )
        return [
            TableWrite.patch(PAGE_COUNTS, updated_counts),
            TableWrite.patch(LOAD_PROGRESS, progress),
        ]

    return start_stream(
        page_counts, warehouse, LOAD_PROGRESS.name, build_writes, interval
    )


def start_new_releases(
    spark: SparkSession,
    landing: LandingZone,
    warehouse: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``new_releases``: the first valid item of each release not in the baseline."""
    require_settings(landing=landing, warehouse=warehouse)
    initial_snapshot = Warehouse.open(spark, warehouse).create([RELEASES, NEW_RELEASES])
    baseline = initial_snapshot.baseline(NEW_RELEASES.name)
    key = list(NEW_RELEASES.key)

    def build_writes(batch: DataFrame, snapshot: Warehouse) -> list[TableWrite]:
        first_in_batch = materialize(get_first_per_key(batch, key, POSITION_KEY), spark)
        new_releases = materialize(
            filter_new_rows(baseline.releases, first_in_batch, key)
        )
        stored_rows = lookup_stored_rows(snapshot.read(NEW_RELEASES), new_releases, key)
        earliest_rows = get_first_per_key(
            new_releases.unionByName(stored_rows), key, POSITION_KEY
        )
        return [TableWrite.patch(NEW_RELEASES, earliest_rows)]

    items = filter_valid_items(
        validate_feed_items(landing.stream(spark, ITEM_FEED))
    ).select(*NEW_RELEASES.columns)
    return start_stream(items, warehouse, NEW_RELEASES.name, build_writes, interval)


def start_genre_counts(
    spark: SparkSession,
    landing: LandingZone,
    warehouse: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``genre_counts``: baseline releases per genre plus those added by the feed.

    New release-genre pairs are committed together with the counts, so retrying a micro-batch is
    idempotent.
    """
    require_settings(landing=landing, warehouse=warehouse)
    initial_snapshot = Warehouse.open(spark, warehouse).create(
        [RELEASE_GENRES, ADDED_RELEASE_GENRES]
    )
    baseline = initial_snapshot.baseline(GENRE_COUNTS.name)
    if not initial_snapshot.has(GENRE_COUNTS):
        initial_snapshot.commit(
            [
                _build_genre_counts_write(
                    _to_count_rows(baseline.release_genres, added=0)
                )
            ]
        )

    def build_writes(batch: DataFrame, snapshot: Warehouse) -> list[TableWrite]:
        existing_pairs = baseline.read(RELEASE_GENRES).unionByName(
            snapshot.read(ADDED_RELEASE_GENRES)
        )
        batch_pairs = materialize(get_latest_rows(batch, RELEASE_GENRES), spark)
        new_pairs = materialize(
            filter_new_rows(existing_pairs, batch_pairs, RELEASE_GENRES.key)
        )
        counts = snapshot.read(GENRE_COUNTS).unionByName(
            _to_count_rows(new_pairs, added=1)
        )
        return [
            TableWrite.append(ADDED_RELEASE_GENRES, new_pairs),
            _build_genre_counts_write(counts),
        ]

    items = filter_valid_items(validate_feed_items(landing.stream(spark, ITEM_FEED)))
    item_genres = items.select(*POSITION_KEY, "release_id", "genres")
    return start_stream(
        item_genres, warehouse, GENRE_COUNTS.name, build_writes, interval
    )


def stream_latest_items(spark: SparkSession, location: str) -> DataFrame:
    """Replay ``start_latest_items`` and return the latest version of each item in the feed."""
    return _replay_stream(spark, location, start_latest_items).read(LATEST_ITEMS)


def stream_load_progress(spark: SparkSession, location: str) -> DataFrame:
    """Replay ``start_load_progress`` and return hourly counts of items, invalid items and runs."""
    return _replay_stream(spark, location, start_load_progress).read(LOAD_PROGRESS)


def stream_new_releases(spark: SparkSession, location: str) -> DataFrame:
    """Replay ``start_new_releases`` and return the first occurrence of each new release."""
    snapshot = _replay_stream(spark, location, start_new_releases, [RELEASES])
    return snapshot.read(NEW_RELEASES).drop("page", "pos")


def stream_genre_counts(spark: SparkSession, location: str) -> DataFrame:
    """Replay ``start_genre_counts`` and return total and newly added release counts per genre."""
    return _replay_stream(spark, location, start_genre_counts, [RELEASE_GENRES]).read(
        GENRE_COUNTS
    )


def _replay_stream(
    spark: SparkSession,
    location: str,
    start_query: Callable[[SparkSession, LandingZone, str], StreamingQuery],
    tables: Sequence[Table] = (),
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, location, tables)
    start_query(
        spark, get_table_landing_zone(spark, location, ITEM_FEED), warehouse
    ).awaitTermination()
    return Warehouse.open(spark, warehouse)


def _to_count_rows(release_genres: DataFrame, added: int) -> DataFrame:
    return release_genres.selectExpr(
        "genre_name", "1 AS release_count", f"{added} AS added_count"
    )


def _build_genre_counts_write(partial_counts: DataFrame) -> TableWrite:
    sum_exprs = (F.sum(name).alias(name) for name in GENRE_COUNTS.values)
    return TableWrite.replace(
        GENRE_COUNTS, partial_counts.groupBy("genre_name").agg(*sum_exprs)
    )
