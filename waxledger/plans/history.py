"""Change history derived from the feed's runs, which the merge loses by overwriting rows.

Each run is a full snapshot of an account's collection, so an item missing from a later run has
been removed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat_ws,
    explode,
    max_by,
    struct,
    when,
)

from waxledger.functions.dates import utc_literal
from waxledger.operators.items import (
    POSITION_KEY,
    validate_feed_items,
    filter_valid_items,
)
from waxledger.operators.merge import get_last_per_key
from waxledger.operators.ordered import OrderedGroups
from waxledger.operators.skew import join_skewed
from waxledger.schema import COLLECTION_ITEMS
from waxledger.sources.warehouse import open_tables

DEFAULT_SNAPSHOT_TIME = datetime(2025, 6, 20)

_ITEM_ID = "collection_instance_id"
_RUN_KEY = ["account", "run_id"]
_TRACKED_COLUMNS = COLLECTION_ITEMS.values


def collection_snapshot(
    spark: SparkSession, location: str, as_of: datetime = DEFAULT_SNAPSHOT_TIME
) -> DataFrame:
    """Return the items from each account's latest run that ended before ``as_of``."""
    feed = open_tables(spark, location).item_feed
    latest_runs = (
        feed.groupBy(*_RUN_KEY)
        .agg(F.max("fetched_at").alias("ended_at"))
        .where(col("ended_at") < utc_literal(as_of))
        .groupBy("account")
        .agg(F.max("run_id").alias("run_id"))
    )
    output_cols = [
        "account",
        _ITEM_ID,
        "run_id",
        "release_id",
        "folder_id",
        "date_added",
        "rating",
    ]
    items = _get_items_with_id(feed).select(*output_cols, "page", "pos")
    snapshot = join_skewed(
        items, latest_runs, _RUN_KEY, "left_semi", spread_by=["page", "pos"]
    )
    return get_last_per_key(snapshot, ["account", _ITEM_ID], ["page", "pos"]).select(
        *output_cols
    )


def run_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the items each run added, removed or changed since its account's previous run."""
    feed = open_tables(spark, location).item_feed
    runs = (
        OrderedGroups.of(feed.select(*_RUN_KEY).distinct(), ["account"], ["run_id"])
        .with_previous("previous_run", col("run_id"))
        .with_next("next_run", col("run_id"))
        .rows
    )
    items = _get_items_with_id(feed).select(
        *_RUN_KEY,
        _ITEM_ID,
        struct("page", "pos").alias("place"),
        struct(*_TRACKED_COLUMNS).alias("state"),
    )
    # An item feeds two diffs: as the "after" side of its own run and the "before" side of the next.
    diff_run_ids = array_compact(
        array(when(col("previous_run").isNotNull(), col("run_id")), "next_run")
    )
    is_later_run = col("later_run") == col("run_id")
    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_fields = (
        when(~before[name].eqNullSafe(after[name]), name) for name in _TRACKED_COLUMNS
    )
    return (
        join_skewed(items, runs, _RUN_KEY, spread_by=["place"])
        .withColumn("later_run", explode(diff_run_ids))
        .groupBy("account", "later_run", _ITEM_ID)
        .agg(
            max_by("state", when(~is_later_run, col("place"))).alias("before"),
            max_by("state", when(is_later_run, col("place"))).alias("after"),
        )
        .where(~before.eqNullSafe(after))
        .select(
            "account",
            col("later_run").alias("run_id"),
            _ITEM_ID,
            change_type.alias("change_type"),
            when(before != after, concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
        )
    )


def removed_items(spark: SparkSession, location: str) -> DataFrame:
    """Return stored items that appear in the feed but not in any account's latest run.

    Each row includes the account, run and time at which the item was last seen.
    """
    tables = open_tables(spark, location)
    feed = tables.item_feed
    latest_runs = feed.groupBy("account").agg(F.max("run_id").alias("latest_run"))
    occurrences = _get_items_with_id(feed).select(
        _ITEM_ID, *POSITION_KEY, "account", "fetched_at"
    )
    removed = (
        join_skewed(occurrences, latest_runs, "account")
        .groupBy(_ITEM_ID)
        .agg(
            bool_or(col("run_id") == col("latest_run")).alias("is_current"),
            F.max(struct(*POSITION_KEY, "account", "fetched_at")).alias("last"),
        )
        .where(~col("is_current"))
    )
    return tables.collection_items.join(removed, _ITEM_ID).select(
        _ITEM_ID,
        "release_id",
        "folder_id",
        "last.account",
        col("last.run_id").alias("last_run_id"),
        col("last.fetched_at").alias("last_seen_at"),
    )


def item_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each item's SCD Type 2 history: versions numbered from 1, with validity intervals.

    A new version starts whenever a valid item differs from the previous one with the same ID.
    """
    items = validate_feed_items(open_tables(spark, location).item_feed)
    occurrences = (
        filter_valid_items(items)
        .select(_ITEM_ID, *POSITION_KEY, "fetched_at", *_TRACKED_COLUMNS)
        .distinct()
    )
    state = struct(*_TRACKED_COLUMNS)
    return (
        OrderedGroups.of(
            occurrences,
            [_ITEM_ID],
            POSITION_KEY,
            sized_by=items.dropna(subset=_ITEM_ID),
        )
        .with_previous("earlier_state", state)
        .where(~col("earlier_state").eqNullSafe(state))
        .with_number("version")
        .with_next("valid_to", col("fetched_at"))
        .rows.select(
            _ITEM_ID,
            col("version").cast("int"),
            *_TRACKED_COLUMNS,
            col("fetched_at").alias("valid_from"),
            "valid_to",
        )
    )


def _get_items_with_id(feed: DataFrame) -> DataFrame:
    """Return the feed items with a non-null ID.

    Invalid items are kept because they still show that the ID is in the collection.
    """
    return validate_feed_items(feed).where(col(_ITEM_ID).isNotNull())
