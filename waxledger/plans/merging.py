"""Merges the item feed into individual tables, with dry runs. Invalid items are skipped."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from waxledger.operators.batch import merge_writes, prepare_batch
from waxledger.operators.frames import union_all
from waxledger.operators.items import validate_feed_items, filter_valid_items
from waxledger.operators.merge import count_merge_effects
from waxledger.operators.normalize import get_latest_rows
from waxledger.runtime.scratch import scratch_scope
from waxledger.runtime.settings import require_settings
from waxledger.schema import (
    ARTISTS,
    COLLECTION_ITEMS,
    ITEM_FEED,
    RELEASE_ARTISTS,
    RELEASES,
    STORED_TABLES,
    TAG_KINDS,
    UPDATABLE_TABLES,
    Table,
)
from waxledger.sources.landing import LandingZone
from waxledger.sources.rehearsal import (
    REPLAY_LOAD_TIME,
    get_table_landing_zone,
    create_scratch_warehouse,
)
from waxledger.sources.warehouse import Warehouse, open_tables


def run_merge(
    spark: SparkSession,
    landing: LandingZone,
    warehouse: str,
    load_time: datetime,
    tables: Sequence[Table] = STORED_TABLES,
    fold_keys: bool = False,
) -> Warehouse:
    """Merge the valid items of the landed feed into the given tables in a single commit.

    With ``fold_keys``, tags, roles and name variations that differ only in case or trailing
    spaces are treated as the same key, as in a case-insensitive database.
    """
    require_settings(landing=landing, warehouse=warehouse, load_time=load_time)
    valid_items = filter_valid_items(
        validate_feed_items(landing.read(spark, ITEM_FEED))
    )
    target = Warehouse.open(spark, warehouse).create(tables)
    with scratch_scope(spark):
        batch = prepare_batch(
            valid_items, load_time, tables, target if fold_keys else None
        )
        return target.commit(merge_writes(target, batch))


def upsert_releases(spark: SparkSession, location: str) -> DataFrame:
    """Return ``releases`` after a dry-run merge; the latest record replaces the whole row."""
    return _dry_run_merge(spark, location, [RELEASES]).releases


def upsert_collection_items(spark: SparkSession, location: str) -> DataFrame:
    """Return ``collection_items`` after a dry-run merge; the latest item replaces the whole row."""
    return _dry_run_merge(spark, location, [COLLECTION_ITEMS]).collection_items


def upsert_artists(spark: SparkSession, location: str) -> DataFrame:
    """Return ``artists`` after a dry-run merge; the latest credit sets the name, even if empty."""
    return _dry_run_merge(spark, location, [ARTISTS]).artists


def upsert_release_artists(spark: SparkSession, location: str) -> DataFrame:
    """Return ``release_artists`` after a dry-run merge; a new role or name variation adds a row."""
    return _dry_run_merge(spark, location, [RELEASE_ARTISTS]).release_artists


def merge_tag_names(spark: SparkSession, location: str) -> DataFrame:
    """Return all genre and style names after a dry-run merge, flagging new ones as ``inserted``."""
    return _dry_run_tag_merge(spark, location, [kind.names for kind in TAG_KINDS])


def merge_release_tags(spark: SparkSession, location: str) -> DataFrame:
    """Return all release-tag pairs after a dry-run merge, flagging new ones as ``inserted``."""
    return _dry_run_tag_merge(spark, location, [kind.bridge for kind in TAG_KINDS])


def merge_release_tags_folded(spark: SparkSession, location: str) -> DataFrame:
    """Like ``merge_release_tags``, but match tags ignoring case and trailing spaces."""
    return _dry_run_tag_merge(
        spark, location, [kind.bridge for kind in TAG_KINDS], fold_keys=True
    )


def merge_preview(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows a merge would insert, update, rewrite unchanged or skip, without writing."""
    tables = open_tables(spark, location)
    valid_items = filter_valid_items(validate_feed_items(tables.item_feed))
    return union_all(
        count_merge_effects(
            tables.read(table), get_latest_rows(valid_items, table), table
        )
        for table in UPDATABLE_TABLES
    )


def _dry_run_merge(
    spark: SparkSession, location: str, tables: Sequence[Table], fold_keys: bool = False
) -> Warehouse:
    landing = get_table_landing_zone(spark, location, ITEM_FEED)
    warehouse = create_scratch_warehouse(spark, location, tables)
    return run_merge(spark, landing, warehouse, REPLAY_LOAD_TIME, tables, fold_keys)


def _dry_run_tag_merge(
    spark: SparkSession, location: str, tables: Sequence[Table], fold_keys: bool = False
) -> DataFrame:
    after = _dry_run_merge(spark, location, tables, fold_keys)
    before = Warehouse.open(spark, after.location, after.version - 1)
    return union_all(
        df.withColumnRenamed(kind.column, "tag").select(
            lit(kind.name).alias("kind"), "*", lit(inserted).alias("inserted")
        )
        for kind, table in zip(TAG_KINDS, tables)
        for inserted, df in (
            (False, before.read_once(table)),
            (True, after.added_since(before, table)),
        )
    )
