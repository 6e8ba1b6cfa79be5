"""Deletes items that were removed from the source collections. Regular loads never delete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import every

from waxledger.operators.items import decode_pages
from waxledger.operators.merge import absent_from
from waxledger.operators.pages import PAGE_KEY, summarize_run_progress
from waxledger.operators.skew import join_skewed
from waxledger.plans.loading import all_rows
from waxledger.runtime.scratch import materialize, scratch_scope
from waxledger.runtime.settings import require_settings
from waxledger.schema import (
    API_PAGES,
    ARTISTS,
    COLLECTION_ITEMS,
    RELEASE_ARTISTS,
    RELEASES,
    TAG_KINDS,
)
from waxledger.sources.landing import LandingZone
from waxledger.sources.rehearsal import get_table_landing_zone, create_scratch_warehouse
from waxledger.sources.warehouse import Warehouse, TableWrite

# Maps each dimension table to the bridge table that references it.
_BRIDGE_BY_DIMENSION = {
    ARTISTS: RELEASE_ARTISTS,
    **{kind.names: kind.bridge for kind in TAG_KINDS},
}


def run_prune(spark: SparkSession, landing: LandingZone, warehouse: str) -> Warehouse:
    """Delete items removed from their collection, and all rows that no remaining item references.

    An item counts as removed if every page listing it is superseded by a later complete run for
    that page's account. Items that appear on no landed page are retained. All eight tables change
    in a single commit, and the previous version stays readable. Pruning is idempotent.
    """
    require_settings(landing=landing, warehouse=warehouse)
    target = Warehouse.open(spark, warehouse).create()
    with scratch_scope(spark):
        removed_items = materialize(_find_removed_items(landing.read(spark, API_PAGES)))
        retained = {
            COLLECTION_ITEMS: absent_from(
                target.collection_items, removed_items, removed_items.columns
            )
        }
        owned_release_ids = materialize(
            retained[COLLECTION_ITEMS].select("release_id").distinct()
        )
        for table in (RELEASES, *_BRIDGE_BY_DIMENSION.values()):
            retained[table] = join_skewed(
                target.read(table), owned_release_ids, "release_id", "left_semi"
            )
        for dimension, bridge in _BRIDGE_BY_DIMENSION.items():
            referenced_keys = retained[bridge].select(*dimension.key).distinct()
            retained[dimension] = target.read(dimension).join(
                referenced_keys, list(dimension.key), "left_semi"
            )
        return target.commit(
            TableWrite.replace(table, df) for table, df in retained.items()
        )


def prune_collection(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run ``run_prune`` and return the table and key of every row it would delete."""
    before = Warehouse.open(spark, create_scratch_warehouse(spark, location))
    after = run_prune(
        spark, get_table_landing_zone(spark, location, API_PAGES), before.location
    )
    return all_rows(
        lambda table: before.added_since(after, table).select(*table.key).distinct()
    )


def _find_removed_items(attempts: DataFrame) -> DataFrame:
    decoded = decode_pages(attempts)
    pages = decoded.run_pages()
    latest_complete_runs = (
        summarize_run_progress(pages)
        .where("complete")
        .join(pages.where("page = 1").select("run_id", "account"), "run_id")
        .groupBy("account")
        .agg(F.max("run_id").alias("latest_whole_run"))
    )
    valid_pages = pages.where("NOT stray")
    page_status = join_skewed(
        valid_pages, latest_complete_runs, "account", "left"
    ).selectExpr(*PAGE_KEY, "coalesce(run_id < latest_whole_run, false) AS outdated")
    return (
        decoded.items_on(valid_pages)
        .join(page_status, PAGE_KEY)
        .groupBy(*COLLECTION_ITEMS.key)
        .agg(every("outdated").alias("has_left"))
        .where("has_left")
        .select(*COLLECTION_ITEMS.key)
    )
