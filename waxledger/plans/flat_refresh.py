"""Incremental refresh of the flat collection table, with a change log for dashboards to import."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from waxledger.operators.batch import Batch, merge_writes, prepare_batch
from waxledger.operators.flatten import dated_items, described_releases, flattened_items
from waxledger.operators.frames import create_literal_df
from waxledger.operators.items import validate_feed_items, filter_valid_items
from waxledger.operators.merge import absent_from, lookup_stored_rows
from waxledger.operators.skew import join_skewed
from waxledger.runtime.scratch import materialize, scratch_scope
from waxledger.runtime.settings import require_settings
from waxledger.runtime.sizes import is_broadcastable
from waxledger.schema import (
    ARTISTS,
    FLAT_COLLECTION,
    ITEM_FEED,
    RELEASES,
    STORED_TABLES,
    Field,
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

# refresh_id is the warehouse version that the flat collection was refreshed to.
FLAT_CHANGES = Table(
    "flat_changes",
    ("refresh_id", *FLAT_COLLECTION.key),
    (
        Field("refresh_id", "bigint"),
        Field("change_type", "string"),
        *FLAT_COLLECTION.fields,
    ),
)

_LAST_REFRESH = define_table("flat_last_refresh", ("refresh_id",), refresh_id="bigint")
_KEY = list(FLAT_COLLECTION.key)


@dataclass(frozen=True)
class FlatRefresh:
    """The result of a refresh: the updated warehouse and the refresh ID."""

    tables: Warehouse
    refresh_id: int

    @property
    def changes(self) -> DataFrame:
        """The flat rows that this refresh ``added`` or ``changed``, with their new values."""
        changes_df = self.tables.read(FLAT_CHANGES).where(
            col("refresh_id") == self.refresh_id
        )
        return changes_df.select(*_KEY, "change_type", *FLAT_COLLECTION.values)


def run_flat_refresh(
    spark: SparkSession, landing: LandingZone, warehouse: str, load_time: datetime
) -> FlatRefresh:
    """Merge the landed feed, update ``flat_collection`` and append the diff to ``flat_changes``.

    A dashboard imports the changes whose ``refresh_id`` is greater than the last one it has seen.
    Changes are computed against the stored flat collection, so none are lost if the job fails
    after the merge. Only the releases affected by the feed are flattened again, unless the tables
    have also changed in some other way. In that case all releases are recomputed, and items pruned
    since the last refresh are logged as ``removed``.
    """
    require_settings(landing=landing, warehouse=warehouse, load_time=load_time)
    items = filter_valid_items(validate_feed_items(landing.read(spark, ITEM_FEED)))
    pre_merge = Warehouse.open(spark, warehouse).create([*STORED_TABLES, FLAT_CHANGES])
    with scratch_scope(spark):
        if not pre_merge.has(FLAT_COLLECTION):
            initial_write = TableWrite.replace(
                FLAT_COLLECTION, flattened_items(pre_merge)
            )
            pre_merge = pre_merge.commit(
                [initial_write, _build_last_refresh_write(pre_merge)]
            )
        batch = prepare_batch(items, load_time)
        merged = pre_merge.commit(merge_writes(pre_merge, batch))

        affected_ids = (
            _find_affected_releases(batch, pre_merge)
            if _is_flat_table_current(pre_merge)
            else None
        )
        changes = materialize(_compute_flat_changes(merged, affected_ids))
        is_removed = col("change_type") == "removed"
        writes = [
            TableWrite.patch(
                FLAT_COLLECTION, changes.where(~is_removed), changes.where(is_removed)
            ),
            TableWrite.append(
                FLAT_CHANGES, changes.withColumn("refresh_id", lit(merged.version))
            ),
            _build_last_refresh_write(merged),
        ]
        return FlatRefresh(merged.commit(writes), merged.version)


def refresh_flat_collection(spark: SparkSession, location: str) -> DataFrame:
    """Run ``run_flat_refresh`` on a scratch warehouse and return the added or changed flat rows."""
    landing = get_table_landing_zone(spark, location, ITEM_FEED)
    return run_flat_refresh(
        spark, landing, create_scratch_warehouse(spark, location), REPLAY_LOAD_TIME
    ).changes


def _build_last_refresh_write(tables: Warehouse) -> TableWrite:
    version_df = create_literal_df(tables.spark, [(tables.version,)], _LAST_REFRESH.ddl)
    return TableWrite.replace(_LAST_REFRESH, version_df)


def _is_flat_table_current(tables: Warehouse) -> bool:
    (version,) = tables.read(_LAST_REFRESH).first()
    snapshot = Warehouse.open(tables.spark, tables.location, version)
    return all(
        snapshot.layout(table) == tables.layout(table) for table in STORED_TABLES
    )


def _find_affected_releases(batch: Batch, pre_merge: Warehouse) -> DataFrame:
    """Return the IDs of releases that are in the batch or credit an artist it adds or renames."""
    stored_artists = lookup_stored_rows(pre_merge.artists, batch[ARTISTS], ARTISTS.key)
    changed_artists = materialize(
        absent_from(batch[ARTISTS], stored_artists, ARTISTS.columns).select("artist_id")
    )
    affected_credits = join_skewed(
        pre_merge.release_artists, changed_artists, "artist_id", "left_semi"
    )
    release_ids = (
        batch[RELEASES]
        .select("release_id")
        .union(affected_credits.select("release_id"))
    )
    return materialize(release_ids.distinct())


def _compute_flat_changes(
    tables: Warehouse, release_ids: DataFrame | None
) -> DataFrame:
    """Return the flat rows that differ from the stored ones, for ``release_ids`` (all if None).

    Release attributes are compared once per release rather than once per item. Items are compared
    on release ID and date added, and get the release attributes only after their last shuffle.
    """
    stored_flat = tables.read(FLAT_COLLECTION)
    releases = materialize(described_releases(tables, among=release_ids))
    items = materialize(_filter_by_releases(dated_items(tables), releases))

    item_state = struct("release_id", "date_added")
    stored_items = lookup_stored_rows(
        stored_flat.select(*_KEY, item_state.alias("earlier")), items, _KEY
    )
    item_change = when(isnull("earlier"), "added").when(
        col("earlier") != item_state, "changed"
    )
    flagged_items = items.join(stored_items, _KEY, "left").select(
        *items.columns, item_change.alias("own")
    )
    change_type = coalesce("own", when(col("is_reworded"), "changed"))
    changes = (
        join_skewed(
            flagged_items,
            _flag_changed_releases(releases, stored_flat),
            "release_id",
            sized_by=items,
            spread_by=_KEY,
        )
        .select(*FLAT_COLLECTION.columns, change_type.alias("change_type"))
        .where("change_type IS NOT NULL")
    )
    if release_ids is None:
        removed_keys = materialize(absent_from(stored_flat.select(*_KEY), items, _KEY))
        removed = lookup_stored_rows(stored_flat, removed_keys, _KEY).withColumn(
            "change_type", lit("removed")
        )
        changes = changes.unionByName(removed)
    return changes


def _flag_changed_releases(releases: DataFrame, stored_flat: DataFrame) -> DataFrame:
    """Add ``is_reworded``, true if the release's attributes differ from ``stored_flat``."""
    attributes = struct(*releases.drop("release_id").columns)
    stored_rows = stored_flat.select(*releases.columns)
    if is_broadcastable(releases.select("release_id")):
        stored_rows = lookup_stored_rows(stored_rows, releases, ["release_id"])
    stored_releases = stored_rows.distinct().select(
        "release_id", attributes.alias("earlier")
    )
    changed_releases = materialize(
        releases.join(stored_releases, "release_id")
        .where(col("earlier") != attributes)
        .select("release_id", lit(True).alias("is_reworded"))
        .distinct()
    )
    return releases.join(changed_releases, "release_id", "left")


def _filter_by_releases(items: DataFrame, releases: DataFrame) -> DataFrame:
    release_ids = releases.select("release_id")
    return join_skewed(items, release_ids, "release_id", "left_semi", spread_by=_KEY)
