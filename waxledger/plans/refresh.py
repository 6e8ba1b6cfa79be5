"""Scheduled incremental refresh: applies new feed runs and records them in the run ledger."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
)

from waxledger.operators.batch import merge_writes, prepare_batch
from waxledger.operators.frames import total, union_all
from waxledger.operators.items import (
    POSITION_KEY,
    validate_feed_items,
    filter_valid_items,
    is_invalid_item,
    deduplicate_items,
)
from waxledger.operators.merge import absent_from, lookup_stored_rows
from waxledger.operators.pages import PAGE_KEY
from waxledger.operators.skew import join_skewed
from waxledger.runtime.parallel import run_concurrently
from waxledger.runtime.scratch import materialize, materialize_all, scratch_scope
from waxledger.runtime.settings import require_settings
from waxledger.runtime.sizes import repartition_if_small
from waxledger.schema import (
    ARTISTS,
    COLLECTION_ITEMS,
    ITEM_FEED,
    QUARANTINED_ITEMS,
    RELEASES,
    STORED_TABLES,
    UPDATABLE_TABLES,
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

logger = logging.getLogger(__name__)

RUN_LEDGER = define_table(
    "run_ledger",
    ("run_id",),
    run_id="bigint",
    items_read="bigint",
    items_rejected="bigint",
    items_inserted="bigint",
    items_updated="bigint",
    releases_inserted="bigint",
    artists_inserted="bigint",
)

APPLIED_PAGES = define_table(
    "applied_pages",
    tuple(PAGE_KEY),
    run_id="bigint",
    page="int",
    positions="array<int>",
)

# Lineage for each key loaded by a run: the run its insert is attributed to (null if the key was
# stored before any run loaded it), and the run that wrote its current values.
_LINEAGE_TABLES = {
    table: define_table(
        f"{table.name}_runs",
        table.key,
        **{name: table.field(name).type for name in table.key},
        inserted_by="bigint",
        written_by="bigint",
    )
    for table in UPDATABLE_TABLES
}

_INSERT_COUNTS = {
    "items_inserted": COLLECTION_ITEMS,
    "releases_inserted": RELEASES,
    "artists_inserted": ARTISTS,
}


@dataclass(frozen=True)
class RefreshReport:
    """The result of a refresh: the updated tables and the number of runs applied."""

    tables: Warehouse
    runs_applied: int
    feed: DataFrame

    @property
    def late_items(self) -> DataFrame:
        """The positions of items that were skipped because they landed after their run was applied."""
        applied_runs = self.tables.read(RUN_LEDGER).select("run_id")
        landed_pages = join_skewed(
            _collect_positions_by_page(self.feed), applied_runs, "run_id", "left_semi"
        )
        applied_pages = self.tables.read(APPLIED_PAGES).withColumnRenamed(
            "positions", "applied"
        )
        late_positions = array_except("positions", coalesce("applied", array()))
        return landed_pages.join(applied_pages, PAGE_KEY, "left").select(
            *PAGE_KEY, explode(late_positions).alias("pos")
        )


def run_refresh(
    spark: SparkSession,
    landing: LandingZone,
    warehouse: str,
    load_time: datetime,
    fold_keys: bool = False,
) -> RefreshReport:
    """Apply the runs in the landed item feed that are not yet recorded in ``run_ledger``.

    Invalid items go to ``quarantined_items``. The tables, quarantine and ledger are committed
    atomically, so each run is applied exactly once even if the job is interrupted. A run must
    have landed completely: rows that arrive after it was applied are reported but not loaded.
    With ``fold_keys``, string keys that differ only in case or trailing spaces are treated as equal.

    A run may land out of order, after runs with higher ids were applied and their files possibly
    deleted. It does not overwrite their values, and inserts of keys that it would have loaded
    first are reattributed to it. The tables and ledger therefore end up as if the runs had been
    applied in order.
    """
    require_settings(landing=landing, warehouse=warehouse, load_time=load_time)
    feed = landing.read(spark, ITEM_FEED)
    control_tables = [
        RUN_LEDGER,
        APPLIED_PAGES,
        QUARANTINED_ITEMS,
        *_LINEAGE_TABLES.values(),
    ]
    target = Warehouse.open(spark, warehouse).create([*STORED_TABLES, *control_tables])
    applied_runs = target.read(RUN_LEDGER).select("run_id")
    new_runs = absent_from(feed.select("run_id").distinct(), applied_runs, ["run_id"])
    first_new_run, run_count = new_runs.agg(F.min("run_id"), count("*")).first()
    if not run_count:
        return RefreshReport(target, 0, feed)
    with scratch_scope(spark):
        recent_items = validate_feed_items(
            repartition_if_small(feed.where(col("run_id") >= first_new_run), *PAGE_KEY)
        )
        items = materialize(
            join_skewed(
                recent_items,
                applied_runs,
                "run_id",
                "left_anti",
                spread_by=POSITION_KEY,
            )
        )
        batch = prepare_batch(
            filter_valid_items(items),
            load_time,
            fold_against=target if fold_keys else None,
            totals=[
                F.min("run_id").alias("first_run"),
                F.max("run_id").alias("last_run"),
            ],
        )
        lineage_dfs = run_concurrently(
            spark,
            lambda table: _with_run_lineage(table, batch[table], target),
            _LINEAGE_TABLES,
        )
        lineage_by_table = materialize_all(
            spark, dict(zip(_LINEAGE_TABLES, lineage_dfs))
        )
        upserts = {
            table: df.where("written_by = last_run")
            for table, df in lineage_by_table.items()
        }
        tables = target.commit(
            [
                TableWrite.patch(
                    RUN_LEDGER, _build_ledger_entries(items, lineage_by_table, target)
                ),
                *merge_writes(target, {**batch, **upserts}),
                *(
                    TableWrite.patch(_LINEAGE_TABLES[table], df)
                    for table, df in lineage_by_table.items()
                ),
                TableWrite.append(APPLIED_PAGES, _collect_positions_by_page(items)),
                TableWrite.patch(
                    QUARANTINED_ITEMS, deduplicate_items(items.where(is_invalid_item()))
                ),
            ]
        )
    logger.info("Applied %d runs as version %d", run_count, tables.version)
    return RefreshReport(tables, run_count, feed)


def incremental_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run ``run_refresh`` and return its ledger of rows read, rejected and upserted per run."""
    landing = get_table_landing_zone(spark, location, ITEM_FEED)
    report = run_refresh(
        spark, landing, create_scratch_warehouse(spark, location), REPLAY_LOAD_TIME
    )
    return report.tables.read(RUN_LEDGER)


def _collect_positions_by_page(items: DataFrame) -> DataFrame:
    return items.groupBy(*PAGE_KEY).agg(
        sort_array(collect_set("pos")).alias("positions")
    )


def _with_run_lineage(table: Table, batch: DataFrame, target: Warehouse) -> DataFrame:
    """Add the updated ``inserted_by`` and ``written_by``, and the previous ``inserter``."""
    key_cols = list(table.key)
    previous_lineage = lookup_stored_rows(
        target.read(_LINEAGE_TABLES[table]), batch, key_cols
    ).toDF(*key_cols, "inserter", "writer")
    existing_keys = lookup_stored_rows(
        target.read(table).select(*key_cols, lit(True).alias("is_stored")),
        batch,
        key_cols,
    )
    is_insert = "is_stored IS NULL OR first_run < inserter"
    return (
        batch.join(previous_lineage, key_cols, "left")
        .join(existing_keys, key_cols, "left")
        .selectExpr(
            *batch.columns,
            "inserter",
            f"IF({is_insert}, first_run, inserter) AS inserted_by",
            "greatest(last_run, writer) AS written_by",
        )
    )


def _build_ledger_entries(
    items: DataFrame, lineage_by_table: Mapping[Table, DataFrame], target: Warehouse
) -> DataFrame:
    """Build ledger rows for new runs, and corrected rows for runs whose inserts were reattributed."""
    delta_dfs = [
        items.select(*POSITION_KEY, "reason")
        .distinct()
        .selectExpr(
            "run_id", "1 AS items_read", "int(reason IS NOT NULL) AS items_rejected"
        ),
        filter_valid_items(items)
        .select("run_id", "collection_instance_id")
        .distinct()
        .selectExpr("run_id", "1 AS item_ids"),
    ]
    for name, table in _INSERT_COUNTS.items():
        changed_lineage = lineage_by_table[table].where("NOT inserted_by <=> inserter")
        superseded_run = "IF(inserted_by < inserter, inserter, NULL)"
        delta_expr = (
            f"stack(2, inserted_by, 1, {superseded_run}, -1) AS (run_id, {name})"
        )
        delta_dfs.append(changed_lineage.selectExpr(delta_expr))
    deltas = union_all(delta_dfs).where("run_id IS NOT NULL")
    run_totals = (
        deltas.groupBy("run_id")
        .agg(*(total(name).alias(name) for name in deltas.columns if name != "run_id"))
        .withColumn("items_updated", col("item_ids") - col("items_inserted"))
    )
    existing_entries = lookup_stored_rows(
        target.read(RUN_LEDGER), run_totals, ["run_id"]
    )
    return run_totals.join(
        existing_entries.selectExpr("run_id", "struct(*) AS old"), "run_id", "left"
    ).selectExpr(
        "run_id",
        *(f"{name} + coalesce(old.{name}, 0) AS {name}" for name in RUN_LEDGER.values),
    )
