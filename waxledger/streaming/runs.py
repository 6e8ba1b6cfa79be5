"""Streaming job that tracks runs as their pages arrive and records which are complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from waxledger.operators.frames import union_all
from waxledger.operators.merge import get_first_per_key
from waxledger.operators.pages import (
    HEADER_COLUMNS,
    PAGE_KEY,
    classify_attempts,
    get_first_usable_attempts,
    summarize_run_progress,
    with_closing_page,
)
from waxledger.operators.skew import join_skewed
from waxledger.runtime.scratch import materialize, new_scratch_path
from waxledger.runtime.settings import require_settings
from waxledger.schema import API_PAGES, Table, define_table
from waxledger.sources.landing import LandingZone
from waxledger.sources.rehearsal import get_table_landing_zone
from waxledger.sources.warehouse import Warehouse, TableWrite
from waxledger.streaming.sink import start_stream


def define_page_log(name: str) -> Table:
    """Define a table that holds the lowest usable attempt seen so far for each page.

    ``stray`` flags pages beyond the run's closing page.
    """
    return define_table(
        name,
        tuple(PAGE_KEY),
        run_id="bigint",
        page="int",
        attempt="int",
        account="string",
        fetched_at="timestamp_ntz",
        declared_pages="int",
        item_count="int",
        stray="boolean",
    )


LANDED_PAGES = define_page_log("landed_pages")

COMPLETE_RUNS = define_table(
    "complete_runs",
    ("run_id",),
    run_id="bigint",
    closing_page="int",
    item_count="bigint",
    completed_at="timestamp_ntz",
)


def reclassify_pages(classified_attempts: DataFrame, page_log: DataFrame) -> DataFrame:
    """Reclassify all pages of the runs affected by a batch of attempts.

    ``logged_attempt`` and ``logged_stray`` hold the previous values from the page log, and
    ``revised`` flags pages that are new or where either value changed.
    """
    batch_pages = materialize(get_first_usable_attempts(classified_attempts))
    logged_pages = join_skewed(
        page_log, batch_pages.select("run_id").distinct(), "run_id", "left_semi"
    )
    previous_state = logged_pages.select(*PAGE_KEY, "attempt", "stray").toDF(
        *PAGE_KEY, "logged_attempt", "logged_stray"
    )
    first_attempts = get_first_per_key(
        union_all([batch_pages, logged_pages.select(*HEADER_COLUMNS)]),
        PAGE_KEY,
        ["attempt"],
    )
    pages = with_closing_page(
        materialize(first_attempts.join(previous_state, PAGE_KEY, "left"))
    )
    return pages.withColumn(
        "revised", expr("NOT (attempt <=> logged_attempt AND stray <=> logged_stray)")
    )


def start_run_completion(
    spark: SparkSession,
    landing: LandingZone,
    warehouse: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``complete_runs``: runs that have received every page up to their closing page.

    A late-arriving attempt with a lower number can declare more pages than the one it replaces.
    The run is then deleted from the table until the additional pages arrive.
    """
    require_settings(landing=landing, warehouse=warehouse)
    Warehouse.open(spark, warehouse).create([LANDED_PAGES, COMPLETE_RUNS])

    def build_writes(batch: DataFrame, snapshot: Warehouse) -> list[TableWrite]:
        pages = reclassify_pages(
            classify_attempts(batch, spark), snapshot.read(LANDED_PAGES)
        )
        runs = summarize_run_progress(pages).withColumnRenamed(
            "last_fetched_at", "completed_at"
        )
        previously_complete = snapshot.read(COMPLETE_RUNS)
        reopened_runs = runs.where("NOT complete").join(
            previously_complete, "run_id", "left_semi"
        )
        return [
            TableWrite.patch(LANDED_PAGES, pages.where("revised")),
            TableWrite.patch(
                COMPLETE_RUNS, runs.where("complete"), withdrawn=reopened_runs
            ),
        ]

    attempts = landing.stream(spark, API_PAGES)
    return start_stream(attempts, warehouse, COMPLETE_RUNS.name, build_writes, interval)


def stream_run_completion(spark: SparkSession, location: str) -> DataFrame:
    """Replay ``start_run_completion`` and return complete runs with item counts and end times."""
    warehouse = new_scratch_path(spark, "warehouse")
    start_run_completion(
        spark, get_table_landing_zone(spark, location, API_PAGES), warehouse
    ).awaitTermination()
    return Warehouse.open(spark, warehouse).read(COMPLETE_RUNS)
