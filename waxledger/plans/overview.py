"""Denormalized collection reports: items with their title, year, artists and genres."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    least,
    lit,
    sequence,
    struct,
)

from waxledger.functions.dates import parse_added_date
from waxledger.operators.flatten import (
    described_releases,
    flattened_items,
    label_lists,
    release_labels,
)
from waxledger.operators.frames import total
from waxledger.operators.skew import join_skewed
from waxledger.plans.trends import count_items_per_day
from waxledger.runtime.scratch import materialize
from waxledger.schema import GENRE, STORED_TABLES
from waxledger.sources.table_set import TableSet
from waxledger.sources.warehouse import open_tables

FLAT_VIEW = "collection_view"

# Number of items in each successive lookback window, as a multiple of the report's row limit.
_LOOKBACK_FACTORS = (2, 100, 10_000)


def collection_overview(
    spark: SparkSession, location: str, limit: int = 100
) -> DataFrame:
    """Return the most recently added items with their artists and genres, newest day first.

    An artist is listed once per credit. Ties are broken by title, year, artists and genres.
    """
    tables = open_tables(spark, location)
    additions = _get_latest_additions(tables, limit, total("copies"))
    labels_by_release = label_lists(
        _get_addition_labels(additions, tables), ["release_id"]
    )
    # Copies produce identical rows, so cap the explode at the report's row limit.
    copy_index = explode(sequence(lit(1), least("copies", lit(limit))))
    items = join_skewed(additions, labels_by_release, "release_id", "left").withColumn(
        "copy", copy_index
    )
    return _take_most_recent(items, limit)


def recent_additions(spark: SparkSession, location: str, limit: int = 50) -> DataFrame:
    """Return the latest additions with their distinct artists and genres.

    Items with the same title, year and raw ``date_added`` string are grouped into one addition,
    even if their releases differ.
    """
    tables = open_tables(spark, location)
    group_cols = ["title", "year", "date_added"]
    additions = _get_latest_additions(
        tables, limit, count_distinct(struct(*group_cols))
    )
    labels = _get_addition_labels(additions, tables).distinct()
    labelled = join_skewed(additions, labels, "release_id", "left")
    distinct_labels = labelled.select(*group_cols, "artists", "genres").distinct()
    return _take_most_recent(label_lists(distinct_labels, group_cols), limit)


def register_views(spark: SparkSession, location: str, prefix: str = "") -> None:
    """Register the eight tables and the denormalized ``collection_view`` as temporary views.

    The views are a snapshot of the current tables. Register them again after a load.
    """
    tables = open_tables(spark, location)
    for table in STORED_TABLES:
        tables.read(table).createOrReplaceTempView(prefix + table.name)
    flattened_items(tables).createOrReplaceTempView(prefix + FLAT_VIEW)


def collection_view(spark: SparkSession, location: str) -> DataFrame:
    """Register the views and return the denormalized items with artists, genres and styles."""
    register_views(spark, location)
    return spark.sql(f"SELECT * FROM {FLAT_VIEW}")


def release_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Return every stored release with its artists, genres, styles and number of copies owned."""
    tables = open_tables(spark, location)
    catalog = described_releases(tables).join(tables.copies_owned, "release_id", "left")
    return catalog.fillna(0, ["copies"])


def _get_latest_additions(
    tables: TableSet, limit: int, row_count_expr: Column
) -> DataFrame:
    """Count copies per stored release and ``date_added``, over enough full days to fill a report.

    Reports sort by day first, so earlier days can be skipped once the later ones provide
    ``limit`` rows. This limits the join to a small fraction of the items. If too many of them
    have no matching release, the lookback window widens, falling back to a full scan.
    """
    items = tables.collection_items.select("release_id", "date_added")
    releases = tables.releases.select("release_id", "title", "year")
    for is_recent in _iter_lookback_filters(items, limit):
        copy_counts = (
            items.where(is_recent)
            .groupBy(*items.columns)
            .agg(count("*").alias("copies"))
        )
        additions = materialize(
            join_skewed(
                copy_counts, releases, "release_id", sized_by=items.where(is_recent)
            )
        )
        if additions.agg(row_count_expr).first()[0] >= limit:
            break
    return additions


def _iter_lookback_filters(items: DataFrame, limit: int) -> Iterator[Column]:
    daily_counts = (
        count_items_per_day(items)
        .orderBy(desc("day"))
        .take(limit * _LOOKBACK_FACTORS[0])
    )
    days = [row for row in daily_counts if row.day]
    running_totals = list(
        zip(
            (row.day.isoformat() for row in days), accumulate(row.added for row in days)
        )
    )
    start_dates = (
        next((day for day, n in running_totals if n >= limit * factor), None)
        for factor in _LOOKBACK_FACTORS
    )
    for start_date in dict.fromkeys(filter(None, start_dates)):
        # Compare the raw string so predicate pushdown can skip older Parquet row groups.
        yield (col("date_added") >= start_date) & parse_added_date().isNotNull()
    yield lit(True)


def _get_addition_labels(additions: DataFrame, tables: TableSet) -> DataFrame:
    return release_labels(
        tables, [GENRE], among=additions.select("release_id").distinct()
    )


def _take_most_recent(df: DataFrame, limit: int) -> DataFrame:
    tiebreak_cols = ["title", "year", "artists", "genres"]
    report = df.select(*tiebreak_cols, parse_added_date().alias("date_added"))
    return report.orderBy(desc_nulls_last("date_added"), *tiebreak_cols).limit(limit)
