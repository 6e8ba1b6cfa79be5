"""Tests for report behaviour not covered by the SQL comparison on the shared test tables."""

from datetime import date, datetime

import pytest

from tests.support import query_duckdb_rows, rows, write_tables
from waxledger.plans import dashboards, estimates, estimates_sql, holdings, overview
from waxledger.sources.warehouse import Warehouse


def test_overview_extends_lookback_past_orphaned_items(spark, tmp_path):
    orphaned_items = [(n, 1, 999, "2025-01-02") for n in range(20)]
    older_items = [(100 + n, 1, 1, f"2020-01-0{1 + n // 5}") for n in range(10)]
    location = write_tables(
        tmp_path, collection_items=orphaned_items + older_items, releases=[(1, "Kept")]
    )
    actual = overview.collection_overview(spark, location, limit=3).collect()
    assert actual == [("Kept", None, None, None, date(2020, 1, 2))] * 3


def test_recent_additions_breaks_date_ties_by_artist_list(spark, tmp_path):
    location = write_tables(
        tmp_path,
        collection_items=[(n, 1, n, f"2025-01-02T0{n}:00:00Z") for n in range(5)],
        releases=[(n, "Same") for n in range(5)],
        artists=[(0, "😀"), (1, "～"), (2, "b"), (3, "B"), (4, None)],
        release_artists=[(n, n, "", "", "") for n in range(5)],
    )
    actual = overview.recent_additions(spark, location, limit=4).collect()
    assert [row.artists for row in actual] == [None, "B", "b", "～"]


def test_session_ends_only_when_inactivity_gap_is_exceeded(spark, tmp_path):
    times = ["10:00:00Z", "11:30:00+01:00", "11:00:00Z", "11:30:01Z"]
    items = [(n, 1, n % 2, f"2024-05-01T{time}") for n, time in enumerate(times)]
    actual = rows(
        holdings.adding_sessions(spark, write_tables(tmp_path, collection_items=items))
    )
    second_session_start = datetime(2024, 5, 1, 11, 30, 1)
    assert actual == [
        (1, datetime(2024, 5, 1, 10), datetime(2024, 5, 1, 11), 3, 2),
        (1, second_session_start, second_session_start, 1, 1),
    ]


def test_register_views_replaces_existing_views(spark, odd_tables, empty_tables):
    query = "SELECT * FROM own_collection_view JOIN own_releases USING (release_id)"
    overview.register_views(spark, odd_tables, "own_")
    assert not spark.sql(query).isEmpty()
    overview.register_views(spark, empty_tables, "own_")
    assert spark.sql(query).isEmpty()


def test_extract_overwrites_previous_extract(spark, odd_tables, warehouse, tmp_path):
    location = write_tables(
        tmp_path, collection_items=[(1, 1, 1)], releases=[(1, "Only")]
    )
    dashboards.run_extract(spark, odd_tables, warehouse)
    extract_path = dashboards.run_extract(spark, location, warehouse)
    extract_df = Warehouse.open(spark, warehouse).read(dashboards.EXTRACT)
    assert (
        rows(extract_df)
        == rows(spark.read.parquet(extract_path))
        == [(1, 1, "Only", *[None] * 7)]
    )


@pytest.mark.parametrize("size", ["sf0.1", None])
def test_approx_distinct_counts_are_within_tolerance(
    spark, sample_data, odd_tables, size
):
    location = str(sample_data / size) if size else odd_tables
    exact = {
        row[:3]: row[3:]
        for row in query_duckdb_rows(location, estimates_sql.EXACT_DISTINCT_COUNTS)
    }
    actual = {
        row[:3]: row[3:]
        for row in rows(estimates.approx_distinct_counts(spark, location))
    }
    assert actual == {
        key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in exact.items()
    }
