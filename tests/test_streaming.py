"""The streams give the batch result, whatever the order, batching, restarts and replays."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    FETCHED_AT,
    LOADED_AT,
    assert_matches_sql,
    collect_table_rows,
    item,
    write_landing_file,
    page,
    rows,
    write_tables,
)
from waxledger.plans import intake_sql
from waxledger.plans.common_sql import VALID_ITEMS, MERGED_ROWS, PAGE_ITEMS
from waxledger.schema import QUARANTINED_ITEMS, STORED_TABLES
from waxledger.sources.warehouse import Warehouse, open_tables
from waxledger.streaming import feed, feed_sql, runs, runs_sql, tables

STREAMS = {
    feed.start_latest_items: (
        "item_feed",
        feed.LATEST_ITEMS,
        feed_sql.STREAM_LATEST_ITEMS,
    ),
    feed.start_load_progress: (
        "item_feed",
        feed.LOAD_PROGRESS,
        feed_sql.STREAM_LOAD_PROGRESS,
    ),
    feed.start_new_releases: (
        "item_feed",
        feed.NEW_RELEASES,
        feed_sql.STREAM_NEW_RELEASES,
    ),
    feed.start_genre_counts: (
        "item_feed",
        feed.GENRE_COUNTS,
        feed_sql.STREAM_GENRE_COUNTS,
    ),
    runs.start_run_completion: (
        "api_pages",
        runs.COMPLETE_RUNS,
        runs_sql.STREAM_RUN_COMPLETION,
    ),
}


def split_into_overlapping_batches(given):
    shuffled = random.Random(1).sample(given, len(given))
    return [shuffled[n::3] + shuffled[:2] for n in range(3)]


def stop_before_checkpoint(monkeypatch, run):
    """Stop a stream between a batch's commit and the saving of its progress, so that it replays."""
    commit = Warehouse.commit

    def commit_and_stop(self, writes):
        commit(self, writes)
        raise InterruptedError("stopped by the test")

    stopped = pytest.raises(StreamingQueryException, match="stopped by the test")
    with monkeypatch.context() as patch, stopped:
        patch.setattr(Warehouse, "commit", commit_and_stop)
        run()


@pytest.fixture
def refresh(spark, landing, warehouse):
    def run(*files):
        for attempts in files:
            write_landing_file(landing, attempts)
        one_by_one = replace(landing, files_per_batch=1)
        tables.start_refresh(
            spark, one_by_one, warehouse, load_time=LOADED_AT
        ).awaitTermination()
        return Warehouse.open(spark, warehouse)

    return run


@pytest.mark.parametrize("start", STREAMS, ids=lambda start: start.__name__)
def test_a_restarted_stream_gives_the_batch_result(
    spark, odd_tables, landing, warehouse, monkeypatch, start
):
    def run():
        start(spark, landing, warehouse).awaitTermination()

    source, table, statement = STREAMS[start]
    Warehouse.open(spark, warehouse).create(like=open_tables(spark, odd_tables))
    first, second, third = split_into_overlapping_batches(
        generate_edge_case_rows()[source]
    )
    write_landing_file(landing, first)
    run()
    write_landing_file(landing, second)
    stop_before_checkpoint(monkeypatch, run)
    write_landing_file(landing, third)
    run()
    result = Warehouse.open(spark, warehouse).read(table).drop("page", "pos")
    assert_matches_sql(result, odd_tables, statement)


def test_state_is_kept_on_disk_without_changing_the_session(spark, landing, warehouse):
    write_landing_file(landing, generate_edge_case_rows()["item_feed"])
    query = feed.start_latest_items(spark, landing, warehouse)
    query.awaitTermination()
    (operator,) = query.lastProgress.stateOperators
    assert "rocksdbSstFileSize" in operator.customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_the_refresh_gives_the_batch_result_in_every_table(
    spark, odd_tables, warehouse, refresh, monkeypatch
):
    Warehouse.open(spark, warehouse).create(like=open_tables(spark, odd_tables))
    first, *others = split_into_overlapping_batches(
        generate_edge_case_rows()["api_pages"]
    )
    stop_before_checkpoint(monkeypatch, lambda: refresh(first))
    result = refresh(*others)
    for table in STORED_TABLES:
        merged = f"WITH {PAGE_ITEMS}, {VALID_ITEMS}, {MERGED_ROWS} SELECT DISTINCT * FROM merged_"
        assert_matches_sql(result.read_once(table), odd_tables, merged + table.name)
    quarantined = result.read(QUARANTINED_ITEMS).drop("item_json")
    assert_matches_sql(quarantined, odd_tables, intake_sql.QUARANTINE_ITEMS)


def test_a_page_that_turns_out_stray_is_taken_back(spark, warehouse, refresh, tmp_path):
    location = write_tables(
        tmp_path, collection_items=[(1, 1, 1)], artists=[(7, "Ada")]
    )
    before = Warehouse.open(spark, warehouse).create(like=open_tables(spark, location))
    stray = [
        item(1, 5, artists=[{"id": 7}], genres=["Pop"]),
        item(2, 5, styles=["Bop"]),
        None,
    ]
    assert refresh([page(1, 2, stray, of=2)]).collection_items.count() == 2

    after = refresh([page(1, 1, of=1)])
    assert collect_table_rows(after) == collect_table_rows(before)
    assert after.read(QUARANTINED_ITEMS).isEmpty()


def test_a_late_lower_attempt_replaces_items_and_revives_strays(refresh):
    refresh(
        [
            page(1, 1, [item(1, 1, rating=1)]),
            page(2, 1, [item(1, 1, rating=2)], of=1, attempt=2),
            page(2, 2, [item(2, 1, rating=3), item(3, 1, rating=3)], of=2),
            page(3, 1, [item(3, 1, rating=4)]),
        ]
    )
    after = refresh([page(2, 1, of=2)])
    ratings = rows(after.collection_items, "collection_instance_id", "rating")
    assert ratings == [(1, 1), (2, 3), (3, 4)]


def test_a_late_run_does_not_overwrite_a_higher_one(refresh):
    refresh([page(9, 1, [item(1, 1, rating=5)])])
    after = refresh([page(4, 1, [item(1, 1, rating=2), item(2, 1, rating=3)])])
    assert rows(after.collection_items, "collection_instance_id", "rating") == [
        (1, 5),
        (2, 3),
    ]


def test_a_run_that_reopens_leaves_the_list_until_it_is_whole(
    spark, landing, warehouse
):
    steps = [
        (page(1, 1, [None], of=1, attempt=2), [(1, 1, 1, FETCHED_AT)]),
        (page(1, 1, of=2), []),
        (page(1, 2, [None, None], of=2), [(1, 2, 2, FETCHED_AT)]),
    ]
    query = runs.start_run_completion(spark, landing, warehouse, interval="1 second")
    try:
        for attempt, announced in steps:
            write_landing_file(landing, [attempt])
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                rows(Warehouse.open(spark, warehouse).read(runs.COMPLETE_RUNS))
                == announced
            )
    finally:
        query.stop()
