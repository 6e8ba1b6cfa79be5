import json

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.support import (
    LOADED_AT,
    STORED_AT,
    assert_matches_sql,
    feed,
    item,
    write_landing_file,
    rows,
    write_tables,
)
from waxledger.operators.frames import create_literal_df
from waxledger.operators.items import validate_feed_items
from waxledger.operators.merge import upsert
from waxledger.operators.normalize import get_latest_rows
from waxledger.plans import merging, refresh, refresh_sql
from waxledger.plans.common_sql import MERGED_FEED
from waxledger.schema import (
    GENRES,
    ITEM_FEED,
    QUARANTINED_ITEMS,
    RELEASE_ARTISTS,
    RELEASE_GENRES,
    LAST_UPDATED_COLUMN,
    STORED_TABLES,
)
from waxledger.sources.rehearsal import get_table_landing_zone
from waxledger.sources.warehouse import Warehouse, open_tables


@pytest.mark.parametrize("parts", [("<= 5", "> 5"), ("> 5", "<= 5")], ids=" then ".join)
def test_incremental_refreshes_match_single_refresh(
    spark, odd_tables, landing, warehouse, parts
):
    source = open_tables(spark, odd_tables)
    Warehouse.open(spark, warehouse).create(like=source)
    for run_filter in parts:
        landing.add(source.item_feed.where(f"run_id {run_filter}"))
        tables = refresh.run_refresh(spark, landing, warehouse, LOADED_AT).tables

    ledger_df = tables.read(refresh.RUN_LEDGER)
    assert_matches_sql(ledger_df, odd_tables, refresh_sql.INCREMENTAL_REFRESH)
    for table in STORED_TABLES:
        expected_sql = f"{MERGED_FEED} FROM merged_{table.name}"
        assert_matches_sql(tables.read(table), odd_tables, expected_sql)
    assert refresh.run_refresh(spark, landing, warehouse, LOADED_AT).tables == tables


def test_late_run_is_applied_in_run_id_order(spark, landing, warehouse, tmp_path):
    write_landing_file(
        landing, feed(9, [item(1, 1, rating=5), item(None, 1), item(3, 1, rating=1)])
    )
    refresh.run_refresh(spark, landing, warehouse, STORED_AT)
    # Use a new landing zone, so the files of the already applied run are no longer available.
    late_run = feed(4, [item(1, 1, rating=2), item(2, 1, rating=3)])
    late_landing = get_table_landing_zone(
        spark, write_tables(tmp_path / "later", item_feed=late_run), ITEM_FEED
    )
    tables = refresh.run_refresh(spark, late_landing, warehouse, LOADED_AT).tables

    assert rows(
        tables.collection_items, "collection_instance_id", "rating", LAST_UPDATED_COLUMN
    ) == [
        (1, 5, STORED_AT),
        (2, 3, LOADED_AT),
        (3, 1, STORED_AT),
    ]
    assert rows(tables.read(refresh.RUN_LEDGER)) == [
        (4, 2, 0, 2, 0, 1, 0),
        (9, 3, 1, 1, 1, 0, 0),
    ]
    ((*position, reason, item_json),) = rows(tables.read(QUARANTINED_ITEMS))
    assert (position, reason) == ([9, 1, 1], "no_id")
    assert json.loads(item_json) == {"basic_information": {"id": 1}}


def test_late_rows_of_applied_run_are_reported_but_not_loaded(
    spark, landing, warehouse
):
    write_landing_file(landing, feed(9, [item(1, 1)]))
    assert refresh.run_refresh(
        spark, landing, warehouse, LOADED_AT
    ).late_items.isEmpty()
    write_landing_file(
        landing, feed(9, [item(1, 1), item(5, 1)]) + feed(9, [item(None, 1)], page=2)
    )
    write_landing_file(landing, feed(4, [item(2, 1)]))
    report = refresh.run_refresh(spark, landing, warehouse, LOADED_AT)

    assert (report.runs_applied, rows(report.late_items)) == (1, [(9, 1, 1), (9, 2, 0)])
    assert rows(report.tables.collection_items, "collection_instance_id") == [
        (1,),
        (2,),
    ]
    assert report.tables.read(QUARANTINED_ITEMS).isEmpty()


def test_refresh_with_normalized_keys_adds_no_key_variants(spark, landing, warehouse):
    for run_id, name in enumerate(["Rock", "ROCK "]):
        credit = {"id": 7, "role": name, "join": name}
        write_landing_file(
            landing, feed(run_id, [item(1, 1, genres=[name], artists=[credit])])
        )
        tables = refresh.run_refresh(
            spark, landing, warehouse, LOADED_AT, fold_keys=True
        ).tables
    assert rows(tables.read(RELEASE_GENRES)) == [(1, "Rock")]
    assert rows(tables.release_artists, "role", "join_text") == [("Rock", "ROCK ")]


def test_merge_with_normalized_keys_keeps_first_key_and_latest_values(
    spark, landing, warehouse
):
    target_tables = [GENRES, RELEASE_GENRES, RELEASE_ARTISTS]
    for run_id, names in enumerate([["ROCK", "Rock"], ["rock ", " Rock"]]):
        credits = [{"id": 7, "role": name, "join": name} for name in names]
        write_landing_file(
            landing, feed(-run_id, [item(1, 1, genres=names, artists=credits)])
        )
        tables = merging.run_merge(
            spark, landing, warehouse, LOADED_AT, target_tables, fold_keys=True
        )
    assert rows(tables.read(GENRES)) == [(" Rock",), ("ROCK",)]
    assert rows(tables.read(RELEASE_GENRES)) == [(1, " Rock"), (1, "ROCK")]
    credit_rows = rows(tables.release_artists, "role", "join_text")
    assert credit_rows == [(" Rock", " Rock"), ("ROCK", "Rock")]


TEXTS = st.sampled_from([None, "", "a", "A"])
CREDITS = st.fixed_dictionaries(
    {"id": st.sampled_from([None, 0, 1]), "role": TEXTS, "join": TEXTS}
)


@examples(max_examples=8, deadline=None, database=None)
@given(st.lists(st.lists(CREDITS, max_size=4), max_size=8), st.integers(0, 8))
def test_two_batch_upsert_matches_row_by_row_merge(spark, credit_lists, split_pos):
    expected = {
        (credit["id"], credit["role"] or ""): credit["join"] or ""
        for credits in credit_lists
        for credit in credits
        if credit["id"] is not None
    }
    feed_records = feed(
        1, [item(1, 1, artists=credits) for credits in credit_lists], fetched_at=None
    )
    input_rows = [
        [row.get(name) for name in ITEM_FEED.columns] for row in reversed(feed_records)
    ]
    items_df = validate_feed_items(
        create_literal_df(spark, input_rows, ITEM_FEED.ddl)
    ).repartition(3)
    first_df, second_df = (
        get_latest_rows(items_df.where(predicate), RELEASE_ARTISTS)
        for predicate in (f"pos < {split_pos}", f"pos >= {split_pos}")
    )
    actual = rows(
        upsert(first_df, second_df, RELEASE_ARTISTS.key),
        "artist_id",
        "role",
        "join_text",
    )
    assert actual == sorted((*key, join_text) for key, join_text in expected.items())
