"""Tests for pruning and for refreshing the denormalized collection table."""

import json
from datetime import date

import pytest

from tests.support import (
    LOADED_AT,
    collect_table_rows,
    feed,
    item,
    write_landing_file,
    page,
    rows,
    write_tables,
)
from waxledger.plans import flat_refresh, pruning
from waxledger.schema import API_PAGES, COLLECTION_ITEMS, ITEM_FEED
from waxledger.sources.rehearsal import get_table_landing_zone
from waxledger.sources.warehouse import Warehouse, open_tables

STORED_ROWS = {
    "collection_items": [
        (1, 1, 10, "2020-01-02"),
        (2, 1, 20),
        (3, 1, 30),
        (4, 1, 40),
        (5, 1, 10),
    ],
    "releases": [(10, "Ten", 1990), (20, "Twenty"), (30, "Thirty")],
    "artists": [(7, "Ada"), (8, "Bo"), (9, "Unused")],
    "release_artists": [
        (10, 7, "", "", ""),
        (20, 7, "", "", ""),
        (30, 8, "Bass", "", "B"),
    ],
    "genres": [("Jazz",), ("Pop",)],
    "release_genres": [(10, "Jazz"), (30, "Jazz"), (30, "Pop"), (30, "Pop")],
}


def test_pruning_deletes_removed_items_and_orphaned_rows(spark, tmp_path, warehouse):
    attempts = [
        page(1, 1, [item(n, 1) for n in (1, 2, 3, 5)]),
        # An invalid item still counts as present if its id parses. Otherwise it is ignored.
        page(2, 1, [item(1, 1), item("2", None), item("\t3", 1)]),
        # An incomplete run does not cause any deletes.
        page(3, 1, [], of=2),
        page(4, 1, [item(5, 1)], account="bob"),
    ]
    location = write_tables(tmp_path / "tables", api_pages=attempts, **STORED_ROWS)
    deleted_rows = rows(pruning.prune_collection(spark, location))
    assert [
        tuple(value for value in row if value is not None) for row in deleted_rows
    ] == [
        ("artists", 8),
        ("artists", 9),
        ("collection_items", 3),
        ("genres", "Pop"),
        ("release_artists", 30, 8, "Bass", "B"),
        ("release_genres", 30, "Jazz"),
        ("release_genres", 30, "Pop"),
        ("releases", 30),
    ]
    Warehouse.open(spark, warehouse).create(like=open_tables(spark, location))
    landing = get_table_landing_zone(spark, location, API_PAGES)
    pruned_once, pruned_twice = (
        pruning.run_prune(spark, landing, warehouse) for _ in range(2)
    )
    assert collect_table_rows(pruned_once) == collect_table_rows(pruned_twice)


@pytest.fixture
def refresh_flat(spark, tmp_path, landing, warehouse):
    location = write_tables(tmp_path / "tables", **STORED_ROWS)
    Warehouse.open(spark, warehouse).create(like=open_tables(spark, location))
    renamed_artists = [{"id": 7, "name": "Ada Lee"}]
    feed_items = [
        item(6, 40, title="Forty", artists=renamed_artists),
        item(3, 30, title="Thirty"),
    ]
    write_landing_file(landing, feed(1, feed_items))
    return lambda: flat_refresh.run_flat_refresh(spark, landing, warehouse, LOADED_AT)


EXPECTED_CHANGES = [
    (1, "changed", 10, "Ten", 1990, "Ada Lee", "Jazz", None, date(2020, 1, 2)),
    (2, "changed", 20, "Twenty", None, "Ada Lee", None, None, None),
    (4, "added", 40, "Forty", None, "Ada Lee", None, None, None),
    (5, "changed", 10, "Ten", 1990, "Ada Lee", "Jazz", None, None),
    (6, "added", 40, "Forty", None, "Ada Lee", None, None, None),
]


def test_flat_refresh_detects_date_or_release_change_but_ignores_rating(
    refresh_flat, landing
):
    refresh_flat()
    feed_items = [
        item(1, 10, title="Ten", year="1990"),
        item(2, 30, title="Thirty"),
        item(5, 10, title="Ten", year="1990", rating=4),
    ]
    write_landing_file(landing, feed(2, feed_items))
    assert rows(refresh_flat().changes) == [
        (1, "changed", 10, "Ten", 1990, "Ada Lee", "Jazz", None, None),
        (2, "changed", 30, "Thirty", None, "Bo", "Jazz, Pop", None, None),
    ]
