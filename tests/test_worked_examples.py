"""Check reports against hand-computed results on small example collections."""

from datetime import date, datetime

import pytest

from tests.support import feed, item, page, rows, write_tables
from waxledger import catalog

N = None
JUNE_2, JUNE_9, JUNE_25 = (datetime(2025, 6, day, 8, 15) for day in (2, 9, 25))
JAN_5, MAR_1 = date(2020, 1, 5), date(2021, 3, 1)
WORN_NOTES = '[{"field_id":1,"value":"Worn"}]'
ADA = {"id": 1, "name": "Ada"}
EVE = {"id": 6, "name": "Eve", "role": "Bass", "join": "&"}

# Release 40 and artist 5 are referenced but not stored. Artist 4 and release 30 are unused.
TABLES = {
    "collection_items": [
        (1, 7, 10, "2020-01-05T10:00:00Z", 5, WORN_NOTES),
        (2, 7, 10, "2020-01-05T11:20:00+01:00", 3, WORN_NOTES),
        (3, 7, 20, "2021-03-01", 0, N),
        (4, N, 40, "junk", N, "{"),
    ],
    "releases": [
        (10, "Blue Hours", 1999, "UK", "1999-03-00"),
        (20, " blue hours", 2004, "US", "2005"),
        (30, "Blue Hourse", 0, " ", "soon"),
    ],
    "artists": [(1, "Ada"), (2, "Bo"), (3, "Ada"), (4, N)],
    "release_artists": [
        (10, 1, "", "", ""),
        (10, 2, "Bass", "", "B."),
        (20, 1, "", "", ""),
        (20, 2, "", N, ""),
        (40, 3, "", "", ""),
        (40, 5, "", "", ""),
    ],
    "genres": [("Jazz",), ("Pop",)],
    "styles": [("Bop",), ("Cool",)],
    "release_genres": [(10, "Jazz"), (10, "Pop"), (20, "Jazz"), (40, "jazz ")],
    "release_styles": [
        (10, "Bop"),
        (10, "Cool"),
        (20, "Bop"),
        (20, "Cool"),
        (30, "Dub"),
    ],
    # Run 1 is complete but stops at an invalid item, run 2 is missing page 2, and run 3 is valid.
    "api_pages": [
        page(1, 1, status=429),
        page(
            1,
            1,
            [item("1", 10, year="1999", artists=[{}, EVE], genres=["", "Folk"])],
            of=2,
        )
        | {"attempt": 2},
        page(1, 2, [item(N, 10), item(8, 10)], of=2),
        page(1, 3, [item(9, 10)], of=2),
        page(2, 1, of=2),
        page(2, 2, body="{"),
        page(3, 1, [item(3, 50, rating=4, styles=["Bop"])], account="bob"),
    ],
    "item_feed": [
        *feed(
            11,
            [item(1, 10, title="Blue"), item(2, 10, title="Blue")],
            fetched_at=JUNE_2,
        ),
        *feed(
            12,
            [
                item(1, 10, rating=4, title="Blue", artists=[ADA]),
                item(5, 50, title="New", artists=[EVE], genres=["Folk"]),
                item(
                    1,
                    10,
                    rating=2,
                    artists=[ADA],
                    genres=["Jazz", "POP"],
                    styles=["Bop"],
                ),
                item(N, 10, country="x" * 129),
            ],
            fetched_at=JUNE_9,
        ),
        *feed(13, [item(6, 50, title="New")], account="bob", fetched_at=JUNE_25),
    ],
}

FLAT_RELEASES = {
    10: ("Blue Hours", 1999, "Ada, Bo", "Jazz, Pop", "Bop, Cool"),
    20: (" blue hours", 2004, "Ada, Bo", "Jazz", "Bop, Cool"),
}
STORED_TAGS = [
    (kind, *pair, False)
    for kind in ("genre", "style")
    for pair in TABLES[f"release_{kind}s"]
]


def test_top_rated_releases_ranks_by_mean_and_requires_five_ratings(spark, tmp_path):
    ratings_by_release = {1: [5, 4, 4, 4, 3, 0], 2: [5, 5, 5, 5, 9], 3: [4] * 6}
    pairs = [
        (release, rating)
        for release, ratings in ratings_by_release.items()
        for rating in ratings
    ]
    location = write_tables(
        tmp_path,
        collection_items=[
            (n, 1, release, N, rating) for n, (release, rating) in enumerate(pairs)
        ],
        releases=[(1, "One", 1991), (2, "Two", 1992), (3, "Three", 1993)],
    )
    actual = rows(catalog.discover_reports()["top_rated_releases"](spark, location))
    assert actual == [(1, 3, "Three", 1993, 6, 6, 4.0), (2, 1, "One", 1991, 6, 5, 4.0)]


def test_similar_folders_requires_60_percent_jaccard_similarity(spark, tmp_path):
    folders = {
        1: [1, 1, 2, 3, 4, 5],
        2: [1, 2, 3, 4, 6],
        3: [1, 2, 3, 7, 8],
        4: [1, 2, 3, 4],
    }
    holdings = [
        (folder, release)
        for folder, releases in folders.items()
        for release in releases
    ]
    location = write_tables(
        tmp_path, collection_items=[(n, *holding) for n, holding in enumerate(holdings)]
    )
    assert rows(catalog.discover_reports()["similar_folders"](spark, location)) == [
        (1, 2, 4, 4 / 6)
    ]
