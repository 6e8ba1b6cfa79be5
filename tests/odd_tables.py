"""Small tables of edge-case rows. All values, valid or malformed, are synthetic test data."""

import json
import random
from datetime import datetime, timedelta

from tests.support import feed, item, page

LARGE_ID = 2**40

NAMES = ["Ada", "ada", "Ada ", " Ada", "Bo", "Éa", "Éa", "😀", "～", "a,b\n", "", None]
TITLES = [
    "Blue Hours",
    " BLUE HOURS",
    "Blue Hours!",
    "Twin",
    "Twin",
    "Ünö",
    "ab",
    " ",
    "",
    None,
]
TAGS = ["Rock", "rock", "Rock ", " Rock", "Jazz", "Folk, World", "Ñu", " "]
DATES = [
    "2024-03-01T23:30:00-08:00",
    "2024-03-02T08:00:00Z",
    "2024-03-02T14:00:01+05:30",
    "2024-03-10T02:30:00Z",
    "2024-03-02T08:00:00+18:01",
    "2024-03-02T24:00:00Z",
    "2024-03-02 08:00:00Z",
    "2023-12-31T23:59:59-18:00",
    "2021-06-30",
    "2021-06-3 ",
    "2023-02-29T10:00:00Z",
    "0000-00-00T00:00:00-00:00",
    "14/03/2019",
    "soon",
    "",
    None,
]
RELEASE_DATES = [
    *(
        "1999",
        "1999-00",
        "1999-00-00",
        "1999-03",
        "1999-03-00",
        "2000-02-29",
        "1999-02-29",
    ),
    *(
        "1999-00-05",
        "1999-13",
        "0000",
        "1999-00-00-00",
        " 1999",
        "1999\n",
        "١٩٩٩",
        "",
        None,
    ),
]
STORED_NOTES = [
    '[{"field_id": 1, "value": "Worn"}, {"value": "Worn", "field_id": 1}]',
    '[{"field_id": 1, "value": "W\\u00f6rn"}, null, 3, [{"field_id": 9}], {}]',
    '{"field_id": 2, "value": "worn "}',
    '[{"field_id": "1", "value": 5}, {"field_id": 1.0, "value": null}]',
    '[{"field_id": 1, "value": "Wo',
    '{"field_id": 1} and more',
    '"mint"',
    json.dumps([{"field_id": 3, "value": "long " * 8000}]),
    "",
    None,
]
ITEM_IDS = [*range(12), *range(LARGE_ID, LARGE_ID + 4), 900, 901]
RELEASE_IDS = [*range(14), LARGE_ID]
ARTIST_IDS = [*range(20), LARGE_ID]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        **_generate_stored_tables(rng),
        "api_pages": _generate_api_pages(rng),
        "item_feed": _generate_item_feed(rng),
    }


def _generate_stored_tables(rng):
    def generate_release_tags(count):
        distinct_pairs = sorted(
            {(rng.choice(RELEASE_IDS[1:]), rng.choice(TAGS)) for _ in range(count)}
        )
        return [*distinct_pairs, distinct_pairs[0]]

    credit_keys = {
        (
            rng.choice([3, rng.choice(RELEASE_IDS[2:])]),
            rng.choice(ARTIST_IDS[:12] + [7, LARGE_ID]),
            rng.choice(["", "", "Remix", "remix"]),
            rng.choice(["", "", "", "Bo", " a. "]),
        )
        for _ in range(40)
    }
    disconnected_credits = [
        (release, artist, "", "") for release in (50, 51) for artist in (14, 15)
    ]
    disconnected_credits += [(51, 14, "Mix", ""), (52, 16, "", "")]
    items = [
        (
            item_id,
            rng.choice([None, 0, 1, 1, 2, 3, LARGE_ID]),
            rng.choice([3, rng.choice(RELEASE_IDS), rng.choice(RELEASE_IDS)]),
            rng.choice(DATES),
            rng.choice([None, -1, 0, 1, 3, 4, 5, 10]),
            rng.choice(STORED_NOTES),
        )
        for item_id in [*range(260), LARGE_ID]
    ]
    years = [1999, 1999, 2000, 0, -5, 30000, None]
    releases = [
        (
            n,
            rng.choice(TITLES),
            rng.choice(years),
            rng.choice(["US", "us", "", None]),
            released,
        )
        for n, released in zip([*range(12), LARGE_ID, 60, 61, 62], RELEASE_DATES)
    ]
    return {
        "collection_items": items,
        "releases": [
            *releases,
            (50, " Same Record", 0),
            (51, "SAME RECORD", 1980),
            (53, "Same Records"),
        ],
        "artists": [(n, NAMES[n % len(NAMES)]) for n in ARTIST_IDS if n != 5],
        "release_artists": [
            (release, artist, role, rng.choice(["", "&", None]), anv)
            for release, artist, role, anv in sorted(credit_keys) + disconnected_credits
        ],
        "genres": [(tag,) for tag in [*TAGS[:5], "Unused"]],
        "styles": [(tag,) for tag in TAGS[3:]],
        "release_genres": generate_release_tags(25),
        "release_styles": generate_release_tags(45),
    }


def _generate_item(rng, years, notes):
    def generate_credit():
        field_choices = {
            "role": ["", None, "Remix"],
            "join": ["", None, "&"],
            "anv": ["", None, "Bo"],
        }
        text_fields = {
            name: rng.choice(values) for name, values in field_choices.items()
        }
        return {
            "id": rng.choice([None, 0, 7, 8, 99, LARGE_ID]),
            "name": rng.choice(NAMES),
            **text_fields,
        }

    def generate_tags():
        return rng.choice([None, [], rng.choices([*TAGS, "New", "NEW", "", None], k=4)])

    return item(
        rng.choice([0, rng.choice(ITEM_IDS), rng.choice(ITEM_IDS)]),
        rng.choice([3, 3, 4, 70, 71, LARGE_ID]),
        folder_id=rng.choice([None, 1, 1, 1]),
        date_added=rng.choice([DATES[0], DATES[0], DATES[0], None]),
        rating=rng.choice([None, 5, 5, 5]),
        notes=rng.choice(notes),
        title=rng.choice(TITLES),
        year=rng.choice(years),
        country=rng.choice(["US", None]),
        artists=rng.choice(
            [
                None,
                [],
                [generate_credit(), None, generate_credit()],
                [generate_credit() for _ in range(3)],
            ]
        ),
        genres=generate_tags(),
        styles=generate_tags(),
    )


def _make_boundary_items():
    return [
        item(800, 80, title="😀" * 256, artists=[{"id": None, "name": "x" * 600}]),
        item(801, 81, title="😀" * 257),
        item(802, 82, artists=[{"id": 1, "join": "&" + " " * 64}]),
        item(803, 83, styles=["Fine", "x" * 129]),
        item(804, 84, date_added="9" * 65),
        item(None, 85),
        item(805, None, genres=["Rock"], artists=[{"id": 1}]),
        {"id": 806, "basic_information": None},
    ]


def _generate_api_pages(rng):
    years = [1999, "1999", "007", 0, -5, True]
    years += ["-5", "true", 1999.0, " 1999", "1999\n", 2**31, [], None]
    notes = [
        None,
        [],
        "mint",
        {"b": None, "a": "Très"},
        [{"field_id": 1, "value": "Worn"}],
    ]

    def generate_items(count=5):
        return [_generate_item(rng, years, notes) for _ in range(count)]

    mistyped_items = [
        item(
            " +41 ",
            "0",
            folder_id=True,
            rating=4.9,
            artists=[{"id": "7"}, 5, {"id": -3.5}],
        ),
        item(42, 3, rating=2**31),
        item("7.9", 3),
        item("7\n", 3),
        item(2**63, 3),
        item(43, [3]),
        item(44, 3, folder_id=""),
        item(45, 3, artists=[{"id": "n/a"}]),
        item(46, 3, genres="Rock"),
        item(47, 3, artists={"id": 1}),
        item(48, 3, styles=""),
        {"id": 49, "basic_information": "none"},
        json.dumps(item(50, 3)),
        None,
    ]
    valid_body = page(0, 1, generate_items())["body"]
    malformed_bodies = [
        None,
        "",
        "[]",
        "null",
        "<html>",
        valid_body[:-9],
        valid_body + " junk",
        valid_body + "," + valid_body,
    ]
    attempts = [
        *(page(1, n, generate_items(), of=6) for n in (1, 2, 4, 5, 6, 7)),
        page(1, 3, of=6),
        page(2, 1, of=2, status=429),
        page(2, 1, of=2, attempt=2, status=None),
        page(2, 1, generate_items(), of=2, attempt=3, fetched_at=datetime(2025, 6, 2)),
        page(2, 1, generate_items(), of=1, attempt=4),
        page(
            2,
            2,
            body=json.dumps(
                {"pagination": None, "releases": [], "results": generate_items()}
            ),
        ),
        page(3, 2, generate_items(), of=20),
        page(3, 6, generate_items(), of=9),
        page(
            4,
            1,
            [*generate_items(2), *_make_boundary_items(), *generate_items(2)],
            of=2,
        ),
        page(4, 2, generate_items(), of=2),
        page(5, 1, mistyped_items),
        *(page(6, n, body=body) for n, body in enumerate(malformed_bodies, start=1)),
        page(
            7,
            3,
            body=json.dumps(
                dict(pagination={"pages": "5"}, releases=4, results=generate_items())
            ),
        ),
        page(8, 1, body=" {}\n"),
        page(LARGE_ID, 1, generate_items(), of=0),
    ]
    attempts += attempts[:3]
    rng.shuffle(attempts)
    return attempts


def _generate_item_feed(rng):
    years = ["1999", "007", "0", "-5", "1999.0", "1999\n", "2147483648", "", None]
    notes = [None, None, None, "[]"]
    rows = []
    for run_id in range(1, 15):
        for page_number in (1, 2):
            rows += feed(
                run_id,
                [
                    _generate_item(rng, years, notes)
                    for _ in range(70 if run_id == 3 else 4)
                ],
                page=page_number,
                account=["ann", "Ann", "ann", "bob"][run_id % 4],
                fetched_at=datetime(2025, 6, 10, 23)
                + timedelta(days=run_id, minutes=30 * page_number),
            )
    rows += feed(
        20, _make_boundary_items(), account="cy", fetched_at=datetime(2025, 3, 9, 2, 30)
    )
    rows += feed(21, [{}], account="cy")
    rows += rows[::9]
    rng.shuffle(rows)
    return rows
