"""Fuzz tests over thousands of corrupted or mutated response bodies. All bodies are synthetic."""

import json
import random

import pytest

from tests.support import item, page, write_tables
from waxledger.operators.pages import classify_attempts
from waxledger.sources.warehouse import open_tables

CREDITS = [{"id": 7, "name": 'A "é"\\', "role": ""}, {"id": 8, "anv": "😀"}]
ITEM = item(1, 2, folder_id=3, rating=4, notes=[{"a": -1.5e3}], year=5, artists=CREDITS)
ITEM["basic_information"] |= {
    "genres": ["Pop"],
    "styles": [],
    "formats": [{"new": [True, None]}],
}
BODY = {"pagination": {"pages": 1}, "releases": [ITEM, ITEM], "results": [ITEM]}

SCALARS = [None, True, False, 0, -7, 7.9, "", " ", "7", " -7 ", "7.0", "x", "[]"]
REPLACEMENT_VALUES = [*SCALARS, [], {}, [None], {"id": 9}]
OVERFLOW_INTEGERS = [2**31, 2**63]
TEXT_FIELDS = ("name", "role", "anv")


def make_corrupt_body(rng) -> str:
    text = json.dumps(BODY, ensure_ascii=rng.random() < 0.5)
    offset = rng.choice([0, len(text), *(rng.randrange(len(text)) for _ in range(8))])
    token = rng.choice([*"{}[],:\"\\ \n0-e.'/", "null", "NaN", ""])
    return (
        text[:offset]
        + token
        + rng.choice([text[offset:], text[offset + 1 :], text[offset + 1 :], ""])
    )


def mutate_value(value, rng, field_name=None):
    if field_name and field_name not in TEXT_FIELDS and rng.random() < 0.05:
        return rng.choice(
            REPLACEMENT_VALUES
            if field_name == "pages"
            else REPLACEMENT_VALUES + OVERFLOW_INTEGERS
        )
    if isinstance(value, dict):
        retained_keys = [key for key in value if rng.random() > 0.02]
        return {key: mutate_value(value[key], rng, key) for key in retained_keys}
    if isinstance(value, list) and field_name != "genres":
        return [mutate_value(element, rng, field_name) for element in value]
    return value


def is_one_object(text) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def write_bodies_as_runs(folder, bodies) -> str:
    return write_tables(
        folder, api_pages=[page(n, 1, body=body) for n, body in enumerate(bodies)]
    )


def test_body_is_usable_iff_python_parses_a_single_json_object(spark, tmp_path):
    rng = random.Random(1)
    bodies = [make_corrupt_body(rng) for _ in range(4000)]
    classified_df = classify_attempts(
        open_tables(spark, write_bodies_as_runs(tmp_path, bodies)).api_pages
    )
    usable_bodies = {
        bodies[row.run_id]
        for row in classified_df.where("outcome = 'usable'").collect()
    }
    assert usable_bodies == set(filter(is_one_object, bodies))
