"""Edge cases at the limits of Spark's JSON parsers. All response bodies are synthetic."""

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import page, rows, write_tables
from waxledger.functions.verbatim_json import _sanitize_json_text
from waxledger.plans import holdings

DEEPLY_NESTED_JSON = "[" * 30_000 + '"é"' + ",1]" * 30_000
NOTES = [
    '{"v":1e400}',
    "[-1E-400,2e23,2.82879384806159e17,1.5e3]",
    "123456789012345678901234567890123456789012",
    "0." + "1" * 1500,
    r'"\ud83d"',
    r'{"\ude00 \"é\" \\ud83d\ude00":"\ud83d\ude00"}',
    r'["\ufdd0v1","\ufdd0q"]',
    '{"a":1,"a":[2,1e999]}',
]


def make_page_body(**fields) -> str:
    members = "".join(f', "{name}": {value}' for name, value in fields.items())
    return f'{{"releases": [{{"id": 1, "basic_information": {{"id": 2}}{members}}}]}}'


def write_bodies_as_runs(folder, bodies) -> str:
    attempts = [page(n, 1, body=body) for n, body in enumerate(bodies)]
    return write_tables(folder, api_pages=attempts + attempts[:1])


def parse_exact_json(text):
    return json.loads(text, parse_int=Decimal, parse_float=Decimal)


def test_stored_notes_allow_duplicate_keys_without_changing_session_config(
    spark, tmp_path
):
    note = '{"field_id": 1, "value": "Mint", "value": "Worn"}'
    location = write_tables(tmp_path, collection_items=[(1, 1, 1, None, None, note)])
    assert rows(holdings.note_field_values(spark, location)) == [(1, "Worn", 1)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"[]{}:, ", '"a"', '"', "1", "-0.5e1", "null", "0"]),
        max_size=9,
    )
)
def test_sanitized_json_matches_python_parser(tokens):
    text = "".join(tokens)
    try:
        expected = json.loads(text)
    except ValueError:
        assert _sanitize_json_text(text, None) is None
    else:
        assert json.loads(_sanitize_json_text(text, None)) == expected
