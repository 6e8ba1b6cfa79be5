"""Test row builders and result comparison helpers. All rows are synthetic test data."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from fractions import Fraction
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from waxledger.operators.connectivity import EDGES_PER_TASK_CONF
from waxledger.operators.skew import HOT_KEY_ROWS_CONF, TILE_ROWS_CONF
from waxledger.runtime.session import overridden
from waxledger.schema import API_PAGES, ITEM_FEED, LAST_UPDATED_COLUMN, STORED_TABLES

ALL_TABLES = (API_PAGES, ITEM_FEED, *STORED_TABLES)

# Force small inputs through the large-scale code paths: salting, chunking and tiling.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_CONF: "3",
    TILE_ROWS_CONF: "4",
    EDGES_PER_TASK_CONF: "2",
}

settings = overridden

FETCHED_AT = datetime(2025, 6, 1, 12, 30)
STORED_AT = datetime(2025, 5, 1)
LOADED_AT = datetime(2025, 7, 1)

_TEXT = pa.string()
_CREDIT = pa.struct(
    {"id": pa.int64(), "name": _TEXT, "role": _TEXT, "join": _TEXT, "anv": _TEXT}
)
_RELEASE_STRING_FIELDS = (
    "title",
    "year",
    "country",
    "released",
    "thumb",
    "cover_image",
    "resource_url",
)
_RELEASE = pa.struct(
    {
        "id": pa.int64(),
        **dict.fromkeys(_RELEASE_STRING_FIELDS, _TEXT),
        "artists": pa.list_(_CREDIT),
        "genres": pa.list_(_TEXT),
        "styles": pa.list_(_TEXT),
    }
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": _TEXT,
    "timestamp_ntz": pa.timestamp("us"),
}
_ITEM_FIELDS = ("folder_id", "date_added", "rating", "notes")


def item(item_id, release_id, **fields):
    """Build an item in the source API format. Non-item fields are nested under its release."""
    item_fields = {name: fields.pop(name) for name in _ITEM_FIELDS if name in fields}
    return {
        "id": item_id,
        **item_fields,
        "basic_information": {"id": release_id, **fields},
    }


def page(run_id, page_number, items=(), *, of=1, attempt=1, **overrides):
    """Build a successful fetch attempt for page ``page_number`` out of ``of`` pages."""
    body = json.dumps({"pagination": {"pages": of}, "releases": list(items)})
    attempt_key = {"run_id": run_id, "page": page_number, "attempt": attempt}
    return (
        attempt_key
        | {"account": "ann", "fetched_at": FETCHED_AT, "status": 200, "body": body}
        | overrides
    )


def feed(run_id, items, *, page=1, account="ann", fetched_at=FETCHED_AT):
    """Build the item feed rows for one page."""
    page_metadata = {
        "run_id": run_id,
        "page": page,
        "account": account,
        "fetched_at": fetched_at,
    }
    return [{**page_metadata, "pos": pos, **record} for pos, record in enumerate(items)]


def write_landing_file(landing, rows):
    """Atomically write one JSON Lines file to a landing directory."""
    lines = "".join(json.dumps(row, default=datetime.isoformat) + "\n" for row in rows)
    temp_path = Path(landing.path) / "_draft"
    temp_path.write_text(lines)
    temp_path.rename(temp_path.with_name(f"{uuid4().hex}.json"))


def write_tables(folder, **rows_by_table) -> str:
    """Write all ten tables as Parquet. Each row is a dict or a tuple of leading column values."""
    Path(folder).mkdir(exist_ok=True)
    for table in ALL_TABLES:
        input_rows = rows_by_table.pop(table.name, [])
        records = [
            row if isinstance(row, dict) else dict(zip(table.columns, row))
            for row in input_rows
        ]
        schema = pa.schema(
            {f.name: _ARROW_TYPES.get(f.type, _RELEASE) for f in table.fields}
        )
        arrow_table = pa.Table.from_pylist(
            [{LAST_UPDATED_COLUMN: STORED_AT, **row} for row in records], schema
        )
        pq.write_table(arrow_table, Path(folder) / f"{table.name}.parquet")
    assert not rows_by_table
    return str(folder)


def query_duckdb(location, query) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM '{location}/{table.name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def query_duckdb_rows(location, query) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in query_duckdb(location, query).columns))
    )


def rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_table_rows(tables, include_timestamps=True) -> dict[str, list[tuple]]:
    """Collect the rows of the eight stored tables, keyed by table name."""
    excluded_columns = [] if include_timestamps else [LAST_UPDATED_COLUMN]
    return {
        table.name: rows(tables.read(table).drop(*excluded_columns))
        for table in STORED_TABLES
    }


def assert_matches_sql(df, location, query):
    assert_same_rows(df.toArrow(), query_duckdb(location, query))


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that column names, types and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    extra = _count_rows(actual) - _count_rows(expected)
    missing = _count_rows(expected) - _count_rows(actual)
    assert (list(extra), list(missing)) == ([], [])


@contextmanager
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield plans


def get_physical_plan(df):
    plan = df._jdf.queryExecution().executedPlan()
    return plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def iter_plan_nodes(plan):
    yield plan
    children = plan.children()
    for n in range(children.size()):
        yield from iter_plan_nodes(children.apply(n))


def _count_rows(table: pa.Table) -> Counter:
    return Counter(
        tuple(_normalize_value(*cell) for cell in row.items())
        for row in table.to_pylist()
    )


def _normalize_value(column, value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return json.dumps(value)
    if column == "notes" and value:
        try:
            return _canonicalize_json(value)
        except ValueError:
            return value
    return value


def _canonicalize_json(text) -> str:
    """Return the canonical form of a JSON string. Numbers compare exactly, as fractions."""
    parsed = json.loads(text, parse_int=Fraction, parse_float=Fraction)
    return json.dumps(
        parsed, sort_keys=True, default=lambda number: {"number": str(number)}
    )
