"""Classify page fetch attempts and select the pages to load.

Response bodies are by far the largest part of the input. Each is parsed once, in the task that
reads it, and is not shuffled unless the whole input is small enough to be read by a single task.
Attempts are then selected using only the narrow page header columns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    size,
    when,
)

from waxledger.functions.evaluation import evaluate_once
from waxledger.functions.json_values import (
    ANY_OBJECT_SCHEMA,
    strict_integer,
    with_parsed_struct,
)
from waxledger.functions.verbatim_json import sanitize_json
from waxledger.operators.merge import get_first_per_key
from waxledger.operators.ordered import OrderedGroups
from waxledger.operators.skew import with_group_totals
from waxledger.runtime.scratch import materialize
from waxledger.runtime.sizes import repartition_if_small
from waxledger.schema import API_PAGES

ATTEMPT_KEY = list(API_PAGES.key)
PAGE_KEY = ["run_id", "page"]
HEADER_COLUMNS = [*ATTEMPT_KEY, "account", "fetched_at", "declared_pages", "item_count"]
CLASSIFICATION_COLUMNS = [*HEADER_COLUMNS, "status", "outcome", "item_source"]
UNPARSED_TEXT_COLUMN = "unread_text"

HTTP_OK = 200

# The fields that may hold a page's items, in order of preference.
_ITEM_FIELDS = ("releases", "results")

_NOTES_FIELD = (3, "notes")
_INT_RANGE = (-(2**31), 2**31 - 1)

Transform = Callable[[DataFrame], DataFrame]


def build_body_schema(item_type: str) -> str:
    """Build the DDL schema for a page body with items of type ``item_type``."""
    array_fields = ", ".join(f"{field}: array<{item_type}>" for field in _ITEM_FIELDS)
    return f"struct<pagination: struct<pages: variant>, {array_fields}>"


def get_item_array(body: Column) -> Column:
    """Return the first non-empty item array in a parsed body."""
    return coalesce(
        *(when(size(body[field]) > 0, body[field]) for field in _ITEM_FIELDS)
    )


def classify_attempts(
    attempts: DataFrame, session: SparkSession | None = None
) -> DataFrame:
    """Classify each response's ``outcome`` as usable, timeout, http_error or corrupt.

    Usable responses also get ``declared_pages``, ``item_source`` and ``item_count``. Only corrupt
    ones get ``unread_text``. Page counts are clamped to the 32-bit range, which is safe because no
    real page number reaches those bounds.
    """

    def parse(df: DataFrame) -> DataFrame:
        return with_parsed_struct(df, col("body"), build_body_schema(ANY_OBJECT_SCHEMA))

    return decode_attempts(
        attempts,
        parse,
        lambda df: df.select(*CLASSIFICATION_COLUMNS, UNPARSED_TEXT_COLUMN),
        session,
    )


def decode_attempts(
    attempts: DataFrame,
    parse: Transform,
    extract: Transform,
    session: SparkSession | None = None,
    is_lossy: Column | bool = False,
) -> DataFrame:
    """Parse all responses and materialize the extracted columns, in ``session`` if one is given.

    ``parse`` adds an ``object`` column parsed from ``body``. ``extract`` receives it in place of
    the body and must preserve ``CLASSIFICATION_COLUMNS`` and ``UNPARSED_TEXT_COLUMN``. The latter
    holds the raw body in the rare case that Spark cannot parse it or ``is_lossy`` is true. These
    bodies are sanitized and parsed again.
    """

    def decode(df: DataFrame, is_unparsed: Column) -> DataFrame:
        classified = parse(df).withColumns(_classification_columns())
        unparsed_body = evaluate_once(when(is_unparsed, col("body")))
        return materialize(
            extract(
                classified.withColumn(UNPARSED_TEXT_COLUMN, unparsed_body).drop("body")
            ),
            session,
        )

    responses = attempts.withColumn("body", expr(f"IF(status = {HTTP_OK}, body, NULL)"))
    first_pass = decode(
        repartition_if_small(responses, *ATTEMPT_KEY), ~is_usable() | is_lossy
    )
    raw_text = col(UNPARSED_TEXT_COLUMN)
    to_reparse = first_pass.where(
        raw_text.isNotNull() & btrim(raw_text, lit(" \t\n\r")).like("{%}")
    )
    if to_reparse.isEmpty():
        return first_pass
    sanitized = to_reparse.withColumn(
        "body", evaluate_once(sanitize_json(raw_text, _NOTES_FIELD))
    )
    second_pass = decode(
        sanitized.select(*API_PAGES.columns).dropna(subset="body"), ~is_usable()
    )
    return first_pass.join(
        second_pass.select(*ATTEMPT_KEY), ATTEMPT_KEY, "left_anti"
    ).unionByName(second_pass)


def is_usable() -> Column:
    return col("outcome") == "usable"


def get_first_usable_attempts(classified: DataFrame) -> DataFrame:
    """Return the header of each page's first usable attempt, with ``once`` false if duplicated."""
    attempt_numbers = collect_list("attempt").alias("landings")
    usable = classified.where(is_usable()).select(*HEADER_COLUMNS)
    first_attempts = get_first_per_key(usable, PAGE_KEY, ["attempt"], attempt_numbers)
    return first_attempts.select(
        *HEADER_COLUMNS, expr("size(filter(landings, n -> n = attempt)) = 1 AS once")
    )


def with_closing_page(pages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Add the run's ``closing_page``, if any, and a ``stray`` flag for pages after it.

    The closing page is the first that reaches its declared page count or declares none. Any
    ``extra_aggs`` are computed over the run's pages and added too.
    """
    page = col("page")
    closing_page = F.min(when(page >= coalesce("declared_pages", page), page))
    with_run_aggs = with_group_totals(
        pages, "run_id", closing_page.alias("closing_page"), *extra_aggs
    )
    return with_run_aggs.withColumn("stray", page > coalesce("closing_page", page))


def run_pages(attempts: DataFrame) -> DataFrame:
    """Return the header of every page that has a usable attempt, with its run's closing page."""
    return with_closing_page(
        materialize(get_first_usable_attempts(classify_attempts(attempts)))
    )


def summarize_run_progress(pages: DataFrame) -> DataFrame:
    """Aggregate ``run_pages`` by run. A ``complete`` run has every page up to its closing page."""
    is_in_range = ~col("stray")
    runs = pages.groupBy("run_id", "closing_page").agg(
        count_if(is_in_range).alias("pages_read"),
        count_if("stray").alias("pages_stray"),
        F.sum(when(is_in_range, col("item_count"))).alias("item_count"),
        F.max(when(is_in_range, col("fetched_at"))).alias("last_fetched_at"),
    )
    return runs.withColumn(
        "complete", col("pages_read").eqNullSafe(col("closing_page"))
    )


def find_page_gaps(pages: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Return the ranges of missing pages as ``(run_id, first_page, last_page)``.

    Sentinel rows are added at page 0 and one past each run's expected last page, and gaps are found
    between adjacent rows. Cost therefore scales with the pages received, not the declared counts.
    """
    in_range_pages = pages.where(~col("stray"))
    last_pages = in_range_pages.groupBy("run_id").agg(
        coalesce(F.max("closing_page"), max_by("declared_pages", "page")).alias(
            "last_page"
        )
    )
    end_sentinel = coalesce("last_page", lit(1)).cast("bigint") + 1
    sentinels = run_ids.join(last_pages, "run_id", "left").select(
        "run_id", explode(array(lit(0), end_sentinel)).alias("page")
    )
    padded_pages = in_range_pages.select(*PAGE_KEY).unionByName(sentinels)
    return (
        OrderedGroups.of(padded_pages, ["run_id"], ["page"], sized_by=in_range_pages)
        .with_next("next_page", col("page"))
        .rows.where(col("next_page") > col("page") + 1)
        .select(
            "run_id",
            (col("page") + 1).cast("int").alias("first_page"),
            (col("next_page") - 1).cast("int").alias("last_page"),
        )
    )


@cache
def _classification_columns() -> dict[str, Column]:
    status, body = col("status"), col("object")
    item_sources = (when(size(body[field]) > 0, field) for field in _ITEM_FIELDS)
    return {
        "outcome": when(status.isNull(), "timeout")
        .when(status != HTTP_OK, "http_error")
        .when(body.isNull(), "corrupt")
        .otherwise("usable"),
        "declared_pages": _clamp_to_int(strict_integer(body["pagination"]["pages"])),
        "item_source": coalesce(*item_sources),
        "item_count": when(
            body.isNotNull(), coalesce(array_size(get_item_array(body)), lit(0))
        ),
    }


def _clamp_to_int(value: Column) -> Column:
    int_min, int_max = _INT_RANGE
    clamped = (
        when(value < int_min, int_min).when(value > int_max, int_max).otherwise(value)
    )
    return clamped.cast("int")
