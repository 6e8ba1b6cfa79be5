"""Parses and validates items from both inputs into a common schema before they are loaded.

An item row has its position in read order, the columns of ``ITEM_TYPES`` and, if it cannot be
loaded into the stored tables, a rejection ``reason``:

* ``no_id``: the item or its release has no id.
* ``bad_value``: an id, folder or rating is not an in-range integer, or a list is not an array.
* ``too_long``: a string exceeds its column's length limit.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    struct,
    to_json,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import DataType

from waxledger.functions.evaluation import evaluate_once
from waxledger.functions.json_values import (
    cast_document,
    is_absent,
    to_json_text,
    lenient_year,
    with_parsed_struct,
)
from waxledger.functions.text import parse_digits, exceeds_length_sql
from waxledger.functions.verbatim_json import (
    WRAPPER_PREFIX,
    may_be_lossy,
    unwrap_values,
    wrap_numbers,
)
from waxledger.operators.frames import any_of
from waxledger.operators.merge import get_first_per_key
from waxledger.operators.pages import (
    ATTEMPT_KEY,
    UNPARSED_TEXT_COLUMN,
    CLASSIFICATION_COLUMNS,
    Transform,
    build_body_schema,
    decode_attempts,
    get_item_array,
    get_first_usable_attempts,
    with_closing_page,
)
from waxledger.operators.skew import join_skewed
from waxledger.runtime.scratch import materialize
from waxledger.schema import (
    ARTISTS,
    COLLECTION_ITEMS,
    ITEM_FEED,
    RELEASE_ARTISTS,
    RELEASES,
    TAG_KINDS,
    credits_type,
    release_type,
)

POSITION_KEY = list(ITEM_FEED.key)

ITEM_TYPES = {
    **{
        name: table.field(name).type
        for table in (COLLECTION_ITEMS, RELEASES)
        for name in (*table.key, *table.values)
    },
    "credits": credits_type(),
    "genres": "array<string>",
    "styles": "array<string>",
    "reason": "string",
    "item_json": "string",
}

# Source path of each column that maps directly to an input field.
_SOURCE_PATHS = {
    "collection_instance_id": "id",
    "folder_id": "folder_id",
    "release_id": "basic_information.id",
    "date_added": "date_added",
    "rating": "rating",
    "title": "basic_information.title",
    "country": "basic_information.country",
    "released": "basic_information.released",
    "thumb_url": "basic_information.thumb",
    "cover_url": "basic_information.cover_image",
    "resource_url": "basic_information.resource_url",
    "credits": "basic_information.artists",
    "genres": "basic_information.genres",
    "styles": "basic_information.styles",
}

# Fields whose JSON type varies are kept as variants until they are converted.
PAGE_ITEM_TYPE = (
    "struct<id: variant, folder_id: variant, date_added: string, rating: variant, notes: variant, "
    f"basic_information: {release_type('variant', 'variant')}>"
)

_INTEGER_COLUMNS = ("collection_instance_id", "folder_id", "release_id", "rating")
_YEAR_PATH = "basic_information.year"
_PAGE_ONLY_COLUMNS = (
    "declared_pages",
    "item_count",
    "status",
    "outcome",
    "item_source",
    UNPARSED_TEXT_COLUMN,
)
_ARRAY_COLUMNS = ("credits", "genres", "styles")
_FEED_ITEM_FIELDS = (
    "id",
    "folder_id",
    "date_added",
    "rating",
    "notes",
    "basic_information",
)


@dataclass(frozen=True)
class DecodedPages:
    """Landed attempts exploded to one row per item, or one row with a null ``pos`` if empty."""

    rows: DataFrame

    @property
    def verdicts(self) -> DataFrame:
        """The classification columns, with one row per landed attempt."""
        return self.rows.where("pos IS NULL OR pos = 0").select(*CLASSIFICATION_COLUMNS)

    def run_pages(self) -> DataFrame:
        """Return the header of every page with a usable attempt, plus its run's closing page."""
        return materialize(with_closing_page(get_first_usable_attempts(self.verdicts)))

    def items_on(self, pages: DataFrame, *page_columns: str) -> DataFrame:
        """Return the items of the given usable ``pages``, with ``page_columns`` joined in.

        Only items from attempts that landed more than once are shuffled for deduplication.
        """
        items = self.rows.where("pos IS NOT NULL").drop(*_PAGE_ONLY_COLUMNS)
        unique_items, duplicated_items = (
            items.join(
                pages.where(condition).select(*ATTEMPT_KEY, *page_columns), ATTEMPT_KEY
            )
            for condition in ("once", "NOT once")
        )
        return unique_items.unionByName(deduplicate_items(duplicated_items))

    def items_read(self) -> DataFrame:
        """Return the items of each page's first usable attempt, up to the end of its run."""
        return self.items_on(self.run_pages().where("NOT stray"))

    def until_stops(self) -> tuple[DataFrame, DataFrame]:
        """Return the items before each run's first error, and those errors.

        The errors have the same schema as the result of ``find_first_run_errors``.
        """
        invalid_items = self.rows.where("pos IS NOT NULL AND reason IS NOT NULL")
        attempt_errors = invalid_items.groupBy(*ATTEMPT_KEY).agg(
            expr("min(struct(page, pos, reason)) AS first_bad")
        )
        usable_pages = get_first_usable_attempts(self.verdicts).join(
            attempt_errors, ATTEMPT_KEY, "left"
        )
        pages_to_read = materialize(
            with_closing_page(usable_pages, F.min("first_bad").alias("stop"))
            .where("NOT stray AND (stop IS NULL OR page <= stop.page)")
            .selectExpr(
                *ATTEMPT_KEY, "once", "first_bad.pos AS stop_pos", "first_bad.reason"
            )
        )
        first_errors = pages_to_read.where("stop_pos IS NOT NULL").selectExpr(
            "run_id", "page AS stop_page", "stop_pos", "reason AS stop_reason"
        )
        items = self.items_on(pages_to_read, "stop_pos").where(
            "stop_pos IS NULL OR pos < stop_pos"
        )
        return materialize(items.drop("stop_pos")), first_errors


def extract_page_items(attempts: DataFrame, keep_json: bool = False) -> DataFrame:
    """Return the deduplicated items that a load reads from page fetch attempts."""
    return decode_pages(attempts, keep_json).items_read()


def decode_pages(
    attempts: DataFrame, keep_json: bool = False, session: SparkSession | None = None
) -> DecodedPages:
    """Explode, cast and validate the items of all usable response bodies.

    Integers may arrive as numbers, booleans or digit strings. A field that does not match the schema
    parses as null, so its page's items are also parsed as raw variants to detect the mismatch. With
    ``keep_json``, all items are parsed that way and ``item_json`` is set for invalid ones.
    """

    def parse(df: DataFrame) -> DataFrame:
        return with_parsed_struct(
            df, col("body"), build_body_schema(PAGE_ITEM_TYPE), keep_json
        )

    return _decode(attempts, parse, lenient_year(col(_YEAR_PATH)), keep_json, session)


def decode_for_feed(attempts: DataFrame) -> DecodedPages:
    """Decode like ``decode_pages`` with ``keep_json``, but keep ``year`` as its original text."""

    def parse(df: DataFrame) -> DataFrame:
        wrapped_body = wrap_numbers(col("body"), "year")
        wrapped_df = df.withColumn("marked", evaluate_once(wrapped_body))
        return with_parsed_struct(
            wrapped_df,
            col("marked"),
            build_body_schema(PAGE_ITEM_TYPE),
            keep_document=True,
        )

    year = regexp_replace(col(_YEAR_PATH).try_cast("string"), f"^{WRAPPER_PREFIX}", "")
    return _decode(attempts, parse, year, keep_json=True, session=None)


def extract_raw_page_items(attempts: DataFrame) -> DataFrame:
    """Return the items that a load reads, as raw variants in the ``item`` column."""

    def parse(df: DataFrame) -> DataFrame:
        return with_parsed_struct(df, col("body"), build_body_schema("variant"))

    items = posexplode_outer(get_item_array(col("object"))).alias("pos", "item")
    decoded = decode_attempts(
        attempts,
        parse,
        lambda df: df.select(*CLASSIFICATION_COLUMNS, UNPARSED_TEXT_COLUMN, items),
    )
    return DecodedPages(decoded).items_read()


def to_feed_layout(items: DataFrame) -> DataFrame:
    """Convert items from ``decode_for_feed`` to the nested item feed schema."""
    fields = {path: col(name) for name, path in _SOURCE_PATHS.items()} | {
        _YEAR_PATH: col("year")
    }
    release_fields = DataType.fromDDL(ITEM_FEED.field("basic_information").type).names
    fields["basic_information"] = struct(
        *(fields[f"basic_information.{name}"].alias(name) for name in release_fields)
    )
    return items.select(
        *(fields.get(name, col(name)).alias(name) for name in ITEM_FEED.columns)
    )


def validate_feed_items(feed: DataFrame) -> DataFrame:
    """Validate the items of the decoded feed, as a batch or a stream.

    Duplicates are kept, since most merges ignore them at no extra cost; see ``deduplicate_items``.
    The feed's ``account``, ``fetched_at`` and raw ``year_text`` are passed through.
    """
    return (
        feed.select(*POSITION_KEY, "account", "fetched_at", *_feed_item_columns())
        .withColumn("item_json", when(is_invalid_item(), to_json("item")))
        .drop("item")
    )


def is_invalid_item() -> Column:
    return col("reason").isNotNull()


def filter_valid_items(items: DataFrame) -> DataFrame:
    return items.where("reason IS NULL")


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Deduplicate items on ``POSITION_KEY``. Rows with the same key are identical."""
    return items.dropDuplicates(POSITION_KEY)


def find_first_run_errors(items: DataFrame) -> DataFrame:
    """Return each run's first invalid item as ``(run_id, stop_page, stop_pos, stop_reason)``."""
    invalid_items = items.where(is_invalid_item()).select(*POSITION_KEY, "reason")
    return get_first_per_key(invalid_items, ["run_id"], ["page", "pos"]).toDF(
        "run_id", "stop_page", "stop_pos", "stop_reason"
    )


def filter_before_first_error(items: DataFrame, first_errors: DataFrame) -> DataFrame:
    """Keep the items that precede their run's first error, or all of them if it has none."""
    item_position = struct("page", "pos")
    error_position = struct(
        col("stop_page").alias("page"), col("stop_pos").alias("pos")
    )
    return (
        join_skewed(items, first_errors, "run_id", "left", spread_by=["page", "pos"])
        .where(isnull("stop_page") | (item_position < error_position))
        .select(*items.columns)
    )


def _decode(
    attempts: DataFrame,
    parse: Transform,
    year: Column,
    keep_json: bool,
    session: SparkSession | None,
) -> DecodedPages:
    extract = partial(_parse_typed_items, year=year.alias("year"), keep_json=keep_json)
    is_lossy = may_be_lossy(get_item_array(col("object"))["notes"], col("body"))
    return DecodedPages(decode_attempts(attempts, parse, extract, session, is_lossy))


def _parse_typed_items(parsed: DataFrame, year: Column, keep_json: bool) -> DataFrame:
    typed_items = get_item_array(col("object")).alias("sent")
    raw_items = coalesce(get_item_array(col("raw_object")), array()).alias("raw")
    raw_json = coalesce(unwrap_values(to_json("raw")), lit("null"))
    unparsed_on_first_row = expr(
        f"IF(pos > 0, NULL, {UNPARSED_TEXT_COLUMN}) AS {UNPARSED_TEXT_COLUMN}"
    )
    return (
        parsed.withColumn("raw_object", cast_document(build_body_schema("variant")))
        .select(
            *CLASSIFICATION_COLUMNS,
            UNPARSED_TEXT_COLUMN,
            posexplode_outer(arrays_zip(typed_items, raw_items)),
        )
        .select(
            *CLASSIFICATION_COLUMNS,
            unparsed_on_first_row,
            "pos",
            "col.sent.*",
            "col.raw",
        )
        .withColumn("converted", evaluate_once(_cast_integer_fields()))
        .select(
            *CLASSIFICATION_COLUMNS,
            UNPARSED_TEXT_COLUMN,
            "pos",
            "raw",
            year,
            *_page_item_columns(),
        )
        .withColumn("reason", coalesce("lacks_id", "unreadable", "overlong"))
        .withColumn("item_json", when(is_invalid_item() & keep_json, raw_json))
        .withColumn("has_bad_value", col("unreadable").isNotNull())
        .drop("raw", "lacks_id", "unreadable", "overlong")
    )


def _cast_integer_fields() -> Column:
    # Cast via bigint: a direct 32-bit cast would round a long fraction before truncating it.
    source_exprs = _SOURCE_PATHS | {
        "rating": f"try_cast({_SOURCE_PATHS['rating']} AS bigint)"
    }
    casts = (
        f"try_cast({source_exprs[name]} AS {ITEM_TYPES[name]}) AS {name}"
        for name in (*_INTEGER_COLUMNS, "credits")
    )
    return expr(f"struct({', '.join(casts)})")


@cache
def _page_item_columns() -> tuple[Column, ...]:
    is_missing_id = is_absent(col("id")) | is_absent(col("basic_information.id"))
    columns = {name: col(path) for name, path in _SOURCE_PATHS.items()}
    columns |= {
        name: col(f"converted.{name}") for name in (*_INTEGER_COLUMNS, "credits")
    }
    columns |= {
        "collection_instance_id": when(
            ~_has_control_character(col("id")), columns["collection_instance_id"]
        ),
        "notes": to_json_text(col("notes")),
        "lacks_id": when(is_missing_id, "no_id"),
        "unreadable": when(
            _has_invalid_integer() | _has_malformed_array(), "bad_value"
        ),
        "overlong": when(_exceeds_length_limit("converted.credits"), "too_long"),
    }
    return tuple(column.alias(name) for name, column in columns.items())


@cache
def _feed_item_columns() -> tuple[Column, ...]:
    is_missing_id = isnull("id") | isnull("basic_information.id")
    is_too_long = _exceeds_length_limit(_SOURCE_PATHS["credits"])
    year_text = col(_YEAR_PATH)
    return (
        *(col(path).alias(name) for name, path in _SOURCE_PATHS.items()),
        col("notes"),
        parse_digits(year_text).alias("year"),
        year_text.alias("year_text"),
        when(is_missing_id, "no_id").when(is_too_long, "too_long").alias("reason"),
        struct(*_FEED_ITEM_FIELDS).alias("item"),
    )


def _has_invalid_integer() -> Column:
    def build_integer_array(item_paths: Iterable[str], credits_path: str) -> Column:
        return concat(array(*item_paths), coalesce(f"{credits_path}.id", array()))

    raw_values = build_integer_array(
        (_SOURCE_PATHS[name] for name in _INTEGER_COLUMNS), _SOURCE_PATHS["credits"]
    )
    cast_values = build_integer_array(
        (f"converted.{name}" for name in _INTEGER_COLUMNS), "converted.credits"
    )
    return array_contains(
        zip_with(
            raw_values,
            cast_values,
            lambda raw, converted: converted.isNull() & ~is_absent(raw),
        ),
        True,
    ) | _has_control_character(raw_values)


def _has_control_character(raw_value: Column) -> Column:
    """Detect control characters by their escape sequences in the value's JSON.

    A cast ignores control characters around digits, but only spaces are valid there.
    """
    return to_json(raw_value).rlike(r"[\\\x7f]")


def _has_malformed_array() -> Column:
    return any_of(
        isnull(path) & try_variant_get("raw", f"$.{path}", "string").isNotNull()
        for path in (_SOURCE_PATHS[name] for name in _ARRAY_COLUMNS)
    )


def _exceeds_length_limit(credits_path: str) -> Column:
    credit_fields = {
        "credit.name": ARTISTS.field("name"),
        "credit.role": RELEASE_ARTISTS.field("role"),
        "credit.join": RELEASE_ARTISTS.field("join_text"),
        "credit.anv": RELEASE_ARTISTS.field("anv"),
    }
    credit_too_long = " OR ".join(
        exceeds_length_sql(path, field.limit) for path, field in credit_fields.items()
    )
    conditions = [
        exceeds_length_sql(_SOURCE_PATHS[field.name], field.limit)
        for field in (*COLLECTION_ITEMS.fields, *RELEASES.fields)
        if field.limit
    ]
    conditions.append(
        f"exists({credits_path}, credit -> credit.id IS NOT NULL AND ({credit_too_long}))"
    )
    for kind in TAG_KINDS:
        tag_too_long = exceeds_length_sql("tag", kind.names.field(kind.column).limit)
        conditions.append(
            f"exists({_SOURCE_PATHS[kind.list_column]}, tag -> {tag_too_long})"
        )
    return expr(" OR ".join(conditions))
