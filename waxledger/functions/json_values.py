"""Parse JSON with mixed-type fields using Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    is_variant_null,
    isnull,
    lit,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from waxledger.functions.evaluation import evaluate_once
from waxledger.functions.text import parse_digits
from waxledger.functions.verbatim_json import (
    WRAPPER_PREFIX,
    sanitize_json,
    unwrap_values,
)

ANY_OBJECT_SCHEMA = "struct<any_field: boolean>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def with_parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Parse ``text`` into a ``document`` column, null unless Spark reads exactly one JSON value.

    Spark's parsers ignore trailing content after the first value, so the text is parsed as the
    first element of an array whose second element must be a sentinel. The sentinel is a hash of the
    text, so the text itself is very unlikely to contain it.
    """

    def has_sentinel(pair: Column) -> Column:
        return try_variant_get(pair, "$[1]", "bigint") == xxhash64(text)

    parsed = try_parse_json(
        concat(lit("["), text, lit(","), _end_sentinel(text), lit("]"))
    )
    return df.withColumn(
        "document", explode_outer(F.filter(array(parsed), has_sentinel))
    )


def with_parsed_json_fallback(df: DataFrame, text: Column) -> DataFrame:
    """Parse like ``with_parsed_json``, but sanitize and retry any text that Spark rejects."""
    first_pass_df = with_parsed_json(df, text).withColumnRenamed("document", "_first")
    sanitized_df = first_pass_df.withColumn(
        "_text", evaluate_once(sanitize_json(when(isnull("_first"), text)))
    )
    second_pass_df = with_parsed_json(sanitized_df, col("_text"))
    return second_pass_df.withColumn("document", coalesce("_first", "document")).drop(
        "_first", "_text"
    )


def cast_document(data_type: str) -> Column:
    """Cast the ``document`` column to ``data_type``, with null for any part that does not match."""
    return try_variant_get("document", "$[0]", data_type)


def with_parsed_struct(
    df: DataFrame, text: Column, struct_type: str, keep_document: bool = False
) -> DataFrame:
    """Parse ``text`` into an ``object`` column, equivalent to ``cast_document`` but faster.

    Parsing directly into a struct is several times faster than casting a variant, but cannot tell
    which part violates the schema. Only rows with a schema mismatch fall back to the variant path.
    ``document`` is populated for those rows only, or for all rows if ``keep_document`` is set.
    """
    suffix_parts = lit(', {"end_mark": '), _end_sentinel(text), lit("}]}")
    wrapped_json = concat(lit('{"values": ['), text, *suffix_parts)
    element_schema = f"{struct_type.removesuffix('>')}, end_mark: variant>"
    wrapper_schema = f"struct<values: array<{element_schema}>, misfit: string>"
    payload, sentinel = (get("direct.values", index) for index in (0, 1))
    matches_schema = isnull("direct.misfit")
    has_sentinel = sentinel["end_mark"].try_cast("bigint") == xxhash64(text)
    direct_struct = when(has_sentinel, payload.dropFields("end_mark"))
    parsed_struct = when(matches_schema, direct_struct).otherwise(
        cast_document(struct_type)
    )
    parsed_df = df.withColumn(
        "direct",
        evaluate_once(from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)),
    )
    parsed_df = with_parsed_json(
        parsed_df, text if keep_document else when(~matches_schema, text)
    )
    return parsed_df.withColumn("object", evaluate_once(parsed_struct)).drop("direct")


def is_absent(value: Column) -> Column:
    """Return whether a field is missing or a JSON null."""
    return value.isNull() | is_variant_null(value)


def strict_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer, otherwise null (including ``7.0`` and ``"7"``)."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def strict_string(value: Column) -> Column:
    """Return the decoded value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def lenient_year(value: Column) -> Column:
    """Parse a year from a JSON integer, boolean or string of ASCII digits; otherwise return null."""
    variant_type = schema_of_variant(value)
    return when(variant_type.isin("BIGINT", "BOOLEAN"), value.try_cast("int")).when(
        variant_type == "STRING", parse_digits(value.try_cast("string"))
    )


def to_json_text(value: Column) -> Column:
    """Serialize a JSON value without escaping non-ASCII characters. JSON null becomes SQL null."""
    return when(~is_variant_null(value), unwrap_values(to_json(value)))


def json_type(value: Column) -> Column:
    """Return the JSON type of a value: null, boolean, number, string, array or object."""
    scalar_type = schema_of_variant(value)
    is_wrapped_number = value.try_cast("string").rlike(f"^{WRAPPER_PREFIX}[-0-9]")
    # Detect objects and arrays by casting, since schema inference would traverse all their contents.
    return (
        when(value.try_cast(ANY_OBJECT_SCHEMA).isNotNull(), "object")
        .when(value.try_cast(f"array<{ANY_OBJECT_SCHEMA}>").isNotNull(), "array")
        .when(is_absent(value), "null")
        .when((scalar_type == "STRING") & ~is_wrapped_number, "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def _end_sentinel(text: Column) -> Column:
    return xxhash64(text).cast("string")
