"""Reports on collection items: ratings, folders, notes, duplicate copies and add sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    inline,
    isnull,
    lag,
    min_by,
    row_number,
    struct,
    transform,
    when,
)

from waxledger.functions.dates import (
    parse_added_date,
    parse_added_unix_time,
    unix_to_utc_timestamp,
)
from waxledger.functions.evaluation import evaluate_once
from waxledger.functions.json_values import (
    cast_document,
    strict_integer,
    strict_string,
    with_parsed_json_fallback,
)
from waxledger.functions.measures import stars
from waxledger.operators.skew import join_skewed
from waxledger.runtime.scratch import materialize
from waxledger.schema import COLLECTION_ITEMS
from waxledger.sources.warehouse import open_tables


def top_rated_releases(
    spark: SparkSession, location: str, limit: int = 100, min_ratings: int = 5
) -> DataFrame:
    """Return the top stored releases by mean rating, among those with ``min_ratings`` or more."""
    tables = open_tables(spark, location)
    rating_stats = (
        tables.collection_items.groupBy("release_id")
        .agg(
            count("*").alias("item_count"),
            count(stars()).alias("rated_count"),
            avg(stars()).alias("avg_rating"),
        )
        .where(col("rated_count") >= min_ratings)
    )
    rank_order = [desc("avg_rating"), desc("rated_count"), asc("release_id")]
    top_releases = (
        tables.releases.select("release_id", "title", "year")
        .join(rating_stats, "release_id")
        .orderBy(*rank_order)
        .limit(limit)
    )
    return top_releases.select(
        row_number().over(Window.orderBy(*rank_order)).alias("rank"), "*"
    )


def folder_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return each folder's item and release counts, mean rating, date range and top genre.

    Items with a null ``folder_id`` form their own group.
    """
    tables = open_tables(spark, location)
    items = tables.collection_items
    folder_stats = items.groupBy("folder_id").agg(
        count("*").alias("item_count"),
        count_distinct("release_id").alias("release_count"),
        avg(stars()).alias("avg_rating"),
        F.min(parse_added_date()).alias("first_added"),
        F.max(parse_added_date()).alias("last_added"),
    )
    top_genres = (
        join_skewed(
            items, tables.release_genres, "release_id", spread_by=COLLECTION_ITEMS.key
        )
        .groupBy("folder_id", "genre_name")
        .agg(count("*").alias("items"))
        .groupBy(col("folder_id").alias("led_folder"))
        .agg(
            min_by("genre_name", struct(-col("items"), "genre_name")).alias("top_genre")
        )
    )
    join_condition = col("folder_id").eqNullSafe(col("led_folder"))
    return folder_stats.join(top_genres, join_condition, "left").drop("led_folder")


def spare_copies(spark: SparkSession, location: str) -> DataFrame:
    """Return the releases duplicated within a folder, with the ID of the copy added first."""
    tables = open_tables(spark, location)
    items = tables.collection_items.where(col("folder_id").isNotNull())
    sort_key = struct(isnull("day"), "day", "collection_instance_id")
    duplicates = (
        items.withColumn("day", parse_added_date())
        .groupBy("folder_id", "release_id")
        .agg(
            count("*").alias("copies"),
            F.min(sort_key)["collection_instance_id"].alias("first_copy_id"),
        )
        .where(col("copies") > 1)
    )
    titles = tables.releases.select("release_id", "title")
    return join_skewed(duplicates, titles, "release_id", "left", sized_by=items).select(
        "folder_id", "release_id", "title", "copies", "first_copy_id"
    )


def note_field_values(spark: SparkSession, location: str) -> DataFrame:
    """Count items per note field and value, such as the grades given for a record's condition.

    Notes are a JSON object or an array of objects. A non-integer field ID or a non-string value
    is read as null. Malformed JSON and other JSON types are ignored. Most notes are duplicates,
    so each distinct string is parsed only once.
    """
    entry_schema = "struct<field_id: variant, value: variant>"
    raw_entries = coalesce(
        cast_document(f"array<{entry_schema}>"), array(cast_document(entry_schema))
    )
    entries = transform(
        array_compact(raw_entries),
        lambda note: struct(
            strict_integer(note["field_id"]).alias("field_id"),
            strict_string(note["value"]).alias("value"),
        ),
    )
    items_with_notes = open_tables(spark, location).collection_items.where(
        col("notes").isNotNull()
    )
    note_counts = items_with_notes.groupBy("notes").agg(count("*").alias("items"))
    return (
        with_parsed_json_fallback(note_counts, col("notes"))
        .select("items", inline(array_distinct(entries)))
        .groupBy("field_id", "value")
        .agg(F.sum("items").alias("item_count"))
    )


def adding_sessions(
    spark: SparkSession, location: str, gap_seconds: int = 1800
) -> DataFrame:
    """Sessionize each folder's additions, splitting on gaps longer than ``gap_seconds``.

    Timestamps are bucketed into intervals of ``gap_seconds``, so all items in a bucket belong to
    the same session. The window that detects gaps therefore processes one row per bucket,
    regardless of how many items a folder has.
    """
    events = materialize(
        open_tables(spark, location)
        .collection_items.withColumn("second", evaluate_once(parse_added_unix_time()))
        .select("folder_id", "release_id", "second")
        .where("folder_id IS NOT NULL AND second IS NOT NULL")
    ).withColumn("slot", floor(col("second") / gap_seconds))
    bucket_key = ["folder_id", "slot"]
    window = Window.partitionBy("folder_id").orderBy("slot")
    gap = col("first_second") - lag("last_second").over(window)
    new_session_start = when(gap.isNull() | (gap > gap_seconds), col("first_second"))
    session_starts = (
        events.groupBy(*bucket_key)
        .agg(
            F.min("second").alias("first_second"), F.max("second").alias("last_second")
        )
        .withColumn("opening", new_session_start)
        .select(*bucket_key, F.max("opening").over(window).alias("start"))
    )
    return (
        join_skewed(events, session_starts, bucket_key)
        .groupBy("folder_id", "start")
        .agg(
            F.max("second").alias("end"),
            count("*").alias("item_count"),
            count_distinct("release_id").alias("release_count"),
        )
        .select(
            "folder_id",
            unix_to_utc_timestamp(col("start")).alias("session_start"),
            unix_to_utc_timestamp(col("end")).alias("session_end"),
            "item_count",
            "release_count",
        )
    )
