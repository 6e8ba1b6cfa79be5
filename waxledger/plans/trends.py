"""Reports on collection growth. Dates come from ``date_added`` with no time zone conversion.

The window functions in this module run over months or years, so their partitions stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    substring,
    trunc,
    when,
    year,
)

from waxledger.functions.dates import parse_added_date
from waxledger.operators.skew import join_skewed
from waxledger.sources.warehouse import open_tables


def acquisition_trend(spark: SparkSession, location: str) -> DataFrame:
    """Count items added per month, with a running total. Undated items get a null month."""
    return (
        count_items_per_day(open_tables(spark, location).collection_items)
        .groupBy(trunc("day", "month").alias("month"))
        .agg(F.sum("added").alias("items_added"))
        .withColumn("items_total", _running_total("items_added"))
    )


def genre_share_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Return each genre's share of the items added per year, and its previous year's share."""
    tables = open_tables(spark, location)
    items_df = tables.collection_items
    yearly_totals_df = (
        count_items_per_day(items_df)
        .groupBy(year("day").alias("added_year"))
        .agg(F.sum("added").alias("all_items"))
    )
    genre_counts_df = (
        items_df.groupBy("release_id", year(parse_added_date()).alias("added_year"))
        .agg(count("*").alias("copies"))
        .join(tables.release_genres, "release_id")
        .groupBy("added_year", "genre_name")
        .agg(F.sum("copies").alias("item_count"))
    )
    prev_year_window = (
        Window.partitionBy("genre_name").orderBy("added_year").rangeBetween(-1, -1)
    )
    return (
        genre_counts_df.join(yearly_totals_df, "added_year")
        .withColumn("share", col("item_count") / col("all_items"))
        .withColumn("previous_share", first("share").over(prev_year_window))
        .drop("all_items")
    )


def new_artists_per_month(spark: SparkSession, location: str) -> DataFrame:
    """Count new and returning artists per month, with a running total of distinct artists."""
    tables = open_tables(spark, location)
    months_df = (
        tables.collection_items.select(
            "release_id", trunc(parse_added_date(), "month").alias("month")
        )
        .where(col("month").isNotNull())
        .distinct()
    )
    is_new = col("month") == F.min("month").over(Window.partitionBy("artist_id"))
    return (
        join_skewed(
            tables.release_artists.select("release_id", "artist_id"),
            months_df,
            "release_id",
        )
        .select("artist_id", "month")
        .distinct()
        .withColumn("is_new", is_new)
        .groupBy("month")
        .agg(
            count_if("is_new").alias("new_artists"),
            count_if(~col("is_new")).alias("returning_artists"),
        )
        .withColumn("artists_total", _running_total("new_artists"))
    )


def count_items_per_day(items_df: DataFrame) -> DataFrame:
    """Return ``(day, added)`` counts. Aggregating first parses dates once per day, not per item."""
    return (
        items_df.groupBy(substring("date_added", 1, 10).alias("date_added"))
        .agg(count("*").alias("added"))
        .select(parse_added_date().alias("day"), "added")
    )


def _running_total(count_col: str) -> Column:
    has_month = col("month").isNotNull()
    return when(
        has_month, F.sum(count_col).over(Window.partitionBy(has_month).orderBy("month"))
    )
