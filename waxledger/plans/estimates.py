"""Fast, approximate dashboard metrics.

Items are pre-aggregated per release. After that step, quantiles and frequent artists are cheaper
to compute exactly than with sketches, so only the distinct counts are approximate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_agg, hll_sketch_estimate, when

from waxledger.functions.dates import parse_added_date
from waxledger.operators.frames import row_count
from waxledger.operators.skew import join_skewed
from waxledger.sources.table_set import TableSet
from waxledger.sources.warehouse import open_tables

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_AGE_PERCENTILES = (10, 50, 90)


def approx_distinct_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return item counts and HyperLogLog release and artist counts per genre and year added."""
    tables = open_tables(spark, location)
    genre_copies = _count_copies_per_year(tables).join(
        tables.release_genres, "release_id"
    )
    credits = tables.release_artists.select("release_id", "artist_id")
    genre_artists = join_skewed(credits, genre_copies, "release_id").drop(
        "release_id", "copies"
    )
    return (
        genre_copies.unionByName(genre_artists, allowMissingColumns=True)
        .groupBy("genre_name", "added_year")
        .agg(
            F.sum("copies").alias("item_count"),
            _estimate_distinct_count("release_id").alias("release_count"),
            _estimate_distinct_count("artist_id").alias("artist_count"),
        )
    )


def approx_release_age(spark: SparkSession, location: str) -> DataFrame:
    """Return the p10, p50 and p90 of release age in years at the time of adding, per genre."""
    tables = open_tables(spark, location)
    histogram = (
        _count_copies_per_year(tables)
        .where(col("added_year").isNotNull())
        .join(
            tables.releases.where(col("year") > 0).select("release_id", "year"),
            "release_id",
        )
        .join(tables.release_genres, "release_id")
        .groupBy("genre_name", (col("added_year") - col("year")).alias("age"))
        .agg(F.sum("copies").alias("items"))
    )
    window = Window.partitionBy("genre_name")
    cumulative_pct = (
        100 * F.sum("items").over(window.orderBy("age")) / F.sum("items").over(window)
    )
    return (
        histogram.withColumn("percent_reached", cumulative_pct)
        .groupBy("genre_name")
        .agg(
            F.sum("items").alias("item_count"),
            *(
                F.min(when(col("percent_reached") >= p, col("age"))).alias(f"age_p{p}")
                for p in _AGE_PERCENTILES
            ),
        )
    )


def approx_frequent_artists(
    spark: SparkSession, location: str, one_in: int = 500
) -> DataFrame:
    """Return the artists credited on at least ``1 / one_in`` of all items."""
    tables = open_tables(spark, location)
    return (
        join_skewed(
            tables.appearances,
            tables.copies_owned,
            "release_id",
            sized_by=tables.release_artists,
        )
        .groupBy("artist_id")
        .agg(F.sum("copies").alias("item_count"))
        .where(col("item_count") * one_in >= row_count(tables.collection_items))
    )


def _count_copies_per_year(tables: TableSet) -> DataFrame:
    year = F.year(parse_added_date()).alias("added_year")
    return tables.collection_items.groupBy("release_id", year).agg(
        count("*").alias("copies")
    )


def _estimate_distinct_count(column: str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, _HLL_LG_CONFIG_K))
