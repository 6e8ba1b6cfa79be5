"""Reports on genres and styles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from waxledger.functions.text import folded
from waxledger.operators.flatten import named_credits
from waxledger.operators.frames import row_count
from waxledger.operators.skew import join_tiled
from waxledger.sources.warehouse import open_tables


def genre_release_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of releases per genre, in descending order."""
    return (
        open_tables(spark, location)
        .release_genres.groupBy("genre_name")
        .agg(count("*").alias("release_count"))
        .orderBy(desc("release_count"), "genre_name")
    )


def tag_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Return the distribution of owned items by genre and style. Items count once per tag."""
    tables = open_tables(spark, location)
    return (
        tables.release_tags.distinct()
        .join(tables.copies_owned, "release_id")
        .groupBy("kind", "tag")
        .agg(F.sum("copies").alias("item_count"), count("*").alias("release_count"))
        .withColumn("share", col("item_count") / row_count(tables.collection_items))
    )


def release_counts_folded(spark: SparkSession, location: str) -> DataFrame:
    """Count releases per artist, genre and style, as a case-insensitive database would.

    Names that differ only in case or trailing spaces are grouped under the variant that sorts
    first.
    """
    tables = open_tables(spark, location)
    artists_df = named_credits(tables.release_artists, tables.artists).select(
        lit("artist").alias("kind"), "release_id", col("name").alias("tag")
    )
    names_df = artists_df.unionByName(tables.release_tags).withColumn(
        "alike", folded("tag")
    )
    group_cols = ["kind", "alike"]
    # Count releases separately: a string aggregate would force the large aggregation to sort.
    counts_df = names_df.groupBy(*group_cols).agg(
        count_distinct("release_id").alias("releases")
    )
    return (
        names_df.select(*group_cols, "tag")
        .distinct()
        .unionByName(counts_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.min("tag").alias("name"),
            count("tag").alias("spellings"),
            F.max("releases").alias("release_count"),
        )
        .drop("alike")
    )


def style_pairs(spark: SparkSession, location: str, min_releases: int = 2) -> DataFrame:
    """Return style pairs that co-occur on releases, with ``lift`` (observed over expected count).

    The number of distinct styles does not grow with the data, which bounds the pairs per release.
    """
    styles_df = open_tables(spark, location).release_styles
    style_counts_df = styles_df.groupBy("style_name").agg(
        count("*").cast("double").alias("size")
    )
    pairs_df = (
        join_tiled(
            styles_df.withColumnRenamed("style_name", "style_a"),
            styles_df.withColumnRenamed("style_name", "style_b"),
            "release_id",
        )
        .where(col("style_a") < col("style_b"))
        .groupBy("style_a", "style_b")
        .agg(count("*").alias("release_count"))
        .where(col("release_count") >= min_releases)
    )
    num_releases = row_count(styles_df.select("release_id").distinct())
    lift = (
        col("release_count")
        * num_releases.cast("double")
        / (col("size_a") * col("size_b"))
    )
    return (
        pairs_df.join(style_counts_df.toDF("style_a", "size_a"), "style_a")
        .join(style_counts_df.toDF("style_b", "size_b"), "style_b")
        .select("style_a", "style_b", "release_count", lift.alias("lift"))
    )
