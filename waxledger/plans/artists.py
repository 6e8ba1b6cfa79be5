"""Reports on artists and how they are credited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc

from waxledger.operators.flatten import named_credits
from waxledger.operators.ordered import get_top_n_per_group
from waxledger.operators.skew import join_skewed
from waxledger.sources.warehouse import open_tables


def artist_release_counts(spark: SparkSession, location: str) -> DataFrame:
    """Rank artist names by distinct release count. Artists with the same name share a row."""
    tables = open_tables(spark, location)
    return (
        named_credits(tables.release_artists, tables.artists)
        .groupBy(col("name").alias("artist"))
        .agg(count_distinct("release_id").alias("release_count"))
        .orderBy(desc("release_count"), "artist")
    )


def artists_per_year(spark: SparkSession, location: str) -> DataFrame:
    """Count distinct artists and credited releases per release year, using the year as stored."""
    tables = open_tables(spark, location)
    credits = tables.release_artists.select("release_id", "artist_id")
    return (
        join_skewed(credits, tables.releases.select("release_id", "year"), "release_id")
        .groupBy("year")
        .agg(
            count_distinct("artist_id").alias("artist_count"),
            count_distinct("release_id").alias("release_count"),
        )
    )


def artist_roles(spark: SparkSession, location: str) -> DataFrame:
    """Count each stored artist's releases per role. An empty role denotes a main artist."""
    tables = open_tables(spark, location)
    credits = tables.release_artists
    role_counts = credits.groupBy("artist_id", "role").agg(
        count_distinct("release_id").alias("release_count")
    )
    return join_skewed(
        role_counts, tables.artists, "artist_id", sized_by=credits
    ).select("artist_id", col("name").alias("artist"), "role", "release_count")


def artist_name_variations(spark: SparkSession, location: str) -> DataFrame:
    """Return each stored artist's name variations and the share of their releases using each."""
    tables = open_tables(spark, location)
    credits = tables.release_artists
    credits_with_anv = credits.where(col("anv") != "")
    variation_counts = credits_with_anv.groupBy("artist_id", "anv").agg(
        count_distinct("release_id").alias("release_count")
    )
    release_totals = credits.groupBy("artist_id").agg(
        count_distinct("release_id").alias("all_releases")
    )
    artists = release_totals.join(tables.artists, "artist_id")
    return join_skewed(
        variation_counts, artists, "artist_id", sized_by=credits_with_anv
    ).select(
        "artist_id",
        "anv",
        col("name").alias("artist"),
        "release_count",
        (col("release_count") / col("all_releases")).alias("share"),
    )


def top_artists_per_genre(
    spark: SparkSession, location: str, limit: int = 10
) -> DataFrame:
    """Return the stored artists with the most owned items per genre, breaking ties by lowest id."""
    tables = open_tables(spark, location)
    copies_with_genre = tables.copies_owned.join(tables.release_genres, "release_id")
    item_counts = (
        join_skewed(
            tables.appearances,
            copies_with_genre,
            "release_id",
            sized_by=tables.release_artists,
        )
        .groupBy("genre_name", "artist_id")
        .agg(F.sum("copies").alias("item_count"))
        .join(tables.artists, "artist_id")
    )
    return get_top_n_per_group(
        item_counts, ["genre_name"], [desc("item_count"), "artist_id"], limit
    ).select(
        "genre_name", "rank", "artist_id", col("name").alias("artist"), "item_count"
    )
