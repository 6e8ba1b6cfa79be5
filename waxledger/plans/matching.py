"""Entity matching: finds candidate duplicate releases and artists for data cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from waxledger.functions.measures import set_fingerprint, known_release_year
from waxledger.functions.text import normalize_text
from waxledger.operators.connectivity import connected_components
from waxledger.operators.flatten import artist_spellings, named_credits
from waxledger.operators.similarity import find_similar_sets, find_similar_texts
from waxledger.operators.skew import join_skewed, with_group_totals
from waxledger.runtime.scratch import materialize
from waxledger.sources.warehouse import open_tables


def artist_namesakes(spark: SparkSession, location: str) -> DataFrame:
    """Return artists that share an exact name, with release counts per artist and per name."""
    tables = open_tables(spark, location)
    named_artists = tables.artists.where(col("name") != "")
    namesakes = materialize(
        with_group_totals(
            named_artists, "name", count("*").alias("artists_with_name")
        ).where(col("artists_with_name") > 1)
    )
    credits = named_credits(tables.release_artists, namesakes)
    release_count = count_distinct("release_id")
    artist_counts = credits.groupBy("artist_id").agg(
        release_count.alias("release_count")
    )
    name_counts = credits.groupBy("name").agg(release_count.alias("name_release_count"))
    count_cols = ["release_count", "name_release_count"]
    return (
        join_skewed(namesakes, name_counts, "name", "left")
        .join(artist_counts, "artist_id", "left")
        .select("artist_id", "name", "artists_with_name", *count_cols)
        .fillna(0, count_cols)
    )


def duplicate_releases(spark: SparkSession, location: str) -> DataFrame:
    """Group duplicate releases: those with the same title and the same set of artists.

    Titles are trimmed and compared case-insensitively. The group id is the lowest release id.
    """
    tables = open_tables(spark, location)
    artist_fingerprint = set_fingerprint("artist_id").alias("line_up")
    fingerprints = tables.appearances.groupBy("release_id").agg(artist_fingerprint)
    candidates = materialize(
        tables.releases.select(
            "release_id", normalize_text("title").alias("title"), "year"
        )
        .where(col("title") != "")
        .join(fingerprints, "release_id")
    )
    grouped = with_group_totals(
        candidates,
        ["title", "line_up"],
        F.min("release_id").alias("group_id"),
        count("*").alias("group_size"),
        F.min(known_release_year()).alias("first_year"),
    )
    return grouped.where(col("group_size") > 1).select(
        "release_id", "group_id", "group_size", "first_year"
    )


def artist_alias_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group stored artists transitively by shared names or name variations, ignoring case."""
    tables = open_tables(spark, location)
    aliases = materialize(
        artist_spellings(tables)
        .select(
            col("artist_id").alias("member"), normalize_text("spelling").alias("group")
        )
        .where(col("group") != "")
    )
    groups = connected_components(
        tables.artists.select(col("artist_id").alias("member")), aliases
    )
    return groups.toDF("artist_id", "group_id", "group_size")


def similar_folders(
    spark: SparkSession, location: str, threshold: float = 0.6, min_releases: int = 5
) -> DataFrame:
    """Return folder pairs whose release sets have a Jaccard similarity of at least ``threshold``."""
    items = open_tables(spark, location).collection_items
    folder_releases = (
        items.select("folder_id", "release_id")
        .dropna()
        .distinct()
        .toDF("set_id", "token")
    )
    pairs = find_similar_sets(materialize(folder_releases), threshold, min_releases)
    return pairs.toDF("folder_a", "folder_b", "shared_releases", "similarity")


def similar_titles(
    spark: SparkSession, location: str, threshold: float = 0.8
) -> DataFrame:
    """Return pairs of trimmed, lowercased titles whose trigram similarity meets ``threshold``."""
    titles = open_tables(spark, location).releases.select(
        normalize_text("title").alias("text")
    )
    return find_similar_texts(titles, threshold).toDF(
        "title_a", "title_b", "similarity"
    )
