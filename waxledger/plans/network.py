"""The artist collaboration graph, where an edge links artists credited on the same release.

All credits are included, regardless of role or whether the artist and release are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from waxledger.functions.measures import known_release_year
from waxledger.operators.centrality import compute_pagerank
from waxledger.operators.connectivity import connected_components, compute_hop_counts
from waxledger.operators.skew import join_skewed, join_tiled
from waxledger.runtime.scratch import materialize
from waxledger.sources.warehouse import open_tables


def artist_collaborations(spark: SparkSession, location: str) -> DataFrame:
    """Return each pair of collaborators with their shared release count and first and last year.

    The output requires every pair, so a tiled join splits up releases with very many artists.
    """
    tables = open_tables(spark, location)
    appearances = materialize(tables.appearances)
    release_years = tables.releases.select(
        "release_id", known_release_year().alias("year")
    )
    appearances_with_year = join_skewed(
        appearances, release_years, "release_id", "left"
    )
    return (
        join_tiled(
            appearances.withColumnRenamed("artist_id", "artist_a"),
            appearances_with_year.withColumnRenamed("artist_id", "artist_b"),
            "release_id",
        )
        .where(col("artist_a") < col("artist_b"))
        .groupBy("artist_a", "artist_b")
        .agg(
            count("*").alias("release_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def artist_components(spark: SparkSession, location: str) -> DataFrame:
    """Return each artist's connected component, identified by its lowest artist id."""
    memberships = _load_memberships(spark, location)
    components = connected_components(
        memberships.select("member").distinct(), memberships
    )
    return components.withColumnRenamed("member", "artist_id")


def artist_centrality(spark: SparkSession, location: str) -> DataFrame:
    """Return the degree and PageRank (accurate to 1%) of each artist with collaborators."""
    ranks = compute_pagerank(_load_memberships(spark, location).distinct())
    return ranks.toDF("artist_id", "partner_count", "score")


def artist_separation(spark: SparkSession, location: str) -> DataFrame:
    """Return each artist's hop count from the one with the most releases; null if unreachable."""
    memberships = _load_memberships(spark, location)
    release_count = count_distinct("group").alias("releases")
    artists = materialize(memberships.groupBy("member").agg(release_count))
    source_artist = materialize(artists.orderBy(desc("releases"), "member").limit(1))
    return artists.join(
        compute_hop_counts(source_artist, memberships), "member", "left"
    ).select(
        col("member").alias("artist_id"),
        source_artist.select("member").scalar().alias("start_id"),
        "hops",
    )


def _load_memberships(spark: SparkSession, location: str) -> DataFrame:
    credits = open_tables(spark, location).release_artists
    return credits.select(
        col("artist_id").alias("member"), col("release_id").alias("group")
    )
