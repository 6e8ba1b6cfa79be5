"""Impute a release's genre or year from its artists and styles.

Each artist and each style is a feature (the ``trait`` column). A model is a table of per-feature
statistics, fitted in one aggregation and applied in one join, so it can scale with the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    var_pop,
    when,
    xxhash64,
)

from waxledger.functions.text import normalize_text
from waxledger.models.holdout import HOLDOUT_MODULUS, is_held_out
from waxledger.operators.merge import absent_from
from waxledger.operators.skew import join_skewed
from waxledger.runtime.scratch import materialize
from waxledger.schema import RELEASE_STYLES
from waxledger.sources.table_set import TableSet
from waxledger.sources.warehouse import open_tables

VALID_YEAR_RANGE = (1900, 2025)

# Pseudo-counts of releases used for shrinkage, so that rare features carry less weight.
_GENRE_PRIOR = 2.0
_SPREAD_PRIOR = 0.5


def predict_genres(
    spark: SparkSession, location: str, hold_out_every: int | None = HOLDOUT_MODULUS
) -> DataFrame:
    """Predict a genre for each stored release that has none or is held out.

    Each feature votes for genres in proportion to their share of its training releases. A release
    with no known features falls back to the most frequent genre.
    """
    tables = open_tables(spark, location)
    releases = tables.releases.select("release_id")
    training = tables.release_genres.where(
        ~is_held_out("release_id", hold_out_every)
    ).join(releases, "release_id", "left_semi")
    unlabeled = absent_from(releases, training, ["release_id"])
    features = _build_release_features(tables)

    counts = (
        join_skewed(features, training, "release_id")
        .groupBy("trait", "genre_name")
        .agg(count("*").alias("seen"))
    )
    totals = counts.groupBy("trait").agg(F.sum("seen").alias("all_seen"))
    votes = counts.join(totals, "trait").select(
        "trait",
        "genre_name",
        (col("seen") / (col("all_seen") + _GENRE_PRIOR)).alias("vote"),
    )
    top_genre = min_by("genre_name", struct(-col("support"), "genre_name"))
    unlabeled_features = join_skewed(features, unlabeled, "release_id", "left_semi")
    predictions = (
        join_skewed(unlabeled_features, votes, "trait", sized_by=features)
        .groupBy("release_id", "genre_name")
        .agg(F.round(F.sum("vote"), 9).alias("support"))
        .groupBy("release_id")
        .agg(top_genre.alias("elected"))
    )
    fallback_genre = (
        training.groupBy("genre_name").agg(count("*").alias("support")).agg(top_genre)
    )
    return unlabeled.join(predictions, "release_id", "left").select(
        "release_id",
        coalesce("elected", fallback_genre.scalar()).alias("predicted_genre"),
    )


def predict_release_years(
    spark: SparkSession, location: str, hold_out_every: int | None = HOLDOUT_MODULUS
) -> DataFrame:
    """Estimate the year of each stored release that has no valid year or is held out.

    The estimate is a weighted average of the mean years of the release's features. A feature with
    low variance, such as an artist with a short career, outweighs one that spans decades. A release
    with no known features falls back to the median year.
    """
    tables = open_tables(spark, location)
    is_training = col("year").between(*VALID_YEAR_RANGE) & ~is_held_out(
        "release_id", hold_out_every
    )
    releases = tables.releases.select(
        "release_id", when(is_training, col("year")).alias("year")
    )
    median, variance = releases.agg(F.median("year"), var_pop("year")).first()
    features = _build_release_features(tables)
    features_with_year = join_skewed(features, releases, "release_id")

    n = count("*")
    prior = _SPREAD_PRIOR * max(variance or 0.0, 1.0)
    predictive_variance = (
        (var_pop("year") * n + prior) / (n - 1 + _SPREAD_PRIOR) * (1 + 1 / n)
    )
    feature_stats = (
        features_with_year.where(col("year").isNotNull())
        .groupBy("trait")
        .agg(avg("year").alias("era"), F.pow(predictive_variance, -2).alias("weight"))
    )
    estimates = (
        join_skewed(
            features_with_year.where(isnull("year")),
            feature_stats,
            "trait",
            sized_by=features,
        )
        .groupBy("release_id")
        .agg((F.sum(col("era") * col("weight")) / F.sum("weight")).alias("estimate"))
    )
    predicted_year = F.round(coalesce("estimate", lit(median))).cast("int")
    return (
        releases.where(isnull("year"))
        .join(estimates, "release_id", "left")
        .select("release_id", predicted_year.alias("predicted_year"))
    )


def _build_release_features(tables: TableSet) -> DataFrame:
    artists = tables.release_artists.select(
        "release_id", xxhash64(lit("artist"), "artist_id")
    )
    style_hash = xxhash64(lit("style"), normalize_text("style_name"))
    styles = tables.read(RELEASE_STYLES).select("release_id", style_hash)
    return materialize(artists.union(styles).toDF("release_id", "trait").distinct())
