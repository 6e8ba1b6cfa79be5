"""Recommend to each folder the releases that are most popular in its cluster of similar folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from waxledger.models.holdout import HOLDOUT_MODULUS, is_held_out
from waxledger.models.tastes import cluster_folders
from waxledger.operators.frames import union_all
from waxledger.operators.ordered import OrderedGroups, get_top_n_per_group
from waxledger.operators.skew import join_skewed
from waxledger.runtime.scratch import materialize
from waxledger.sources.warehouse import open_tables

_GLOBAL_RANKING_ID = -1


def recommend_releases(
    spark: SparkSession,
    location: str,
    limit: int = 10,
    min_releases: int = 5,
    hold_out_every: int | None = HOLDOUT_MODULUS,
    tastes: int = 24,
    smoothing_steps: int = 4,
) -> DataFrame:
    """Rank releases from other folders for each folder with at least ``min_releases`` releases.

    The most popular releases in the folder's cluster come first, and globally popular releases
    backfill the list. A folder gets fewer than ``limit`` only if there are no more candidates.
    Held-out items are excluded from every step.
    """
    training_items = open_tables(spark, location).collection_items.where(
        col("folder_id").isNotNull()
        & ~is_held_out("collection_instance_id", hold_out_every)
    )
    holdings = materialize(_number_holdings(training_items))
    folder_clusters = cluster_folders(holdings, tastes, smoothing_steps)
    clustered_holdings = materialize(
        join_skewed(holdings, folder_clusters, "folder_id")
    )
    eligible_holdings = clustered_holdings.where(col("size") >= min_releases)
    rankings = materialize(_build_popularity_rankings(clustered_holdings))

    # A cluster's ranking has all releases of its folders, so its length shows which need backfill.
    length_map = map_from_entries(collect_list(struct("chart", "count")))
    ranking_lengths = rankings.groupBy("chart").count().select(length_map).scalar()
    needs_backfill = (
        element_at(ranking_lengths, col("cluster_id")) - col("size") < limit
    )
    holdings_by_ranking = _explode_ranking_ids(eligible_holdings, needs_backfill)

    # A folder has only n releases, so the top n + limit entries of a ranking are enough.
    start_position = when(col("place") == 1, 1).otherwise(col("place") + limit)
    positions = holdings_by_ranking.select(
        "folder_id",
        "chart",
        explode(sequence(start_position, col("place") + limit)).alias("entry"),
    )
    top_releases = join_skewed(positions, rankings, ["chart", "entry"])
    owned_releases = eligible_holdings.select(
        "folder_id", "release_id", lit(True).alias("held")
    )
    candidates = (
        union_all([top_releases, owned_releases])
        .groupBy("folder_id", "release_id")
        .agg(
            F.min(when(col("chart") != _GLOBAL_RANKING_ID, col("entry"))).alias(
                "in_taste"
            ),
            F.min(when(col("chart") == _GLOBAL_RANKING_ID, col("entry"))).alias(
                "overall"
            ),
            count("held").alias("held"),
        )
        .where(col("held") == 0)
    )
    sort_order = [asc_nulls_last("in_taste"), "overall"]
    ranked = get_top_n_per_group(candidates, ["folder_id"], sort_order, limit)
    return ranked.select("folder_id", "rank", "release_id")


def _number_holdings(items: DataFrame) -> DataFrame:
    holdings = items.select("folder_id", "release_id").distinct()
    ordered_holdings = OrderedGroups.of(
        holdings, ["folder_id"], ["release_id"], sized_by=items
    )
    return ordered_holdings.with_number("place").rows


def _explode_ranking_ids(
    clustered_holdings: DataFrame, include_global: Column
) -> DataFrame:
    cluster_and_global = array("cluster_id", lit(_GLOBAL_RANKING_ID))
    cluster_only = array("cluster_id")
    return clustered_holdings.withColumn(
        "chart",
        explode(when(include_global, cluster_and_global).otherwise(cluster_only)),
    )


def _build_popularity_rankings(clustered_holdings: DataFrame) -> DataFrame:
    """Rank releases by popularity, per cluster and globally, as ``(chart, entry, release_id)``."""
    holdings_by_ranking = _explode_ranking_ids(clustered_holdings, lit(True))
    entries = materialize(
        holdings_by_ranking.groupBy("chart", "release_id").agg(
            (-count("*")).alias("rarity")
        )
    )
    rankings = OrderedGroups.of(entries, ["chart"], ["rarity", "release_id"])
    return rankings.with_number("entry").rows.drop("rarity")
