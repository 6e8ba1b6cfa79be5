"""Predict ratings with an additive model: global mean plus release effect plus folder effect."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from waxledger.functions.measures import MAX_RATING, MIN_RATING, stars
from waxledger.models.holdout import HOLDOUT_MODULUS, is_held_out
from waxledger.operators.skew import HotKeys
from waxledger.runtime.scratch import materialize
from waxledger.sources.warehouse import open_tables

_ITEM_ID_COL = "collection_instance_id"

# Backfitting order: each pass refits one effect to the residuals of the other.
_BACKFIT_KEYS = ("folder_id", "release_id", "folder_id")

# Pseudo-count of average ratings that shrinks each effect towards zero.
_PRIOR_RATINGS = 2.0


def predict_ratings(
    spark: SparkSession, location: str, hold_out_every: int | None = HOLDOUT_MODULUS
) -> DataFrame:
    """Predict the rating of each item that is unrated or held out.

    The effect is zero for a folder or release without ratings, and for a null folder.
    """
    training_rating = when(~is_held_out(_ITEM_ID_COL, hold_out_every), stars())
    items = open_tables(spark, location).collection_items.select(
        _ITEM_ID_COL, "folder_id", "release_id", training_rating.alias("stars")
    )
    training = items.where(col("stars").isNotNull())
    global_mean = lit(training.agg(avg("stars")).first()[0]).cast("double")
    hot_keys = {factor: HotKeys.find(items, [factor]) for factor in set(_BACKFIT_KEYS)}

    effects: dict[str, DataFrame] = {}
    for factor in _BACKFIT_KEYS:
        other_effects = {
            name: effect for name, effect in effects.items() if name != factor
        }
        residual_sum = F.sum(col("stars") - col("expected"))
        effects[factor] = materialize(
            _with_expected_rating(training, global_mean, other_effects, hot_keys)
            .groupBy(factor)
            .agg((residual_sum / (count("*") + _PRIOR_RATINGS)).alias("effect"))
        )

    expected = col("expected")
    clamped = least(greatest(expected, lit(MIN_RATING)), lit(MAX_RATING))
    return _with_expected_rating(
        items.where(isnull("stars")), global_mean, effects, hot_keys
    ).select(
        _ITEM_ID_COL, when(expected.isNotNull(), clamped).alias("predicted_rating")
    )


def _with_expected_rating(
    items: DataFrame,
    global_mean: Column,
    effects: Mapping[str, DataFrame],
    hot_keys: Mapping[str, HotKeys],
) -> DataFrame:
    df = items.withColumn("expected", global_mean)
    for factor, effect in effects.items():
        df = (
            hot_keys[factor]
            .join(df, effect, "left", spread_by=[_ITEM_ID_COL])
            .withColumn("expected", col("expected") + coalesce("effect", lit(0.0)))
            .drop("effect")
        )
    return df
