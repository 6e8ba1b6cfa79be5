"""Forecast monthly additions per genre as a yearly trend times a shared seasonal pattern."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    greatest,
    lit,
    make_date,
    posexplode,
    trunc,
)

from waxledger.functions.dates import parse_added_date
from waxledger.operators.frames import total
from waxledger.runtime.scratch import materialize
from waxledger.sources.warehouse import open_tables

_MONTHS = range(1, 13)


def forecast_acquisitions(
    spark: SparkSession,
    location: str,
    year: int = 2024,
    trend_decay: float = 0.4,
    season_decay: float = 0.85,
) -> DataFrame:
    """Forecast the items added per genre in each month of ``year``, using earlier years only.

    Each genre's yearly total is extrapolated from a weighted linear trend. It is distributed over
    the months using seasonality pooled across all genres, since a single genre's seasonal signal is
    weak. Weights decay per year of age, by a factor of ``trend_decay`` for the trend and
    ``season_decay`` for the seasonality.
    """
    tables = open_tables(spark, location)
    history = materialize(
        tables.collection_items.select(
            "release_id", trunc(parse_added_date(), "month").alias("month")
        )
        .where(F.year("month") < year)
        .groupBy("release_id", "month")
        .agg(count("*").alias("copies"))
        .join(tables.release_genres, "release_id")
        .groupBy("genre_name", "month")
        .agg(F.sum("copies").alias("items"))
    )
    age = year - F.year("month")
    first_month = history.agg(F.min("month")).first()[0] or date(year - 1, 1, 1)
    # One row per year, latest first, with a 1 for each month that the history covers.
    coverage = np.ones((year - first_month.year, len(_MONTHS)))
    coverage[-1, : first_month.month - 1] = 0

    weights = _compute_trend_weights(coverage.mean(axis=1), trend_decay)
    yearly_forecast = total(col("items") * element_at(lit(weights), age))
    totals = history.groupBy("genre_name").agg(
        greatest(yearly_forecast, lit(0.0)).alias("yearly")
    )
    weighted = history.withColumn(
        "items", col("items") * F.pow(lit(season_decay), age - 1)
    )
    month_shares = _compute_month_shares(
        weighted, season_decay ** np.arange(len(coverage)) @ coverage
    )
    return totals.select(
        "*", posexplode(lit(month_shares)).alias("months_in", "share")
    ).select(
        "genre_name",
        make_date(lit(year), col("months_in") + 1, lit(1)).alias("month"),
        (col("yearly") * col("share")).alias("forecast_items"),
    )


def _compute_trend_weights(coverage: np.ndarray, decay: float) -> list[float]:
    """Return each year's coefficient, latest first, in the weighted linear forecast for next year.

    A partially covered year is annualized and down-weighted in proportion. With less than two years
    of history the slope cannot be separated from seasonality, so the trend is flat.
    """
    ages = np.arange(1, len(coverage) + 1)
    weights = coverage * decay ** (ages - 1.0)
    mean_age = np.average(ages, weights=weights)
    coefficients = weights / weights.sum()
    if coverage.sum() >= 2:
        coefficients -= (
            mean_age * weights * (ages - mean_age) / (weights @ (ages - mean_age) ** 2)
        )
    return (coefficients / coverage).tolist()


def _compute_month_shares(history: DataFrame, exposure: np.ndarray) -> list[float]:
    """Return each calendar month's share of additions. Months with no exposure get the mean rate."""
    items_by_month = dict(
        history.groupBy(F.month("month")).agg(F.sum("items")).collect()
    )
    # Add-one smoothing keeps a sparse history from giving a month a zero share.
    smoothed_counts = np.array([items_by_month.get(month, 0) + 1 for month in _MONTHS])
    rates = np.full(len(_MONTHS), smoothed_counts[exposure > 0].sum() / exposure.sum())
    np.divide(smoothed_counts, exposure, out=rates, where=exposure > 0)
    return (rates / rates.sum()).tolist()
