"""Size estimates from Spark plan statistics, used to skip large-data handling on small inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def has_small_input(df: DataFrame) -> bool:
    """Return whether every source table of ``df`` is within the broadcast threshold."""
    threshold = _get_broadcast_threshold(df)
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        leaves.apply(i).stats().sizeInBytes() <= threshold for i in range(leaves.size())
    )


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small, single-task input across all cores. Large inputs are not shuffled."""
    if not has_small_input(df):
        return df
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()
