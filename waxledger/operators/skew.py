"""Salted joins for skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
is not the case when one side is an aggregate or another join. These joins salt hot keys explicitly.
Hot key detection affects only partitioning, never the result.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from waxledger.operators.frames import union_all
from waxledger.runtime.scratch import materialize
from waxledger.runtime.session import get_shuffle_partitions
from waxledger.runtime.sizes import (
    estimate_size_bytes,
    has_small_input,
    is_broadcastable,
)

HOT_KEY_ROWS_CONF = "spark.waxledger.hotKeyRows"
TILE_ROWS_CONF = "spark.waxledger.tileRows"
SALT_COUNT_COLUMN = "_slices"

_DEFAULT_HOT_KEY_ROWS = 50_000
_DEFAULT_TILE_ROWS = 500
_HOT_KEYS_PER_PARTITION = 16
_SAMPLES_PER_HOT_KEY = 50
_SALTS_PER_PARTITION = 4
_HOT_KEY_CACHE_SIZE = 64

_hot_key_cache: OrderedDict[tuple, HotKeys] = OrderedDict()


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task, each with its own salt count.

    ``table`` is capped at 16 rows per shuffle partition, so it is safe to broadcast. Any key
    excluded by the cap holds under 1/16 of one task's rows and cannot cause significant skew.
    """

    key: tuple[str, ...]
    table: DataFrame | None = None
    total_slices: int = 0

    @classmethod
    def find(cls, df: DataFrame, key: Sequence[str]) -> HotKeys:
        """Detect hot keys from a small sample. Results are cached per session, input and key."""
        if has_small_input(df):
            return cls(tuple(key))
        spark, keys_df = df.sparkSession, df.select(*key)
        row_threshold = int(
            spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
        )
        num_partitions = get_shuffle_partitions(spark)
        cache_key = (
            spark,
            *key,
            keys_df.semanticHash(),
            estimate_size_bytes(keys_df),
            row_threshold,
            num_partitions,
        )
        hot_keys = _hot_key_cache.get(cache_key)
        if hot_keys is None:
            hot_keys = _hot_key_cache[cache_key] = cls._sample(
                keys_df, row_threshold, num_partitions
            )
            if len(_hot_key_cache) > _HOT_KEY_CACHE_SIZE:
                _hot_key_cache.popitem(last=False)
        return hot_keys

    @classmethod
    def _sample(
        cls, keys_df: DataFrame, row_threshold: int, num_partitions: int
    ) -> HotKeys:
        key = tuple(keys_df.columns)
        sample_threshold = min(_SAMPLES_PER_HOT_KEY, row_threshold)
        num_tasks = least(ceil(col("hits") / sample_threshold), lit(num_partitions))
        salt_counts = (
            keys_df.sample(sample_threshold / row_threshold, seed=0)
            .groupBy(xxhash64(*key).alias("_hash"))
            .agg(F.count("*").alias("hits"))
            .where(col("hits") > sample_threshold)
            .orderBy(desc("hits"))
            .limit(num_partitions * _HOT_KEYS_PER_PARTITION)
            .select(
                "_hash", (num_tasks * _SALTS_PER_PARTITION).alias(SALT_COUNT_COLUMN)
            )
            .toArrow()
        )
        if not salt_counts.num_rows:
            return cls(key)
        table = keys_df.sparkSession.createDataFrame(salt_counts)
        return cls(key, table, sum(salt_counts[SALT_COUNT_COLUMN].to_pylist()))

    def __bool__(self) -> bool:
        return self.table is not None

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``SALT_COUNT_COLUMN``, the number of salts for each row's key (1 unless it is hot)."""
        joined = df.join(
            broadcast(self.table), xxhash64(*self.key) == col("_hash"), "left"
        )
        return joined.drop("_hash").withColumn(
            SALT_COUNT_COLUMN, coalesce(SALT_COUNT_COLUMN, lit(1))
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        spread_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Join on the key, salting hot keys in ``df`` and replicating their lookup rows per salt.

        The salt is a hash of the ``spread_by`` columns (all columns by default), so it is
        deterministic across task retries.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would repeat the copied lookup rows")
        if not self:
            return df.join(lookup, list(self.key), how)
        if df.select(*self.key).dtypes != lookup.select(*self.key).dtypes:
            raise TypeError(
                f"{self.key} must have the same types on both sides to hash alike"
            )
        salt = pmod(xxhash64(*(spread_by or df.columns)), col(SALT_COUNT_COLUMN))
        salted = self.mark(df).withColumn("_slice", salt).drop(SALT_COUNT_COLUMN)
        replicated = (
            self.mark(lookup)
            .withColumn("_slice", _explode_range(col(SALT_COUNT_COLUMN)))
            .drop(SALT_COUNT_COLUMN)
        )
        return salted.join(replicated, [*self.key, "_slice"], how).drop("_slice")


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    sized_by: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` with few rows per key.

    If ``df`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as
    ``sized_by``, such as its source table. Salting is skipped if Spark will broadcast the lookup.
    """
    key = _to_column_list(on)
    sized_by = df if sized_by is None else sized_by
    skip_salting = has_small_input(sized_by) or is_broadcastable(lookup)
    hot_keys = HotKeys(tuple(key)) if skip_salting else HotKeys.find(sized_by, key)
    return hot_keys.join(df, lookup, how, spread_by)


def with_group_totals(
    df: DataFrame, by: str | Sequence[str], *aggs: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window, without moving a group into one partition.

    ``df`` is scanned more than once, and rows with a null in ``by`` are dropped.
    """
    return join_skewed(df, df.groupBy(*_to_column_list(by)).agg(*aggs), by)


def join_tiled(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner join two DataFrames where either or both sides may be skewed.

    Each hot key's cross product is split into a grid of tiles that are joined independently
    (fragment-and-replicate), so tasks are balanced by output size.
    """
    key = _to_column_list(on)
    tile_rows = int(left.sparkSession.conf.get(TILE_ROWS_CONF, str(_DEFAULT_TILE_ROWS)))
    df_by_axis = {"_row": left, "_column": right}
    grid_sizes = materialize(
        union_all(
            df.select(*key, lit(True).alias(axis)) for axis, df in df_by_axis.items()
        )
        .groupBy(*key)
        .agg(
            *(ceil(F.count(axis) / tile_rows).alias(f"{axis}s") for axis in df_by_axis)
        )
        .where(col("_rows") * col("_columns") > 1)
    )
    if grid_sizes.isEmpty():
        return left.join(right, key)

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        num_salts, num_replicas = (
            coalesce(f"{axis}s", lit(1)) for axis in (salt_axis, replica_axis)
        )
        return (
            join_skewed(df, grid_sizes, key, "left")
            .withColumn(salt_axis, pmod(xxhash64(*df.columns), num_salts))
            .withColumn(replica_axis, _explode_range(num_replicas))
            .drop("_rows", "_columns")
            .repartition(
                get_shuffle_partitions(df.sparkSession), *key, "_row", "_column"
            )
        )

    joined = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row"), [*key, "_row", "_column"]
    )
    return joined.drop("_row", "_column")


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0).cast("bigint"), count - 1))


def _to_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
