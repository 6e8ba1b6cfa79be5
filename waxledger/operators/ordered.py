"""Skew-tolerant window functions for ordered groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from waxledger.operators.skew import SALT_COUNT_COLUMN, HotKeys, join_skewed
from waxledger.runtime.scratch import materialize

_CHUNK_COLUMN = "_chunk"
_UNCHUNKED_ID = -1


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a non-null ``key`` and ordered by columns that are unique within a group.

    Groups with hot keys are range-partitioned into consecutive chunks. Windows run within each
    chunk, and state is carried across chunk boundaries using one summary row per chunk. Without
    hot keys, the methods are plain window functions that share one shuffle.
    """

    chunked: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    is_split: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group ``rows``. ``sized_by`` is an optional cheaper DataFrame with the same hot keys."""
        hot_keys = HotKeys.find(rows if sized_by is None else sized_by, key)
        chunked = rows.withColumn(_CHUNK_COLUMN, lit(_UNCHUNKED_ID))
        if hot_keys:
            # Range boundaries are sampled, so materialize the chunks to keep their ids stable.
            hot_chunks = materialize(
                hot_keys.mark(rows)
                .where(col(SALT_COUNT_COLUMN) > 1)
                .repartitionByRange(hot_keys.total_slices, *key, *order)
                .withColumn(_CHUNK_COLUMN, spark_partition_id())
            )
            chunked = (
                hot_keys.mark(chunked)
                .where(col(SALT_COUNT_COLUMN) == 1)
                .unionByName(hot_chunks)
                .drop(SALT_COUNT_COLUMN)
            )
        return cls(chunked, tuple(key), tuple(order), bool(hot_keys))

    @property
    def rows(self) -> DataFrame:
        return self.chunked.drop(_CHUNK_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, chunked=self.chunked.where(condition))

    def with_number(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        row_number = count("*").over(
            self._in_chunk().rowsBetween(Window.unboundedPreceding, 0)
        )
        numbered = self.chunked.withColumn(name, row_number)
        if not self.is_split:
            return replace(self, chunked=numbered)
        preceding_chunks = self._across_chunks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        with_carry = self._with_carry(
            numbered, count("*"), F.sum("_summary").over(preceding_chunks)
        )
        return self._settled(with_carry, name, col(name) + coalesce("_carry", lit(0)))

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the lag of ``value``, or null on a group's first row. ``value`` must be non-null."""
        return self._with_neighbour(name, value, 1, max_by(value, struct(*self.order)))

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the lead of ``value``, or null on a group's last row. ``value`` must be non-null."""
        return self._with_neighbour(name, value, -1, min_by(value, struct(*self.order)))

    def _with_neighbour(
        self, name: str, value: Column, offset: int, boundary_value: Column
    ) -> OrderedGroups:
        shifted = self.chunked.withColumn(
            name, lag(value, offset).over(self._in_chunk())
        )
        if not self.is_split:
            return replace(self, chunked=shifted)
        carry = lag("_summary", offset).over(self._across_chunks())
        with_carry = self._with_carry(shifted, boundary_value, carry)
        return self._settled(with_carry, name, coalesce(name, "_carry"))

    def _with_carry(self, rows: DataFrame, summary: Column, carry: Column) -> DataFrame:
        chunk_key = [*self.key, _CHUNK_COLUMN]
        carry_by_chunk = materialize(
            self.chunked.where(col(_CHUNK_COLUMN) != _UNCHUNKED_ID)
            .groupBy(*chunk_key)
            .agg(summary.alias("_summary"))
            .select(*chunk_key, carry.alias("_carry"))
        )
        return join_skewed(
            rows, carry_by_chunk, chunk_key, "left", sized_by=self.chunked
        )

    def _settled(
        self, with_carry: DataFrame, name: str, value: Column
    ) -> OrderedGroups:
        return replace(self, chunked=with_carry.withColumn(name, value).drop("_carry"))

    def _in_chunk(self) -> WindowSpec:
        partition_cols = [*self.key, _CHUNK_COLUMN] if self.is_split else self.key
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _across_chunks(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(_CHUNK_COLUMN)


def add_global_row_number(
    rows: DataFrame, order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number across the whole DataFrame."""
    single_group = rows.withColumn("_all", lit(0))
    ordered = OrderedGroups.of(materialize(single_group), ["_all"], order)
    return ordered.with_number(name).rows.drop("_all")


def get_top_n_per_group(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    For ``n`` up to 1000, Spark also applies the limit before the shuffle, so large groups are safe.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("rank", rank).where(col("rank") <= n)
