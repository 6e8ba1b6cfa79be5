"""Split a corpus into contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    struct,
)

from waxledger.llm.corpus import null_to_empty
from waxledger.llm.prefix_sums import with_prefix_sums
from waxledger.operators.frames import total
from waxledger.operators.skew import join_skewed
from waxledger.runtime.scratch import materialize

RECORD_OVERHEAD_BYTES = 16


def record_size_bytes(text: Column | str) -> Column:
    """Return a document's size in a shard: its UTF-8 length (0 if null) plus the record header."""
    return octet_length(null_to_empty(text)).cast("bigint") + RECORD_OVERHEAD_BYTES


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    *,
    id_col: str = "doc_id",
    size_col: str = "size",
    group_col: str | None = None,
    group_tolerance: float = 0.01,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` (its position in the shard), both zero-based.

    Rows are sorted by id, their cumulative size is split into ``num_shards`` equal ranges, and each
    row is assigned to the range containing its midpoint. A shard therefore deviates from its target
    size by at most the largest row. With ``group_col``, rows are sorted by group first and each
    group stays in one shard, unless it is larger than both the largest row and ``group_tolerance``
    of a shard. Balance takes priority, so such a group may span shards.

    Null ids sort first, null groups form one group, and a null or negative size counts as 0.
    Duplicate rows each get their own slot. Shards may be empty if rows are too few or too large,
    and empty input produces empty output. Existing ``shard`` and ``slot`` columns are overwritten.
    All other columns go through the shuffle, so pass narrow rows and join the text back afterwards.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sized_df = materialize(
        rows.select(
            col(group_col or id_col).alias("group"),
            col(id_col).alias("id"),
            greatest(col(size_col).cast("bigint"), lit(0)).alias("size"),
            lit(1).alias("one"),
            struct("*").alias("row"),
        )
    )
    total_size, max_row_size = sized_df.agg(total("size"), F.max("size")).first()
    offsets_df = with_prefix_sums(
        sized_df, ["group", "id", "size"], {"start": "size", "place": "one"}
    )
    if group_col:
        offsets_df = _with_group_extents(
            offsets_df,
            max(max_row_size or 0, int(group_tolerance * total_size / num_shards)),
        )
    doubled_midpoint = "2 * CAST(start AS DECIMAL(20)) + size"
    shard = expr(
        f"least(({doubled_midpoint}) * {num_shards} DIV {max(2 * total_size, 1)}, {num_shards - 1})"
    )
    sharded_df = offsets_df.withColumn("shard", shard.cast("int"))
    # One row per shard, so it is small enough to broadcast.
    shard_starts_df = sharded_df.groupBy("shard").agg(F.min("place").alias("first"))
    passthrough_cols = (
        name for name in rows.columns if name.lower() not in ("shard", "slot")
    )
    return sharded_df.join(broadcast(shard_starts_df), "shard").select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        (col("place") - col("first")).alias("slot"),
    )


def write_shards(rows: DataFrame, folder: str) -> None:
    """Write rows with ``shard`` and ``slot`` columns as Parquet, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    sorted_df = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _with_group_extents(offsets_df: DataFrame, max_group_size: int) -> DataFrame:
    """Set each row's ``start`` and ``size`` to its group's, for groups up to ``max_group_size``."""
    keyed_df = offsets_df.withColumn("group", struct("group"))
    groups_df = materialize(
        keyed_df.groupBy("group")
        .agg(
            F.min("start").alias("from"),
            F.sum("size").alias("extent"),
            count("*").alias("n"),
        )
        .where((col("n") > 1) & (col("extent") <= max_group_size))
    )
    return join_skewed(
        keyed_df, groups_df, "group", "left", spread_by=["place"]
    ).withColumns(
        {"start": coalesce("from", "start"), "size": coalesce("extent", "size")}
    )
