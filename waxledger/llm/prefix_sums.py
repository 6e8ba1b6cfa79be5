"""Global prefix sums (running totals) without moving the table to a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct
from pyspark.sql.types import LongType, StructField, StructType

from waxledger.llm.batches import lengths_to_offsets
from waxledger.runtime.scratch import materialize

_PARTITION_COL = "_range"


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], offsets: Mapping[str, str]
) -> DataFrame:
    """Add exclusive prefix sums: totals over all preceding rows, sorted by ``order_by``.

    ``offsets`` maps each output column to the non-null integer column it sums. Rows are
    range-partitioned, sorted and summed within each partition. The partition totals, one row each,
    then give every partition's start offset. Range boundaries come from sampling, so the partitions
    are materialized to keep them stable, and ``df`` should be narrow and cheap to scan twice.
    """
    added_fields = [
        StructField(name, LongType()) for name in (_PARTITION_COL, *offsets)
    ]
    local_sums_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .mapInArrow(
            partial(_compute_partition_prefix_sums, offsets=offsets),
            StructType([*df.schema, *added_fields]),
        )
    )
    preceding_window = Window.orderBy(_PARTITION_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_offsets_df = (
        local_sums_df.groupBy(_PARTITION_COL)
        .agg(*(F.sum(value_col).alias(name) for name, value_col in offsets.items()))
        .select(
            _PARTITION_COL,
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in offsets)
            ),
        )
        .toDF(_PARTITION_COL, "_start")
    )
    global_sums = {
        name: col(name) + coalesce(f"_start.{name}", lit(0)) for name in offsets
    }
    return (
        local_sums_df.join(broadcast(partition_offsets_df), _PARTITION_COL)
        .withColumns(global_sums)
        .drop(_PARTITION_COL, "_start")
    )


def _compute_partition_prefix_sums(
    batches: Iterator[pa.RecordBatch], offsets: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    partition_id = pa.scalar(TaskContext.get().partitionId(), pa.int64())
    running_totals = dict.fromkeys(offsets, 0)
    for batch in batches:
        batch = batch.append_column(_PARTITION_COL, pa.repeat(partition_id, len(batch)))
        for name, value_col in offsets.items():
            sums = running_totals[name] + lengths_to_offsets(
                batch[value_col].to_numpy()
            )
            running_totals[name] = sums[-1]
            batch = batch.append_column(name, pa.array(sums[:-1]))
        yield batch
