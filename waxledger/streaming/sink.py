"""A ``foreachBatch`` sink that writes each micro-batch to the warehouse in a single commit."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waxledger.runtime.scratch import scratch_scope
from waxledger.sources.warehouse import Warehouse, TableWrite

# State grows with the number of keys, so default to RocksDB to keep it on disk.
# Explicit session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = Lock()


def start_stream(
    stream: DataFrame,
    warehouse: str,
    name: str,
    build_writes: Callable[[DataFrame, Warehouse], Sequence[TableWrite]],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that commits ``build_writes(batch, snapshot)`` for each micro-batch.

    Checkpoints are stored inside the warehouse. The last batch may be reprocessed after a restart,
    so ``build_writes`` must be idempotent. With an ``interval`` such as ``"5 minutes"`` the query
    runs until stopped. Without one it processes the available data and terminates.
    """
    spark = stream.sparkSession

    def commit_batch(batch: DataFrame, _: int) -> None:
        snapshot = Warehouse.open(spark, warehouse)
        with scratch_scope(spark):
            if writes := build_writes(batch, snapshot):
                snapshot.commit(writes)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_state_store_defaults(spark):
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse}/_streams/{name}")
            .trigger(**trigger)
            .foreachBatch(commit_batch)
            .start()
        )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults that the session has not configured.

    A query copies the session config when it starts, so they can be unset immediately afterwards.
    """
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
