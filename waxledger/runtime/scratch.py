"""Intermediate results, written to the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of any executor and cuts the lineage of iterative jobs. Unlike
an RDD checkpoint it also lets later steps read single columns, and tells Spark its true size.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Hashable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from waxledger.runtime import files
from waxledger.runtime.parallel import run_concurrently
from waxledger.runtime.session import is_local, overridden
from waxledger.runtime.settings import MissingSettingsError

Name = TypeVar("Name", bound=Hashable)

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_path_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise MissingSettingsError([CHECKPOINT_DIR_CONF])
    temp_dir = tempfile.mkdtemp(prefix="waxledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    folder = f"{get_scratch_root(spark).rstrip('/')}/waxledger-{purpose}-{uuid4().hex}"
    scoped_paths = _scoped_scratch_paths.get()
    if scoped_paths is not None:
        scoped_paths.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block on exit.

    DataFrames that read from those folders must not be used afterwards.
    """
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in scoped_paths:
            _delete_directory(spark, folder)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using the ``spark`` session if given."""
    spark = spark or df.sparkSession
    return _write_and_scan(df, new_scratch_path(spark, "step"), spark)


def materialize_all(
    spark: SparkSession, dfs: Mapping[Name, DataFrame]
) -> dict[Name, DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    folders = {name: new_scratch_path(spark, "step") for name in dfs}
    materialized_dfs = run_concurrently(
        spark, lambda name: _write_and_scan(dfs[name], folders[name], spark), dfs
    )
    return dict(zip(dfs, materialized_dfs))


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete its intermediate and shuffle files."""
    folder = new_scratch_path(spark, "step")
    with scratch_scope(spark), overridden(spark, _EAGER_SHUFFLE_CLEANUP_CONF):
        return _write_and_scan(compute(), folder, spark)


def free_materialized(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames no longer in use. Ignore other DataFrames."""
    for df in dfs:
        if folder := _scratch_path_by_df.pop(df, None):
            _delete_directory(df.sparkSession, folder)


def _write_and_scan(df: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    df.write.parquet(folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _scratch_path_by_df[materialized_df] = folder
    return materialized_df


def _delete_directory(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
