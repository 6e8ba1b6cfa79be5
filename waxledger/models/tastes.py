"""Clusters folders by the releases they have in common.

Each folder starts with a random embedding. Every iteration averages the embeddings over each
release's folders and then back over each folder's releases, which moves folders that share releases
closer together. K-means on the embeddings gives the taste clusters. Every holding (a folder and
release pair) is used in every iteration, and no pairwise self-join is needed.

Holdings are partitioned once by folder and once by release, so an iteration shuffles only the
embeddings. These are quantized to 32-bit integers, which keep three more digits than k-means uses.
They are half the size of doubles, and their sums are exact in any order.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from waxledger.models.segments import assign_clusters
from waxledger.operators.skew import SALT_COUNT_COLUMN, HotKeys
from waxledger.runtime.scratch import materialize, free_materialized

_EMBEDDING_COLUMNS = [f"axis_{n}" for n in range(16)]
_SUM_COLUMNS = ["size", *_EMBEDDING_COLUMNS]
_QUANTIZATION_SCALE = 2**30
_HOLDINGS_PER_TASK = 4_000_000

# (id column, salt column). Salts of a hot id start at 1; all other ids have salt 0.
_SaltedKey = tuple[str, str]
_FOLDER_KEY = ("folder_id", "folder_slice")
_RELEASE_KEY = ("release_id", "release_slice")

# Pseudo-count for additive smoothing, which shrinks rarely held releases' embeddings toward zero.
_SMOOTHING_PRIOR = 5


def cluster_folders(
    holdings: DataFrame, num_clusters: int, num_iterations: int
) -> DataFrame:
    """Return ``(folder_id, size, cluster_id)`` from distinct ``(folder_id, release_id)`` pairs.

    ``size`` is the folder's number of releases. ``holdings`` is read several times.
    """
    embeddings = compute_folder_embeddings(holdings, num_iterations)
    partitioned = embeddings.repartition(
        embeddings.sparkSession.sparkContext.defaultParallelism, "folder_id"
    )
    # Round and sort the features so that clustering is reproducible across runs.
    features = array_to_vector(
        array(*(F.round(dim, 6) for dim in _EMBEDDING_COLUMNS))
    ).alias("features")
    with _eager_cache(partitioned.sortWithinPartitions("folder_id")) as sorted_df:
        clustered = assign_clusters(
            sorted_df.select("folder_id", "size", features), num_clusters, 0.05
        )
        return materialize(clustered.drop("features"))


def compute_folder_embeddings(holdings: DataFrame, num_iterations: int) -> DataFrame:
    """Return each folder's ``size`` and embedding, with one column per dimension."""
    random_signs = [f"sign(xxhash64('{dim}', folder_id))" for dim in _EMBEDDING_COLUMNS]
    if num_iterations < 1:
        folders = holdings.groupBy("folder_id").count()
        return folders.selectExpr("*", *random_signs).toDF("folder_id", *_SUM_COLUMNS)

    parallelism = holdings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(holdings.count() / _HOLDINGS_PER_TASK))
    salted = _salt_holdings(holdings)
    smoothed_mean_sql = _pack_embedding_sql(
        f"{dim} / {_QUANTIZATION_SCALE} / (size + {_SMOOTHING_PRIOR})"
        for dim in _EMBEDDING_COLUMNS
    )
    with (
        _eager_cache(salted.repartition(num_partitions, *_FOLDER_KEY)) as by_folder,
        _eager_cache(salted.repartition(num_partitions, *_RELEASE_KEY)) as by_release,
    ):

        def compute_folder_sums(release_messages: DataFrame) -> DataFrame:
            release_sums = _combine_salted_sums(
                _sum_embeddings(release_messages, _RELEASE_KEY), _RELEASE_KEY
            )
            embeddings = release_sums.selectExpr(*_RELEASE_KEY, smoothed_mean_sql)
            return materialize(
                _sum_embeddings(
                    _propagate_embeddings(
                        embeddings,
                        by_release,
                        _RELEASE_KEY,
                        _FOLDER_KEY,
                        num_partitions,
                    ),
                    _FOLDER_KEY,
                )
            )

        sums = compute_folder_sums(
            by_release.selectExpr(*_RELEASE_KEY, _pack_embedding_sql(random_signs))
        )
        for _ in range(num_iterations - 1):
            embeddings = _center_and_normalize(sums).selectExpr(
                *_FOLDER_KEY, _pack_embedding_sql(_EMBEDDING_COLUMNS)
            )
            messages = _propagate_embeddings(
                embeddings.repartition(num_partitions, *_FOLDER_KEY),
                by_folder,
                _FOLDER_KEY,
                _RELEASE_KEY,
                num_partitions,
            )
            previous_sums, sums = sums, compute_folder_sums(messages)
            free_materialized(previous_sums)
    embeddings = _center_and_normalize(sums)
    regular_folders, hot_folders = (
        embeddings.where(f"folder_slice {op} 0").drop("folder_slice") for op in "=>"
    )
    return regular_folders.union(hot_folders.distinct())


def _salt_holdings(holdings: DataFrame) -> DataFrame:
    salted = holdings
    for id_column, salt_column in (_FOLDER_KEY, _RELEASE_KEY):
        hot_keys = HotKeys.find(holdings, [id_column])
        with_salt_count = (
            hot_keys.mark(salted)
            if hot_keys
            else salted.withColumn(SALT_COUNT_COLUMN, lit(1))
        )
        salt = expr(
            f"pmod(xxhash64(folder_id, release_id), {SALT_COUNT_COLUMN}) + int({SALT_COUNT_COLUMN} > 1)"
        )
        salted = with_salt_count.withColumn(salt_column, salt).drop(SALT_COUNT_COLUMN)
    return salted.select(*_FOLDER_KEY, *_RELEASE_KEY)


def _pack_embedding_sql(coordinates: Iterable[str]) -> str:
    """Return SQL that quantizes coordinates in [-1, 1] into the integer array ``point``."""
    return f"array({', '.join(f'int(rint({coord} * {_QUANTIZATION_SCALE}))' for coord in coordinates)}) AS point"


def _propagate_embeddings(
    embeddings: DataFrame,
    holdings: DataFrame,
    source_key: _SaltedKey,
    target_key: _SaltedKey,
    num_partitions: int,
) -> DataFrame:
    """Join embeddings to holdings on ``source_key`` and repartition them by ``target_key``.

    A sort-merge join keeps copies of an embedding adjacent, so they compress well in the shuffle.
    Few rows in a task share a target key, so map-side aggregation would only widen the rows.
    """
    messages = holdings.join(embeddings.hint("merge"), list(source_key))
    return messages.select(*target_key, "point").repartition(
        num_partitions, *target_key
    )


def _sum_embeddings(embeddings: DataFrame, salted_key: _SaltedKey) -> DataFrame:
    sums = (
        expr(f"sum(point[{i}]) AS {dim}") for i, dim in enumerate(_EMBEDDING_COLUMNS)
    )
    return embeddings.groupBy(*salted_key).agg(count("*").alias("size"), *sums)


def _combine_salted_sums(sums: DataFrame, salted_key: _SaltedKey) -> DataFrame:
    """Replace each salted key's partial sums with the totals across all salts of its id.

    The totals of the few hot ids are materialized first, so Spark knows it can broadcast them.
    """
    id_column, salt_column = salted_key
    total_exprs = (expr(f"sum({name}) AS whole_{name}") for name in _SUM_COLUMNS)
    hot_totals = sums.where(col(salt_column) > 0).groupBy(id_column).agg(*total_exprs)
    combined_exprs = (
        f"coalesce(whole_{name}, {name}) AS {name}" for name in _SUM_COLUMNS
    )
    return sums.join(materialize(hot_totals), id_column, "left").selectExpr(
        *salted_key, *combined_exprs
    )


def _center_and_normalize(sums: DataFrame) -> DataFrame:
    """Center embeddings on the mean over all holdings and L2-normalize them, to prevent collapse."""
    mean_exprs = (
        f"try_divide(sum({dim} / {_QUANTIZATION_SCALE}), sum(size))"
        for dim in _EMBEDDING_COLUMNS
    )
    centered_exprs = (
        f"{dim} / {_QUANTIZATION_SCALE} / size - ({mean or 0.0!r}D) AS {dim}"
        for dim, mean in zip(_EMBEDDING_COLUMNS, sums.selectExpr(*mean_exprs).first())
    )
    norm_expr = f"sqrt({' + '.join(f'{dim} * {dim}' for dim in _EMBEDDING_COLUMNS)}) + 1e-6 AS length"
    return (
        _combine_salted_sums(sums, _FOLDER_KEY)
        .selectExpr(*_FOLDER_KEY, "size", *centered_exprs)
        .selectExpr("*", norm_expr)
        .selectExpr(
            *_FOLDER_KEY,
            "size",
            *(f"{dim} / length AS {dim}" for dim in _EMBEDDING_COLUMNS),
        )
    )


@contextmanager
def _eager_cache(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` eagerly, since later plans only see the partitioning of a populated cache."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
