"""Clusters folders by running k-means on their genre distributions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    from_json,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from waxledger.operators.ordered import add_global_row_number
from waxledger.operators.skew import join_skewed
from waxledger.runtime.scratch import materialize
from waxledger.sources.warehouse import open_tables

_SPARSE_VECTOR_TYPE = 0


def cluster_folders(
    spark: SparkSession, location: str, num_clusters: int = 8, min_items: int = 5
) -> DataFrame:
    """Assign a ``cluster_id`` to each folder with at least ``min_items`` genre-tagged items.

    A folder's feature vector holds each genre's share of the folder's (item, genre) pairs. Vectors
    are sparse, so every genre gets its own dimension regardless of the number of genres.
    """
    tables = open_tables(spark, location)
    genres = tables.release_genres
    genre_index = materialize(
        add_global_row_number(
            genres.select("genre_name").distinct(), ["genre_name"], "axis"
        )
    )
    release_genre_indices = (
        join_skewed(genres, genre_index, "genre_name")
        .groupBy("release_id")
        .agg(collect_list(col("axis") - 1).alias("axes"))
    )
    items = tables.collection_items.where(col("folder_id").isNotNull())
    genre_shares = expr("transform(pairs.items, n -> n / all_pairs)")
    features_df = materialize(
        join_skewed(
            items,
            release_genre_indices,
            "release_id",
            spread_by=["collection_instance_id"],
        )
        .select("folder_id", posexplode("axes").alias("nth", "axis"))
        .groupBy("folder_id", "axis")
        .agg(
            count("*").alias("items"), count_if(col("nth") == 0).alias("first_of_item")
        )
        .groupBy("folder_id")
        .agg(
            F.sum("first_of_item").alias("tagged_items"),
            F.sum("items").alias("all_pairs"),
            sort_array(collect_list(struct("axis", "items"))).alias("pairs"),
        )
        .where(col("tagged_items") >= min_items)
        .select(
            "folder_id",
            "tagged_items",
            _build_sparse_vector(genre_index.count(), col("pairs.axis"), genre_shares),
        )
    )
    return assign_clusters(features_df, num_clusters).select(
        "folder_id", "tagged_items", "cluster_id"
    )


def assign_clusters(
    features_df: DataFrame, num_clusters: int, tolerance: float = 0.005
) -> DataFrame:
    """Add a ``cluster_id`` column by running k-means on the ``features`` vectors."""
    if features_df.isEmpty():
        return features_df.withColumn("cluster_id", lit(0))
    # The default solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters, seed=1, tol=tolerance, solver="row", predictionCol="cluster_id"
    )
    return kmeans.fit(features_df).transform(features_df)


def _build_sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ``features`` vector via JSON, since Spark has no function to construct one."""
    fields = {
        "type": lit(_SPARSE_VECTOR_TYPE),
        "size": lit(size),
        "indices": indices,
        "values": values,
    }
    vector = struct(*(column.alias(name) for name, column in fields.items())).alias(
        "vector"
    )
    parsed = from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))
    return parsed["vector"].alias("features")
