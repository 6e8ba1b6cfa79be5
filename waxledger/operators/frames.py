"""Small helpers for building DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, from_json, inline, lit
from pyspark.sql.types import ArrayType, DataType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda acc, condition: acc | condition, conditions)


def row_count(df: DataFrame) -> Column:
    """Return the row count of a DataFrame as a scalar subquery."""
    return df.agg(count("*")).scalar()


def total(column: Column | str) -> Column:
    """Sum a column, returning zero instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from a plan literal, so reading it starts no Python workers."""
    schema = DataType.fromDDL(ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    records = from_json(lit(rows_json), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(records))
