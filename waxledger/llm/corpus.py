"""Corpus table readers and helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_count

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, location: str) -> DataFrame:
    """Read the documents table: ``(doc_id, text, lang, source, n_chars)``."""
    return spark.read.parquet(f"{location}/documents.parquet")


def labels(spark: SparkSession, location: str) -> DataFrame:
    """Read the labels table: ``(doc_id, quality, toxic)``.

    Only a subset of documents is labelled. ``quality`` is 1 for good and 0 for bad.
    """
    return spark.read.parquet(f"{location}/labels.parquet")


def pages(spark: SparkSession, location: str) -> DataFrame:
    """Read the pages table: ``(page_id, url, html)``."""
    return spark.read.parquet(f"{location}/pages.parquet")


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null text."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the holdout set, the third reserved for model evaluation."""
    bucket = crc32(col(doc_id).cast("string").cast("binary")) % 3
    return bucket.eqNullSafe(1)


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose id is in the single-column ``ids`` (null-safe semi join)."""
    return _join_ids(docs, ids, "left_semi")


def drop_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose id is not in ``ids`` (null-safe anti join).

    No text is shuffled if Spark can broadcast ``ids``.
    """
    return _join_ids(docs, ids, "left_anti")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    (id_col,) = ids.columns
    join_condition = col(f"doc.`{id_col}`").eqNullSafe(col(f"listed.`{id_col}`"))
    return docs.alias("doc").join(ids.alias("listed"), join_condition, how)
