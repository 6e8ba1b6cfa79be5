"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of the corpus tables. Every stage but the last preserves the input columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from waxledger.llm import corpus, queries
from waxledger.llm.exact_dedup import drop_exact_duplicates
from waxledger.llm.jaccard import drop_near_duplicates
from waxledger.llm.mixing import apply_mix
from waxledger.runtime.scratch import free_materialized, materialize_and_cleanup


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by compression classifier score. With no labels, all documents pass."""
    return docs.where(
        queries.train_quality_classifier(docs, sf_dir).score("text")
        >= queries.QUALITY_THRESHOLD
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Null and blank texts compare equal."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group. Texts with no words are never grouped."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to each source's target share. Copies keep their ID."""
    return apply_mix(docs, queries.build_default_mix_plan(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's text into ``token_ids``. Null or blank text yields an empty array."""
    token_ids = queries.load_word_tokenizer().encode("text").alias("token_ids")
    encoded_df = docs.select("doc_id", "lang", "source", token_ids)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each output as Parquet for the next stage to read."""
    docs = corpus.documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
        free_materialized(previous_docs)
    return docs
