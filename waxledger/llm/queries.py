"""Queries that run the operators with production settings on the tables in a directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2, size, xxhash64

from waxledger.functions.evaluation import evaluate_once
from waxledger.llm import corpus, warc
from waxledger.llm.bpe import WordBpe
from waxledger.llm.exact_dedup import find_exact_duplicates
from waxledger.llm.jaccard import near_duplicate_groups
from waxledger.llm.language import fit_language_model
from waxledger.llm.licenses import scan_licenses
from waxledger.llm.mixing import plan_mix, prose_weight
from waxledger.llm.quality import QualityModel, fit_quality_model
from waxledger.llm.sharding import assign_shards, record_size_bytes
from waxledger.runtime.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.5
NUM_SHARDS = 40
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"


def license_notices(spark: SparkSession, location: str) -> DataFrame:
    """Return every license notice in the documents, with its position and containment score."""
    return scan_licenses(corpus.documents(spark, location))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write the pages to a scratch WARC archive and read record metadata back via its index."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(corpus.pages(spark, location), archive_dir)
    records_df = warc.read_records(warc.read_index(spark, archive_dir))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix."""
    return build_default_mix_plan(corpus.documents(spark, location))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Cluster documents linked by at least 80% Jaccard similarity of their five-word shingles."""
    return near_duplicate_groups(corpus.documents(spark, location))


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    dedup_df = find_exact_duplicates(corpus.documents(spark, location))
    return dedup_df.withColumnRenamed("digest", "text_sha256")


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, keeping identical texts adjacent.

    ``law`` is the balancing metric. ``grown_shard``, the document's shard if one more were added,
    is null because changing the shard count moves every boundary.
    """
    text_bytes = corpus.null_to_empty("text").cast("binary")
    metadata_df = corpus.documents(spark, location).select(
        "doc_id",
        record_size_bytes("text").alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("content"),
    )
    sharded_df = assign_shards(
        metadata_df, NUM_SHARDS, group_col="content"
    ).withColumns({"law": lit("bytes"), "grown_shard": lit(None).cast("int")})
    return sharded_df.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def token_digests(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_word_tokenizer(tokenizer_dir)
    token_ids = evaluate_once(tokenizer.encode("text")).alias("ids")
    return (
        corpus.documents(spark, location)
        .select("doc_id", token_ids)
        .select(
            "doc_id",
            size("ids").cast("bigint").alias("n_tokens"),
            sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias(
                "ids_sha256"
            ),
            sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
        )
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Predict the probability that each document is good, training without the held-out set."""
    docs = corpus.documents(spark, location)
    score = train_quality_classifier(docs, location).score("text").alias("score")
    scored_df = docs.select("doc_id", corpus.is_held_out().alias("held_out"), score)
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language, training without the held-out set."""
    docs = corpus.documents(spark, location)
    prediction = fit_language_model(docs.where(~corpus.is_held_out())).identify("text")
    return docs.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def build_default_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix that rebalances the total word count across sources, favouring prose."""
    sized_df = docs.select(
        "doc_id",
        "source",
        "text",
        evaluate_once(corpus.word_count("text")).alias("size"),
    )
    weighted_df = sized_df.withColumn("quality", prose_weight("text", col("size")))
    return plan_mix(weighted_df, SOURCE_WEIGHT_CYCLE, quality_col="quality")


def train_quality_classifier(docs: DataFrame, location: str) -> QualityModel:
    """Train the quality classifier on the labelled ``docs``, excluding the held-out set."""
    labels = corpus.labels(docs.sparkSession, location)
    return fit_quality_model(docs, labels.where(~corpus.is_held_out()))


def load_word_tokenizer(folder: str | None = None) -> WordBpe:
    """Load the tokenizer from ``folder``, or from the ``TOKENIZER_DIR`` environment variable."""
    return WordBpe.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
