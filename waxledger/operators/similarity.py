"""Jaccard similarity self-joins on sets and texts that avoid an all-pairs comparison."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    count,
    explode,
    length,
    size,
)

from waxledger.functions.evaluation import evaluate_once
from waxledger.functions.minhash import minhash_buckets
from waxledger.functions.text import trigrams
from waxledger.operators.ordered import OrderedGroups
from waxledger.operators.skew import join_skewed, join_tiled, with_group_totals
from waxledger.runtime.scratch import materialize
from waxledger.runtime.session import get_shuffle_partitions

_MISS_PROBABILITY = 0.002
_MIN_HASHES_PER_BAND = 5


def find_similar_sets(
    set_tokens: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all ``(set_a, set_b, shared, similarity)`` meeting the threshold, with the lower id first.

    ``set_tokens`` holds distinct ``(set_id, token)`` rows. The result is exact. Candidates come
    from prefix filtering (Xiao et al., WWW 2008; Wang, Li and Feng, SIGMOD 2012): with tokens
    sorted by ascending frequency, two similar sets must share two tokens in their prefixes. Only
    prefixes are joined, so a token found in nearly every set generates no candidates. Sets are
    never collected.
    """
    p, q = Fraction(str(threshold)).as_integer_ratio()
    with_set_size = with_group_totals(set_tokens, "set_id", count("*").alias("size"))
    eligible_sets = materialize(with_set_size.where(col("size") >= min_size))
    with_frequency = with_group_totals(
        eligible_sets, "token", count("*").alias("holders")
    )
    # ``reach`` is the maximum possible overlap if this is the first or second shared token.
    prefixes = materialize(
        OrderedGroups.of(
            with_frequency, ["set_id"], ["holders", "token"], sized_by=eligible_sets
        )
        .with_number("place")
        .rows.where("holders > 1")
        .selectExpr("token", "set_id", "size", "size - place + 2 AS reach")
        .where(f"reach * {q} >= size * {p}")
    )
    large_prefixes = prefixes.toDF("token", "large", "large_size", "large_reach")
    small_prefixes = prefixes.where(f"reach * {p + q} >= size * {2 * p}").toDF(
        "token", "small", "small_size", "small_reach"
    )
    pair_key = ["large", "small", "both_sizes"]

    def meets_threshold(overlap: str) -> str:
        return f"{overlap} * {p + q} >= both_sizes * {p}"

    candidates = (
        join_tiled(large_prefixes, small_prefixes, "token")
        .where("small_size < large_size OR (small_size = large_size AND small < large)")
        .withColumn("both_sizes", col("large_size") + col("small_size"))
        .where(meets_threshold("least(large_reach, small_reach, small_size)"))
        .groupBy(*pair_key)
        .agg(count("*").alias("met"))
        .where(f"met >= 2 OR {meets_threshold('met')}")
    )
    tokens = eligible_sets.select("set_id", "token")
    return (
        join_skewed(tokens.toDF("small", "token"), candidates, "small")
        .join(tokens.toDF("large", "token"), ["large", "token"], "left_semi")
        .groupBy(*pair_key)
        .agg(count("*").alias("shared"))
        .where(meets_threshold("shared"))
        .selectExpr(
            "least(large, small) AS set_a",
            "greatest(large, small) AS set_b",
            "shared",
            "shared / (both_sizes - shared) AS similarity",
        )
    )


def find_similar_texts(
    texts: DataFrame, threshold: float, max_bucket_size: int = 50
) -> DataFrame:
    """Return ``(text_a, text_b, similarity)`` for ``text`` values with similar trigram sets.

    There are too few distinct trigrams for any to be rare in a large catalogue, so candidates come
    from MinHash LSH. The false negative rate is 1 in 500 at the threshold and lower above it. Texts
    in buckets too large to self-join fall back to ``find_similar_sets``. Reported similarities are
    exact, and ``text_a`` sorts before ``text_b``.
    """
    buckets = minhash_buckets("text", *_choose_lsh_params(threshold, texts.count()))
    hashed_texts = materialize(
        texts.where(length("text") >= 3)
        .repartition(get_shuffle_partitions(texts.sparkSession), "text")
        .distinct()
        .withColumn("buckets", buckets)
    )
    bucket_entries = hashed_texts.select("text", explode("buckets").alias("bucket"))
    collisions = materialize(
        with_group_totals(bucket_entries, "bucket", count("*").alias("size")).where(
            "size > 1"
        )
    )
    small_buckets = collisions.where(col("size") <= max_bucket_size).select(
        "bucket", "text"
    )
    candidates = (
        small_buckets.toDF("bucket", "text_a")
        .join(small_buckets.toDF("bucket", "text_b"), "bucket")
        .where("text_a < text_b")
        .select("text_a", "text_b")
    )
    large_bucket_texts = collisions.where(col("size") > max_bucket_size).select(
        col("text").alias("set_id")
    )
    if not large_bucket_texts.isEmpty():
        trigram_tokens = materialize(
            large_bucket_texts.distinct().withColumn(
                "token", explode(trigrams("set_id"))
            )
        )
        candidates = candidates.union(
            find_similar_sets(trigram_tokens, threshold).select("set_a", "set_b")
        )
    trigrams_a = trigrams("text_a")
    trigrams_b = trigrams("text_b")
    intersection = array_intersect(trigrams_a, trigrams_b)
    union = array_union(trigrams_a, trigrams_b)
    similarity = size(intersection) / size(union)
    scored = candidates.distinct().withColumn("similarity", evaluate_once(similarity))
    return scored.where(col("similarity") >= threshold)


def _choose_lsh_params(threshold: float, text_count: int) -> tuple[int, int]:
    """Return ``(bands, hashes_per_band)``. Larger inputs get longer bands to limit false positives."""
    hashes_per_band = max(_MIN_HASHES_PER_BAND, math.ceil(math.log10(text_count + 1)))
    bands = (
        math.ceil(math.log(_MISS_PROBABILITY, 1 - threshold**hashes_per_band))
        if threshold < 1
        else 1
    )
    return bands, hashes_per_band
