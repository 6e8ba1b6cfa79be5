"""Fuzzy detection of license notices embedded anywhere in a document.

A notice is only a small part of its document, so whole-document similarity would miss it. Instead,
each document is split into short sliding windows of word bigrams (shingles), and each template into
chunks guaranteed to fit in one window. Windows are joined to chunks on their MinHash LSH bands, and
each candidate is verified by counting the template's shingles around it. Everything runs in the
JVM, and only verified matches are shuffled.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    array_union,
    broadcast,
    ceil,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    try_element_at,
    xxhash64,
    zip_with,
)

from waxledger.functions.evaluation import evaluate_once
from waxledger.llm.corpus import null_to_empty
from waxledger.llm.license_notices import NOTICES
from waxledger.operators.frames import create_literal_df

MAX_INDEX_BYTES = 64 << 20

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_BYTES_PER_SHINGLE = 32


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH settings: window size and stride (in shingles), band size and target recall."""

    window: int = 4
    stride: int = 2
    rows_per_band: int = 2
    recall: float = 0.9999

    def __post_init__(self) -> None:
        if not (
            0 < self.stride < self.window
            and self.rows_per_band > 0
            and 0 < self.recall < 1
        ):
            raise ValueError(
                "windows must overlap, and recall must lie between 0 and 1"
            )

    @property
    def piece(self) -> int:
        """Template chunk size: the longest run of shingles that fits in a window at any offset."""
        return self.window - self.stride + 1

    def bands(self, min_distinct_shingles: int) -> int:
        """Return the fewest bands that reach ``recall`` for the given distinct shingle count.

        The Jaccard similarity ``J`` of a chunk and a window containing it is at least their size
        ratio. They share one of ``b`` bands of ``r`` rows with probability ``1 - (1 - J^r)^b``.
        """
        similarity = min(min_distinct_shingles, self.piece) / self.window
        return math.ceil(math.log(1 - self.recall, 1 - similarity**self.rows_per_band))


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = NOTICES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_containment: float = 0.8,
    lsh_config: LshConfig = LshConfig(),
) -> DataFrame:
    """Return one row per notice: the id, ``license``, ``containment``, ``first_word``, ``n_words``.

    ``templates`` maps each license to its notice texts. Matching ignores case and punctuation, and
    word positions are zero-based. A template matches a span of about its own length that contains
    at least ``min_containment`` of its shingles. If more than two thirds of them appear in order,
    one chunk is intact, so the match is found with probability at least ``lsh_config.recall``.

    Overlapping matches are resolved by highest containment, then longest template, then the license
    name that sorts last. Texts are never truncated. Null or empty texts and texts without a notice
    produce no rows, and duplicate input rows are reported once.
    """
    index_df, seeds = _build_template_index(docs.sparkSession, templates, lsh_config)
    shingled_df = _with_shingles(
        docs.select(col(id_col).alias("id"), null_to_empty(text_col).alias("text"))
    )
    last_start = greatest(size("shingles") - lsh_config.piece, lit(0))
    windows_df = shingled_df.where(size("shingles") > 0).withColumn(
        "at", explode(sequence(lit(0), last_start, lit(lsh_config.stride)))
    )
    candidates_df = _with_bands(windows_df, lsh_config.window, seeds).join(
        broadcast(index_df), "band"
    )
    matches_df = _verify_candidates(candidates_df, min_containment, lsh_config.stride)
    return _resolve_overlapping_matches(matches_df).withColumnRenamed("id", id_col)


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``shingles``, an ordered array of its word bigrams."""
    words = regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    num_bigrams = greatest(size("words") - 1, lit(0))
    bigrams = zip_with(
        F.slice("words", 1, num_bigrams),
        F.slice("words", 2, num_bigrams),
        lambda first, second: concat_ws(" ", first, second),
    )
    return (
        df.withColumn("words", evaluate_once(words))
        .withColumn("shingles", evaluate_once(bigrams))
        .drop("text", "words")
    )


def _with_bands(
    windows_df: DataFrame, width: int, seeds: Sequence[Sequence[int]]
) -> DataFrame:
    """Explode to one row per MinHash ``band`` of the ``width`` shingles starting at ``at``."""
    hash_cols = [f"hash_{i}" for i in range(width)]
    last_index = size("shingles") - 1
    hashes = (
        xxhash64(get("shingles", least(col("at") + i, last_index))).alias(name)
        for i, name in enumerate(hash_cols)
    )

    def min_hash(band_row: int) -> Column:
        seed = col("seeds")[band_row]
        return least(*(xxhash64(col(name).bitwiseXOR(seed)) for name in hash_cols))

    return (
        windows_df.select("*", inline(array(struct(*hashes))))
        .withColumn("seeds", explode(lit(seeds)))
        .withColumn("band", xxhash64(*map(min_hash, range(len(seeds[0])))))
        .drop("seeds", *hash_cols)
    )


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], lsh_config: LshConfig
) -> tuple[DataFrame, list[list[int]]]:
    """Return the chunk index ``(band, license, wording, offset)`` and each band's hash seeds."""
    template_rows = [
        (name, text) for name, texts in templates.items() for text in texts
    ]
    templates_df = _with_shingles(
        create_literal_df(spark, template_rows, "license string, text string")
    )
    last_start = greatest(size("shingles") - lsh_config.piece, lit(0))
    chunk_starts = array_union(
        sequence(lit(0), last_start, lit(lsh_config.piece)), array(last_start)
    )
    chunks_df = templates_df.withColumn("at", explode(chunk_starts))
    chunk_shingles = array_distinct(
        F.slice("shingles", col("at") + 1, lsh_config.piece)
    )
    min_chunk_size, total_shingles = chunks_df.agg(
        F.min(size(chunk_shingles)), F.sum(size("shingles"))
    ).first()
    if not min_chunk_size:
        raise ValueError("there must be templates, each of at least two words")
    num_bands = lsh_config.bands(min_chunk_size)
    if num_bands * total_shingles * _BYTES_PER_SHINGLE > MAX_INDEX_BYTES:
        raise ValueError(
            "the templates are too long to broadcast: use their telling passages"
        )
    rng = random.Random(0)
    seeds = [
        [rng.getrandbits(63) for _ in range(lsh_config.rows_per_band)]
        for _ in range(num_bands)
    ]
    index_df = _with_bands(chunks_df, lsh_config.piece, seeds)
    return (
        index_df.selectExpr("band", "license", "shingles AS wording", "at AS offset"),
        seeds,
    )


def _verify_candidates(
    candidates_df: DataFrame, min_containment: float, stride: int
) -> DataFrame:
    """Return distinct matches that meet ``min_containment``, with their shared shingles' span."""
    template_length = size("wording")
    padding = ceil(template_length * (1 - min_containment)).cast("int") + stride
    span_start = greatest(col("at") - col("offset") - padding, lit(0))
    span = F.slice("shingles", span_start + 1, template_length + 2 * padding)
    shared_shingles = array_intersect(span, "wording")

    def shingle_position(index: int) -> Column:
        return (
            span_start
            + array_position(span, try_element_at(shared_shingles, lit(index)))
            - 1
        )

    return (
        candidates_df.select(
            "id",
            (size(shared_shingles) / size(array_distinct("wording"))).alias(
                "containment"
            ),
            template_length.alias("length"),
            "license",
            shingle_position(1).alias("first"),
            shingle_position(-1).alias("last"),
        )
        .where(col("containment") >= min_containment)
        .distinct()
    )


def _resolve_overlapping_matches(matches_df: DataFrame) -> DataFrame:
    """Keep the matches that rank highest at more than half of the positions they cover."""
    rank_key = struct("containment", "length", "license", "first", "last")
    span_length = col("best.last") - col("best.first") + 1
    return (
        matches_df.withColumn("place", explode(sequence("first", "last")))
        .groupBy("id", "place")
        .agg(F.max(rank_key).alias("best"))
        .groupBy("id", "best")
        .count()
        .where(2 * col("count") > span_length)
        .select(
            "id",
            "best.license",
            "best.containment",
            col("best.first").alias("first_word"),
            (span_length + 1).alias("n_words"),
        )
    )
