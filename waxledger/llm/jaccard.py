"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Sets that share a prefix signature form a *candidate group* (the ``crowd`` column). Two members are
a candidate pair if they pass the positional filter, an upper bound on their overlap (``reach``).
Every candidate pair is verified against the two sets. Equivalent documents, such as exact
duplicates, are collapsed into one representative and processed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    least,
    struct,
    xxhash64,
)

from waxledger.llm.batches import chunk_slices
from waxledger.llm.corpus import drop_ids
from waxledger.llm.prefix_signatures import compute_signatures
from waxledger.llm.shingle_sets import shingle_sets
from waxledger.operators.connectivity import label_components
from waxledger.operators.skew import join_skewed, join_tiled
from waxledger.runtime.scratch import materialize, materialize_and_cleanup

_POSTING_COLUMNS = ("signature", "reach", "id", "size", "unshared")
_TOKENS_PER_CHUNK = 100_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Match documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Shingles with a document frequency up to ``class_limits[0]`` are indexed individually, those up
    to ``class_limits[1]`` in pairs, and so on. The limits affect performance, never the result.
    """

    width: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = (16, 1024)

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def is_reached(self, overlap: Column, size_sum: Column) -> Column:
        """Return whether two sets meet the Jaccard threshold, using integer arithmetic."""
        return (
            overlap * self.ratio.denominator
            >= (size_sum - overlap) * self.ratio.numerator
        )


class SimilarityJoinResult(NamedTuple):
    """Similarity join output. Pairs of equivalent documents are omitted; ``members`` implies them.

    ``pairs`` is ``(a, b, similarity)`` for representatives ``a < b``. ``members`` has each row's
    id, ``n_shingles``, ``representative`` and ``n_links``, the number of documents it matches.
    """

    pairs: DataFrame
    members: DataFrame


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the lowest id in its component.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width
    becomes a single shingle, and long texts are not truncated. Rows with null or blank text, or a
    null id, match nothing. Rows with the same id share their matches. Empty input produces empty
    output.

    Large near-duplicate clusters are not expanded into all pairs. Each member of a candidate group
    is first verified against a single pivot, which connects nearly all of such a cluster. A second
    pass then verifies every candidate pair that could merge two connected components.
    """

    def assign_components() -> DataFrame:
        join = _SimilarityJoin.of(docs, similarity, id_col, text_col)
        pivot_edges = join.verified(join.crowds.select("id", "pivot"))
        components = _find_connected_components(pivot_edges)
        cross_edges = join.verified(join.candidates_across(components))
        if not cross_edges.isEmpty():
            components = _find_connected_components(
                pivot_edges.unionByName(cross_edges)
            )
        doc_components = join.for_every_document(components)
        component_id = coalesce("component", "representative").alias("component_id")
        return doc_components.select(
            col("id").alias(id_col), "n_shingles", component_id
        )

    return materialize_and_cleanup(docs.sparkSession, assign_components)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the lowest-id document of each group from ``near_duplicate_groups``, with all columns.

    Rows that share an id are all kept if any of them has the lowest id in its group.
    """
    groups = near_duplicate_groups(docs, similarity, id_col=id_col, text_col=text_col)
    is_lowest_id = col(id_col).eqNullSafe(col("component_id"))
    dedup_flags = groups.groupBy(id_col).agg(bool_or(is_lowest_id)).toDF("id", "kept")
    return drop_ids(
        docs, materialize(dedup_flags.where("NOT kept").select("id")).toDF(id_col)
    )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarityJoinResult:
    """Return all matching pairs, handling edge cases as in ``near_duplicate_groups``.

    Distinct near-duplicates of one text all match each other, so output size and cost are quadratic
    in the size of such a cluster. A tiled join distributes that work. For deduplication,
    ``near_duplicate_groups`` is sufficient.
    """
    join = _SimilarityJoin.of(docs, similarity, id_col, text_col)
    pairs = join.verified(join.candidates(join.crowds, join.crowds))
    directed_edges = pairs.selectExpr("stack(2, a, b, b, a) AS (id, other)")
    neighbor_counts = (
        join_skewed(
            directed_edges,
            join.representatives.selectExpr("id AS other", "copies"),
            "other",
        )
        .groupBy("id")
        .agg(F.sum("copies").alias("partners"))
    )
    n_links = expr("coalesce(partners, 0) + coalesce(copies, 1) - 1 AS n_links")
    members = join.for_every_document(neighbor_counts)
    return SimilarityJoinResult(
        pairs,
        members.select(
            col("id").alias(id_col), "n_shingles", "representative", n_links
        ),
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    similarity: SimilarityConfig
    sets: DataFrame
    representatives: DataFrame
    crowds: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
    ) -> _SimilarityJoin:
        texts = docs.select(
            col(id_col).cast("bigint").alias("id"), col(text_col).alias("text")
        )
        limits = similarity.class_limits
        sets = materialize_and_cleanup(
            docs.sparkSession,
            partial(shingle_sets, texts, similarity.width, similarity.ratio, limits),
        )
        representatives = materialize(
            sets.where(col("twin").isNotNull())
            .groupBy("twin", "size", "tokens", "class_ends")
            .agg(F.min("id").alias("id"), count("*").alias("copies"))
        )
        return cls(
            similarity,
            sets,
            representatives,
            _build_candidate_groups(representatives, similarity),
        )

    def candidates(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return left/right id pairs that share a candidate group and pass the positional filter."""
        joined = join_tiled(
            left.select("crowd", "id", "size", "reach"),
            right.selectExpr(
                "crowd", "id AS other", "size AS other_size", "reach AS other_reach"
            ),
            "crowd",
        )
        max_overlap = least("reach", "other_reach")
        size_sum = col("size") + col("other_size")
        return joined.where(self.similarity.is_reached(max_overlap, size_sum)).select(
            "id", "other"
        )

    def candidates_across(self, components: DataFrame) -> DataFrame:
        """Return candidate pairs with at least one id outside their group's largest component."""
        with_components = materialize(
            self.crowds.join(components, "id", "left").withColumn(
                "component", coalesce("component", "id")
            )
        )
        multi_component_groups = materialize(
            with_components.groupBy("crowd", "component")
            .count()
            .groupBy("crowd")
            .agg(
                F.max(struct("count", "component")).alias("main"),
                count("*").alias("parts"),
            )
            .where("parts > 1")
        )
        members = materialize(
            join_skewed(with_components, multi_component_groups, "crowd")
        )
        return self.candidates(members, members.where("component != main.component"))

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return ``(a, b, similarity)`` for the candidate pairs that meet the threshold."""
        pairs = materialize(
            candidates.selectExpr("least(*) AS a", "greatest(*) AS b")
            .where("a != b")
            .distinct()
        )
        with_sets = pairs
        for side in "ab":
            sets = self.representatives.selectExpr(
                f"id AS {side}", f"size AS size_{side}", f"tokens AS tokens_{side}"
            )
            with_sets = join_skewed(
                with_sets, sets, side, sized_by=pairs, spread_by=["a", "b"]
            )
        overlap = F.size(array_intersect("tokens_a", "tokens_b")).cast("bigint")
        size_sum = col("size_a") + col("size_b")
        return materialize(
            with_sets.where(self.similarity.is_reached(overlap, size_sum)).select(
                "a", "b", (overlap / (size_sum - overlap)).alias("similarity")
            )
        )

    def for_every_document(self, results: DataFrame) -> DataFrame:
        """Join ``results``, keyed by representative ``id``, back to every document."""
        representative_results = materialize(
            self.representatives.select("twin", "id", "copies")
            .join(results, "id", "left")
            .withColumnRenamed("id", "representative")
        )
        docs = self.sets.select("id", col("size").alias("n_shingles"), "twin")
        represented = join_skewed(
            docs.where(col("twin").isNotNull()), representative_results, "twin"
        )
        singletons = docs.where(col("twin").isNull()).withColumn(
            "representative", col("id")
        )
        return represented.unionByName(singletons, allowMissingColumns=True)


def _build_candidate_groups(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(crowd, id, size, reach, pivot)`` for members that could match within their group.

    Signatures with identical members are merged into one candidate group, so a pair is not
    generated once per shared signature. The pivot is the member with the fewest unshared shingles.
    """
    schema = ", ".join(f"{name} bigint" for name in _POSTING_COLUMNS)
    inverted_index = materialize(
        representatives.mapInArrow(
            partial(_generate_postings, threshold=similarity.ratio), schema
        )
    )
    shared_signatures = materialize(
        inverted_index.groupBy("signature")
        .agg(
            count("*").alias("members"),
            bit_xor(xxhash64("id")).alias("crowd"),
            F.min(struct("unshared", "id"))["id"].alias("pivot"),
            F.min("size").alias("smallest"),
        )
        .where("members > 1")
    )
    return materialize(
        join_skewed(inverted_index, shared_signatures, "signature")
        .where(similarity.is_reached(col("reach"), col("size") + col("smallest")))
        .groupBy("crowd", "id", "size")
        .agg(F.max("reach").alias("reach"), F.min("pivot").alias("pivot"))
    )


def _generate_postings(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = batch.select(["id", "size", "tokens", "class_ends"])
        for span in chunk_slices(
            pc.list_value_length(sets["tokens"]), _TOKENS_PER_CHUNK
        ):
            postings = [
                (signature, max_overlap, doc_id, size, size - len(tokens))
                for doc_id, size, tokens, class_ends in zip(
                    *sets[span].to_pydict().values()
                )
                for signature, max_overlap in compute_signatures(
                    size, tokens, class_ends, threshold
                ).items()
            ]
            yield pa.record_batch(list(zip(*postings)), names=_POSTING_COLUMNS)


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every vertex, labelling each component with its lowest id."""
    labels = label_components(edges.select("a", "b"))
    min_ids = materialize(
        labels.groupBy("label").agg(F.min("member").alias("component"))
    )
    return materialize(
        join_skewed(labels, min_ids, "label").selectExpr("member AS id", "component")
    )
