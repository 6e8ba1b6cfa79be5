"""Mix sources to target weights by upsampling small sources and downsampling large ones.

Each source is first repeated for as many full epochs as fit in its target. The remainder is filled
by Efraimidis-Spirakis weighted sampling without replacement: each document gets an exponential
random key divided by its quality weight, and the lowest keys are selected until the budget is met.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    log,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from waxledger.llm.corpus import null_to_empty
from waxledger.llm.prefix_sums import with_prefix_sums
from waxledger.operators.frames import total
from waxledger.operators.skew import join_skewed
from waxledger.runtime.scratch import materialize

SourceWeights = Mapping[str, float] | Sequence[float]

_SOURCE_KEY = ["is_unnamed", "source"]


def prose_weight(text: Column | str, word_count: Column) -> Column:
    """Return a cheap quality weight from 0 to 1 that decreases with punctuation per word."""
    punctuation_count = regexp_count(null_to_empty(text), lit(r"\p{Punct}"))
    return (word_count + 1) / (word_count + 1 + punctuation_count)


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    quality_col: str | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row's id, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a
    sequence assigned round-robin to the sources in code point order. The budget is ``budget_share``
    of the total size. Each target is capped at ``max_epochs`` times the source size, and the excess
    is redistributed to the other sources by weight. Documents are never split, so a source misses
    its target by at most half a document. Sampling keys are hashes of ``seed`` and the id, so the
    result is deterministic across reruns and task retries.

    Null sources are treated as one source that sorts last. A null or negative size counts as 0.
    Documents with null or non-positive quality are sampled last. Rows with a duplicate id get the
    same key and sort next to each other. Empty input produces empty output.
    """
    quality = col(quality_col).cast("double") if quality_col else lit(1.0)
    uniform = (shiftrightunsigned(xxhash64(lit(seed), id_col), 11) + 1) / float(2**53)
    is_valid_quality = (quality > 0) & ~isnan(quality)
    keyed_df = materialize(
        docs.select(
            isnull(source_col).alias("is_unnamed"),
            null_to_empty(col(source_col).cast("string")).alias("source"),
            when(is_valid_quality, -log(uniform) / quality)
            .otherwise(float("inf"))
            .alias("key"),
            col(id_col).alias("id"),
            greatest(col(size_col).cast("bigint"), lit(0)).alias("size"),
        )
    )
    sources_df = _with_targets(
        _compute_source_weights(keyed_df, weights), budget_share, max_epochs
    )
    offsets_df = with_prefix_sums(
        keyed_df, [*_SOURCE_KEY, "key", "id", "size"], {"start": "size"}
    )

    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_epochs * col("source_size")
    is_sampled = col("start") - col("source_start") + col("size") / 2 < remainder
    copies = full_epochs + is_sampled.cast("bigint")
    return join_skewed(offsets_df, sources_df, _SOURCE_KEY, sized_by=keyed_df).select(
        col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """Replicate each row by its ``copies`` in ``plan``, using the maximum for duplicate ids."""
    copies_df = (
        plan.where("copies > 0").groupBy(id_col).agg(F.max("copies").alias("copies"))
    )
    repeated_ids_df = copies_df.select(id_col, explode(sequence(lit(1), "copies")))
    join_condition = col(f"doc.`{id_col}`").eqNullSafe(col(f"repeat.`{id_col}`"))
    return (
        docs.alias("doc")
        .join(repeated_ids_df.alias("repeat"), join_condition)
        .select("doc.*")
    )


def _compute_source_weights(keyed_df: DataFrame, weights: SourceWeights) -> DataFrame:
    """Return each source's total size, weight and start offset in the global document order."""
    sizes_df = keyed_df.groupBy(*_SOURCE_KEY).agg(
        F.sum("size").alias("source_size"), lit(1).alias("one")
    )
    sources_df = with_prefix_sums(
        sizes_df, _SOURCE_KEY, {"source_start": "source_size", "place": "one"}
    )
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        weight_by_source = create_map(
            *map(lit, chain(*zip(weights, map(float, weight_values))))
        )
        weight = when(~col("is_unnamed"), try_element_at(weight_by_source, "source"))
    else:
        weight = lit(list(map(float, weight_values)))[
            (col("place") % len(weight_values)).cast("int")
        ]
    weight = coalesce(weight, lit(0.0)).alias("weight")
    return materialize(
        sources_df.select(*_SOURCE_KEY, "source_size", "source_start", weight)
    )


def _with_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: uncapped sources split the remaining budget by weight."""
    cap = col("source_size") * float(max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = cap < col("weight") * size_per_weight
        total_size, capped_size, uncapped_weight = sources_df.agg(
            total("source_size"),
            total(when(is_capped, cap)),
            total(when(~is_capped, col("weight"))),
        ).first()
        next_size_per_weight = (
            (budget_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            return sources_df.withColumn(
                "target", least(cap, col("weight") * size_per_weight)
            )
        size_per_weight = next_size_per_weight
