import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_df
from tests.support import rows, settings
from waxledger.llm import queries
from waxledger.llm.mixing import apply_mix, plan_mix

DOC_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source": pa.string(),
        "words": pa.int64(),
        "quality": pa.float64(),
    }
)


def build_mix_plan(spark, docs, weights, **options):
    input_df = make_df(spark, docs, DOC_SCHEMA)
    return plan_mix(
        input_df, weights, size_col="words", quality_col="quality", **options
    )


def test_caps_targets_at_three_epochs_and_redistributes_excess(spark, as_if_large):
    # In code point order, Z, a, é and null get weights 1, 2, 3 and 1. Of 1,000 words, é is capped at 30.
    # That raises the target for a from 286 to 485, above its cap of 450, so the other two split 520.
    counts = {"Z": 60, "a": 15, "é": 1, None: 24}
    sources = [source for source, count in counts.items() for _ in range(count)]
    plan = build_mix_plan(
        spark, [(n, source, 10, 1.0) for n, source in enumerate(sources)], (1, 2, 3)
    )
    by_source = plan.groupBy("source_size", "target")
    assert rows(by_source.agg(F.sum("taken"), F.min("copies"), F.max("copies"))) == [
        (10, 30.0, 30, 3, 3),
        (150, 450.0, 450, 3, 3),
        (240, 260.0, 260, 1, 2),
        (600, 260.0, 260, 0, 1),
    ]


def test_sampling_is_weighted_by_quality(spark):
    docs = [(n, "web", 1, 9.0 if n % 2 else 1.0) for n in range(10_000)]
    sampled_df = build_mix_plan(spark, docs, {"web": 1}, budget_share=0.05).where(
        "copies = 1"
    )
    assert sampled_df.count() == 500
    assert sampled_df.where("doc_id % 2 = 1").count() == pytest.approx(448, abs=25)


def test_handles_edge_case_rows(spark):
    docs = [
        (1, "a", 4, 1.0),
        (1, "a", 4, 1.0),
        (None, "a", 4, 1.0),
        (2, "a", 4, None),
        (3, "a", 4, float("nan")),
        (4, "empty", None, 1.0),
        (5, "unweighted", 12, 1.0),
    ]
    plan = build_mix_plan(spark, docs, {"a": 1, "empty": 5})
    assert rows(plan, "doc_id", "target", "copies") == [
        (None, 32.0, 2),
        (1, 32.0, 2),
        (1, 32.0, 2),
        (2, 32.0, 1),
        (3, 32.0, 1),
        (4, 0.0, 0),
        (5, 0.0, 0),
    ]
    input_df = make_df(spark, docs, DOC_SCHEMA)
    mixed_df = apply_mix(input_df, plan)
    assert mixed_df.columns == input_df.columns
    assert [doc_id for (doc_id,) in rows(mixed_df, "doc_id")] == [
        None,
        None,
        1,
        1,
        1,
        1,
        2,
        3,
    ]


def test_sample_corpus_meets_targets_regardless_of_partitioning(spark, sample_corpus):
    plan = queries.source_mix(spark, sample_corpus)
    source_stats = (
        plan.groupBy("source_size", "target")
        .agg(F.sum("taken"), F.max("size"))
        .collect()
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        sum(row[0] for row in source_stats)
    )
    assert all(
        abs(sampled_size - target) <= max_size / 2
        for _, target, sampled_size, max_size in source_stats
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert rows(queries.source_mix(spark, sample_corpus)) == rows(plan)
