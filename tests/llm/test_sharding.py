from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import make_df, read_rows
from tests.support import rows, settings
from waxledger.llm import queries
from waxledger.llm.sharding import assign_shards, write_shards

DOC_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "bytes": pa.int64(), "family": pa.string()}
)


@pytest.fixture(autouse=True)
def several_ranges(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def collect_shard_assignments(spark, docs, n_shards, **options):
    input_df = make_df(spark, docs, DOC_SCHEMA).withColumn("shard", lit("replaced"))
    sharded_df = assign_shards(input_df, n_shards, size_col="bytes", **options)
    assert sorted(sharded_df.columns) == sorted([*input_df.columns, "slot"])
    return rows(sharded_df, "shard", "slot", "doc_id")


def test_assigns_rows_to_shards_by_midpoint_offset(spark):
    docs = [(None, 10), (1, 10), (1, 10), (2, None), (3, 25), (4, 15), (5, 20)]
    assert collect_shard_assignments(spark, docs, 3) == [
        (0, 0, None),
        (0, 1, 1),
        (0, 2, 1),
        (1, 0, 2),
        (1, 1, 3),
        (2, 0, 4),
        (2, 1, 5),
    ]


def test_oversized_row_leaves_empty_shards(spark):
    assert collect_shard_assignments(spark, [(1, 1), (2, 2**61), (3, 1)], 5) == [
        (0, 0, 1),
        (2, 0, 2),
        (4, 0, 3),
    ]


def test_colocates_small_groups_and_splits_large_groups(spark, as_if_large):
    docs = [
        (1, 30, None),
        (2, 10, "a"),
        (9, 4, "a"),
        *((n, 19, "b") for n in range(3, 7)),
    ]
    shard_by_id = {
        doc_id: shard
        for shard, _, doc_id in collect_shard_assignments(
            spark, docs, 3, group_col="family"
        )
    }
    assert shard_by_id == {1: 0, 2: 0, 9: 0, 3: 1, 4: 1, 5: 2, 6: 2}


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    docs = spark.range(100).selectExpr("id AS doc_id", "7 AS size")
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert ids == list(range(50, 100))


def test_sample_corpus_shards_are_balanced_with_contiguous_slots(spark, sample_corpus):
    assignments = queries.document_shards(spark, sample_corpus).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_rows(sample_corpus, "documents")
    }
    expected = {doc_id: (len(text) + 16, crc32(text)) for doc_id, text in texts.items()}
    assert {row.doc_id: (row.size, row.text_crc32) for row in assignments} == expected
    target_size = sum(row.size for row in assignments) / 40
    max_row_size = max(row.size for row in assignments)
    for shard in range(40):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - target_size) <= max_row_size
