import pytest
from pyspark.sql.functions import length

from tests.llm.support import query_duckdb, make_df, prose
from tests.support import assert_same_rows, get_physical_plan, rows
from waxledger.llm import queries, queries_sql
from waxledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from waxledger.runtime.scratch import materialize

LONG_TEXT = prose(1, 200_000)
DOCS = [
    (5, "a b"),
    (3, "ab"),
    (9, " a\tb\r\n"),
    (7, "a  b \x0b"),
    (1, "A b"),
    (2, "a b"),
    (10, None),
    (11, ""),
    (12, "\n"),
    (20, LONG_TEXT + "x"),
    (21, LONG_TEXT + "y"),
    (30, "twice"),
    (30, "twice"),
    (None, "twice"),
]
EXPECTED_ROWS = [
    (None, 30, 3, False),
    (1, 1, 1, True),
    (2, 2, 1, True),
    (3, 7, 4, False),
    (5, 7, 4, False),
    (7, 7, 4, True),
    (9, 7, 4, False),
    (10, 12, 3, False),
    (11, 12, 3, False),
    (12, 12, 3, True),
    (20, 20, 1, True),
    (21, 21, 1, True),
    (30, 30, 3, True),
    (30, 30, 3, True),
]


@pytest.mark.parametrize("digest", [sha256, length], ids=["sha256", "colliding digest"])
def test_keeps_longest_text_among_duplicates(spark, as_if_large, digest):
    result_df = find_exact_duplicates(make_df(spark, DOCS), digest=digest, salts=3)
    assert rows(result_df.drop("digest")) == EXPECTED_ROWS


def test_drop_preserves_columns_and_deduplicates_identical_rows(spark):
    docs = make_df(spark, DOCS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id") == [(1,), (2,), (7,), (12,), (20,), (21,), (30,)]


def test_rows_with_same_id_are_deduplicated_by_text(spark, as_if_large):
    originals = [(1, "old text"), (2, "n e w")]
    null_id_rows = [(None, "nameless"), (None, "other")]
    duplicates = [
        (2, "old text"),
        (2, "new"),
        (None, "oldtext"),
        (None, "other"),
        (3, "new"),
    ] * 2
    docs = make_df(spark, [*originals, *null_id_rows, *duplicates])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == [*null_id_rows, *originals]


def test_dropping_few_duplicates_avoids_extra_shuffle(spark):
    docs = materialize(make_df(spark, [(n, f"text {n % 40}") for n in range(50)]))
    deduped_df = drop_exact_duplicates(docs)
    assert rows(deduped_df, "doc_id") == [(n,) for n in range(40)]
    assert "hashpartitioning" not in get_physical_plan(deduped_df).toString()


def test_sample_corpus_matches_reference_sql(spark, sample_corpus):
    actual = queries.exact_duplicates(spark, sample_corpus).toArrow()
    assert_same_rows(actual, query_duckdb(sample_corpus, queries_sql.EXACT_DUPLICATES))
