import pytest

import corpus_pipeline
from tests.llm.support import make_df, prose, write_corpus
from tests.llm.test_quality import junk
from tests.support import rows
from waxledger.llm import queries
from waxledger.runtime.scratch import materialize

ORIGINAL_TEXT = prose(500, 300)
DOCS = [
    *((n, (prose if n % 4 else junk)(n, 100), "xx", "plenty") for n in range(60)),
    (100, ORIGINAL_TEXT, "xx", "plenty"),
    (101, ORIGINAL_TEXT + "\n", None, "plenty"),
    (102, ORIGINAL_TEXT + " bane", "xx", "plenty"),
    (103, prose(501, 100), "xx", "scarce"),
    (103, prose(501, 100), "xx", "scarce"),
    (104, None, None, None),
    (105, "", "xx", None),
    (None, prose(502, 100), "xx", None),
    (106, junk(503, 100_000), "xx", "plenty"),
]
LABEL_ROWS = [(n, int(n % 4 > 0)) for n in range(60)]


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    corpus_dir, docs = write_corpus(tmp_path, labels=LABEL_ROWS), make_df(spark, DOCS)
    columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir))
        ids_by_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])

    high_quality_ids = [n for n in range(60) if n % 4]
    assert ids_by_stage[0] == [
        None,
        *high_quality_ids,
        100,
        101,
        102,
        103,
        103,
        104,
        105,
    ]
    assert ids_by_stage[1] == [None, *high_quality_ids, 101, 102, 103, 104]
    assert ids_by_stage[2] == [None, *high_quality_ids, 101, 103, 104]
    assert (ids_by_stage[3].count(103), ids_by_stage[3].count(None)) == (3, 3)
    assert set(ids_by_stage[3]) < set(ids_by_stage[2])
    assert ids_by_stage[4] == ids_by_stage[3]
    assert set(rows(docs.where("n_tokens = 0"), "doc_id")) == {(104,)}


def test_pipeline_tokenizes_sample_corpus(spark, sample_data):
    encoded_df = corpus_pipeline.run(spark, str(sample_data / "sf0.001"))
    assert encoded_df.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
    valid_df = encoded_df.where("n_tokens > 0 AND n_tokens = size(token_ids)")
    assert valid_df.count() == encoded_df.count() > 0


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.archived_pages,
        queries.document_languages,
        queries.document_shards,
        queries.exact_duplicates,
        queries.license_notices,
        queries.near_duplicates,
        queries.quality_scores,
        queries.source_mix,
        queries.token_digests,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
