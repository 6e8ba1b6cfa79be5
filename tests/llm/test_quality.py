import pytest

from tests.llm.support import LABELS, make_df, prose, read_rows, write_corpus
from tests.support import rows
from waxledger.llm import queries
from waxledger.llm.quality import fit_quality_model


def junk(seed, words):
    """Generate synthetic low-quality text."""
    return prose(seed, words).upper().replace(" ", "### ")


@pytest.fixture(scope="module")
def sample_scores(spark, sample_corpus):
    return rows(queries.quality_scores(spark, sample_corpus))


def test_held_out_predictions_are_accurate_and_calibrated(sample_corpus, sample_scores):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_corpus, "labels")
    }
    test_rows = [
        (labels[doc_id], *rest)
        for doc_id, held_out, *rest in sample_scores
        if held_out and doc_id in labels
    ]
    for quality in (0, 1):
        predictions = [
            predicted for label, _, predicted in test_rows if label == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0
    assert (
        sum((label - score) ** 2 for label, score, _ in test_rows) / len(test_rows)
        < 0.02
    )


def test_scores_ignore_held_out_labels_and_metadata_columns(
    spark, sample_corpus, sample_scores, tmp_path
):
    held_out_ids = {doc_id for doc_id, held_out, *_ in sample_scores if held_out}
    flipped_labels = [
        (row["doc_id"], row["quality"] ^ (row["doc_id"] in held_out_ids))
        for row in read_rows(sample_corpus, "labels")
    ]
    text_only_docs = [
        (doc["doc_id"], doc["text"]) for doc in read_rows(sample_corpus, "documents")
    ]
    corpus_dir = write_corpus(tmp_path, text_only_docs, flipped_labels)
    assert rows(queries.quality_scores(spark, corpus_dir)) == sample_scores


def test_scores_full_text_and_handles_edge_case_rows(spark):
    examples = [(n, (prose if n % 2 else junk)(n, 150)) for n in range(60)]
    docs = make_df(
        spark, [*examples, examples[0], (70, None), (71, ""), (None, "no id")]
    )
    edge_case_labels = [
        (0, 0),
        (1, 0),
        (2, None),
        (3, 7),
        (70, 0),
        (71, 1),
        (99, 1),
        (None, 1),
    ]
    labels = make_df(
        spark, [*((n, n % 2) for n in range(60)), *edge_case_labels], LABELS
    )
    model = fit_quality_model(docs, labels, examples_per_class=25)

    texts = [
        prose(100, 80),
        junk(101, 80),
        prose(102, 2_000) + junk(103, 100_000),
        None,
        "",
    ]
    scored_df = make_df(spark, enumerate(texts)).withColumn(
        "score", model.score("text")
    )
    scores = [score for _, score in rows(scored_df, "doc_id", "score")]
    good_score, bad_score, bad_suffix_score, null_score, empty_score = scores
    assert good_score > 0.9 and max(bad_score, bad_suffix_score) < 0.1
    assert 0 <= null_score == empty_score <= 1


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = make_df(spark, [(1, prose(1, 50)), (2, junk(2, 50))])
    model = fit_quality_model(docs, make_df(spark, labels, LABELS))
    assert rows(docs.select(model.score("text"))) == [(pytest.approx(score),)] * 2


def test_fits_with_one_short_example_per_class(spark):
    docs = make_df(spark, [(1, "a"), (2, "")])
    model = fit_quality_model(docs, make_df(spark, [(1, 1), (2, 0)], LABELS))
    assert all(0 <= score <= 1 for (score,) in rows(docs.select(model.score("text"))))
