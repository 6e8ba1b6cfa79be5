import math
import re
from collections import Counter

import pytest

from tests.llm.support import make_df, prose, read_rows
from tests.support import rows
from waxledger.llm import queries
from waxledger.llm.language import fit_language_model

# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ba ne ri so tu 𐐨a", "bb": "krö sz ne ith wy"}
TRAINING_DOCS = [
    (n, prose(n, 200 + 50 * (lang == "aa"), SYLLABLES[lang]), lang)
    for n, lang in enumerate(["aa", "bb"] * 3)
]


def detect_languages(spark, model, texts):
    predictions_df = make_df(spark, enumerate(texts)).withColumn(
        "found", model.identify("text")
    )
    return [
        tuple(prediction) for _, prediction in rows(predictions_df, "doc_id", "found")
    ]


def by_hand(text):
    """Predict the language with a plain Python reference implementation, one n-gram at a time."""

    def extract_features(word, order):
        return re.findall(f"(?=(.{{{order}}}))", f" {word} ") if order else [word]

    scores = dict.fromkeys(SYLLABLES, 0.0)
    words = text.split()
    counts = {
        (lang, order): Counter(
            feature
            for _, training_text, label in TRAINING_DOCS
            for word in training_text.split() * (label == lang)
            for feature in extract_features(word, order)
        )
        for lang in SYLLABLES
        for order in range(5)
    }
    for word in words:
        for order in (0, 4, 3, 2, 1):
            vocabulary = counts["aa", order] + counts["bb", order]
            known_features = [
                feature
                for feature in extract_features(word, order)
                if feature in vocabulary
            ]
            for lang in scores:
                lang_counts = counts[lang, order]
                log_probs = (
                    math.log(lang_counts[feature] / lang_counts.total() or 1e-6)
                    for feature in known_features
                )
                scores[lang] += sum(log_probs) / max(len(known_features), 1)
            if known_features:
                break
    best_lang = max(scores, key=scores.get)
    odds = (
        math.exp((score - scores[best_lang]) / math.sqrt(len(words)))
        for score in scores.values()
    )
    return best_lang, pytest.approx(1 / sum(odds), rel=1e-4)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "123", "cc"),
        (7, None, "aa"),
        (8, "", "bb"),
        (9, "unlabelled words", None),
    ]
    return fit_language_model(make_df(spark, [*TRAINING_DOCS, *edge_cases]))


def test_unseen_words_back_off_to_shorter_ngrams(spark, model):
    texts = [
        "ne",
        "nene ba",
        "batusorinebatuso",
        "wykröszithwysz",
        "xöx",
        "x𐐨ax ne",
        "xtx",
        "日本",
    ]
    assert detect_languages(spark, model, texts) == list(map(by_hand, texts))


def test_handles_edge_case_texts(spark, model):
    long_text = (
        prose(1, 500, SYLLABLES["aa"]) + " " + prose(2, 200_000, SYLLABLES["bb"])
    )
    texts = [None, "", "12 + 3 😀 ́", "KRÖ-WY, 42!", long_text, "tu" * 100_000]
    predictions = detect_languages(spark, model, texts)
    assert model.languages == ("aa", "bb")
    assert predictions[:3] == [("und", 0.0)] * 3
    assert [lang for lang, _ in predictions[3:]] == ["bb", "bb", "aa"]


def test_tie_prefers_language_with_more_training_data(spark):
    word = "same" * 50_000
    tied_model = fit_language_model(
        make_df(spark, [(1, word, "a"), (2, word, "z"), (2, word, "z")])
    )
    assert detect_languages(spark, tied_model, [word]) == [("z", 0.5)]


def test_predicts_undetermined_without_training_data(spark):
    assert detect_languages(
        spark, fit_language_model(make_df(spark, [])), ["word"]
    ) == [("und", 0.0)]


def test_rejects_model_exceeding_max_scores(spark):
    with pytest.raises(ValueError, match="too many"):
        fit_language_model(make_df(spark, TRAINING_DOCS), max_scores=100)


def test_accuracy_on_held_out_documents(spark, sample_corpus):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(sample_corpus, "documents")
    }
    predictions = (
        queries.document_languages(spark, sample_corpus).where("held_out").collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in predictions)
        >= 0.98 * len(predictions)
        > 0
    )
