"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its known n-grams, using the longest
n-gram length that has a match. A text is assigned the language with the highest total score. Words
are lowercased runs of Unicode letters and marks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    regexp_extract_all,
    sequence,
    when,
)

from waxledger.llm.batches import (
    EncodedWords,
    to_code_points,
    lengths_to_offsets,
    text_chunk_slices,
)
from waxledger.operators.skew import join_skewed
from waxledger.runtime.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_WORD_FEATURE_KIND = 0
# Smoothing: a feature unseen in a language is assigned this fraction of the minimum frequency.
_UNSEEN_DISCOUNT = 0.1


@dataclass(frozen=True)
class _FeatureTable:
    """Features of one kind, and their log frequencies with one column per language."""

    features: pa.Array
    scores: np.ndarray

    def add_scores(
        self, features: pa.Array, word_indices: np.ndarray, means: np.ndarray
    ) -> np.ndarray:
        """Add the mean score of each word's known features to its row of ``means``, in place.

        Returns a boolean mask of the words with no known features.
        """
        rows = pc.index_in(features, value_set=self.features).fill_null(-1).to_numpy()
        rows, word_indices = rows[rows >= 0], word_indices[rows >= 0]
        known_counts = np.bincount(word_indices, minlength=len(means))
        means += (
            _sum_scores_by_group(word_indices, self.scores, rows, len(means))
            / np.maximum(known_counts, 1)[:, None]
        )
        return known_counts == 0


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model, with languages sorted by descending training word count.

    ``tables[0]`` holds the words and ``tables[n]`` the character n-grams.
    """

    languages: tuple[str, ...]
    tables: tuple[_FeatureTable, ...]

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the whole text's predicted ``lang`` and a 0-1 confidence ``score``.

        Returns ``und`` with a score of 0 if the text is null or has no letters, or if the model has
        no languages. Ties go to the language with the most training words.
        """

        @arrow_udf("lang string, score double")
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    self._identify(texts[span]) for span in text_chunk_slices(texts)
                )

        return identify(text)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        words = _tokenize_words(texts)
        totals = _sum_scores_by_group(
            words.owners, self._word_scores(words.distinct), words.codes, len(texts)
        )
        # Words in a text are not independent, so divide by sqrt(word count) to limit overconfidence.
        logits = totals / np.sqrt(np.maximum(words.counts, 1))[:, None]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        probs = (
            exp_logits
            / exp_logits.sum(axis=1, keepdims=True)
            * (words.counts > 0)[:, None]
        )
        probs = np.column_stack([np.zeros(len(texts)), probs])
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(probs.max(axis=1))], ["lang", "score"]
        )

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        is_unscored = self.tables[_WORD_FEATURE_KIND].add_scores(
            words, np.arange(len(words)), scores
        )
        for length in range(len(self.tables) - 1, 0, -1):
            (unscored,) = np.nonzero(is_unscored)
            ngrams, word_indices = _build_padded_ngrams(words.take(unscored), length)
            is_unscored &= self.tables[length].add_scores(
                ngrams, unscored[word_indices], scores
            )
        return scores


def fit_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    longest_gram: int = 4,
    min_frequency: float = 1e-5,
    max_scores: int = 20_000_000,
) -> LanguageModel:
    """Fit a model on the word and n-gram counts of all documents with a language label.

    Each language keeps the features whose relative frequency, among its words or its n-grams of the
    same length, is at least ``min_frequency``. This caps it at ``1 / min_frequency`` features of
    each kind, regardless of corpus size. Raises ``ValueError`` if languages times features still
    exceeds ``max_scores``. Rows with no language or no letters are ignored, and duplicate rows are
    counted each time.
    """
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"), col(text_col).alias("text")
    ).dropna()
    with scratch_scope(docs.sparkSession):
        frequent_features = materialize(
            _count_frequent_features(labelled, longest_gram, min_frequency)
        )
        n_languages, n_features = frequent_features.agg(
            count_distinct("lang"), count_distinct("kind", "feature")
        ).first()
        if n_languages * n_features > max_scores:
            raise ValueError(
                f"{n_languages} languages are too many for this min_frequency"
            )
        feature_counts = frequent_features.toArrow()

    sorted_words = feature_counts.filter(
        pc.field("kind") == _WORD_FEATURE_KIND
    ).sort_by([("total", "descending"), ("lang", "ascending")])
    languages = sorted_words["lang"].unique()
    unseen_score = np.log(min_frequency * _UNSEEN_DISCOUNT)
    tables = (
        _build_feature_table(feature_counts, kind, languages, unseen_score)
        for kind in range(longest_gram + 1)
    )
    return LanguageModel(tuple(languages.to_pylist()), tuple(tables))


def _count_frequent_features(
    labelled: DataFrame, longest_gram: int, min_frequency: float
) -> DataFrame:
    """Return ``(lang, kind, feature, count, total)`` for the frequent words and n-grams."""
    words = materialize(
        labelled.mapInArrow(_count_words, "lang string, feature string, count bigint")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
    )
    ngrams = materialize(
        words.selectExpr("lang", "count", "concat(' ', feature, ' ') AS padded")
        .withColumn("kind", explode(sequence(lit(1), lit(longest_gram))))
        .withColumn("feature", explode(_extract_ngrams("padded", "kind", longest_gram)))
        .groupBy("lang", "kind", "feature")
        .agg(F.sum("count").alias("count"))
    )
    features = ngrams.unionByName(words.withColumn("kind", lit(_WORD_FEATURE_KIND)))
    totals = materialize(
        features.groupBy("lang", "kind").agg(F.sum("count").alias("total"))
    )
    with_totals = join_skewed(features, totals, ["lang", "kind"])
    return with_totals.where(col("count") >= col("total") * min_frequency)


def _extract_ngrams(text_col: str, length_col: str, max_length: int) -> Column:
    """Extract n-grams with a regex lookahead, which unlike ``substring`` is linear in word length."""
    by_length = (
        when(
            col(length_col) == n,
            regexp_extract_all(text_col, lit(rf"(?=([^\p{{Cs}}]{{{n}}}))")),
        )
        for n in range(1, max_length + 1)
    )
    return coalesce(*by_length)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in text_chunk_slices(batch["text"]):
            words = _tokenize_words(batch["text"][span])
            langs = batch["lang"][span].dictionary_encode()
            keys = (
                words.codes * np.int64(len(langs))
                + langs.indices.to_numpy()[words.owners]
            )
            keys, counts = np.unique(keys, return_counts=True)
            word_codes, lang_codes = np.divmod(keys, len(langs))
            columns = [
                langs.dictionary.take(lang_codes),
                words.distinct.take(word_codes),
                pa.array(counts),
            ]
            yield pa.record_batch(columns, names=["lang", "feature", "count"])


def _tokenize_words(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercase words.

    Splits on whitespace first, so the expensive letter regex runs only once per distinct token.
    """
    tokens = EncodedWords.of(texts)
    letter_runs = pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pM]+")
    token_words = EncodedWords.from_lists(
        letter_runs, pc.match_substring_regex(letter_runs.values, r"\pL")
    )
    codes = tokens.expand(
        pa.ListArray.from_arrays(token_words.offsets, token_words.codes)
    )
    return EncodedWords(
        token_words.distinct, codes.values.to_numpy(), codes.offsets.to_numpy()
    )


def _build_padded_ngrams(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-grams of the space-padded words, and the word index of each n-gram."""
    padded = pc.binary_join_element_wise("", words, "", " ")
    sizes = pc.utf8_length(padded).to_numpy()
    word_indices = np.repeat(np.arange(len(words)), sizes)
    (starts,) = np.nonzero(
        np.arange(len(word_indices)) + length
        <= lengths_to_offsets(sizes)[1:][word_indices]
    )
    return (
        _to_lookup_keys(to_code_points(padded)[starts[:, None] + np.arange(length)]),
        word_indices[starts],
    )


def _to_lookup_keys(ngrams: np.ndarray) -> pa.Array:
    """Pack each row of code points into a fixed-size binary key for Arrow lookups."""
    key_type = pa.binary(ngrams.itemsize * ngrams.shape[1])
    return pa.Array.from_buffers(
        key_type, len(ngrams), [None, pa.py_buffer(ngrams.tobytes())]
    )


def _build_feature_table(
    feature_counts: pa.Table, kind: int, languages: pa.Array, unseen_score: float
) -> _FeatureTable:
    kind_counts = feature_counts.filter(
        (pc.field("kind") == kind) & pc.field("lang").isin(languages)
    )
    features = kind_counts["feature"].unique()
    rows = pc.index_in(kind_counts["feature"], features)
    columns = pc.index_in(kind_counts["lang"], languages)
    scores = np.full((len(features), len(languages)), unseen_score, np.float32)
    frequencies = kind_counts["count"].to_numpy() / kind_counts["total"].to_numpy()
    scores[rows.to_numpy(), columns.to_numpy()] = np.log(frequencies)
    if kind != _WORD_FEATURE_KIND:
        features = _to_lookup_keys(to_code_points(features).reshape(-1, kind))
    return _FeatureTable(features, scores)


def _sum_scores_by_group(
    group_ids: np.ndarray, scores: np.ndarray, rows: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum ``scores[rows]`` by ``group_ids``, returning one row per group and column per language."""
    sums = np.zeros((n_groups, scores.shape[1]))
    for lang_idx, column in enumerate(scores.T):
        sums[:, lang_idx] = np.bincount(group_ids, column[rows], n_groups)
    return sums
