"""Compression-based text quality classifier.

One Zstandard dictionary is trained per class (good and bad) from labelled examples. A text's
*margin* is the number of bytes the good dictionary saves over the bad one, per byte of text. A
logistic regression, fitted on out-of-fold margins, converts the margin to a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from waxledger.llm.corpus import null_to_empty
from waxledger.operators.frames import union_all
from waxledger.runtime.scratch import materialize, scratch_scope

BAD, GOOD = 0, 1

# Compress in frames, since a long text's own history would soon outweigh any dictionary.
_FRAME_BYTES = 512
_COMPRESSION_LEVEL = 3
# Smooth each margin with this many pseudo-bytes at the mean margin, which stabilizes the score of
# texts that are too short to compress.
_PRIOR_BYTES = 96
_NUM_FOLDS = 4
_L2_PENALTY = 0.01
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityModel:
    dictionaries: tuple[bytes, bytes]
    typical_margin: float
    slope: float
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good.

        Null and empty texts are scored at ``typical_margin``.
        """

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            encoded = (text.as_py() or b"" for text in texts.cast(pa.binary()))
            margins = _compute_smoothed_margins(
                *_compute_compression_savings(self.dictionaries, encoded),
                self.typical_margin,
            )
            return pa.array(_sigmoid(self.slope * margins + self.intercept))

        return score(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    examples_per_class: int = 2_000,
    example_bytes: int = 4_096,
    dictionary_bytes: int = 32_768,
) -> QualityModel:
    """Fit a model on the documents that ``labels`` marks as good (1) or bad (0).

    The training sample is bounded: ``examples_per_class`` documents are selected by id hash, and
    each contributes up to ``example_bytes`` from a hash-derived offset. Class priors are computed
    over all labels. Other label values, including null, and ids with conflicting labels are
    ignored. If either class has no examples, the model predicts a constant: the smoothed fraction
    of good labels.
    """
    texts_df = docs.select(
        col(id_col).alias("id"), null_to_empty(text_col).cast("binary").alias("text")
    )
    labels_df = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    with scratch_scope(docs.sparkSession):
        class_counts, examples = _sample(
            texts_df, labels_df, examples_per_class, example_bytes
        )
    if not all(examples):
        prior_odds = (class_counts[GOOD] + 1) / (class_counts[BAD] + 1)
        return QualityModel((b"", b""), 0.0, 0.0, float(np.log(prior_odds)))

    # Use equal-sized dictionaries so the minority class is not penalized for having less data.
    dict_size = min(
        dictionary_bytes, *(sum(map(len, class_texts)) // 2 for class_texts in examples)
    )
    savings, lengths, is_good = _cross_fitted_savings(examples, dict_size)
    weights = np.array(
        [count / len(class_texts) for count, class_texts in zip(class_counts, examples)]
    )[is_good]
    mean_margin = float(np.average(savings / np.maximum(lengths, 1), weights=weights))
    coefficients = _fit_logistic_regression(
        _compute_smoothed_margins(savings, lengths, mean_margin),
        is_good,
        weights / weights.mean(),
    )
    return QualityModel(
        _build_dictionaries(examples, dict_size), mean_margin, *coefficients
    )


def _sample(
    texts_df: DataFrame,
    labels_df: DataFrame,
    examples_per_class: int,
    example_bytes: int,
) -> tuple[list[int], list[list[bytes]]]:
    """Return the document count and the sampled examples for each class."""
    labelled_df = materialize(
        labels_df.where(col("label").isin(BAD, GOOD))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .join(texts_df, "id", "left_semi")
        .select("id", "label", xxhash64("id").alias("lot"))
    )
    class_counts = dict(labelled_df.groupBy("label").count().collect())
    sampled_df = union_all(
        labelled_df.where(col("label") == label)
        .orderBy("lot")
        .limit(examples_per_class)
        for label in (BAD, GOOD)
    )
    # The per-class limits above bound the size of both the broadcast and the collect.
    start = pmod("lot", greatest(length("text") - example_bytes, lit(0)) + 1).cast(
        "int"
    )
    example_rows = sorted(
        texts_df.join(broadcast(sampled_df), "id")
        .groupBy("lot", "label")
        .agg(F.min(substring("text", start + 1, example_bytes)).alias("text"))
        .collect()
    )
    return (
        [class_counts.get(label, 0) for label in (BAD, GOOD)],
        [
            [bytes(row.text) for row in example_rows if row.label == label]
            for label in (BAD, GOOD)
        ],
    )


def _cross_fitted_savings(
    examples: Sequence[list[bytes]], dict_size: int
) -> np.ndarray:
    """Return the out-of-fold bytes saved, the length and the label of each example."""
    fold_results = []
    for fold in range(_NUM_FOLDS):
        train_examples = [
            [text for i, text in enumerate(class_texts) if i % _NUM_FOLDS != fold]
            for class_texts in examples
        ]
        dictionaries = _build_dictionaries(train_examples, dict_size)
        for label, class_texts in enumerate(examples):
            savings, lengths = _compute_compression_savings(
                dictionaries, class_texts[fold::_NUM_FOLDS]
            )
            fold_results.append([savings, lengths, np.full(len(savings), label)])
    return np.concatenate(fold_results, axis=1)


def _build_dictionaries(
    examples: Sequence[list[bytes]], dict_size: int
) -> tuple[bytes, bytes]:
    def build_dictionary(texts: list[bytes]) -> bytes:
        frames = [frame for text in texts for frame in _split_into_frames(text)]
        try:
            return zstandard.train_dictionary(
                dict_size, frames, k=64, d=6, level=_COMPRESSION_LEVEL
            ).as_bytes()
        except zstandard.ZstdError:
            # Too little data to train on, so fall back to using the raw text as the dictionary.
            return b"".join(frames)[:dict_size]

    return build_dictionary(examples[BAD]), build_dictionary(examples[GOOD])


def _split_into_frames(text: bytes) -> list[bytes]:
    return [
        text[start : start + _FRAME_BYTES]
        for start in range(0, len(text), _FRAME_BYTES)
    ]


def _compute_compression_savings(
    dictionaries: Sequence[bytes], texts: Iterable[bytes]
) -> np.ndarray:
    """Return a 2 x N array: bytes the good dictionary saves over the bad one, and text lengths."""
    compress_bad, compress_good = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for dictionary in dictionaries
    )
    savings_and_lengths = [
        (
            sum(
                len(compress_bad(frame)) - len(compress_good(frame))
                for frame in _split_into_frames(text)
            ),
            len(text),
        )
        for text in texts
    ]
    return np.array(savings_and_lengths, np.int64).reshape(-1, 2).T


def _compute_smoothed_margins(
    savings: np.ndarray, lengths: np.ndarray, prior_margin: float
) -> np.ndarray:
    return (savings + _PRIOR_BYTES * prior_margin) / (lengths + _PRIOR_BYTES)


def _fit_logistic_regression(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept with Newton's method.

    A small L2 penalty keeps the coefficients finite when the classes are separable.
    """
    mean, std = x.mean(), x.std() or 1.0
    features = np.column_stack([(x - mean) / std, np.ones_like(x)])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (y - probabilities)) - _L2_PENALTY * coefficients
        )
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0] / std), float(
        coefficients[1] - coefficients[0] * mean / std
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2
