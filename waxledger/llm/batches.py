"""Helpers for processing Arrow batches of text in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES_PER_CHUNK = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_slices(weights: pa.Array, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose weight exceeds ``limit`` by at most their last row."""
    chunk_ids = lengths_to_offsets(weights.fill_null(0).to_numpy())[:-1] // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(chunk_ids)]))


def text_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return chunk_slices(pc.binary_length(texts), TEXT_BYTES_PER_CHUNK)


def to_code_points(texts: pa.Array) -> np.ndarray:
    """Return the code points of all texts, concatenated into one array."""
    joined = "".join(texts.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class EncodedWords:
    """Texts split on ASCII whitespace and dictionary-encoded, so each word is processed only once.

    Text ``i`` consists of the ``distinct`` words at indices ``codes[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        return cls.from_lists(word_lists, pc.not_equal(word_lists.values, ""))

    @classmethod
    def from_lists(
        cls, word_lists: pa.ListArray, is_word: pa.BooleanArray
    ) -> EncodedWords:
        """Build from pre-split texts, keeping the elements selected by the ``is_word`` mask."""
        encoded = word_lists.values.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
            word_lists.offsets.to_numpy()
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each element of ``codes`` belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def expand(self, lists_by_word: pa.ListArray) -> pa.ListArray:
        """Given one list per ``distinct`` word, concatenate the lists for each text in word order."""
        ordered_lists = lists_by_word.take(self.codes)
        return pa.ListArray.from_arrays(
            ordered_lists.offsets.take(self.offsets), ordered_lists.values
        )
