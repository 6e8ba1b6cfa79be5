"""Encode text to token ids and decode it again, using a BPE model from a ``tokenizer.json`` file.

Each task splits its texts on whitespace and processes only the distinct pieces. The file's
normalizer and pre-tokenizer turn those into words, which are then tokenized with a trie. There is
no shuffle, and each task caches a bounded number of words regardless of the corpus vocabulary size.
Decoding is a lookup in the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat_ws,
    get,
    lit,
    make_valid_utf8,
    parse_json,
    transform,
    unhex,
)

from waxledger.llm.batches import chunk_slices, text_chunk_slices
from waxledger.llm.bpe_splitting import BYTE_LEVEL_ALPHABET, create_splitter
from waxledger.llm.bpe_trie import TrieEncoder

_BYTES_PER_TRIE = 1 << 20
_MEMO_BYTES = 32 << 20
_BYTE_OF_LETTER = {char: byte for byte, char in enumerate(BYTE_LEVEL_ALPHABET)}


@dataclass(frozen=True)
class WordBpe:
    """A BPE tokenizer as column functions, producing the same ids as the ``tokenizers`` library.

    Merges apply only within words. The model may drop whitespace between words or keep every byte.
    """

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> WordBpe:
        """Load and validate a model on the driver. It is shipped to executors with the tasks."""
        definition = Path(path).read_text(encoding="utf-8")
        _TextEncoder(definition)
        return cls(definition)

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without adding special tokens, truncating or padding.

        Null or empty text returns an empty array. A special token that appears literally in the
        text is encoded as its id.
        """
        definition = self.definition

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = None
            for texts in batches:
                encoder = encoder or _TextEncoder(definition)
                yield from (
                    encoder.encode(texts[chunk]) for chunk in text_chunk_slices(texts)
                )

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        A byte-level decoder restores the original text, replacing invalid UTF-8 with U+FFFD.
        Without a decoder, the vocabulary's token strings are joined with spaces.
        Null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
        """
        config = json.loads(self.definition)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        if config["decoder"]:
            id_to_token = {
                token_id: _token_to_bytes(token).hex()
                for token_id, token in id_to_token.items()
            }
        # As one JSON literal, the vocabulary reaches the JVM in a single call and is constant-folded.
        vocab_json = json.dumps(
            list(map(id_to_token.get, range(max(id_to_token) + 1))), ensure_ascii=False
        )
        vocab_array = parse_json(lit(vocab_json)).cast("array<string>")
        tokens = transform(ids, lambda token_id: get(vocab_array, token_id))
        if config["decoder"]:
            return make_valid_utf8(unhex(concat_ws("", tokens)).cast("string"))
        return concat_ws(" ", tokens)


class _TokenIdCache:
    """Cache of token ids for recently seen strings. Misses are computed in bounded-size chunks."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.ListArray],
        pinned: Mapping[str, list[int]],
    ):
        self._compute = compute
        self._fixed = pa.array(pinned, pa.string()), pa.array(
            pinned.values(), pa.list_(pa.int32())
        )
        self._keys, self._ids = self._fixed

    def ids_of(self, distinct_keys: pa.Array) -> pa.ListArray:
        if self._keys.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._keys, self._ids = self._fixed
        rows = self._rows_of(distinct_keys)
        (misses,) = np.nonzero(rows < 0)
        rows[misses] = len(self._keys) + np.arange(len(misses))
        new_keys = distinct_keys.take(misses)
        new_ids = (
            self._compute(new_keys[chunk])
            for chunk in chunk_slices(pc.binary_length(new_keys), _BYTES_PER_TRIE)
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._keys = pa.concat_arrays([self._keys, new_keys])
        return self._ids.take(rows)

    def _rows_of(self, distinct_keys: pa.Array) -> np.ndarray:
        """Return the cache row index of each key, or -1 on a miss.

        Arrow rebuilds its hash table on every call, so the shorter array is used as the value set.
        """
        positions = (
            pc.index_in(self._keys, value_set=distinct_keys).fill_null(-1).to_numpy()
        )
        (hits,) = np.nonzero(positions >= 0)
        rows = np.full(len(distinct_keys), -1)
        rows[positions[hits]] = hits
        return rows


class _TextEncoder:
    """Per-task encoder that deduplicates texts into pieces, then pieces into words, to encode."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _check_supported(config)
        model = config["model"]
        special_tokens = {
            token["content"]: [token["id"]] for token in config["added_tokens"]
        }
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        trie = TrieEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._splitter = create_splitter(config)
        self._known_words = _TokenIdCache(trie.encode, {})
        self._known_pieces = _TokenIdCache(self._encode_pieces, special_tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = self._splitter.pieces(texts.cast(pa.string()))
        return pieces.expand(self._known_pieces.ids_of(pieces.distinct))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        words = self._splitter.words(pieces)
        return words.expand(self._known_words.ids_of(words.distinct))


def _check_supported(config: dict) -> None:
    model = config["model"]
    unsupported_options = "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
    unsupported_token_flags = ("single_word", "normalized")
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_token_flags
        )
        or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
    ):
        raise ValueError(
            "only plain BPE models, with a byte-level decoder or none, are supported"
        )


def _token_to_bytes(token: str) -> bytes:
    """Decode a byte-level token. Special tokens with characters outside the alphabet use UTF-8."""
    byte_values = list(map(_BYTE_OF_LETTER.get, token))
    return token.encode() if None in byte_values else bytes(byte_values)
