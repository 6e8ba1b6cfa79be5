"""Pre-tokenize texts into the words that a BPE model encodes independently.

The model's normalizer and pre-tokenizer are slow, so this takes two steps. Texts are first split
into *pieces* at boundaries that no word crosses, and then each distinct piece is normalized and
pre-tokenized only once.
"""

from __future__ import annotations

import json
import re
from codecs import charmap_decode
from functools import cached_property
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from waxledger.llm.batches import EncodedWords

# A byte-level vocabulary maps visible Latin-1 bytes to themselves, and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
BYTE_LEVEL_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

_LATIN_AND_CYRILLIC = map(chr, [*range(0x100), *range(0x400, 0x460)])
_PLAIN_LETTERS = "".join(filter(str.isalpha, _LATIN_AND_CYRILLIC))
_PUNCTUATION = ".,;:!?"


class _TokenizerRules:
    """The normalizer, pre-tokenizer and special tokens of a ``tokenizer.json`` file."""

    def __init__(self, config: dict):
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": empty_model, "added_tokens": []})
        )
        special_tokens = (token["content"] for token in config["added_tokens"])
        self._settings = config
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._any_special = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )

    def _words_of(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]


class SpaceDroppingSplitter(_TokenizerRules):
    """Splitter for models that treat whitespace only as a word delimiter.

    Most pieces are *plain*: letters with optional trailing punctuation. If probing shows that the
    tokenizer splits these into a lowercase word and a punctuation word, they take a vectorized
    fast path in Arrow.
    """

    def applies(self) -> bool:
        return self._words_of("a \t\r\n b") == self._words_of("a") + self._words_of("b")

    def pieces(self, texts: pa.Array) -> EncodedWords:
        if self._any_special:
            texts = pc.replace_substring_regex(texts, self._any_special, r" \0 ")
        return EncodedWords.of(texts)

    def words(self, pieces: pa.Array) -> EncodedWords:
        if not self._cuts_plainly:
            return EncodedWords.of(self._by_rules(pieces))
        needs_fallback = pc.invert(
            pc.match_substring_regex(pieces, f"^[{_PLAIN_LETTERS}]+[{_PUNCTUATION}]*$")
        )
        fallback_words = self._by_rules(pieces.filter(needs_fallback))
        return EncodedWords.of(
            pc.replace_with_mask(
                _pretokenize_plain(pieces), needs_fallback, fallback_words
            )
        )

    def _by_rules(self, pieces: pa.Array) -> pa.Array:
        return pa.array(
            [" ".join(self._words_of(piece)) for piece in pieces.to_pylist()],
            pa.string(),
        )

    @cached_property
    def _cuts_plainly(self) -> bool:
        punctuated = map(
            "".join, product("a", _PUNCTUATION, ["", *_PUNCTUATION, _PUNCTUATION * 20])
        )
        probes = pa.array(
            [*_PLAIN_LETTERS, _PLAIN_LETTERS, _PLAIN_LETTERS[::-1], *punctuated]
        )
        return pc.ascii_rtrim_whitespace(_pretokenize_plain(probes)).equals(
            self._by_rules(probes)
        )


class SpacePreservingSplitter(_TokenizerRules):
    """Splitter for byte-level models that encode whitespace as part of the following word."""

    def applies(self) -> bool:
        pre_tokenizer = self._settings["pre_tokenizer"]
        return (
            pre_tokenizer["type"] == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not self._settings["normalizer"]
            and not any(
                token["lstrip"] or token["rstrip"]
                for token in self._settings["added_tokens"]
            )
        )

    def pieces(self, texts: pa.Array) -> EncodedWords:
        split_pattern = re.compile(
            rf"({self._any_special or '(?!)'})|(?<=\S)(?=[ \t-\r])"
        )
        return _drop_empty_words(
            [split_pattern.split(text or "") for text in texts.to_pylist()]
        )

    def words(self, pieces: pa.Array) -> EncodedWords:
        return _drop_empty_words(list(map(self._words_of, pieces.to_pylist())))


def create_splitter(config: dict) -> SpaceDroppingSplitter | SpacePreservingSplitter:
    """Return a splitter that yields the same words as running the tokenizer on the whole text."""
    for splitter_cls in (
        (SpacePreservingSplitter, SpaceDroppingSplitter)
        if config["pre_tokenizer"]
        else ()
    ):
        if (splitter := splitter_cls(config)).applies():
            return splitter
    raise ValueError(
        "the model must drop white space, or split by the plain byte-level rule"
    )


def _pretokenize_plain(pieces: pa.Array) -> pa.Array:
    """Lowercase and byte-level encode each piece, inserting a space before trailing punctuation."""
    letters = pc.utf8_lower(pc.ascii_rtrim(pieces, _PUNCTUATION))
    spaced = pc.binary_join_element_wise(
        letters, pc.utf8_ltrim(pieces, _PLAIN_LETTERS), " "
    )
    (lines,) = pc.binary_join(pa.ListArray.from_arrays([0, len(spaced)], spaced), "\n")
    charmap = bytes(range(128)).decode() + BYTE_LEVEL_ALPHABET[128:]
    byte_level_text, _ = charmap_decode(lines.as_buffer(), "strict", charmap)
    return pc.split_pattern([byte_level_text], "\n").values


def _drop_empty_words(split_texts: list[list[str | None]]) -> EncodedWords:
    word_lists = pa.array(split_texts, pa.list_(pa.string()))
    return EncodedWords.from_lists(
        word_lists, pc.not_equal(word_lists.values, "").fill_null(False)
    )
