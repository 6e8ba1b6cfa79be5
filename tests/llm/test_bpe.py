import json
import os
import random
import sys
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.llm.support import make_df, prose, read_rows
from tests.support import rows
from waxledger.llm import bpe, corpus, queries
from waxledger.llm.bpe_splitting import create_splitter
from waxledger.llm.bpe_trie import Trie, TrieEncoder

WORDS = queries.TOKENIZER_FILE
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u180e\u3000'sa1.,éÄЖ😀",
    " ",
    "'ll",
    "the",
    "<|endoftext|>",
]


def load(name):
    return bpe.WordBpe.from_file(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=[WORDS, BYTES])
def tokenizer(request):
    return load(request.param)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return bpe._TextEncoder(tokenizer.definition)


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_str(tokenizer.definition)


def reference_round_trip(reference_tokenizer, text):
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, reference_tokenizer.decode(ids, skip_special_tokens=False)


def test_edge_case_round_trip_matches_reference(spark, tokenizer, library):
    texts = [
        None,
        "",
        " \n 　",
        "twice",
        "twice",
        "It's 2024, WE'LL see!!! a\x1cb\x85c\x00d",
        "ΟΔΟΣ İstanbul é ́ J̌ ﬁ 日本語 😀👍🏽",
        "a<|endoftext|>b <|startoftext|><|endoftext|≯ <|ENDOFTEXT|> </w>",
        "a" * 30_001 + " " + "!" * 999 + prose(1, 20_000).replace(" ", ""),
        prose(2, 100_000),
    ]
    docs = make_df(spark, [(None, text) for text in texts])
    encoded_df = docs.withColumn("id", tokenizer.encode("text"))
    results = encoded_df.select("text", "id", tokenizer.decode("id")).collect()
    assert len(results) == len(texts)
    for text, ids, decoded in results:
        assert (ids, decoded) == reference_round_trip(library, text)


def test_decode_skips_unknown_ids(spark):
    ids_df = spark.sql("VALUES (array(320, NULL, -1, 99999, 49407)), (NULL), (array())")
    decoded_df = ids_df.select(load(WORDS).decode(col("col1")))
    assert rows(decoded_df) == [("",), ("",), ("a</w> <|endoftext|>",)]


def test_encodes_across_unicode_range_when_cache_is_full(
    tokenizer, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 1)
    encoder = bpe._TextEncoder(tokenizer.definition)
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, sys.maxunicode, 101),
    ]
    for batch in (code_points[::2], code_points[1::2]):
        text = (
            "".join(f"x{chr(code_point)}Y " for code_point in batch) + "<|endoftext|>"
        )
        assert encoder.encode(pa.array([text])).to_pylist() == [
            reference_round_trip(library, text)[0]
        ]


@settings(max_examples=200, deadline=None)
@given(st.randoms(), st.sampled_from(["", "</w>"]))
def test_trie_encoder_matches_reference_for_random_merges(rng, suffix):
    inner_tokens = list("ab")
    final_tokens = [letter + suffix for letter in "ab"]
    vocabulary = {
        token: n for n, token in enumerate(dict.fromkeys(inner_tokens + final_tokens))
    }
    merges = []
    for _ in range(20):
        left = rng.choice(inner_tokens)
        right = rng.choice(inner_tokens + final_tokens)
        if left + right not in vocabulary:
            vocabulary[left + right] = len(vocabulary)
            merges.append((left, right))
            (inner_tokens if right in inner_tokens else final_tokens).append(
                left + right
            )
    words = [
        "".join(word) for length in range(1, 8) for word in product("ab", repeat=length)
    ]
    model = BPE(vocabulary, merges, end_of_word_suffix=suffix)
    expected = [[token.id for token in model.tokenize(word)] for word in words]
    assert (
        TrieEncoder(vocabulary, merges, suffix).encode(pa.array(words)).to_pylist()
        == expected
    )


def test_splitter_uses_fast_path_only_when_rules_are_equivalent():
    config = json.loads(load(WORDS).definition)
    uncased = create_splitter(config)
    cased = create_splitter(config | {"normalizer": None})
    assert uncased._cuts_plainly and not cased._cuts_plainly
    assert uncased.words(pa.array(["Café?!"])).distinct.to_pylist() == ["cafÃ©", "?!"]
    assert cased.words(pa.array(["Café?!"])).distinct.to_pylist() == ["CafÃ©", "?!"]


def test_trie_shares_nodes_for_common_prefixes():
    trie = Trie.of_sorted(np.array([1, 2, 1, 2, 3, 1, 4, 3, 5]), np.array([2, 3, 3, 1]))
    assert trie.symbols.tolist() == [1, 2, 3, 4, 3, 5]
    assert trie.parents.tolist() == [-1, 0, 1, 0, 3, -1]
    assert trie.word_ends.tolist() == [1, 2, 4, 5]


@pytest.mark.parametrize(
    "change",
    [
        {"pre_tokenizer": None},
        {
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": True,
                "trim_offsets": True,
            }
        },
        {"normalizer": {"type": "NFKC"}},
        {"decoder": {"type": "Fuse"}},
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change):
    (tmp_path / "model.json").write_text(
        json.dumps(json.loads(load(BYTES).definition) | change)
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.WordBpe.from_file(tmp_path / "model.json")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_text_splitting_preserves_token_ids(encoder, library, texts):
    expected = [reference_round_trip(library, text)[0] for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_byte_level_round_trip_is_lossless(spark, sample_corpus):
    tokenizer = load(BYTES)
    docs = corpus.documents(spark, sample_corpus).withColumn(
        "ids", tokenizer.encode("text")
    )
    matches_original = tokenizer.decode("ids") == corpus.null_to_empty("text")
    assert rows(docs.select(matches_original).distinct()) == [(True,)]


def test_invalid_utf8_decoding_matches_reference(spark):
    tokenizer, rng = load(BYTES), random.Random(0)
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    id_rows = [(rng.choices(range(256), k=20),) for _ in range(500)]
    ids_df = spark.createDataFrame(id_rows, "ids array<int>")
    for ids, decoded in ids_df.select("ids", tokenizer.decode("ids")).collect():
        assert decoded == reference_tokenizer.decode(ids)


def test_sample_corpus_matches_reference(spark, sample_corpus):
    reference_tokenizer = Tokenizer.from_str(load(WORDS).definition)

    def build_expected_row(doc):
        ids, decoded = reference_round_trip(reference_tokenizer, doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        return doc["doc_id"], len(ids), *digests

    expected = sorted(map(build_expected_row, read_rows(sample_corpus, "documents")))
    assert rows(queries.token_digests(spark, sample_corpus)) == expected
