"""Check the similarity joins against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest

from tests.support import rows
from waxledger.operators.frames import create_literal_df
from waxledger.operators.similarity import find_similar_sets, find_similar_texts
from waxledger.runtime.scratch import materialize


def brute_force_similar_pairs(sets, threshold):
    return [
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations(sorted(sets), 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_prefix_filtering_matches_brute_force(spark, threshold):
    rng = random.Random(3)
    sets = {n: {0, *rng.sample(range(14), rng.randint(0, 12))} for n in range(150)}
    pairs = [(set_id, token) for set_id, tokens in sets.items() for token in tokens]
    members_df = materialize(
        create_literal_df(spark, pairs, "set_id bigint, token bigint")
    )
    assert rows(find_similar_sets(members_df, threshold)) == brute_force_similar_pairs(
        sets, threshold
    )


@pytest.mark.parametrize("largest_bucket", [2, 1000])
def test_finds_similar_texts_in_small_and_oversized_buckets(spark, largest_bucket):
    volume_titles = [
        f"the very greatest hits 😀 of all time, volume {n}" for n in range(40)
    ]
    texts = [
        *volume_titles,
        "aaa",
        "aaaa",
        "line\nbreak here",
        "line\nbreak here!",
        "unrelated",
    ]
    ignored_texts = ["aaa", "aa", "", None]
    input_df = create_literal_df(
        spark, [(text,) for text in texts + ignored_texts], "text string"
    )
    trigrams = {text: {text[n : n + 3] for n in range(len(text) - 2)} for text in texts}
    expected = [
        (a, b, similarity)
        for a, b, _, similarity in brute_force_similar_pairs(trigrams, 0.8)
    ]
    assert rows(find_similar_texts(input_df, 0.8, largest_bucket)) == expected
