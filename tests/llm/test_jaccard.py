import random
import re
from fractions import Fraction
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import query_duckdb, make_df, prose
from tests.support import assert_same_rows, rows
from waxledger.llm import jaccard, queries, queries_sql
from waxledger.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from waxledger.llm.prefix_signatures import compute_signatures


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_groups(docs, config):
    """Compare all pairs and return each ID's shingle count, connected component and degree."""
    shingle_sets = {doc_id: shingles(text, config.width) for doc_id, text in docs}
    neighbors = {doc_id: set() for doc_id in shingle_sets}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= config.ratio * len(shingle_sets[a] | shingle_sets[b]):
            neighbors[a].add(b)
            neighbors[b].add(a)
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return [
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]), len(neighbors[doc_id]))
        for doc_id in sorted(shingle_sets)
    ]


def make_near_duplicate_docs(seed):
    """Repeatedly edit a few texts that share a passage, so many pairs fall near the threshold."""
    rng, texts = random.Random(seed), []
    for text_seed, length in enumerate([3, 9, 20, 40, 64, 90, 130]):
        versions = [
            (prose(text_seed, length) + " " + prose("common", length // 3)).split()
        ]
        for _ in range(25):
            words = list(rng.choice(versions))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                "vwxyz", k=rng.randint(0, 2)
            )
            versions.append(words)
        texts += map(" ".join, versions)
    return list(zip(rng.sample(range(-500, 2**40, 2**30), len(texts)), texts))


def test_threshold_boundary_and_edge_case_rows(spark):
    words = [f"w{n}" for n in range(14)]
    long_text = prose(1, 100_000)
    docs = [
        (1, " ".join(words)),
        (2, "\t".join(words[:12]).upper()),
        (3, " ".join(words[3:])),
        (4, "too short"),
        (5, " Too\r\nSHORT "),
        (6, "too short É"),
        (7, "too short é"),
        (8, None),
        (9, ""),
        (10, " "),
        (11, long_text),
        (12, long_text + " more"),
        (13, "a repeated row"),
        (13, "a repeated row"),
        (None, "too short"),
    ]
    n_shingles = len(shingles(long_text, 5))
    assert rows(near_duplicate_groups(make_df(spark, docs))) == [
        (None, 1, None),
        (1, 10, 1),
        (2, 8, 1),
        (3, 7, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
        (8, 0, 8),
        (9, 0, 9),
        (10, 0, 10),
        (11, n_shingles, 11),
        (12, n_shingles + 1, 11),
        (13, 1, 13),
        (13, 1, 13),
    ]


def test_groups_match_brute_force(spark):
    docs = make_near_duplicate_docs(1)
    config = SimilarityConfig(class_limits=(3, 12))
    expected = [row[:3] for row in brute_force_groups(docs, config)]
    assert rows(near_duplicate_groups(make_df(spark, docs), config)) == expected


def test_join_finds_all_similar_pairs(spark, as_if_large):
    docs = make_near_duplicate_docs(2)
    config = SimilarityConfig(3, 0.7, (2, 10))
    result = jaccard_join(make_df(spark, docs), config)
    expected = [
        (doc_id, size, n_links)
        for doc_id, size, _, n_links in brute_force_groups(docs, config)
    ]
    assert rows(result.members, "doc_id", "n_shingles", "n_links") == expected
    shingle_sets = {doc_id: shingles(text, 3) for doc_id, text in docs}
    for a, b, similarity in result.pairs.collect():
        assert similarity == len(shingle_sets[a] & shingle_sets[b]) / len(
            shingle_sets[a] | shingle_sets[b]
        )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    words = prose(3, 600).split()
    docs = [
        (n, " ".join([*words[: n // 2], "edit", *words[n // 2 :]])) for n in range(1200)
    ]
    original_verify = jaccard._SimilarityJoin.verified
    candidate_counts = []

    def count_and_verify(join, candidates):
        candidate_counts.append(candidates.distinct().count())
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard._SimilarityJoin, "verified", count_and_verify)
    assert rows(drop_near_duplicates(make_df(spark, docs)), "doc_id") == [(0,)]
    assert sum(candidate_counts) < 3 * len(docs)


@settings(max_examples=500, deadline=None)
@given(
    st.integers(),
    st.integers(1, 300),
    st.sampled_from(["1/5", "1/2", "4/5", "19/20", "1"]),
)
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(
    seed, overlap, threshold
):
    rng, threshold = random.Random(seed), Fraction(threshold)
    union_size = int(overlap / threshold)
    token_hashes = [rng.getrandbits(64) - 2**63 for _ in range(union_size)]
    # Worst case for prefix filtering: tokens unique to one set mostly sort first.
    positions = sorted(
        range(union_size), key=lambda pos: pos * rng.choice([1, 1, 1, 9])
    )
    side_by_position = {
        pos: rng.choice("xy") for pos in positions[: union_size - overlap]
    }
    class_ends = sorted(rng.randint(0, union_size // 3) for _ in range(2))

    def get_signatures(side):
        side_positions = [
            pos for pos in range(union_size) if side_by_position.get(pos, side) == side
        ]
        side_class_ends = [
            sum(pos < end for pos in side_positions) for end in class_ends
        ]
        return compute_signatures(
            len(side_positions),
            [token_hashes[pos] for pos in side_positions],
            side_class_ends,
            threshold,
        )

    x, y = get_signatures("x"), get_signatures("y")
    assert any(
        min(x[signature], y[signature]) >= overlap for signature in x.keys() & y.keys()
    )


def test_sample_corpus_matches_reference_sql(spark, sample_corpus):
    actual = queries.near_duplicates(spark, sample_corpus).toArrow()
    assert_same_rows(actual, query_duckdb(sample_corpus, queries_sql.NEAR_DUPLICATES))
