"""Check connected components, hop counts and PageRank against reference results on small graphs."""

import random
from itertools import permutations

import numpy as np
import pytest

from tests.support import query_duckdb_rows, rows, settings
from waxledger.operators import centrality
from waxledger.operators.centrality import DAMPING, compute_pagerank
from waxledger.operators.connectivity import (
    EDGES_PER_TASK_CONF,
    connected_components,
    compute_hop_counts,
)
from waxledger.operators.frames import create_literal_df
from waxledger.plans.network import artist_centrality
from waxledger.runtime.scratch import materialize


def make_memberships_df(spark, groups):
    pairs = [
        (member, group_id) for group_id, group in enumerate(groups) for member in group
    ]
    return materialize(create_literal_df(spark, pairs, "member bigint, group bigint"))


def assert_ranks_are_exact(actual, groups):
    edges = {pair for group in groups for pair in permutations(set(group), 2)}
    members = sorted({member for member, _ in edges})
    index = {member: n for n, member in enumerate(members)}
    adjacency = np.zeros((len(members), len(members)))
    for a, b in edges:
        adjacency[index[a], index[b]] = 1
    degrees = adjacency.sum(axis=0)
    coefficients = np.eye(len(members)) - DAMPING * adjacency / degrees
    expected_scores = np.linalg.solve(coefficients, np.full(len(members), 1 - DAMPING))
    assert [row[:2] for row in actual] == list(zip(members, degrees))
    assert [row[2] for row in actual] == pytest.approx(expected_scores, rel=0.01)


@pytest.mark.parametrize("edges_per_task", ["20", "1000"])
def test_long_chain_is_one_connected_component(spark, edges_per_task):
    chain = random.Random(0).sample(range(100, 500), 400)
    groups = [*zip(chain, chain[1:]), [-3, 0, 0, 2**40], [7]]
    memberships_df = make_memberships_df(spark, groups)
    with settings(spark, {EDGES_PER_TASK_CONF: edges_per_task}):
        actual = rows(
            connected_components(
                memberships_df.select("member").distinct(), memberships_df
            )
        )
    expected = [
        (-3, -3, 3),
        (0, -3, 3),
        (7, 7, 1),
        *((n, 100, 400) for n in chain),
        (2**40, -3, 3),
    ]
    assert actual == sorted(expected)


def test_hop_counts_use_shortest_path_without_depth_limit(spark):
    ring = [(n, (n + 1) % 23) for n in range(23)]
    memberships_df = make_memberships_df(spark, [*ring, [5, 50, 51], [90, 91]])
    actual = rows(
        compute_hop_counts(
            create_literal_df(spark, [(0,)], "member bigint"), memberships_df
        )
    )
    assert actual == [*((n, min(n, 23 - n)) for n in range(23)), (50, 6), (51, 6)]


def test_centrality_is_within_one_percent(spark, sample_data):
    location = sample_data / "sf0.01"
    query = "SELECT list(artist_id) FROM release_artists GROUP BY release_id"
    artists_per_release = query_duckdb_rows(location, query)
    actual = rows(artist_centrality(spark, str(location)))
    assert_ranks_are_exact(
        actual, [artist_ids for (artist_ids,) in artists_per_release]
    )


def test_overlapping_large_groups_count_each_neighbor_once(spark, as_if_large):
    large_groups = [range(12), range(8, 20), range(8, 14), range(30, 36)]
    small_groups = [[0, 1], [0, 19], [0, 19], [9, 40], [40, 41, 30], [50, 51], [60]]
    ranks_df = compute_pagerank(
        make_memberships_df(spark, large_groups + small_groups), largest_linked_group=3
    )
    assert_ranks_are_exact(rows(ranks_df), large_groups + small_groups)


def test_large_group_overlaps_list_only_pairs_sharing_multiple_groups(spark):
    rng = random.Random(3)
    large_groups = [[-1, -2, *rng.sample(range(900), 70)] for _ in range(60)]
    large_groups += [[-1, *range(1000 + 4 * n, 1004 + 4 * n)] for n in range(100)]
    memberships_df = make_memberships_df(spark, large_groups)
    assert_ranks_are_exact(
        rows(compute_pagerank(memberships_df, largest_linked_group=3)), large_groups
    )
    pairs = {pair for group in large_groups for pair in permutations(group, 2)}
    assert centrality._LargeGroups.of(memberships_df).overlaps.count() < len(pairs) / 4
