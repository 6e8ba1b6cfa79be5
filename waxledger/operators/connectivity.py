"""Graph connectivity of members linked by shared groups, such as artists linked by releases.

The input is a ``(member, group)`` DataFrame with integer members. Groups are never expanded into
member pairs, so each step is linear in the number of memberships.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from waxledger.operators.frames import union_all
from waxledger.operators.merge import absent_from
from waxledger.operators.skew import HotKeys, join_skewed, with_group_totals
from waxledger.runtime.scratch import materialize, free_materialized

EDGES_PER_TASK_CONF = "spark.waxledger.edgesPerTask"

_DEFAULT_EDGES_PER_TASK = 250_000
_HOPS_PER_CLEANUP = 8


def connected_components(members: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return ``(member, component_id, component_size)`` for each of the distinct ``members``.

    A component contains all members linked by a chain of groups. Its id is its lowest member.
    """
    star_edges = with_group_totals(
        memberships, "group", F.min("member").alias("centre")
    )
    labels = label_components(star_edges.select("member", "centre"))
    labelled = materialize(
        members.join(labels, "member", "left").withColumn(
            "label", coalesce("label", "member")
        )
    )
    return with_group_totals(
        labelled,
        "label",
        F.min("member").alias("component_id"),
        F.count("*").alias("component_size"),
    ).select("member", "component_id", "component_size")


def compute_hop_counts(sources: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the shortest distance from ``sources`` to each reachable member as ``(member, hops)``.

    Uses breadth-first search. A level's neighbours are in the same or an adjacent level, so each
    iteration only has to exclude the last two levels.
    """
    hot_members, hot_groups = (
        HotKeys.find(memberships, [column]) for column in ("member", "group")
    )
    frontier = previous_frontier = sources.select("member")
    levels = [frontier.withColumn("hops", lit(0))]
    to_free: list[DataFrame] = []
    for hops in count(1):
        groups = (
            hot_members.join(memberships, frontier, "left_semi")
            .select("group")
            .distinct()
        )
        neighbours = (
            hot_groups.join(memberships, groups, "left_semi")
            .select("member")
            .distinct()
        )
        recently_visited = frontier.unionByName(previous_frontier)
        previous_frontier = frontier
        frontier = materialize(absent_from(neighbours, recently_visited, ["member"]))
        if frontier.isEmpty():
            break
        if hops % _HOPS_PER_CLEANUP == 0:
            # Prune visited members so that a long tail of small frontiers does not rescan them.
            levels = [materialize(union_all(levels))]
            visited = levels[0].select("member")
            memberships = materialize(
                hot_members.join(memberships, visited, "left_anti")
            )
            free_materialized(*to_free)
            to_free = [levels[0], memberships]
        levels.append(frontier.withColumn("hops", lit(hops)))
    return union_all(levels)


def label_components(raw_edges: DataFrame) -> DataFrame:
    """Label the endpoints of ``raw_edges`` by connected component, as ``(member, label)``.

    The label is one of the component's members. Each round of randomised contraction merges nearby
    nodes, removing a substantial fraction of them regardless of graph shape, so even a long chain
    takes only O(log n) rounds. Once the edge count is within the ``EDGES_PER_TASK_CONF`` setting,
    a single task finishes with union-find.
    """
    edges_per_task = int(
        raw_edges.sparkSession.conf.get(
            EDGES_PER_TASK_CONF, str(_DEFAULT_EDGES_PER_TASK)
        )
    )
    edges = materialize(_canonicalize_edges(raw_edges))
    mappings = []
    while edges.count() > edges_per_task:
        mapping = _merges(edges, seed=len(mappings))
        mappings.append(mapping)
        relabelled = previous_edges = edges
        for endpoint in ("a", "b"):
            relabelled = join_skewed(
                relabelled,
                mapping.toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                sized_by=edges,
            )
        edges = materialize(_canonicalize_edges(relabelled.select("new_a", "new_b")))
        free_materialized(previous_edges)
    node_roots = edges.coalesce(1).mapInArrow(_union_find, edges.schema)
    labels = materialize(node_roots.toDF("member", "label"))
    free_materialized(edges)
    for mapping in reversed(mappings):
        contracted_labels = labels
        joined = join_skewed(
            mapping, contracted_labels.toDF("label", "final"), "label", "left"
        )
        labels = materialize(
            joined.select("member", coalesce("final", "label").alias("label"))
        )
        free_materialized(mapping, contracted_labels)
    return labels


def _merges(edges: DataFrame, seed: int) -> DataFrame:
    """Return the ``(member, label)`` mapping for one round of contraction.

    Each node points to its lowest-hash neighbour, or to that neighbour's own choice if its hash is
    lower. This pointer jump resolves mutual choices and contracts a hub and its leaves in one round.
    """

    def hash_sql(node: str) -> str:
        return f"xxhash64({seed}, {node})"

    min_neighbours = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (member, neighbour)")
        .groupBy("member")
        .agg(expr(f"min_by(neighbour, {hash_sql('neighbour')}) AS pick"))
    )
    mapping = materialize(
        join_skewed(
            min_neighbours, min_neighbours.toDF("pick", "onward"), "pick"
        ).selectExpr(
            "member",
            f"IF({hash_sql('pick')} < {hash_sql('onward')}, pick, onward) AS label",
        )
    )
    free_materialized(min_neighbours)
    return mapping


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest node in its component. All nodes must fit in memory."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent_node := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[parent_node]
        return node

    schema = None
    for batch in batches:
        schema = batch.schema
        for endpoints in zip(*(column.to_pylist() for column in batch.columns)):
            low, high = sorted(map(find_root, endpoints))
            parent[high] = low
    if parent:
        nodes = list(parent)
        yield pa.record_batch([nodes, list(map(find_root, nodes))], schema=schema)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.selectExpr("least(*) AS a", "greatest(*) AS b").where("a != b").distinct()
    )
