"""PageRank on the graph of partners (members who share a group), with one edge per pair.

Small groups are expanded into explicit edges. Large groups (``crowds`` in column names) are handled
exactly without enumerating their pairs: the sum over a member's large-group partners is the sum of
those groups' totals, minus the overcount from partners who share several of them. Only these
overlapping pairs are enumerated, and members with identical sets of large groups are collapsed into
a single cohort for that purpose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from waxledger.functions.measures import set_fingerprint
from waxledger.operators.merge import absent_from
from waxledger.operators.skew import HotKeys, join_skewed, join_tiled, with_group_totals
from waxledger.runtime.scratch import materialize, free_materialized

DAMPING = 0.85

_CONVERGENCE_CHECK_INTERVAL = 6
_MAX_ITERATIONS = 120


def compute_pagerank(
    memberships: DataFrame, tolerance: float = 0.01, largest_linked_group: int = 64
) -> DataFrame:
    """Return ``(member, degree, score)`` for every member with at least one partner.

    ``memberships`` holds distinct ``(member, group)`` rows. Scores average 1. Iteration stops once
    the residual guarantees that every score is within relative ``tolerance`` of the exact solution.
    """
    with_group_size = materialize(
        with_group_totals(memberships, "group", count("*").alias("size")).where(
            "size > 1"
        )
    )
    is_large_group = col("size") > largest_linked_group
    large_groups = _LargeGroups.of(with_group_size.where(is_large_group).drop("size"))
    partner_edges = _build_edges(with_group_size.where(~is_large_group).drop("size"))
    if large_groups:
        partner_edges = large_groups.without_covered(materialize(partner_edges))
    # Self-loops carry each member's own state, so an iteration reads the state only once.
    self_loops = with_group_size.select(
        "member", col("member").alias("partner")
    ).distinct()
    edges = materialize(partner_edges.unionByName(self_loops))
    hot_members = HotKeys.find(edges, ["member"])

    state = last_materialized = materialize(_init_scores(edges, large_groups))
    for iteration, weight in enumerate(
        islice(_chebyshev_weights(), _MAX_ITERATIONS), start=1
    ):
        state = _update_scores(state, edges, hot_members, large_groups, weight)
        check_convergence = iteration % _CONVERGENCE_CHECK_INTERVAL == 0
        if check_convergence or large_groups:
            state = materialize(state)
            free_materialized(last_materialized)
            last_materialized = state
        if check_convergence and _compute_error_bound(state) <= tolerance / (
            1 + tolerance
        ):
            return state.select("member", "degree", col("estimate").alias("score"))
    raise ArithmeticError(
        f"scores did not come within {tolerance} in {_MAX_ITERATIONS} steps"
    )


@dataclass(frozen=True)
class _LargeGroups:
    """Implicit representation of the edges within large groups.

    ``cohorts`` maps members to cohorts, ``present`` maps cohorts to their large groups, and
    ``overlaps`` lists the cohort pairs that share more than one large group.
    """

    cohorts: DataFrame
    present: DataFrame
    overlaps: DataFrame

    @classmethod
    def of(cls, memberships: DataFrame) -> _LargeGroups | None:
        if memberships.isEmpty():
            return None
        cohort_aggs = set_fingerprint("group").alias("cohort"), count("*").alias(
            "crowds"
        )
        cohorts = materialize(memberships.groupBy("member").agg(*cohort_aggs))
        cohort_groups = materialize(
            join_skewed(memberships, cohorts, "member")
            .select("cohort", "group")
            .distinct()
        )
        return cls(
            cohorts, cohort_groups, materialize(_find_cohort_overlaps(cohort_groups))
        )

    def without_covered(self, edges: DataFrame) -> DataFrame:
        """Drop edges whose endpoints share a large group, probing from the one in fewer groups."""
        cohort_edges = join_skewed(edges, self.cohorts, "member")
        partner_cohorts = self.cohorts.toDF("partner", "other", "other_crowds")
        cohort_edges = materialize(
            join_skewed(
                cohort_edges, partner_cohorts, "partner", sized_by=edges
            ).selectExpr(
                "member",
                "partner",
                "IF(crowds <= other_crowds, cohort, other) AS cohort",
                "IF(crowds <= other_crowds, other, cohort) AS other",
            )
        )
        candidates = join_tiled(cohort_edges, self.present, "cohort")
        covered_edges = candidates.join(
            self.present.toDF("other", "group"), ["other", "group"], "left_semi"
        )
        return absent_from(edges, covered_edges, ["member", "partner"])

    def partner_sums(self, shares: DataFrame) -> DataFrame:
        """Sum ``share`` over each member's large-group partners, given ``(member, share)`` rows."""
        member_shares = shares.join(self.cohorts, "member")
        cohort_totals = member_shares.groupBy("cohort").agg(
            F.sum("share").alias("total")
        )
        group_totals = (
            join_skewed(self.present, cohort_totals, "cohort")
            .groupBy("group")
            .sum("total")
        )
        contributions = join_skewed(
            self.present, group_totals.toDF("group", "total"), "group"
        ).drop("group")
        overcounts = join_skewed(
            self.overlaps, cohort_totals.toDF("other", "total"), "other"
        )
        by_cohort = contributions.union(
            overcounts.selectExpr("cohort", "-repeats * total")
        ).groupBy("cohort")
        sums = by_cohort.agg(F.sum("total").alias("total"))
        joined = join_skewed(
            member_shares, sums, "cohort", sized_by=self.cohorts, spread_by=["member"]
        )
        return joined.selectExpr("member", "total - share AS share")


def _find_cohort_overlaps(cohort_groups: DataFrame) -> DataFrame:
    """Return ``(cohort, other, repeats)`` for cohorts sharing ``repeats + 1 >= 2`` large groups.

    Cohorts are normally self-joined on pairs of their groups. If a cohort's group pairs outnumber
    the cohorts in those groups, it is flagged ``busy`` and joined on individual groups instead.
    """
    with_group_size = with_group_totals(
        cohort_groups, "group", count("*").alias("size")
    )
    multi_group_cohorts = materialize(
        with_group_size.groupBy("cohort")
        .agg(
            count("*").alias("crowds"), expr("pow(count(*), 2) > 2 * sum(size) AS busy")
        )
        .where("crowds > 1")
    )
    candidates = materialize(
        join_skewed(cohort_groups, multi_group_cohorts, "cohort").select(
            "cohort", "group", "busy"
        )
    )

    busy_overlaps = (
        join_tiled(
            candidates.where("busy"),
            candidates.toDF("other", "group", "other_busy"),
            "group",
        )
        .groupBy("cohort", "other", "other_busy")
        .agg((count("*") - 1).alias("repeats"))
        .where("repeats > 0")
    )
    non_busy = candidates.where("NOT busy").drop("busy")
    group_pairs = materialize(
        join_tiled(non_busy, non_busy.toDF("cohort", "later"), "cohort")
        .where("group < later")
        .select("cohort", "group", "later")
    )
    non_busy_overlaps = (
        join_tiled(
            group_pairs, group_pairs.toDF("other", "group", "later"), ["group", "later"]
        )
        .groupBy("cohort", "other")
        .agg(count_distinct("group").alias("repeats"))
    )
    reversed_overlaps = busy_overlaps.where("NOT other_busy").select(
        "other", "cohort", "repeats"
    )
    return non_busy_overlaps.union(busy_overlaps.drop("other_busy")).union(
        reversed_overlaps
    )


def _build_edges(memberships: DataFrame) -> DataFrame:
    pairs = memberships.join(
        memberships.withColumnRenamed("member", "partner"), "group"
    )
    return pairs.where("member != partner").select("member", "partner").distinct()


def _init_scores(edges: DataFrame, large_groups: _LargeGroups | None) -> DataFrame:
    partner_counts = edges.where("member != partner").selectExpr(
        "member", "1L AS share"
    )
    if large_groups:
        unit_shares = edges.where("member = partner").selectExpr(
            "member", "1L AS share"
        )
        partner_counts = partner_counts.unionByName(
            large_groups.partner_sums(unit_shares)
        )
    degrees = partner_counts.groupBy("member").agg(F.sum("share").alias("degree"))
    return degrees.selectExpr("member", "degree", "1D AS score", "1D AS earlier")


def _update_scores(
    state: DataFrame,
    edges: DataFrame,
    hot_members: HotKeys,
    large_groups: _LargeGroups | None,
    weight: float,
) -> DataFrame:
    state_columns = ("degree", "score", "earlier")
    messages = hot_members.join(
        edges, state.select("member", *state_columns)
    ).selectExpr(
        "partner AS member",
        "IF(member != partner, score / degree, 0D) AS share",
        *(f"IF(member = partner, {name}, NULL) AS {name}" for name in state_columns),
    )
    if large_groups:
        sums = large_groups.partner_sums(
            state.selectExpr("member", "score / degree AS share")
        )
        messages = messages.unionByName(sums, allowMissingColumns=True)
    estimate = expr(f"1 - {DAMPING}D + {DAMPING}D * sum(share) AS estimate")
    return (
        messages.groupBy("member")
        .agg(estimate, *(expr(f"max({name}) AS own_{name}") for name in state_columns))
        .selectExpr(
            "member",
            "own_degree AS degree",
            "estimate",
            "abs(estimate - own_score) AS residual",
            f"own_earlier + {weight}D * (estimate - own_earlier) AS score",
            "own_score AS earlier",
        )
    )


def _chebyshev_weights() -> Iterator[float]:
    """Yield Chebyshev acceleration weights, which scale the error by 0.56 per iteration, not 0.85.

    They apply because the graph is undirected, so the iteration matrix has real eigenvalues.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - DAMPING**2 * weight / 4)
        yield round(weight, 3)


def _compute_error_bound(state: DataFrame) -> float:
    """Return an upper bound on the relative error of any estimate, given the residuals.

    If every residual is at most r, each score's relative error is at most r / (1 - damping).
    If every residual is at most r * degree, its absolute error is at most r * degree / (1 - damping).
    """
    degree_bound = "max(residual / degree) * max(try_divide(degree, abs(estimate)))"
    tightest_bound = f"least(max(residual), {degree_bound})"
    return state.selectExpr(f"coalesce({tightest_bound}, 0D)").first()[0] / (
        1 - DAMPING
    )
