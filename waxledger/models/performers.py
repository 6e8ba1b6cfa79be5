"""Entity resolution for artists: determine which artist ids refer to the same performer.

A similar name alone is weak evidence, because different artists often share a name. Two ids are
linked only if their names or name variations are similar and they share one of two features:

* ``partner``: both are credited with the same collaborator. The more artists that collaborator
  appears with, the weaker the evidence, and it is ignored once a chance match is likely.
* ``scene``: both have the same primary genre and were active at about the same time.

Similarly named artists who are credited on the same release are treated as different performers,
since their features match only because they work together. Aliases are exempt, because an alias is
often credited alongside the name that it is a variation of.

Each combination of a name blocking key and a feature is a match group, and performers are the
connected components of those groups. Candidate pairs are never generated, however common a name is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    explode,
    expr,
    floor,
    lit,
    min_by,
    sort_array,
    struct,
    xxhash64,
)

from waxledger.functions.measures import set_fingerprint
from waxledger.functions.names import (
    MIN_FUZZY_MATCH_LENGTH,
    name_match_key,
    deletion_variants,
)
from waxledger.functions.text import normalize_text
from waxledger.models.releases import VALID_YEAR_RANGE
from waxledger.operators.connectivity import connected_components
from waxledger.operators.flatten import artist_spellings
from waxledger.operators.frames import row_count
from waxledger.operators.merge import absent_from
from waxledger.operators.skew import join_skewed, join_tiled, with_group_totals
from waxledger.runtime.scratch import materialize, materialize_all
from waxledger.runtime.session import get_shuffle_partitions
from waxledger.sources.table_set import TableSet
from waxledger.sources.warehouse import open_tables

# Artists whose mean release years are this close always share an era; at twice the gap, never.
_ERA_YEARS = 8

# Prior on the artist population size: even a small collection is a sample of at least this many.
_PRIOR_ARTISTS = 1_000


def resolve_artists(
    spark: SparkSession,
    location: str,
    min_fuzzy_length: int = MIN_FUZZY_MATCH_LENGTH,
    max_chance: float = 0.1,
) -> DataFrame:
    """Map each stored artist to a canonical performer: the most credited id in its cluster.

    Names of at least ``min_fuzzy_length`` characters match even with a one-character typo. A shared
    collaborator counts as evidence if the probability of an unrelated artist sharing it is at most
    ``max_chance``. ``evidence`` lists the feature types that link the artist to another id, and is
    null for an unmatched artist.
    """
    tables = open_tables(spark, location)
    blocking_keys = _build_blocking_keys(tables, min_fuzzy_length)
    materialized = materialize_all(
        spark, {"credits": tables.appearances, "forms": blocking_keys}
    )
    release_counts = (
        materialized["credits"].groupBy("artist_id").agg(count("*").alias("releases"))
    )
    shared_keys = materialize(_find_shared_blocking_keys(materialized["forms"]))
    match_groups = materialize(
        _find_match_groups(shared_keys, materialized["credits"], tables, max_chance)
    )
    members = match_groups.groupBy("member").agg(
        array_join(sort_array(collect_set("group.kind")), ",").alias("evidence")
    )
    linked = (
        connected_components(members.select("member"), match_groups)
        .join(members, "member")
        .withColumnRenamed("member", "artist_id")
        .join(release_counts, "artist_id")
        .join(tables.artists, "artist_id")
    )
    canonical_artist = min_by(
        struct("artist_id", "name"), struct(-col("releases"), "artist_id")
    )
    resolved = with_group_totals(
        materialize(linked), "component_id", canonical_artist.alias("performer")
    )
    return tables.artists.join(resolved.drop("name"), "artist_id", "left").select(
        "artist_id",
        "name",
        coalesce("performer.artist_id", "artist_id").alias("performer_id"),
        expr("IF(performer IS NULL, name, performer.name) AS performer_name"),
        coalesce("component_size", lit(1)).alias("performer_size"),
        "evidence",
    )


def _find_match_groups(
    shared_keys: DataFrame, credits: DataFrame, tables: TableSet, max_chance: float
) -> DataFrame:
    """Return ``(member, group)`` for each blocking key and feature shared by multiple artists."""
    candidates = shared_keys.select("artist_id").distinct()
    candidate_credits = materialize(
        join_skewed(credits, candidates, "artist_id", "left_semi")
    )
    name_credits = join_skewed(
        candidate_credits, shared_keys.where("is_name"), "artist_id"
    )
    co_credited = _filter_duplicate_keys(name_credits, ["form", "release_id"]).select(
        "artist_id", "form"
    )
    eligible_keys = absent_from(
        shared_keys, co_credited.distinct(), co_credited.columns
    )
    features = _find_collaborators(candidate_credits, credits, max_chance).unionByName(
        _build_genre_era_features(candidate_credits, tables)
    )
    memberships = join_skewed(
        features, eligible_keys, "artist_id", sized_by=candidate_credits
    ).select(
        col("artist_id").alias("member"),
        struct("form", "kind", "detail").alias("group"),
    )
    return _filter_duplicate_keys(materialize(memberships), ["group"])


def _filter_duplicate_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep only the rows whose key occurs more than once."""
    return (
        with_group_totals(df, key_cols, count("*").alias("size"))
        .where("size > 1")
        .drop("size")
    )


def _build_blocking_keys(tables: TableSet, min_fuzzy_length: int) -> DataFrame:
    """Return ``(artist_id, form, is_name)``, where ``form`` is a hash shared by similar names."""
    spellings = artist_spellings(tables)
    name_keys = (
        spellings.select(
            "artist_id", name_match_key("spelling").alias("key"), "is_name"
        )
        .dropna()
        .repartition(get_shuffle_partitions(spellings.sparkSession), "artist_id", "key")
        .distinct()
    )
    variants = name_keys.withColumn(
        "form", explode(deletion_variants(col("key"), min_fuzzy_length))
    )
    return _deduplicate_blocking_keys(variants, xxhash64("form"))


def _find_shared_blocking_keys(blocking_keys: DataFrame) -> DataFrame:
    """Return the keys shared by multiple artists, merging keys that have the same set of artists."""
    keys_with_stats = with_group_totals(
        blocking_keys,
        "form",
        count("*").alias("size"),
        set_fingerprint("artist_id").alias("sharers"),
    )
    return _deduplicate_blocking_keys(keys_with_stats.where("size > 1"), col("sharers"))


def _deduplicate_blocking_keys(df: DataFrame, key_expr: Column) -> DataFrame:
    return df.groupBy("artist_id", key_expr.alias("form")).agg(
        F.max("is_name").alias("is_name")
    )


def _find_collaborators(
    candidate_credits: DataFrame, credits: DataFrame, max_chance: float
) -> DataFrame:
    """Return each artist's collaborators, excluding those likely to be shared by chance."""
    credits_with_counts = with_group_totals(
        credits, "release_id", (count("*") - 1).alias("others")
    )
    co_credit_counts = materialize(
        credits_with_counts.groupBy("artist_id").agg(F.sum("others").alias("meetings"))
    )
    chance = 1 - exp(-col("meetings") / (row_count(co_credit_counts) + _PRIOR_ARTISTS))
    informative_credits = join_skewed(
        credits, co_credit_counts.where(chance <= max_chance), "artist_id", "left_semi"
    )
    collaborators = materialize(
        informative_credits.select("release_id", col("artist_id").alias("detail"))
    )
    return (
        join_tiled(candidate_credits, collaborators, "release_id")
        .where("artist_id != detail")
        .select("artist_id", lit("partner").alias("kind"), "detail")
        .distinct()
    )


def _build_genre_era_features(
    candidate_credits: DataFrame, tables: TableSet
) -> DataFrame:
    primary_genres = (
        join_skewed(candidate_credits, tables.release_genres, "release_id")
        .groupBy("artist_id", normalize_text("genre_name").alias("genre"))
        .agg(count("*").alias("releases"))
        .where(col("genre") != "")
        .groupBy("artist_id")
        .agg(min_by("genre", struct(-col("releases"), "genre")).alias("genre"))
    )
    years = tables.releases.where(col("year").between(*VALID_YEAR_RANGE)).select(
        "release_id", "year"
    )
    eras = (
        join_skewed(candidate_credits, years, "release_id")
        .groupBy("artist_id")
        .agg(floor(avg("year") / _ERA_YEARS).alias("era"))
        .withColumn("era", explode(array("era", col("era") + 1)))
    )
    return primary_genres.join(eras, "artist_id").select(
        "artist_id",
        lit("scene").alias("kind"),
        xxhash64("genre", "era").alias("detail"),
    )
