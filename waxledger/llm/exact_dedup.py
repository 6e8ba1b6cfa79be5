"""Exact deduplication that stays balanced when one text fills much of the corpus.

Copies are combined in three steps: inside each input partition, inside each salted group of a
digest, and across a digest's salts. Every step groups on the full content next to the digest, so
two texts are never taken for equal because their digests are. It all runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnull,
    length,
    max_by,
    pmod,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from waxledger.functions.evaluation import evaluate_once
from waxledger.llm.corpus import WHITESPACE_PATTERN, drop_ids, keep_ids, null_to_empty
from waxledger.operators.skew import join_skewed
from waxledger.runtime.scratch import materialize, materialize_and_cleanup

Expression = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    return regexp_replace(text, WHITESPACE_PATTERN, "")


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Expression = without_white_space,
    digest: Expression = sha256,
    salts: int = 64,
) -> DataFrame:
    """For every row: its id, ``keep_id``, ``group_size``, ``kept`` and its content's ``digest``.

    Rows are copies if ``normalize`` makes their texts equal. Of those, the longest original text
    stays, and in a tie the lowest id, with null last. A null text counts as empty, so all blank
    texts are one group. A repeated row counts each time and gets the same verdict each time. Texts
    of any length are compared whole, and no rows give no rows.
    """
    text = null_to_empty(text_col)
    contents = docs.select(
        col(id_col).alias("id"),
        length(text).alias("length"),
        evaluate_once(normalize(text)).alias("content"),
    ).withColumn("digest", digest(col("content")))

    def verdicts() -> DataFrame:
        groups = materialize(_aggregate_by_content(contents, salts))
        members = materialize(contents.select("id", "digest"))
        return _assign_groups(members, groups, contents, salts).select(
            col("id").alias(id_col),
            "keep_id",
            "group_size",
            col("id").eqNullSafe(col("keep_id")).alias("kept"),
            "digest",
        )

    return materialize_and_cleanup(docs.sparkSession, verdicts)


def drop_exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each content: the one that ``exact_copies`` keeps, with all its columns.

    Copies are taken out by their ids. Only rows that share an id, or have none, are told apart by
    their contents once more, so a repeated row stays once and an id's other texts are judged apart.
    """
    named = col(id_col).alias("id"), null_to_empty(text_col).alias("text")
    verdicts = find_exact_duplicates(docs.select(*named), id_col="id")
    exceptions = materialize(
        verdicts.groupBy("id")
        .agg(count("*").alias("rows"), bool_or("kept").alias("kept"))
        .where("rows > 1 OR NOT kept")
    )
    originals = drop_ids(docs, exceptions.select(col("id").alias(id_col)))
    shared_ids = exceptions.where("kept").select(col("id").alias(id_col))
    if shared_ids.isEmpty():
        return originals
    namesakes = keep_ids(docs, shared_ids).select(*named, struct("*").alias("row"))
    return originals.unionByName(_deduplicate_shared_ids(namesakes, verdicts))


def _deduplicate_shared_ids(namesakes: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Of ``(id, text, row)``, the longest row for each id and content that ``verdicts`` keeps."""
    longest = namesakes.groupBy(
        "id", without_white_space(col("text")).alias("content")
    ).agg(max_by("row", struct(length("text"), "text")).alias("row"))
    key = struct("id", "digest").alias("key")
    keyed = longest.withColumn("digest", sha256(col("content"))).select(key, "row")
    kept = verdicts.where("kept").select(key).distinct()
    return keyed.join(kept, "key", "left_semi").select("row.*")


def _aggregate_by_content(contents: DataFrame, salts: int, *carried: str) -> DataFrame:
    """One row per distinct content: ``(digest, keep_id, group_size, *carried)``.

    The partial aggregate before the first shuffle is the local step. A task of the last step gets
    at most ``salts`` rows for a content, however many copies there are.
    """
    rank = struct((-col("length")).alias("brevity"), isnull("id").alias("no_id"), "id")
    salt_winners = contents.groupBy(
        "digest", pmod(xxhash64("id"), salts), "content"
    ).agg(F.min(rank).alias("winner"), count("*").alias("copies"))
    return (
        salt_winners.groupBy("digest", "content")
        .agg(
            F.min("winner")["id"].alias("keep_id"), F.sum("copies").alias("group_size")
        )
        .select("digest", "keep_id", "group_size", *carried)
    )


def _assign_groups(
    members: DataFrame, groups: DataFrame, contents: DataFrame, salts: int
) -> DataFrame:
    """Give each row its group: by digest where that proved to name one content, else by content."""
    shared = materialize(
        groups.groupBy("digest").count().where("count > 1").select("digest")
    )
    if shared.isEmpty():
        return join_skewed(members, groups, "digest")
    by_digest = join_skewed(
        members, groups.join(shared, "digest", "left_anti"), "digest"
    )
    disputed = materialize(
        join_skewed(contents, shared, "digest", "left_semi", sized_by=members)
    )
    by_content = join_skewed(
        disputed,
        _aggregate_by_content(disputed, salts, "content"),
        ["digest", "content"],
    )
    return by_digest.unionByName(by_content.select(*by_digest.columns))
