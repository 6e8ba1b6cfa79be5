import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, lead, row_number, spark_partition_id

from tests.support import rows, settings
from waxledger.operators.ordered import OrderedGroups
from waxledger.operators.skew import (
    HOT_KEY_ROWS_CONF,
    SALT_COUNT_COLUMN,
    HotKeys,
    join_skewed,
    join_tiled,
)


@pytest.fixture
def facts(spark, as_if_large):
    """Yield a skewed DataFrame of 600 rows: half have key 0 and some have a null key."""
    skew_conf = {
        HOT_KEY_ROWS_CONF: "20",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, skew_conf):
        yield spark.range(600).selectExpr(
            "id", "IF(id % 2 = 0, 0, nullif(id % 50, 1)) AS key"
        )


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, facts, how):
    lookup_df = spark.range(40).selectExpr("id DIV 2 AS key", "id AS value")
    assert rows(join_skewed(facts, lookup_df, "key", how)) == rows(
        facts.join(lookup_df, "key", how)
    )


def test_salting_spreads_hot_key_across_partitions(facts):
    counts_df = facts.groupBy("key").count()
    assert largest_partition_share(facts.join(counts_df, "key")) > 0.5
    assert largest_partition_share(join_skewed(facts, counts_df, "key")) < 0.2


def test_salted_join_rejects_full_join_and_mismatched_key_types(facts):
    hot_keys = HotKeys.find(facts, ["key"])
    with pytest.raises(ValueError, match="full"):
        hot_keys.join(facts, facts, "full")
    with pytest.raises(TypeError, match="same types"):
        hot_keys.join(facts, facts.selectExpr("int(key) AS key"))


def test_tiled_join_matches_plain_join_and_balances_partitions(facts):
    left_df = facts.where("id < 120")
    right_df = left_df.withColumnRenamed("id", "other")
    tiled_df = join_tiled(left_df, right_df, "key")
    assert rows(tiled_df) == rows(left_df.join(right_df, "key"))
    assert largest_partition_share(tiled_df) < 0.2


def test_chunked_windows_match_plain_windows(facts):
    non_null_df = facts.dropna()
    predicate = col("id") % 200 < 70
    groups = OrderedGroups.of(non_null_df, ["key"], ["id"])
    chunked = (
        groups.with_previous("before", col("id"))
        .where(predicate)
        .with_number("place")
        .with_next("after", col("id"))
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = (
        non_null_df.withColumn("before", lag("id").over(window))
        .where(predicate)
        .withColumns(
            {"place": row_number().over(window), "after": lead("id").over(window)}
        )
    )
    assert groups.is_split
    assert rows(chunked.rows, *expected_df.columns) == rows(expected_df)


def test_salt_count_is_sized_per_key_with_many_hot_keys(spark, as_if_large):
    facts_df = spark.range(60_000).selectExpr(
        "id", "IF(id < 15000, -1, id % 1500) AS key"
    )
    lookup_df = spark.range(-1, 1500).selectExpr("id AS key", "2 * id AS value")
    skew_conf = {
        HOT_KEY_ROWS_CONF: "20",
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, skew_conf):
        hot_keys = HotKeys.find(facts_df, ["key"])
        joined_df = hot_keys.join(facts_df, lookup_df)
        assert dict(hot_keys.table.groupBy(SALT_COUNT_COLUMN).count().collect()) == {
            400: 1,
            8: 1500,
        }
        assert largest_partition_share(joined_df) < 0.02
        assert joined_df.where("value = 2 * key").count() == 60_000


def test_hot_keys_are_cached_per_table_and_key(facts):
    assert HotKeys.find(facts, ["key"]) is HotKeys.find(facts, ["key"])


def test_tiled_join_balances_one_sided_skew(facts):
    small_df = facts.where("id < 2").withColumnRenamed("id", "other")
    tiled_df = join_tiled(small_df, facts, "key")
    assert rows(tiled_df) == rows(small_df.join(facts, "key"))
    assert largest_partition_share(tiled_df) < 0.2
