"""Tests for the correctness and partition balance of ranking and merge operators on skewed keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quaylog.operators import merges, ranking
from quaylog.operators.columns import select_existing, union_batches
from quaylog.sinks.parquet import cluster_for_write
from quaylog.workspace import broadcast_if_small
from tests.support import assert_same_rows, get_physical_plan, rows, settings

ROW_COUNT = 3000
NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 0 in half the rows, some null keys, and tied and null values."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 > 0 THEN id % 97 END AS key"
    return spark.range(ROW_COUNT).selectExpr(
        "id", key_expr, "nullif(id * 7 % 13, 3) AS value"
    )


def max_partition_fraction(df) -> float:
    return max(df.rdd.glom().map(len).collect()) / ROW_COUNT


def rank_over(*order_by, group=("key",)):
    return F.rank().over(Window.partitionBy(*group).orderBy(*order_by))


def test_number_rows(skewed):
    expected_df = skewed.withColumn("n", rank_over("value", "id", group=[F.lit(0)]) + 9)
    assert_same_rows(
        ranking.number_rows(skewed, ["value", "id"], "n", start=10), rows(expected_df)
    )


def test_number_rows_per_group(skewed):
    result_df = ranking.number_rows_per_group(
        skewed, ["key"], [F.desc("value"), "id"], "n"
    )
    group_size = F.count("*").over(Window.partitionBy("key"))
    expected_df = skewed.select("id", rank_over(F.desc("value"), "id"), group_size)
    assert_same_rows(result_df.select("id", "n", "group_size"), rows(expected_df))


def test_ties_share_a_rank(skewed):
    expected_df = skewed.withColumn(
        "n", rank_over(F.desc("key"), F.desc("value"), group=[F.lit(0)])
    )
    assert_same_rows(
        ranking.rank_descending(skewed, ["key", "value"], "n"), rows(expected_df)
    )


@pytest.mark.parametrize("n", ["3", "1200", "coalesce(key, 2)"])
def test_top_n(skewed, n):
    result_df = ranking.top_n(
        skewed, ["key"], ["value", "id"], int(n) if n.isdigit() else F.expr(n)
    )
    expected_df = skewed.withColumn("rank", rank_over("value", "id")).filter(
        f"rank <= {n}"
    )
    assert_same_rows(result_df, rows(expected_df))


def test_first_and_last_per_key_keep_whole_rows(skewed):
    for deduplicate, sort_order in [
        (merges.first_per_key, F.asc),
        (merges.last_per_key, F.desc),
    ]:
        expected_df = (
            skewed.withColumn("n", rank_over(sort_order("id")))
            .filter("n = 1")
            .drop("n")
        )
        assert_same_rows(deduplicate(skewed, ["key"], ["id"]), rows(expected_df))


def test_salted_left_join_distributes_hot_key(spark, skewed):
    lookup_df = spark.range(50).selectExpr("id AS key", "id + 100 AS found")
    with settings(spark, NO_BROADCAST_OR_AQE_CONF):
        joined_df = merges.salted_left_join(skewed, lookup_df, ["key"], spread_by="id")
        assert_same_rows(joined_df, rows(skewed.join(lookup_df, "key", "left")))
        assert max_partition_fraction(joined_df) < 0.3


def test_cluster_for_write_distributes_hot_key(skewed):
    assert (
        max_partition_fraction(cluster_for_write(skewed, ["key"], spread_by="id")) < 0.2
    )


def test_broadcast_if_small_respects_size_limit(spark, skewed):
    with settings(spark, NO_BROADCAST_OR_AQE_CONF):
        for limit, is_broadcast in [(1 << 20, True), (100, False)]:
            joined_df = skewed.join(broadcast_if_small(spark.range(100), limit), "id")
            assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
            assert joined_df.count() == 100


def test_union_batches_with_different_schemas(spark):
    union_df = union_batches(
        [spark.sql("SELECT 1 a, 2 b"), *[spark.sql("SELECT 3 b, 4 c")] * 2]
    )
    assert_same_rows(
        select_existing(union_df, ["c", "x", "b"]), [(None, 2), (4, 3), (4, 3)]
    )
