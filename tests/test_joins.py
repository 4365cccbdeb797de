"""Salted joins and size-based broadcast joins return the same rows as a regular join."""

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from obralens.operators import joins
from obralens.operators.bloom import build_bloom_splitter
from tests.support import get_physical_plan

N_ROWS = 60_000


def make_skewed_df(spark, id_col: str, hot_key: str | None):
    """Build a DataFrame with the hot key in a third of its rows; other keys occur at most twice."""
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(expr("string(id div 2)"))
    return spark.range(N_ROWS).select(key.alias("k"), col("id").alias(id_col))


def assert_dataframes_equal(actual, expected):
    assert actual.columns == expected.columns
    assert actual.exceptAll(expected).union(expected.exceptAll(actual)).isEmpty()


def largest_task_share(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    ("hot_left", "hot_right"), [("5", "8"), (None, "8"), ("alone", None)]
)
def test_salted_join_matches_regular_join(at_scale, how, hot_left, hot_right):
    left_df = make_skewed_df(at_scale, "l", hot_left)
    right_df = make_skewed_df(at_scale, "r", hot_right).where("r % 50 > 3")
    joined_df = joins.salted_join(left_df, right_df, ["k"], "l", "r", how)
    assert "_left_salt" in get_physical_plan(joined_df)
    assert_dataframes_equal(joined_df, left_df.join(right_df, "k", how))


def test_salted_join_distributes_key_skewed_on_both_sides(at_scale, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 50)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    left_df, right_df = (
        make_skewed_df(at_scale, name, "5").where(col(name) < 900) for name in "lr"
    )
    joined_df = joins.salted_join(left_df, right_df, ["k"], "l", "r")
    assert_dataframes_equal(joined_df, left_df.join(right_df, "k", "left"))
    assert largest_task_share(joined_df) < 0.3


def test_salted_join_spreads_hot_key_across_partitions(at_scale, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 500)
    left_df = at_scale.range(N_ROWS // 2).select(
        col("id").cast("string").alias("k"), "id"
    )
    right_df = make_skewed_df(at_scale, "r", "5")
    assert largest_task_share(left_df.join(right_df, "k", "left")) > 1 / 3
    assert (
        largest_task_share(joins.salted_join(left_df, right_df, ["k"], "id", "r"))
        < 1 / 4
    )


def test_splits_all_hot_keys_regardless_of_key_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 5)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "SPLITS_PER_PARTITION", 75)
    df = spark.range(N_ROWS).withColumn("k", col("id") % 300)
    assert (
        list(joins._compute_hot_key_splits({"left": df}, ["k"])["left"].values())
        == [2] * 300
    )


def test_uniformly_distributed_keys_are_not_salted(at_scale):
    df = at_scale.range(N_ROWS).withColumn("k", col("id"))
    assert "salt" not in get_physical_plan(
        joins.salted_join(df, df.toDF("r", "k"), ["k"], "id", "r")
    )


def test_lookup_join_broadcasts_only_within_size_threshold(at_scale, monkeypatch):
    df = make_skewed_df(at_scale, "l", "5")
    lookup_df = at_scale.range(100).selectExpr(
        "string(id) AS k", "repeat('x', 1000) AS name"
    )
    broadcast_join_df = joins.lookup_join(df, lookup_df, ["k"], "l")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 50_000)
    shuffle_join_df = joins.lookup_join(df, lookup_df, ["k"], "l")
    assert "BroadcastHashJoin [k#" in get_physical_plan(
        broadcast_join_df
    ) and "SortMergeJoin" not in get_physical_plan(broadcast_join_df)
    assert "BroadcastHashJoin [k#" not in get_physical_plan(
        shuffle_join_df
    ) and "SortMergeJoin [k#" in get_physical_plan(shuffle_join_df)
    assert_dataframes_equal(shuffle_join_df, broadcast_join_df)


@pytest.mark.parametrize("max_bytes", [2**20, 5_000, 0])
def test_exclude_keys_result_is_independent_of_broadcast_threshold(
    at_scale, monkeypatch, max_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    df = make_skewed_df(at_scale, "l", None)
    remaining_df = joins.exclude_keys(df, df.where("l < 4000"), ["k"])
    assert_dataframes_equal(remaining_df, df.where("l >= 4000 AND k IS NOT NULL"))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_across_key_types(
    spark,
):
    keys_df = spark.range(3_200).selectExpr("int(id) AS a", "nullif(id % 2, 0) AS b")
    df = spark.range(N_ROWS).selectExpr("id AS a", "nullif(id % 2, 0) AS b")
    candidates_df, unmatched_df = build_bloom_splitter(keys_df, 2**20)(df)
    assert unmatched_df.where("a < 3200").isEmpty() and candidates_df.count() < 3_400
    assert_dataframes_equal(candidates_df.union(unmatched_df), df)
    assert build_bloom_splitter(keys_df.limit(0), 2**20)(df).suspect.isEmpty()
