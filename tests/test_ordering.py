"""Tests for deduplication, row numbering, sampling, exact quantiles and spells across slices."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from obralens.operators import ordering
from obralens.operators.quantiles import exact_quantiles, value_counts
from obralens.operators.spells import compute_spells
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    table,
    collect_sorted_tuples,
)


def test_first_per_key_keeps_whole_rows_and_treats_null_as_a_key(spark):
    rows = [("a", 2, "late"), ("a", 1, None), (None, 4, "x"), (None, 3, "y")]
    deduplicated_df = ordering.first_per_key(
        table(spark, "k string, at int, v string", rows), ["k"], ["at"]
    )
    assert collect_sorted_tuples(deduplicated_df) == [(None, 3, "y"), ("a", 1, None)]


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("k", col("id") % 3)
    plan = get_physical_plan(ordering.first_per_key(df, ["k"], ["id"]))
    assert "row_number(), 1, Partial" in plan[plan.index("Exchange") :]


def test_row_numbers_are_consecutive_across_slices(at_scale):
    df = at_scale.range(5_000).select((col("id") * 7919 % 5_000).alias("value"))
    numbered_df = ordering.with_row_number(df, ["value"], "number", first=10)
    assert collect_sorted_tuples(numbered_df) == [
        (value + 10, value) for value in range(5_000)
    ]
    assert (
        ordering.with_row_number(df.where("value < 0"), ["value"], "number").count()
        == 0
    )


def test_hot_key_is_partitioned_into_balanced_slices(at_scale):
    df = at_scale.range(40_000).withColumn("k", least(col("id"), lit(100)))
    slice_sizes_df = (
        ordering.partition_into_slices(df, ["k", "id"])
        .groupBy(ordering.SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 40_000 / 4


def test_tied_scores_have_same_rank(spark):
    rows = [("a", 0.5), ("a", 0.5), ("a", 0.1), ("a", None), ("b", 0.0)]
    scores_df = table(spark, "k string, score double", rows)
    ranks_df = ordering.rank_distinct_scores(scores_df, ["k"], "score")
    assert collect_sorted_tuples(ranks_df) == [
        ("a", 0.5, 1),
        ("a", 0.1, 3),
        ("b", 0.0, 1),
    ]


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    def draw_sample(n_partitions: int, seed: int = 42) -> list:
        df = spark.range(0, 100_000, numPartitions=n_partitions)
        return [
            row_id
            for row_id, in collect_sorted_tuples(
                ordering.seeded_sample(df, ["id"], 15_000, seed)
            )
        ]

    sample = draw_sample(1)
    assert len(set(sample)) == 15_000
    assert sample == draw_sample(13) != draw_sample(13, seed=1)
    assert np.mean(np.array(sample) < 30_000) == pytest.approx(0.3, abs=0.02)
    assert ordering.seeded_sample(spark.range(7), ["id"], 15_000, 42).count() == 7


def test_quantiles_are_exact_for_groups_of_any_size(at_scale):
    rng = random.Random(1)
    values_by_key = {
        "hot": [rng.lognormvariate(0, 3) for _ in range(6_000)],
        "ties": [float(rng.randrange(4)) for _ in range(2_000)],
        "one": [5.0],
        "two": [-1.0, 2.0],
    }
    rows = [
        (key, value) for key, group in values_by_key.items() for value in [*group, None]
    ]
    df = table(at_scale, "k string, x double", [*rows, ("none", None)])
    counts_df = value_counts(df, ["k"], "x")
    probabilities = {
        "lowest": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p90": 0.9,
        "highest": 1.0,
    }
    expected = [
        (key, *np.quantile(group, list(probabilities.values())).tolist())
        for key, group in values_by_key.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(exact_quantiles(counts_df, ["k"], probabilities)),
        expected,
    )


def test_quantiles_interpolate_across_slice_boundaries(at_scale):
    counts_df = value_counts(at_scale.range(8).withColumn("k", lit("a")), ["k"], "id")
    assert counts_df.select(ordering.SLICE_COLUMN).distinct().count() > 4
    quantiles_df = exact_quantiles(
        counts_df, ["k"], {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    )
    assert collect_sorted_tuples(quantiles_df) == [("a", 1.75, 3.5, 5.25)]


@pytest.mark.parametrize("change_rate", [0.0, 0.002, 0.5, 1.0])
def test_spells_are_merged_across_slice_boundaries(at_scale, change_rate):
    rng, rows, expected = random.Random(2), [], []
    for key, size in {
        "a": 3,
        "hot": 2_500,
        "i": 1,
        "j": 400,
        "k": 40,
        "warm": 900,
    }.items():
        states = itertools.accumulate(rng.random() < change_rate for _ in range(size))
        key_rows = [
            (key, i // 700, i, state % 3, rng.random())
            for i, state in enumerate(states)
        ]
        runs = [
            list(run) for _, run in itertools.groupby(key_rows, key=lambda row: row[3])
        ]
        end_days = [run[0][1] for run in runs[1:]] + [None]
        rows += key_rows
        expected += [
            (
                key,
                spell_no,
                run[0][3],
                run[0][1],
                end_day,
                len(run),
                max(row[4] for row in run),
            )
            for spell_no, (run, end_day) in enumerate(zip(runs, end_days), start=1)
        ]
    rng.shuffle(rows)
    df = table(at_scale, "k string, day int, id int, s int, m double", rows)
    assert_same_rows(
        collect_sorted_tuples(compute_spells(df, "k", "day", "id", "s", "m")), expected
    )
