"""Tests that sketches stay within their error bounds, even on inputs that exceed their capacity."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, concat, floor, lit, sqrt, when

from obralens.functions.text import PROBLEM_KEYWORDS
from obralens.plans import estimates, profile
from obralens.queries import problems
from obralens.schema import CODE, PROBLEM
from tests.support import collect_sorted_tuples


def assert_rank(
    values: list[float], estimate: float, quantile: float, rank_error: float
) -> None:
    values, n = np.array(values), len(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * n + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * n - 1


def assert_frequent(approx_counts: dict[str, int], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {text for text, n in exact_counts.items() if n > 0.002 * total} <= set(
        approx_counts
    )
    for text, n in approx_counts.items():
        assert (
            exact_counts[text] >= 0.001 * total
            and abs(n - exact_counts[text]) <= 0.001 * total
        )


def test_key_overlap_and_cardinality_estimates_on_large_sources(spark):
    id_ranges = {
        "detalle": (0, 900_000),
        "f12b": (300_000, 1_300_000),
        "cierre": (899_000, 1_500_000),
    }
    bronze = {
        name: spark.range(*id_ranges[name]).selectExpr(f"string(id) {CODE}")
        for name in id_ranges
    }
    for name, n in collect_sorted_tuples(estimates.key_overlap(bronze)):
        starts, ends = zip(*map(id_ranges.get, profile.CODE_SETS[name]))
        assert abs(n - (min(ends) - max(starts))) <= 0.03 * (max(ends) - min(starts))
    for name, _, n_filled, n_distinct in collect_sorted_tuples(
        estimates.column_cardinality(bronze)
    ):
        assert 0.95 * n_filled <= n_distinct <= n_filled == len(range(*id_ranges[name]))


def test_frequent_problems_within_error_bounds(spark, data_dir):
    raw_texts = (
        pq.read_table(f"{data_dir}/f12b_feed.parquet")[PROBLEM].drop_null().to_pylist()
    )
    keywords = [keyword for rule in PROBLEM_KEYWORDS.values() for keyword in rule]
    texts = filter(None, (text.replace('"', "").strip() for text in raw_texts))
    exact_counts = Counter(
        text for text in texts if not any(word in text.lower() for word in keywords)
    )
    assert_frequent(
        dict(collect_sorted_tuples(problems.approx_frequent_problems(spark, data_dir))),
        exact_counts,
    )


def test_frequent_problems_in_long_tailed_distribution(spark):
    suffix = when(col("id") % 2 == 0, col("id")).otherwise(-floor(sqrt("id")))
    feed_df = spark.range(200_000).select(concat(lit("texto "), suffix).alias(PROBLEM))
    exact_counts = Counter(
        dict(collect_sorted_tuples(feed_df.groupBy(PROBLEM).count()))
    )
    approx_counts = dict(collect_sorted_tuples(estimates.frequent_problems(feed_df)))
    assert approx_counts
    assert_frequent(approx_counts, exact_counts)
