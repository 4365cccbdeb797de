"""Approximate profiling with mergeable sketches, for when exact results do not justify a shuffle."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    posexplode,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from obralens.functions.cleaning import clean_text, quoted, string_array_literal
from obralens.operators.shaping import (
    explode_dimensions,
    stack_rows,
    select_cleaned_columns,
    union_with_label,
)
from obralens.operators.sketches import approx_quantiles, group_by_task_bucket
from obralens.plans import profile
from obralens.plans.gold_report import filter_valid_gaps
from obralens.plans.oversight import comparison_group_columns
from obralens.plans.problems import filter_unclassified
from obralens.plans.profile import CODE_SETS, QUARTILES, VARIABLE_KEY, BronzeTables
from obralens.schema import CODE, PROBLEM

# Log2 sketch sizes, giving a standard error of 0.4% for theta sketches and 0.8% for HyperLogLog.
THETA_LG_ENTRIES = 16
HLL_LG_BUCKETS = 14


def key_overlap(bronze: BronzeTables) -> DataFrame:
    """Estimate distinct project codes per source and their intersections using theta sketches."""
    codes = {
        name: select_cleaned_columns(table, [CODE]).toDF(name)
        for name, table in bronze.items()
    }
    sketches = (
        group_by_task_bucket(union_with_label(codes, "dataset"))
        .agg(*(theta_sketch_agg(name, THETA_LG_ENTRIES).alias(name) for name in bronze))
        .agg(*(theta_union_agg(name, THETA_LG_ENTRIES).alias(name) for name in bronze))
    )
    set_sizes = (
        [name, theta_sketch_estimate(reduce(theta_intersection, sources))]
        for name, sources in CODE_SETS.items()
    )
    return sketches.select(stack_rows(["code_set", "n_codes"], set_sizes))


def column_cardinality(bronze: BronzeTables) -> DataFrame:
    """Return each cleaned column's non-null count and HyperLogLog distinct count estimate."""

    def build_sketches(table: DataFrame) -> DataFrame:
        column_names = profile.get_variable_names(table)
        unpivot_expr = expr(
            f"posexplode(CAST(array({', '.join(map(quoted, column_names))}) AS array<string>))"
        )
        values = table.select(unpivot_expr.alias("at", "value")).withColumn(
            "value", clean_text("value")
        )
        partial_sketches = group_by_task_bucket(values, ["at"]).agg(
            count("value").alias("n"),
            hll_sketch_agg("value", HLL_LG_BUCKETS).alias("sketch"),
        )
        indexed_names = posexplode(string_array_literal(column_names)).alias(
            "at", "variable"
        )
        return (
            table.sparkSession.range(1)
            .select(indexed_names)
            .join(partial_sketches, "at", "left")
        )

    n_non_null = coalesce(F.sum("n"), lit(0))
    n_distinct = least(hll_sketch_estimate(hll_union_agg("sketch")), n_non_null)
    return (
        union_with_label(
            {name: build_sketches(table) for name, table in bronze.items()}, "dataset"
        )
        .groupBy(*VARIABLE_KEY)
        .agg(n_non_null.alias("n_filled"), n_distinct.alias("n_distinct"))
    )


def numeric_outliers(bronze: BronzeTables) -> DataFrame:
    """Estimate quartiles per profiled column and count outliers exactly against those estimates."""
    values = profile.unpivot_numeric_columns(bronze)
    # Safe to broadcast: one row per profiled column.
    bounds = broadcast(
        profile.with_outlier_bounds(
            approx_quantiles(values, VARIABLE_KEY, "value", QUARTILES)
        )
    )
    return (
        values.join(bounds, VARIABLE_KEY)
        .groupBy(*VARIABLE_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("n", *QUARTILES)),
            count_if(profile.is_outlier()).alias("n_outliers"),
        )
    )


def gap_medians(projects: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile of the gap per sector, per region and overall."""
    dimensions = {**comparison_group_columns(), "ALL": lit("ALL")}
    gaps = explode_dimensions(filter_valid_gaps(projects), dimensions, ["brecha"])
    return approx_quantiles(
        gaps, ["axis", "label"], "brecha", {"median_gap": 0.5, "p90_gap": 0.9}
    )


def frequent_problems(
    feed: DataFrame, min_share: float = 0.002, tolerance: float = 0.001
) -> DataFrame:
    """Find problem texts that exceed `min_share` of the reports not classified by keywords.

    The frequent-items sketch is sized to keep count errors well below `tolerance / 2` as a share
    of those reports, so no text with a share below `min_share - tolerance` is returned.
    """
    max_tracked = int(8 / tolerance)
    max_results = int(1 / (min_share - tolerance))
    partial_sketch = expr(f"approx_top_k_accumulate({PROBLEM}, {max_tracked})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {max_tracked})")
    most_common = expr(f"inline(approx_top_k_estimate(sketch, {max_results}))")
    return (
        group_by_task_bucket(
            filter_unclassified(select_cleaned_columns(feed, [PROBLEM]))
        )
        .agg(partial_sketch.alias("sketch"), count("*").alias("total"))
        # With no unclassified reports, grouping yields no rows instead of merging zero sketches.
        .groupBy(col("total") > 0)
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(most_common.alias(PROBLEM, "n"), "total")
        .where(col("n") > col("total") * (min_share - tolerance / 2))
        .drop("total")
    )
