"""Build per-task sketches and merge them with a two-level aggregation.

A plain aggregation sends every task's sketch to a single reducer. With hundreds of thousands of
tasks, that volume of data outweighs the savings from using sketches.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

FIRST_LEVEL_MERGES = 512

# KLL quantile sketch size; keeps the rank error below 0.1%.
KLL_K = 4_096


def group_by_task_bucket(df: DataFrame, keys: Sequence[str] = ()) -> GroupedData:
    """Group by `keys` and a bucket of tasks for the first level of a two-level sketch merge."""
    task_bucket = spark_partition_id() % FIRST_LEVEL_MERGES
    return df.withColumn("_task_group", task_bucket).groupBy(*keys, "_task_group")


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return a double column's exact non-null count `n` and approximate quantiles per group."""
    sketches = group_by_task_bucket(df, keys).agg(
        kll_sketch_agg_double(value_col, KLL_K).alias("sketch")
    )
    merged = sketches.groupBy(*keys).agg(
        kll_merge_agg_double("sketch", KLL_K).alias("sketch")
    )
    estimates = kll_sketch_get_quantile_double("sketch", lit(list(quantiles.values())))
    return merged.select(
        *keys,
        kll_sketch_get_n_double("sketch").alias("n"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )
