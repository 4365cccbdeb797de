"""Exact quantiles for groups of any size.

Spark's `percentile` holds every distinct value of a group in one task's memory. This module counts
each distinct value, range-partitions the counts into slices, and computes cumulative counts only
within the slices that contain a target rank.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    monotonically_increasing_id,
    when,
)

from obralens.operators.joins import lookup_join
from obralens.operators.ordering import SLICE_COLUMN, partition_into_slices
from obralens.sources.storage import checkpoint_reliably


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return checkpointed value counts per group: `keys`, `value`, `n` and `SLICE_COLUMN`.

    Nulls are counted too, so other column statistics can be computed from the same table.
    """
    counts = df.groupBy(*keys, col(value_col).alias("value")).agg(count("*").alias("n"))
    return checkpoint_reliably(partition_into_slices(counts, [*keys, "value"]))


def count_where(condition: Column) -> Column:
    """Count the original rows matching `condition`, as an aggregate over `value_counts` output."""
    return F.sum(when(condition, col("n")).otherwise(0))


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group that has non-null values, with a column for each named quantile.

    `counts` is the output of `value_counts`, optionally filtered, and must have non-null keys.
    Quantile p is linearly interpolated at position p * (n - 1) of the sorted values.
    """
    counts = counts.where(col("value").isNotNull())
    positions = {name: (col("total") - 1) * p for name, p in quantiles.items()}

    group_window = Window.partitionBy(*keys)
    slices = (
        counts.groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum("n").alias("size"))
        .withColumn(
            "start",
            F.sum("size").over(group_window.orderBy(SLICE_COLUMN)) - col("size"),
        )
        .withColumn("total", F.sum("size").over(group_window))
    )
    start, size = col("start"), col("size")
    contains_rank = [
        (ceil(pos) >= start) & (floor(pos) < start + size) for pos in positions.values()
    ]
    target_slices = slices.where(reduce(operator.or_, contains_rank))
    # Sorting by a numeric surrogate key is much faster than sorting by the string keys.
    target_slices = checkpoint_reliably(
        target_slices.withColumn("walk", monotonically_increasing_id())
    )
    cumulative_window = (
        Window.partitionBy("walk")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = lookup_join(
        counts, target_slices, [*keys, SLICE_COLUMN], spread_by="value", how="inner"
    ).withColumn("reached", start + F.sum("n").over(cumulative_window))
    return ranked.groupBy(*keys).agg(
        *(_interpolate_at(pos).alias(name) for name, pos in positions.items())
    )


def _interpolate_at(position: Column) -> Column:
    value = col("value").cast("double")
    cumulative_count = col("reached")
    lower = F.min(when(cumulative_count > floor(position), value))
    upper = F.min(when(cumulative_count > ceil(position), value))
    return lower + (upper - lower) * F.max(position - floor(position))
