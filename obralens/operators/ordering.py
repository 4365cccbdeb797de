"""Top-k selection, ranking and row numbering without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from obralens.sources.storage import checkpoint_reliably

SLICE_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows per key, including null keys, numbered from 1 in `place`.

    For `k` below `spark.sql.optimizer.windowGroupLimitThreshold`, Spark limits each key to `k`
    rows per input partition before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row per key with all columns. Column pruning still applies at the scan."""
    return top_per_key(df, keys, order_by, 1).drop("place")


def top_ranked(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows, numbered from 1 in `place`. The window runs after the limit."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("place", row_number)


def seeded_sample(
    df: DataFrame, id_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample exactly `size` rows, or all if there are fewer, independently of partitioning.

    Selects the rows with the lowest hashes of `id_cols`, which must form a unique key. An extra
    pass counts `df` to derive a hash threshold, so few rows reach the final sort.
    """
    uniform_hash = xxhash64(lit(seed), *id_cols) / 2.0**64 + 0.5
    oversample_fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.where(uniform_hash <= oversample_fraction)
        .orderBy(uniform_hash, *id_cols)
        .limit(size)
    )


def rank_distinct_scores(
    df: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    """Rank the distinct non-null scores within each key, highest first.

    `place` is 1 plus the number of the key's rows with a higher score. The window runs over the
    distinct scores rather than the input rows.
    """
    score_window = Window.partitionBy(*keys).orderBy(desc(score_col))
    ranks = (
        df.where(col(score_col).isNotNull())
        .groupBy(*keys, score_col)
        .count()
        .withColumn(
            "place", (F.sum("count").over(score_window) - col("count") + 1).cast("int")
        )
    )
    return checkpoint_reliably(ranks.drop("count"))


def partition_into_slices(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition `df` into evenly sized slices and add the partition ID as `SLICE_COLUMN`.

    Every action resamples the range boundaries, so materialise the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, first: int = 1
) -> DataFrame:
    """Prepend `output_col` with consecutive row numbers in `order_by` order, starting at `first`.

    Rows are numbered within each slice, then a per-slice offset makes the numbering global.
    """
    indexed_df = checkpoint_reliably(
        partition_into_slices(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", monotonically_increasing_id())
    )
    rows_before = F.sum("n").over(Window.orderBy(SLICE_COLUMN)) - col("n")
    offsets = (
        indexed_df.groupBy(SLICE_COLUMN)
        .agg(count("*").alias("n"), F.min("_id").alias("first_id"))
        .select(SLICE_COLUMN, (rows_before - col("first_id") + first).alias("_offset"))
    )
    row_number = col("_id") + col("_offset")
    return indexed_df.join(broadcast(offsets), SLICE_COLUMN).select(
        row_number.alias(output_col), *df.columns
    )
