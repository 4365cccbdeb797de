"""Equi-joins that broadcast based on measured table size and salt hot keys to handle skew."""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from obralens.operators.bloom import build_bloom_splitter
from obralens.operators.shaping import union_with_label
from obralens.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20

# Hot keys are detected from a sample, which affects only partitioning, never the join result.
SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 5_000
SPLITS_PER_PARTITION = 4


def estimate_table_bytes(table: DataFrame) -> int:
    """Estimate the in-memory hash table size of a table with scalar and numeric array columns."""
    row_bytes = lit(32 + 8 * len(table.columns))
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += coalesce(array_size(field.name) * 8, lit(0))
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key; `how` is "left" or "inner".

    `table` is scanned to estimate its size, so it should be materialised. A small table is
    broadcast to avoid shuffling `df`; a large one uses `salted_join`, salting on `spread_by`.
    """
    if estimate_table_bytes(table) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(table), list(keys), how)
    return salted_join(df, table, keys, spread_by, how=how)


def build_batch_key_filter(
    batch: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a pre-join filter that avoids fully shuffling large tables joined to `batch`.

    Uses an exact semi join if the batch keys are small enough to broadcast, and otherwise a Bloom
    filter, which may keep false positives. `batch` is scanned to estimate its size, so it should
    be materialised.
    """
    batch_keys = batch.select(*keys)
    if estimate_table_bytes(batch_keys) <= MAX_BROADCAST_BYTES:
        return lambda df: null_safe_filter_join(
            df, broadcast(batch_keys), keys, "left_semi"
        )
    bloom_splitter = build_bloom_splitter(batch_keys, MAX_BROADCAST_BYTES)
    return lambda df: bloom_splitter(df).suspect


def exclude_keys(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is not in `other_df`, using null-safe comparison.

    Both inputs should be materialised. If the excluded keys are too large to broadcast, only rows
    that a Bloom filter reports as possible matches are shuffled.
    """
    excluded_keys = other_df.select(*keys)
    if estimate_table_bytes(excluded_keys) <= MAX_BROADCAST_BYTES:
        return null_safe_filter_join(df, broadcast(excluded_keys), keys, "left_anti")
    candidates_df, unmatched_df = build_bloom_splitter(
        excluded_keys, MAX_BROADCAST_BYTES
    )(df)
    # Use an outer join because Catalyst would push an anti join below the Bloom filter.
    distinct_keys = (
        excluded_keys.select(struct(*keys).alias("_key")).distinct().hint("merge")
    )
    joined = candidates_df.join(distinct_keys, struct(*keys) == col("_key"), "left")
    return unmatched_df.union(joined.where(isnull("_key")).drop("_key"))


def null_safe_filter_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a "left_semi" or "left_anti" join with null-safe key equality."""
    other_df = other_df.select(*(col(key).alias(f"_other_{key}") for key in keys))
    key_conditions = (col(key).eqNullSafe(col(f"_other_{key}")) for key in keys)
    return df.join(other_df, reduce(operator.and_, key_conditions), how)


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Force a sort-merge join for inputs that both scale with data volume.

    Without the hint, Spark auto-broadcasts based on size on disk, which underestimates the
    in-memory size of highly compressible text.
    """
    return left.join(right.hint("merge"), list(keys), how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_salt_by: str,
    right_salt_by: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Perform a left or inner join, salting hot keys on either side to spread them across tasks.

    Rows of a hot key are salted by hashing a column that varies within the key, and the matching
    rows on the other side are replicated for every salt value. A key that is hot on both sides is
    joined on every pair of salts. Salts are deterministic, so retried tasks produce the same rows.
    If `right_salt_by` is omitted, the right side is assumed to have no hot keys.
    """
    right = right.dropna(subset=list(keys))
    splits = _compute_hot_key_splits(
        {"left": left, "right": right} if right_salt_by else {"left": left}, keys
    )
    if not any(splits.values()):
        return shuffle_join(left, right, keys, how)

    hot_hashes = {key for side_splits in splits.values() for key in side_splits}
    split_counts = [
        (key, splits["left"].get(key), splits.get("right", {}).get(key))
        for key in hot_hashes
    ]
    hot_keys = left.sparkSession.createDataFrame(
        split_counts, "_hash bigint, _n_left int, _n_right int"
    )
    is_hot = xxhash64(*keys) == col("_hash")
    left, right = (
        side.join(broadcast(hot_keys), is_hot, "left") for side in (left, right)
    )
    n_left, n_right = (coalesce(name, lit(1)) for name in ("_n_left", "_n_right"))
    left = _add_salt_columns(
        left, "_left_salt", _compute_salt(left_salt_by, n_left), "_right_salt", n_right
    )
    right = _add_salt_columns(
        right,
        "_right_salt",
        _compute_salt(right_salt_by, n_right),
        "_left_salt",
        n_left,
    )
    right = right.drop(*hot_keys.columns).withColumn("_matched", lit(True))
    joined = shuffle_join(left, right, [*keys, "_left_salt", "_right_salt"], how)
    # A key that is hot on the right always has a match, so drop its unmatched left-side replicas.
    return joined.where(col("_matched").isNotNull() | (n_right == 1)).drop(
        "_left_salt", "_right_salt", "_matched", *hot_keys.columns
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a boolean column indicating whether a row's key has too many rows for one task.

    `df` should be materialised. The result is never null and is the same for all rows of a key.
    """
    return xxhash64(*keys).isin(
        list(_compute_hot_key_splits({"left": df}, keys)["left"])
    )


def _compute_hot_key_splits(
    sides: Mapping[str, DataFrame], keys: Sequence[str]
) -> dict[str, dict[int, int]]:
    """Return a mapping from hot key hash to required split count for each join side.

    A key is hot if its rows alone exceed one split, so there are fewer hot keys than splits.
    """
    n_splits = get_shuffle_partitions(sides["left"].sparkSession) * SPLITS_PER_PARTITION
    min_sample_count = MIN_HOT_ROWS * SAMPLE_FRACTION

    def count_frequent_keys(df: DataFrame) -> DataFrame:
        sample = df.select(xxhash64(*keys).alias("key")).sample(SAMPLE_FRACTION, seed=0)
        # The rollup puts the total under a null key, which is unambiguous as hashes are never null.
        counts = sample.rollup("key").count().where(col("count") > min_sample_count)
        return counts.orderBy(desc("count")).limit(n_splits + 1)

    counts = {side: count_frequent_keys(df) for side, df in sides.items()}
    key_counts = union_with_label(counts, "side").collect()
    rows_per_split = {
        side: max(n / n_splits, min_sample_count)
        for side, key, n in key_counts
        if key is None
    }
    splits = {side: {} for side in sides}
    for side, key, n in key_counts:
        if key is not None and n > rows_per_split[side]:
            splits[side][key] = math.ceil(n / rows_per_split[side])
    return splits


def _compute_salt(spread_by: str | None, n_splits: Column) -> Column:
    return pmod(xxhash64(spread_by), n_splits).cast("int") if spread_by else lit(0)


def _add_salt_columns(
    df: DataFrame, salt_col: str, salt: Column, replica_col: str, n_replicas: Column
) -> DataFrame:
    replica_salts = explode(sequence(lit(0), n_replicas - 1))
    return df.select("*", salt.alias(salt_col), replica_salts.alias(replica_col))
