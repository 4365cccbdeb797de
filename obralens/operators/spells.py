"""Collapse each key's consecutive rows with the same state into spells (gaps and islands).

A window partitioned by key would send a hot key to a single task. Instead, rows are
range-partitioned into even slices and runs are detected within each slice. Only the first and last
run of each slice need merging across slice boundaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from obralens.operators.ordering import SLICE_COLUMN, partition_into_slices
from obralens.session import get_shuffle_partitions
from obralens.sources.storage import checkpoint_reliably


def compute_spells(
    df: DataFrame,
    key_col: str,
    time_col: str,
    tie_break_col: str,
    state: str,
    measure: str,
) -> DataFrame:
    """Return one row per spell, a maximal run of a key's consecutive rows with the same `state`.

    Output columns are `key_col`, `spell_no`, `state`, `valid_from`, `valid_to`, `n_rows`, `peak`.
    Rows are ordered by `time_col`, then `tie_break_col`; `key_col` and `state` must be non-null.
    A spell ends when the key's next spell starts, and `peak` is its maximum `measure`.
    """
    renamed_df = df.select(key_col, time_col, tie_break_col, state, measure).toDF(
        "key", "time", "tie_break", "state", "measure"
    )
    runs = checkpoint_reliably(_find_runs_within_slices(renamed_df))

    # `slice_bounds` and `offsets` are safe to broadcast: at most two rows per shuffle partition.
    run_id = struct("key", "run_no")
    slice_bounds = runs.groupBy(SLICE_COLUMN).agg(
        F.min(run_id).alias("first"), F.max(run_id).alias("last")
    )
    runs = runs.join(broadcast(slice_bounds), SLICE_COLUMN)
    is_boundary = (run_id == col("first")) | (run_id == col("last"))
    boundary_runs = checkpoint_reliably(_number_boundary_runs(runs.where(is_boundary)))

    offset = col("spell_no") - col("run_no")
    offsets = boundary_runs.where(col("run_no") == 1).select(
        SLICE_COLUMN, "key", offset.alias("shift")
    )
    interior_spells = (
        runs.where(~is_boundary)
        .join(broadcast(offsets), [SLICE_COLUMN, "key"], "left")
        .withColumn("spell_no", col("run_no") + coalesce("shift", lit(0)))
    )
    boundary_spells = boundary_runs.groupBy("key", "spell_no", "state").agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", SLICE_COLUMN).alias("valid_to"),
        F.sum("n_rows").alias("n_rows"),
        F.max("peak").alias("peak"),
    )
    spells = boundary_spells.union(interior_spells.select(boundary_spells.columns))
    return spells.withColumnsRenamed({"key": key_col, "state": state})


def _find_runs_within_slices(df: DataFrame) -> DataFrame:
    slice_window = Window.partitionBy("key", SLICE_COLUMN)
    ordered_window = slice_window.orderBy("time", "tie_break")
    is_run_start = ~col("state").eqNullSafe(lag("state").over(ordered_window))
    # Partition by slice ID, since hash partitioning could send several hot-key slices to one task.
    return (
        partition_into_slices(df, ["key", "time", "tie_break"])
        .repartitionById(get_shuffle_partitions(df.sparkSession), SLICE_COLUMN)
        .withColumn("begins_run", is_run_start.cast("int"))
        .withColumn("run_no", F.sum("begins_run").over(ordered_window))
        .groupBy(SLICE_COLUMN, "key", "run_no", "state")
        .agg(
            F.min("time").alias("valid_from"),
            count("*").alias("n_rows"),
            F.max("measure").alias("peak"),
        )
        .withColumn("valid_to", lead("valid_from").over(slice_window.orderBy("run_no")))
    )


def _number_boundary_runs(runs: DataFrame) -> DataFrame:
    """Assign a per-key `spell_no`; a run that continues across slices keeps the same number."""
    key_window = Window.partitionBy("key").orderBy(SLICE_COLUMN, "run_no")
    run_no = col("run_no")
    spell_increment = (
        when(
            lag(SLICE_COLUMN).over(key_window) == col(SLICE_COLUMN),
            run_no - lag(run_no).over(key_window),
        )
        .when(lag("state").over(key_window) == col("state"), 0)
        .otherwise(run_no)
    )
    return (
        runs.withColumn("step", spell_increment)
        .withColumn("spell_no", F.sum("step").over(key_window))
        .withColumn(
            "valid_to", coalesce("valid_to", lead("valid_from").over(key_window))
        )
    )
