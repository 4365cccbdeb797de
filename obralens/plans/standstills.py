"""Detect stalled projects: those that keep reporting without making physical progress.

Most codes need a single shuffle, after which one task finds all of the code's runs. A hot key may
account for a large share of all reports, so it is never processed in a single window partition.
Its reports are range-partitioned into even slices, and only the first and last run of each slice
are merged across slice boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from obralens.functions.dates import elapsed_days
from obralens.functions.measures import COMPLETE_PCT, capped
from obralens.operators.joins import has_hot_key, shuffle_join
from obralens.operators.ordering import SLICE_COLUMN, partition_into_slices
from obralens.operators.shaping import filter_without_pushdown
from obralens.plans.reports import REPORT_ORDER
from obralens.schema import CODE, DECLARED_AT
from obralens.session import get_shuffle_partitions
from obralens.sources.storage import checkpoint_reliably

MEASURE_COLUMNS = ("avance_fisico", "devengado_acumulado")

# The first and last non-null timestamp, progress and cumulative spend of each run.
FIRST_REPORT_COLUMNS = ("stalled_from", "first_progress", "first_spent")
LAST_REPORT_COLUMNS = ("stalled_to", "last_progress", "last_spent")


def stalled_works(
    reports: DataFrame, projects: DataFrame, min_days: int = 90
) -> DataFrame:
    """Find stalls of unfinished `projects` longer than `min_days`, with the spend during each.

    A stall is a maximal run of a code's reports in which physical progress never increases. Only
    stalls lasting months reach the join, so no code has enough of them to cause skew.
    """
    spend_delta = when(col("n_spent") > 1, col("last_spent") - col("first_spent"))
    stalls = _find_stalled_periods(reports).select(
        CODE,
        "stalled_from",
        "stalled_to",
        "resumed_at",
        elapsed_days(col("stalled_from"), col("stalled_to")).alias("days_stalled"),
        "n_reports",
        col("last_progress").alias("avance_fisico"),
        spend_delta.alias("spent_meanwhile"),
    )
    long_stalls = stalls.where(
        (col("avance_fisico") < COMPLETE_PCT) & (col("days_stalled") > min_days)
    )
    return shuffle_join(
        long_stalls, projects.select(CODE, "sector", "departamento"), [CODE], "inner"
    )


def _find_stalled_periods(reports: DataFrame) -> DataFrame:
    progress_df = filter_without_pushdown(reports, isnotnull("avance_fisico"))
    # Adding zero normalizes -0.0 to 0.0.
    measure_exprs = ((col(name) + 0.0).alias(name) for name in MEASURE_COLUMNS)
    progress_df = checkpoint_reliably(
        progress_df.select(CODE, *REPORT_ORDER, *measure_exprs)
    )
    is_hot_key = has_hot_key(progress_df, [CODE])
    return _build_runs_by_code(progress_df.where(~is_hot_key)).union(
        _build_runs_by_slice(progress_df.where(is_hot_key))
    )


def _build_runs_by_code(reports: DataFrame) -> DataFrame:
    """Build runs per code. Sorted duplicates are adjacent, so deduplication adds no shuffle."""
    dedup_cols = [*REPORT_ORDER, *MEASURE_COLUMNS]
    window = Window.partitionBy(CODE).orderBy(dedup_cols)
    previous_row = struct([lag(name).over(window).alias(name) for name in dedup_cols])
    # Prevent partition coalescing: runs need far more memory than the shuffle size suggests.
    partitioned_df = reports.repartition(
        get_shuffle_partitions(reports.sparkSession), CODE
    )
    flagged_df = partitioned_df.withColumn(
        "is_copy", struct(dedup_cols).eqNullSafe(previous_row)
    )
    return _merge_adjacent_runs(
        _to_single_report_runs(flagged_df.where("NOT is_copy")), [CODE], REPORT_ORDER
    )


def _build_runs_by_slice(reports: DataFrame) -> DataFrame:
    sliced_df = partition_into_slices(reports.distinct(), [CODE, *REPORT_ORDER])
    sliced_df = sliced_df.repartitionById(
        get_shuffle_partitions(reports.sparkSession), SLICE_COLUMN
    )
    runs = _merge_adjacent_runs(
        _to_single_report_runs(sliced_df), [CODE, SLICE_COLUMN], REPORT_ORDER
    )
    is_first_run = col("run_no") == 1
    runs = checkpoint_reliably(
        runs.withColumn("at_border", is_first_run | isnull("resumed_at"))
    )
    # Only a slice's first run can continue the previous run, so null `first_progress` elsewhere.
    boundary_runs = runs.where("at_border").withColumns(
        {
            "local_no": col("run_no"),
            "first_progress": when(is_first_run, col("first_progress")),
        }
    )
    merged_runs = _merge_adjacent_runs(
        boundary_runs, [CODE], [SLICE_COLUMN, "local_no"]
    )
    return merged_runs.union(runs.where("NOT at_border").select(merged_runs.columns))


def _to_single_report_runs(reports: DataFrame) -> DataFrame:
    """Convert each report to a run of length one."""
    spent = col("devengado_acumulado")
    values = col(DECLARED_AT), capped(col("avance_fisico")), spent
    return reports.withColumns(
        {
            **dict(zip(FIRST_REPORT_COLUMNS, values)),
            **dict(zip(LAST_REPORT_COLUMNS, values)),
            "resumed_at": lit(None).cast("timestamp_ntz"),
            "n_reports": lit(1),
            "n_spent": spent.isNotNull().cast("int"),
        }
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: list[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge each run into the previous one unless progress increases between them."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    is_continuation = col("first_progress") <= lag("last_progress").over(window)

    def first_or_last_non_null(agg_func: Callable, name: str) -> Column:
        return agg_func(name, when(isnotnull(name), col("place"))).alias(name)

    next_start = lead("stalled_from").over(Window.partitionBy(*keys).orderBy("run_no"))
    return (
        runs.withColumn("begins", when(is_continuation, 0).otherwise(1))
        .withColumn("run_no", F.sum("begins").over(window))
        .withColumn("place", row_number().over(window))
        .groupBy(*keys, "run_no")
        .agg(
            *(first_or_last_non_null(min_by, name) for name in FIRST_REPORT_COLUMNS),
            *(first_or_last_non_null(max_by, name) for name in LAST_REPORT_COLUMNS),
            *(F.sum(name).alias(name) for name in ("n_reports", "n_spent")),
            max_by("resumed_at", "place").alias("resumed_at"),
        )
        .withColumn("resumed_at", coalesce("resumed_at", next_start))
    )
