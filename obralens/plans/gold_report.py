"""Gold layer summary report and chart datasets. Duplicate rows are included in all counts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, lit

from obralens.functions.measures import MAX_PLAUSIBLE_GAP, bin_index, percent
from obralens.operators.ordering import seeded_sample
from obralens.operators.quantiles import exact_quantiles, value_counts
from obralens.operators.shaping import (
    stack_rows,
    percent_of_total,
    union_all,
    filter_without_pushdown,
)
from obralens.schema import ACTIVE, CATEGORY, CODE, PROGRESS_COLUMNS
from obralens.sources import storage

ROW_KEY_COLUMNS = ("lifecycle", "row_no", "f12b_row_no")
SAMPLE_COLUMNS = (*ROW_KEY_COLUMNS, CODE, *PROGRESS_COLUMNS)
STALE_AFTER_DAYS = (30, 90, 180)

_REPORT_SCHEMA = "section string, label string, n bigint, figure double"


def write_gold_report(gold: DataFrame, output_dir: str) -> DataFrame:
    """Write the report sections and chart datasets to `output_dir` and return the unioned sections.

    A table is skipped if any of its required columns is missing from `gold`.
    """
    sections = {
        category_shares: [CATEGORY],
        sector_medians: ["sector", "brecha"],
        stale_projects: ["lifecycle", "dias_sin_reporte"],
    }
    charts = {
        gap_histogram_by_lifecycle: ["lifecycle", "brecha"],
        staleness_histogram: ["lifecycle", "dias_sin_reporte"],
        progress_pair_sample: SAMPLE_COLUMNS,
    }
    builders = {
        builder.__name__: partial(builder, gold)
        for builder, required_columns in (sections | charts).items()
        if set(required_columns) <= set(gold.columns)
    }
    tables = storage.write_tables(gold.sparkSession, builders, output_dir)
    section_dfs = (
        tables[builder.__name__] for builder in sections if builder.__name__ in tables
    )
    return union_all(
        [storage.empty_table(gold.sparkSession, _REPORT_SCHEMA), *section_dfs]
    )


def filter_valid_gaps(df: DataFrame) -> DataFrame:
    """Keep rows whose gap is within the range possible for progress values between 0 and 100."""
    return filter_without_pushdown(
        df, col("brecha").between(-MAX_PLAUSIBLE_GAP, MAX_PLAUSIBLE_GAP)
    )


def category_shares(gold: DataFrame) -> DataFrame:
    """Return each problem category's row count and percentage of all categorised rows."""
    counts = gold.where(col(CATEGORY).isNotNull()).groupBy(CATEGORY).count()
    return _build_section(
        counts, "CATEGORY", CATEGORY, "count", percent_of_total(counts, "count")
    )


def sector_medians(gold: DataFrame, k: int = 10) -> DataFrame:
    """Compute the exact median gap for the top `k` sectors by number of valid gaps."""
    counts = value_counts(filter_valid_gaps(gold), ["sector"], "brecha")
    sector_counts = counts.groupBy("sector").agg(F.sum("n").alias("n"))
    top_sectors = sector_counts.orderBy(desc("n"), "sector").limit(k)
    medians = exact_quantiles(counts, ["sector"], {"median": 0.5})
    top_medians = medians.join(broadcast(top_sectors), "sector")
    return _build_section(top_medians, "SECTOR_MEDIAN", "sector", "n", "median")


def stale_projects(gold: DataFrame) -> DataFrame:
    """Count active rows over each staleness threshold, excluding those that never reported."""
    counts = {
        days: count_if(col("dias_sin_reporte") > days) for days in STALE_AFTER_DAYS
    }
    rows = ([str(days), n, percent(n, count("*"))] for days, n in counts.items())
    stale_counts = _filter_active_with_reports(gold).agg(
        stack_rows(["days", "n", "pct"], rows)
    )
    return _build_section(stale_counts, "STALE", "days", "n", "pct")


def gap_histogram_by_lifecycle(gold: DataFrame, bins: int = 60) -> DataFrame:
    """Build histograms of valid gaps for active and closed rows, using the same bins."""
    bin_idx = bin_index(col("brecha"), -MAX_PLAUSIBLE_GAP, MAX_PLAUSIBLE_GAP, bins)
    bin_start = col("bin") * (2 * MAX_PLAUSIBLE_GAP) / bins - MAX_PLAUSIBLE_GAP
    counts = filter_valid_gaps(gold).groupBy("lifecycle", bin_idx.alias("bin")).count()
    return counts.select(
        "lifecycle", "bin", bin_start.alias("bin_start"), col("count").alias("n")
    )


def staleness_histogram(
    gold: DataFrame, bins: int = 80, max_days: float = 1_000.0
) -> DataFrame:
    """Bin active rows by days since their last report. Values over `max_days` go in the last bin."""
    bin_idx = bin_index(col("dias_sin_reporte"), 0.0, max_days, bins)
    bin_start = col("bin") * max_days / bins
    counts = _filter_active_with_reports(gold).groupBy(bin_idx.alias("bin")).count()
    return counts.select("bin", bin_start.alias("bin_start"), col("count").alias("n"))


def progress_pair_sample(
    gold: DataFrame, size: int = 15_000, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of rows with both progress values, for a scatter plot."""
    pairs = gold.select(*SAMPLE_COLUMNS).dropna(subset=PROGRESS_COLUMNS)
    return seeded_sample(pairs, ROW_KEY_COLUMNS, size, seed)


def _filter_active_with_reports(gold: DataFrame) -> DataFrame:
    return filter_without_pushdown(
        gold.where(col("lifecycle") == ACTIVE), col("dias_sin_reporte") >= 0
    )


def _build_section(
    df: DataFrame, name: str, label_col: str, count_col: str, metric_col
) -> DataFrame:
    return df.select(lit(name), label_col, count_col, metric_col).toDF(
        "section", "label", "n", "figure"
    )
