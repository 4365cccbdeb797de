"""Exact and approximate data profiling and data quality audits of the raw sources."""

from pyspark.sql import DataFrame, SparkSession

from obralens.plans import audits, bronze, estimates, geography, profile, reports
from obralens.plans.profile import PROFILED_NUMERIC_COLUMNS
from obralens.plans.projects import deduplicate_listings
from obralens.queries.portfolio import Portfolio
from obralens.sources.landing import get_files_to_land


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and project codes in each source.

    Returns one row per source. Rows with null codes and rows with duplicate codes are counted
    separately because they determine how the code behaves as a join key.
    """
    return profile.dataset_summary(
        profile.compute_code_totals(Portfolio(spark, data_dir).bronze())
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's missing-value rate, ranked within its source.

    Returns one row per source and column; `place` 1 has the highest rate. Blanks and bare quotes
    count as missing, as do unparseable values in the profiled numeric columns.
    """
    return profile.missing_profile(Portfolio(spark, data_dir).bronze())


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap of project codes across the three sources.

    Returns seven rows: the distinct code count for each source, each pair and all three, also as a
    percentage of the active list's codes. This shows how many projects can join to monitoring data.
    """
    return profile.key_overlap(
        profile.compute_code_totals(Portfolio(spark, data_dir).bronze())
    )


def numeric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics and outlier counts for the numeric columns.

    Returns one row per column with exact quartiles, 1.5 * IQR fences and counts of values outside
    them. Values below 0 or above 100 are also counted, since they are invalid progress percentages.
    """
    sources = Portfolio(spark, data_dir).bronze(PROFILED_NUMERIC_COLUMNS)
    return profile.numeric_outliers(profile.numeric_distribution(sources))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram for each numeric column.

    Uses 60 equal-width bins between the column's minimum and maximum and returns one row per
    non-empty bin, so charts can be drawn without collecting the raw values.
    """
    sources = Portfolio(spark, data_dir).bronze(PROFILED_NUMERIC_COLUMNS)
    return profile.numeric_histograms(profile.unpivot_numeric_columns(sources))


def yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations, starts and first payments of active projects per year.

    Returns one row per column and year in the raw list. Implausible years are deliberately kept so
    that the profile exposes them.
    """
    return profile.yearly_activity(Portfolio(spark, data_dir).table("detalle"))


def date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count far-future timestamps and invalid date ranges among active projects.

    Returns five rows: one for each of four columns checked for timestamps more than five years past
    the as-of year, and one for schedules that end on or before their start. `n_checked` is the
    number of rows that could be evaluated.
    """
    portfolio = Portfolio(spark, data_dir)
    return profile.date_anomalies(portfolio.source("detalle"), portfolio.as_of)


def form_consistency_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the physical progress flag against the monitoring form flag.

    Returns one row per progress flag value and one column per form flag value; empty cells are
    null. Progress is reported on the form, so progress without a form is inconsistent.
    """
    return profile.form_consistency(Portfolio(spark, data_dir).source("detalle"))


def top_situations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common appraisal statuses of active projects.

    Each status has its rank in `place` and its percentage of all rows in the list. Spelling variants
    are counted separately and missing statuses are ranked too, so both issues are visible.
    """
    return profile.top_situations(Portfolio(spark, data_dir).source("detalle"))


def type_by_progress_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active projects by investment type and physical progress flag.

    Returns one row per observed combination, with its percentage of the list. This shows which
    investment types tend to lack physical progress records.
    """
    return profile.type_by_progress(Portfolio(spark, data_dir).source("detalle"))


def code_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find project codes that are inconsistent across the sources.

    Returns one row per code and finding, with its row count in each source. The finding is
    ACTIVE_AND_CLOSED if the code is in both lists, MONITORED_ONLY if it is in neither (so the silver
    layer drops its form), or FORM_MISSING if the list flags a form that does not exist.
    """
    return audits.reconcile_codes(Portfolio(spark, data_dir).bronze())


def repeated_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate codes in each source, distinguishing exact duplicates from conflicting rows.

    Returns one row per source and code, with its distinct version count and the columns that differ.
    Only a code's first row reaches the star schema, which matters when versions conflict.
    """
    return audits.find_duplicate_codes(Portfolio(spark, data_dir).bronze())


def lost_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value that lenient casting converts to null, with the reason.

    Returns one row per source row and column, with the original string. Cast failures never fail a
    job, so this audit is where source format changes surface.
    """
    portfolio = Portfolio(spark, data_dir)
    return audits.find_cast_failures(portfolio.bronze(), portfolio.as_of)


def progress_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the active list and the monitoring form agree on a project's progress.

    Returns one row per progress type and outcome, from AGREE (within one point) to NEITHER. For
    financial progress, LIST_ONLY counts projects whose value the silver layer does not use.
    """
    portfolio = Portfolio(spark, data_dir)
    detalle_df = portfolio.table("detalle")
    return audits.compare_progress_sources(
        detalle_df, portfolio.forms(), portfolio.as_of
    )


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projects that the map would omit or misplace because of invalid coordinates.

    Returns one row per project with a `finding`: ZERO, SWAPPED, OFF_GLOBE, or FAR for a site more
    than 100 km from the centre of its district's projects. Coordinates are not corrected.
    """
    return geography.coordinate_audit(
        deduplicate_listings(Portfolio(spark, data_dir).listings())
    )


def header_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, reordered or differently spelled columns across a source's landed files.

    Returns one row per source and normalised column name, with the files that have and lack it, its
    spellings and its position range. The bronze layer handles this schema drift silently, so this
    audit makes it visible.
    """
    return bronze.detect_header_drift(
        get_files_to_land(Portfolio(spark, data_dir).table("csv_records"))
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid and redelivered feed reports per month.

    Returns one row per month received and `verdict`, which is VALID or the rejection reason. A spike
    in one of them indicates an upstream problem.
    """
    portfolio = Portfolio(spark, data_dir)
    return reports.feed_health(portfolio.table("f12b_feed"), portfolio.as_of)


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap of project codes without shuffling them.

    Covers the same seven sets as `key_overlap`, using one sketch per source. The standard error is
    about 0.4% of the number of codes in the sources involved.
    """
    return estimates.key_overlap(Portfolio(spark, data_dir).bronze())


def approx_numeric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and outlier counts for the numeric columns.

    A cheaper alternative to `numeric_outliers` that avoids sorting. Returns one row per column. The
    quartiles have a rank error of about 0.1%; the counts are exact for those quartiles.
    """
    return estimates.numeric_outliers(
        Portfolio(spark, data_dir).bronze(PROFILED_NUMERIC_COLUMNS)
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish keys, categories and free text.

    Returns one row per source and column. `n_filled` is exact and `n_distinct` has a standard error
    of about 0.8%.
    """
    return estimates.column_cardinality(Portfolio(spark, data_dir).bronze())
