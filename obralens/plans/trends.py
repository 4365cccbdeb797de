"""Portfolio trends: start-year cohorts, open project backlog and monthly spend."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    lpad,
    map_from_entries,
    product,
    struct,
    try_divide,
    try_element_at,
    when,
    year,
)

from obralens.functions.dates import (
    elapsed_days,
    month_range,
    month_start,
    timestamp_ntz_literal,
)
from obralens.functions.measures import ALERT_GAP, percent
from obralens.operators.quantiles import count_where, exact_quantiles, value_counts
from obralens.operators.shaping import (
    explode_dimensions,
    stack_rows,
    filter_without_pushdown,
)
from obralens.plans.oversight import comparison_group_columns
from obralens.plans.projects import join_first_listings_and_forms
from obralens.plans.silver import clean_and_cast
from obralens.schema import CLOSED, CODE, MONTHLY_SPEND_COLUMNS


def gap_by_start_cohort(projects: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile gap and the alert rate by start year."""
    started = projects.where(isnotnull("fec_ini_ejecucion"))
    started = started.withColumn("cohort", year("fec_ini_ejecucion"))
    counts = value_counts(started, ["cohort"], "brecha")
    gap = col("value")
    n_with_gap = count_where(gap.isNotNull())
    cohorts = counts.groupBy("cohort").agg(
        F.sum("n").alias("n_projects"),
        n_with_gap.alias("n_with_gap"),
        try_divide(F.sum(gap * col("n")), n_with_gap).alias("mean_gap"),
        percent(count_where(gap > ALERT_GAP), n_with_gap).alias("pct_alerts"),
    )
    quantiles = exact_quantiles(counts, ["cohort"], {"median_gap": 0.5, "p90_gap": 0.9})
    return cohorts.join(quantiles, "cohort", "left").select(
        "cohort",
        "n_projects",
        "n_with_gap",
        "mean_gap",
        "median_gap",
        "p90_gap",
        "pct_alerts",
    )


def open_project_backlog(
    projects: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count opened, closed and still-open projects per sector for every month in the period.

    Closed projects with no closing date are excluded. A closing month earlier than the opening
    month is clamped to the opening month.
    """
    is_closed = col("lifecycle") == CLOSED
    # Bucket all events before the period into the preceding month to seed the running total.
    baseline_month = add_months(lit(first_month), -1)
    open_month = greatest(month_start("fecha_registro"), baseline_month)
    close_month = when(is_closed, greatest(month_start("fec_cierre"), open_month))
    eligible = projects.where(month_start("fecha_registro") <= last_month).where(
        ~is_closed | isnotnull("fec_cierre")
    )
    changes = (
        eligible.select(
            "sector",
            stack_rows(["month", "opens"], [[open_month, True], [close_month, False]]),
        )
        .where(col("month") <= last_month)
        .groupBy("sector", "month")
        .agg(array(count_if("opens"), count_if(~col("opens"))).alias("change"))
        .groupBy("sector")
        .agg(
            map_from_entries(collect_list(struct("month", "change"))).alias("by_month")
        )
    )
    counts = try_element_at("by_month", col("month_start"))
    cumulative_window = Window.partitionBy("sector").orderBy("month_start")
    return (
        changes.withColumn(
            "month_start", explode(month_range(baseline_month, last_month))
        )
        .select(
            "sector",
            "month_start",
            counts[0].alias("n_opened"),
            counts[1].alias("n_closed"),
        )
        .fillna(0)
        .withColumn(
            "n_open", F.sum(col("n_opened") - col("n_closed")).over(cumulative_window)
        )
        .where(col("month_start") >= first_month)
    )


def time_to_closure(projects: DataFrame, as_of: datetime) -> DataFrame:
    """Compute Kaplan-Meier survival curves for project closure by sector, region and year.

    Projects still open at `as_of` are right-censored. Closed projects with no valid closing date
    are excluded. The window functions run over distinct durations only.
    """
    cutoff = timestamp_ntz_literal(as_of)
    opened_at = col("fecha_registro")
    closed_at = col("fec_cierre")
    is_closed = col("lifecycle") == CLOSED
    has_event = is_closed & (closed_at <= cutoff)
    observed = filter_without_pushdown(
        projects, (opened_at <= cutoff) & (~is_closed | (closed_at >= opened_at))
    )
    observed = observed.withColumns(
        {
            "closes": has_event,
            "days_open": elapsed_days(
                opened_at, when(has_event, closed_at).otherwise(cutoff)
            ),
        }
    )
    dimensions = comparison_group_columns() | {
        "ANIO": lpad(year(opened_at).cast("string"), 4, "0")
    }
    group_window = Window.partitionBy("axis", "label")
    survival_factor = 1 - col("n_closed") / col("n_at_risk")
    return (
        explode_dimensions(observed, dimensions, ["days_open", "closes"])
        .groupBy("axis", "label", "days_open")
        .agg(
            F.sum(count("*"))
            .over(group_window.orderBy(desc("days_open")))
            .alias("n_at_risk"),
            count_if("closes").alias("n_closed"),
            count_if(~col("closes")).alias("n_still_open"),
        )
        .withColumn(
            "share_open",
            product(survival_factor).over(group_window.orderBy("days_open")),
        )
    )


def monthly_spend_by_sector(
    listings: DataFrame, f12b: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute monthly and cumulative spend per sector from the form's twelve monthly columns."""
    forms = clean_and_cast(f12b, [CODE, *MONTHLY_SPEND_COLUMNS], as_of)
    monthly_aggs = (
        [month, count_if(col(column) > 0), coalesce(F.sum(column), lit(0.0))]
        for month, column in enumerate(MONTHLY_SPEND_COLUMNS, start=1)
    )
    cumulative_window = Window.partitionBy("sector").orderBy("mes")
    return (
        join_first_listings_and_forms(listings, forms, "inner")
        .groupBy("sector")
        .agg(stack_rows(["mes", "n_paying", "spent"], monthly_aggs))
        .withColumn("spent_to_date", F.sum("spent").over(cumulative_window))
    )
