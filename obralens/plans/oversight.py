"""Reports and rankings that prioritise projects, sectors and regions for audit."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from obralens.functions.dates import elapsed_days, timestamp_ntz_literal
from obralens.functions.measures import ALERT_GAP, CRITICAL, NO_DATA, NORMAL, percent
from obralens.functions.text import OTHER
from obralens.operators.ordering import top_per_key
from obralens.operators.quantiles import count_where, exact_quantiles, value_counts
from obralens.operators.shaping import explode_dimensions
from obralens.plans.projects import (
    derive_project_metrics,
    join_first_listings_and_forms,
)
from obralens.plans.silver import LISTED_PROGRESS
from obralens.schema import ACTIVE, CATEGORY, CODE


def comparison_group_columns() -> dict[str, Column]:
    """Return the grouping columns used to compare projects: sector and region."""
    return {"SECTOR": col("sector"), "DEPARTAMENTO": col("departamento")}


def missing_gap_causes(projects: DataFrame) -> DataFrame:
    """Aggregate counts and spending for projects with a null gap, by lifecycle and cause."""
    is_financial_null = isnull("avance_ejecucion")
    is_physical_null = isnull("avance_fisico")
    cause = (
        when(isnull("f12b_row_no"), "NO_MONITORING")
        .when(is_financial_null & is_physical_null, "BOTH_MISSING")
        .when(is_financial_null, "NO_FINANCIAL")
        .when(is_physical_null, "NO_PHYSICAL")
    )
    spent = col("devengado_acumulado")
    n_projects = count("*")
    # Filter out projects with a gap (null cause) last, so they count towards the total.
    # The unpartitioned window covers at most ten aggregated rows.
    causes = projects.groupBy("lifecycle", cause.alias("cause")).agg(
        n_projects.alias("n_projects"),
        percent(n_projects, F.sum(n_projects).over(Window.partitionBy())).alias("pct"),
        count_if(spent > 0).alias("n_spending"),
        F.sum(greatest(spent, lit(0.0))).alias("total_spent"),
    )
    return causes.where(isnotnull("cause"))


def alert_evidence(listings: DataFrame, forms: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate gaps and alerts by lifecycle and source of the physical progress value.

    Missing progress is imputed as 0 if the listing reports none, or 100 for a closed project.
    Alerts based on imputed values are weaker evidence than those based on reported values.
    """
    evidence = (
        when(isnotnull("avance_fisico"), "FORM")
        .when(isnotnull(LISTED_PROGRESS), "LIST")
        .when(col("tiene_avan_fisico") == "NO", "ASSUMED_NONE")
        .otherwise("ASSUMED_COMPLETE")
    )
    projects = derive_project_metrics(
        join_first_listings_and_forms(listings, forms).withColumn("evidence", evidence),
        as_of,
    )
    gap = col("brecha")
    return (
        projects.where(gap.isNotNull())
        .groupBy("lifecycle", "evidence")
        .agg(
            count("*").alias("n_with_gap"),
            count_if(gap > ALERT_GAP).alias("n_alerts"),
            count_if(col("semaforo_brecha") == CRITICAL).alias("n_critico"),
            avg(gap).alias("mean_gap"),
        )
    )


def audit_shortlist(projects: DataFrame, per_region: int = 20) -> DataFrame:
    """Return each region's top active critical projects by `exposure` (cost * gap / 100)."""
    cost = col("costo_actualizado")
    candidates = (
        _filter_active(projects)
        .where((col("semaforo_brecha") == CRITICAL) & (cost > 0))
        .withColumn("exposure", cost * col("brecha") / 100)
    )
    sort_order = [desc("exposure"), asc_nulls_last(CODE)]
    return top_per_key(candidates, ["departamento"], sort_order, per_region).select(
        CODE,
        "departamento",
        "place",
        "entidad",
        cost,
        "brecha",
        "exposure",
        "semaforo_reporte",
    )


def spending_without_progress(
    projects: DataFrame, min_spent_pct: float = 90, progress_threshold: float = 10
) -> DataFrame:
    """Return projects with high budget execution but low or unreported physical progress."""
    spent_pct = col("pct_ejecucion_presupuestal")
    progress = col("avance_fisico")
    return projects.where(
        (spent_pct >= min_spent_pct) & _is_progress_null_or_below(progress_threshold)
    ).select(
        CODE,
        "lifecycle",
        "sector",
        "devengado_acumulado",
        spent_pct,
        progress,
        when(progress.isNull(), "UNREPORTED")
        .otherwise("LOW_PROGRESS")
        .alias("finding"),
        col("semaforo_brecha").isin(NORMAL, NO_DATA).alias("missed_by_gap"),
    )


def overdue_projects(projects: DataFrame, as_of: datetime) -> DataFrame:
    """Return active, unfinished projects past their planned end date, with overrun metrics."""
    planned_end = col("fec_fin_ejecucion")
    as_of_ts = timestamp_ntz_literal(as_of)
    planned_days = col("dias_planificados")
    overdue = _filter_active(projects).where(
        (planned_days >= 1) & (planned_end < as_of_ts) & _is_progress_null_or_below(100)
    )
    return overdue.select(
        CODE,
        "sector",
        planned_days,
        elapsed_days(planned_end, as_of_ts).alias("days_overdue"),
        (elapsed_days(planned_end, as_of_ts) / planned_days).alias("overrun_ratio"),
        "avance_fisico",
        "semaforo_reporte",
    )


def start_delay_bottlenecks(projects: DataFrame) -> DataFrame:
    """Rank sectors and regions by median days from registration to start.

    Negative delays are invalid: they are counted in `n_negative` and excluded from other metrics.
    """
    group_keys = ["axis", "label"]
    started = projects.where(isnotnull("dias_arranque"))
    delays = explode_dimensions(started, comparison_group_columns(), ["dias_arranque"])
    counts = value_counts(delays, group_keys, "dias_arranque")
    is_valid = col("value") >= 0
    group_counts = counts.groupBy(*group_keys).agg(
        count_where(is_valid).alias("n_projects"),
        count_where(~is_valid).alias("n_negative"),
    )
    probabilities = {"median_days": 0.5, "p90_days": 0.9}
    quantiles = exact_quantiles(counts.where(is_valid), group_keys, probabilities)
    rank = F.rank().over(Window.partitionBy("axis").orderBy(desc("median_days")))
    return group_counts.join(quantiles.withColumn("place", rank), group_keys, "left")


def problem_bottlenecks(projects: DataFrame) -> DataFrame:
    """Compute problem category shares by sector and region; `lift` > 1 means overrepresented."""
    n_projects = col("n_projects")
    group_window = Window.partitionBy("axis", "label")

    def total_by(*keys: str) -> Column:
        return F.sum(n_projects).over(Window.partitionBy(*keys))

    return (
        explode_dimensions(
            projects.where(col(CATEGORY) != OTHER),
            comparison_group_columns(),
            [CATEGORY],
        )
        .groupBy("axis", "label", CATEGORY)
        .agg(count("*").alias("n_projects"))
        .withColumn("pct", percent(n_projects, total_by("axis", "label")))
        .withColumn(
            "lift", col("pct") / percent(total_by("axis", CATEGORY), total_by("axis"))
        )
        .withColumn(
            "is_main",
            row_number().over(group_window.orderBy(n_projects.desc(), CATEGORY)) == 1,
        )
    )


def cost_growth_by_sector(
    projects: DataFrame, overrun_factor: float = 1.25
) -> DataFrame:
    """Aggregate project counts and gap metrics by sector and cost change since approval.

    A cost increase lowers financial progress with no change in physical work, so it can mask a gap.
    """
    approved_cost = col("monto_viable")
    cost = col("costo_actualizado")
    gap = col("brecha")
    cost_change = (
        when(cost > approved_cost * overrun_factor, "OVERRUN")
        .when(cost > approved_cost, "GROWN")
        .when(cost == approved_cost, "UNCHANGED")
        .otherwise("REDUCED")
    )
    n_projects = count("*")
    return (
        projects.where((approved_cost > 0) & (cost > 0))
        .groupBy("sector", cost_change.alias("cost_change"))
        .agg(
            n_projects.alias("n_projects"),
            percent(
                n_projects, F.sum(n_projects).over(Window.partitionBy("sector"))
            ).alias("pct_of_sector"),
            F.sum(cost - approved_cost).alias("added_cost"),
            count(gap).alias("n_with_gap"),
            count_if(gap > ALERT_GAP).alias("n_alerts"),
            avg(gap).alias("mean_gap"),
        )
    )


def _filter_active(projects: DataFrame) -> DataFrame:
    return projects.where(col("lifecycle") == ACTIVE)


def _is_progress_null_or_below(threshold: float) -> Column:
    return isnull("avance_fisico") | (col("avance_fisico") < threshold)
