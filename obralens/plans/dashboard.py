"""Aggregate tables for the dashboard views, each built in a single pass over the projects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from obralens.functions.measures import (
    ALERT,
    ALERT_GAP,
    COMPLETE_PCT,
    CRITICAL,
    GAP_BANDS,
    bin_index,
    percent,
)
from obralens.operators.ordering import top_per_key
from obralens.operators.shaping import explode_dimensions, build_label_combinations
from obralens.plans.dimensions import FIRST_DAY, LAST_DAY
from obralens.schema import ACTIVE, CLOSED

ALL = "ALL"
CROSS_FILTERS = ("lifecycle", "sector", "departamento", "semaforo_brecha")


def build_segment_report(projects: DataFrame, k: int = 10) -> DataFrame:
    """Count projects by lifecycle and band, and rank the top `k` sectors and regions.

    Sectors are ranked by mean gap and regions by number of critical projects.
    """
    sections = {
        "LIFECYCLE": col("lifecycle"),
        "SEMAFORO_BRECHA": col("semaforo_brecha"),
        "RANGO_COSTO": col("rango_costo"),
        "SECTOR": when(isnotnull("brecha"), col("sector")),
        "DEPARTAMENTO": when(_is_in_gap_bands(CRITICAL), col("departamento")),
    }
    mean_gap = when(col("section") == "SECTOR", avg("brecha"))
    segments = (
        explode_dimensions(projects, sections, ["brecha"])
        .withColumnRenamed("axis", "section")
        .where(isnotnull("label"))
        .groupBy("section", "label")
        .agg(count("*").alias("n"), mean_gap.alias("mean_gap"))
    )
    ranked = top_per_key(
        segments, ["section"], [desc("mean_gap"), desc("n"), "label"], k
    )
    return ranked.select(
        "section",
        "label",
        "place",
        "n",
        "mean_gap",
        F.round("mean_gap", 2).alias("brecha_media"),
    )


def gap_by_sector(projects: DataFrame) -> DataFrame:
    """Compute the mean gap and alert counts per sector for each lifecycle filter value."""
    return (
        _explode_lifecycle_filters(projects)
        .groupBy("lifecycle_filter", "sector")
        .agg(
            count("*").alias("n_projects"),
            count("brecha").alias("n_with_gap"),
            avg("brecha").alias("mean_gap"),
            count_if(_is_in_gap_bands(ALERT)).alias("n_alerta"),
            count_if(_is_in_gap_bands(CRITICAL)).alias("n_critico"),
        )
    )


def gap_band_share(projects: DataFrame) -> DataFrame:
    """Compute project counts and shares by lifecycle filter and gap band, including empty bands.

    `headline` is the combined count of alert and critical projects.
    """
    combinations = build_label_combinations(
        projects.sparkSession,
        lifecycle_filter=[ALL, ACTIVE, CLOSED],
        semaforo_brecha=GAP_BANDS,
    )
    project_bands = _explode_lifecycle_filters(projects).select(
        *combinations.columns, lit(1).alias("counted")
    )
    n_projects = col("n_projects")
    filter_window = Window.partitionBy("lifecycle_filter")
    return (
        project_bands.unionByName(combinations, allowMissingColumns=True)
        .groupBy(*combinations.columns)
        .agg(count("counted").alias("n_projects"))
        .withColumn("pct", percent(n_projects, F.sum(n_projects).over(filter_window)))
        .withColumn(
            "headline",
            F.sum(when(_is_in_gap_bands(ALERT, CRITICAL), n_projects)).over(
                filter_window
            ),
        )
    )


def progress_pair_density(projects: DataFrame, bins: int = 20) -> DataFrame:
    """Build a 2D histogram of physical vs. financial progress for projects with a non-null gap.

    Unlike a sampled scatter plot, this retains rare outliers far from the diagonal. Negative
    progress is clamped to the first bin.
    """

    def bin_start(column_name: str) -> Column:
        return (
            bin_index(greatest(column_name, lit(0.0)), 0.0, COMPLETE_PCT, bins)
            * COMPLETE_PCT
            / bins
        )

    physical_bin = bin_start("avance_fisico").alias("physical_from")
    financial_bin = bin_start("avance_ejecucion").alias("financial_from")
    return (
        projects.where(isnotnull("brecha"))
        .groupBy("lifecycle", physical_bin, financial_bin)
        .agg(
            count("*").alias("n_projects"),
            count_if(col("brecha") > ALERT_GAP).alias("n_alerts"),
            F.sum("costo_actualizado").alias("total_cost"),
        )
    )


def cost_band_by_lifecycle(projects: DataFrame) -> DataFrame:
    """Compute project counts and gap statistics by cost band and lifecycle (at most ten rows)."""
    gap, n_projects = col("brecha"), count("*")
    return projects.groupBy("rango_costo", "lifecycle").agg(
        n_projects.alias("n_projects"),
        percent(n_projects, F.sum(n_projects).over(Window.partitionBy())).alias("pct"),
        count(gap).alias("n_with_gap"),
        count_if(gap < 0).alias("n_negative_gap"),
        count_if(gap > ALERT_GAP).alias("n_alerts"),
        avg(gap).alias("mean_gap"),
    )


def yearly_registrations(projects: DataFrame, baseline_before: int = 2018) -> DataFrame:
    """Compare yearly registration counts with the mean for years before `baseline_before`."""
    year = F.year("fecha_registro")
    n_projects = col("n_projects")
    baseline = avg(when(col("anio") < baseline_before, n_projects))
    return (
        projects.where(year.between(FIRST_DAY.year, LAST_DAY.year))
        .groupBy("lifecycle", year.alias("anio"))
        .agg(count("*").alias("n_projects"))
        .withColumn("baseline", baseline.over(Window.partitionBy("lifecycle")))
        .withColumn("growth", n_projects / col("baseline"))
    )


def filter_totals(projects: DataFrame) -> DataFrame:
    """Compute totals for every cross-filter combination; null means the filter is not applied.

    Projects are pre-aggregated by executing entity so the cube expands aggregates, not raw rows.
    """
    entity_totals = projects.groupBy(*CROSS_FILTERS, "entidad").agg(
        count("*").alias("n"),
        F.sum("costo_actualizado").alias("cost"),
        F.sum("brecha").alias("gap"),
        count("brecha").alias("n_with_gap"),
    )
    return entity_totals.cube(*CROSS_FILTERS).agg(
        F.sum("n").alias("n_projects"),
        count_distinct("entidad").alias("n_entities"),
        F.sum("cost").alias("total_cost"),
        try_divide(F.sum("gap"), F.sum("n_with_gap")).alias("mean_gap"),
    )


def gap_staleness_matrix(projects: DataFrame) -> DataFrame:
    """Aggregate active projects by region, gap band and reporting staleness band."""
    n_projects = count("*")
    return (
        projects.where(col("lifecycle") == ACTIVE)
        .groupBy("departamento", "semaforo_brecha", "semaforo_reporte")
        .agg(
            n_projects.alias("n_projects"),
            percent(
                n_projects, F.sum(n_projects).over(Window.partitionBy("departamento"))
            ).alias("pct_of_region"),
            F.sum("devengado_acumulado").alias("total_spent"),
        )
    )


def critical_threshold_sweep(
    projects: DataFrame, min_threshold: int = 20, max_threshold: int = 40
) -> DataFrame:
    """Count alert and critical projects per sector for each integer critical threshold.

    A gap exceeds an integer if and only if its ceiling does, so projects are pre-aggregated by gap
    ceiling and only those aggregates are exploded per threshold.
    """
    gap_ceiling = ceil(
        least(greatest("brecha", lit(ALERT_GAP)), lit(max_threshold + 1))
    )
    gap_totals = (
        projects.where(isnotnull("brecha"))
        .groupBy("sector", gap_ceiling.alias("gap"))
        .agg(count("*").alias("n"), F.sum("costo_actualizado").alias("cost"))
    )
    is_critical = col("gap") > col("threshold")

    def sum_if(column_name: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column_name))), lit(0))

    return (
        gap_totals.withColumn(
            "threshold", explode(sequence(lit(min_threshold), lit(max_threshold)))
        )
        .groupBy("sector", "threshold")
        .agg(
            sum_if("n", (col("gap") > ALERT_GAP) & ~is_critical).alias("n_alerta"),
            sum_if("n", is_critical).alias("n_critico"),
            sum_if("cost", is_critical).alias("critical_cost"),
        )
    )


def _is_in_gap_bands(*bands: str) -> Column:
    return col("semaforo_brecha").isin(*bands)


def _explode_lifecycle_filters(projects: DataFrame) -> DataFrame:
    return projects.withColumn(
        "lifecycle_filter", explode(array(lit(ALL), "lifecycle"))
    )
