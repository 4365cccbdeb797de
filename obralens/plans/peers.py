"""Peer group benchmarks: entity scorecards, schedule comparisons and undetected alert estimates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from obralens.functions.dates import elapsed_days
from obralens.functions.measures import ALERT_GAP, STALLED, cost_band, percent
from obralens.operators.joins import lookup_join
from obralens.operators.ordering import rank_distinct_scores
from obralens.operators.quantiles import exact_quantiles, value_counts
from obralens.plans.gold import schedule_duration_columns
from obralens.schema import ACTIVE, CODE
from obralens.sources.storage import checkpoint_reliably

# Minimum number of projects needed for a reliable rate or distribution.
MIN_PEERS = 20


def entity_scorecard(projects: DataFrame) -> DataFrame:
    """Compute coverage, alerts, cost-weighted gap and sector rank for each entity's active projects."""
    gap = col("brecha")
    cost = col("costo_actualizado")
    weight = when(gap.isNotNull() & (cost > 0), cost)
    entity_metrics = checkpoint_reliably(
        projects.where(col("lifecycle") == ACTIVE)
        .groupBy("sector", "entidad")
        .agg(
            count("*").alias("n_projects"),
            count(gap).alias("n_with_gap"),
            count_if(gap > ALERT_GAP).alias("n_alerts"),
            count_if(col("semaforo_reporte") == STALLED).alias("n_stalled"),
            try_divide(F.sum(weight * gap), F.sum(weight)).alias("weighted_gap"),
        )
        .withColumn("alert_rate", try_divide("n_alerts", "n_with_gap"))
    )
    sector_totals = entity_metrics.groupBy("sector").agg(
        F.sum("n_alerts").alias("all_alerts"), F.sum("n_with_gap").alias("all_with_gap")
    )
    peer_rate = try_divide(
        col("all_alerts") - col("n_alerts"), col("all_with_gap") - col("n_with_gap")
    )
    ranks = rank_distinct_scores(entity_metrics, ["sector"], "alert_rate")
    ranked = lookup_join(
        entity_metrics, ranks, ["sector", "alert_rate"], spread_by="entidad"
    )
    return lookup_join(ranked, sector_totals, ["sector"], spread_by="entidad").select(
        *entity_metrics.columns, peer_rate.alias("peer_alert_rate"), "place"
    )


def schedule_realism(listings: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Compare each active project's planned duration with the actual durations of closed peers.

    `listings` has one row per project. Peers share the same `funcion` and cost band. A plan is
    OPTIMISTIC if below their 10th percentile and INFLATED if above their 90th percentile.
    """
    peer_keys = ["funcion", "rango_costo"]
    planned_days = col("dias_planificados")
    durations = checkpoint_reliably(
        listings.withColumns(schedule_duration_columns()).select(
            CODE,
            "funcion",
            cost_band(col("costo_actualizado")).alias("rango_costo"),
            planned_days,
            elapsed_days(col("inicio_ejec_fisica"), col("culmina_ejec_fisica")).alias(
                "took"
            ),
        )
    )
    counts = value_counts(durations.where(col("took") >= 1), peer_keys, "took")
    quantiles = exact_quantiles(
        counts, peer_keys, {"short": 0.1, "peer_median_days": 0.5, "long": 0.9}
    )
    peer_stats = checkpoint_reliably(
        counts.groupBy(*peer_keys)
        .agg(F.sum("n").alias("n_peers"))
        .join(quantiles, peer_keys)
    )
    verdict = (
        when(col("n_peers") < min_peers, "TOO_FEW_PEERS")
        .when(planned_days < col("short"), "OPTIMISTIC")
        .when(planned_days > col("long"), "INFLATED")
        .otherwise("USUAL")
    )
    return (
        lookup_join(
            durations.where(planned_days >= 1), peer_stats, peer_keys, spread_by=CODE
        )
        .fillna({"n_peers": 0})
        .select(
            CODE,
            *peer_keys,
            planned_days,
            "n_peers",
            "peer_median_days",
            verdict.alias("verdict"),
        )
    )


def estimate_undetected_alerts(
    projects: DataFrame, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Estimate each region's alerts among projects with a null gap, and its overall alert rate.

    Applies the observed alert rate for the same lifecycle, sector and cost band, falling back to
    the lifecycle rate if fewer than `min_peers` have a gap. This is an underestimate if troubled
    projects are more likely to stop reporting.
    """
    peer_keys = ["lifecycle", "sector", "rango_costo"]
    gap = col("brecha")
    counts = checkpoint_reliably(
        projects.groupBy("departamento", *peer_keys).agg(
            count("*").alias("n_projects"),
            count(gap).alias("n_with_gap"),
            count_if(gap > ALERT_GAP).alias("n_alerts"),
        )
    )
    peer_rates = counts.groupBy(*peer_keys).agg(
        _alert_rate(min_peers).alias("own_rate")
    )
    # Safe to broadcast: there are only two lifecycle values.
    lifecycle_rates = broadcast(
        counts.groupBy("lifecycle").agg(_alert_rate(1).alias("broad_rate"))
    )
    counts_with_rates = lookup_join(
        counts, peer_rates, peer_keys, spread_by="departamento"
    ).join(lifecycle_rates, "lifecycle")

    rate = coalesce("own_rate", "broad_rate", lit(0.0))
    region_totals = counts_with_rates.groupBy("departamento").agg(
        *(F.sum(name).alias(name) for name in ("n_projects", "n_with_gap", "n_alerts")),
        F.sum((col("n_projects") - col("n_with_gap")) * rate).alias("hidden_alerts"),
    )
    total_alerts = col("n_alerts") + col("hidden_alerts")
    return region_totals.withColumn(
        "pct_alerts", percent(total_alerts, col("n_projects"))
    )


def _alert_rate(min_sample_size: int) -> Column:
    sample_size = F.sum("n_with_gap")
    return when(
        sample_size >= min_sample_size, try_divide(F.sum("n_alerts"), sample_size)
    )
