"""Progress metrics, the financial-physical progress gap, and project segmentation bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, least, lit, try_divide, when

COMPLETE_PCT = 100.0
MAX_PLAUSIBLE_GAP = 100.0
NO_DATA = "SIN DATO"

NORMAL = "NORMAL"
ALERT = "ALERTA"
CRITICAL = "CRITICO"
GAP_BANDS = (NORMAL, ALERT, CRITICAL, NO_DATA)
STALLED = "PARALIZADO"

# Band thresholds: gap in percentage points, days since the last report, and cost.
ALERT_GAP, CRITICAL_GAP = 10, 30
LAGGING_DAYS, STALLED_DAYS = 30, 90
MEDIUM_COST = 500_000
LARGE_COST = 5_000_000
MEGA_COST = 50_000_000


def capped(progress: Column) -> Column:
    """Cap progress at 100. Unlike `least`, this preserves nulls."""
    return when(progress > COMPLETE_PCT, COMPLETE_PCT).otherwise(progress)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return try_divide(part * 100.0, total)


def budget_spent_pct(spent: Column, cost: Column) -> Column:
    """Return the percentage of the cost spent, rounded to two decimals, or null if `cost` is 0."""
    return F.round(try_divide(spent, cost) * 100, 2)


def gap_band(gap: Column) -> Column:
    """Classify severity by how many percentage points spending is ahead of physical progress."""
    return (
        when(gap > CRITICAL_GAP, CRITICAL)
        .when(gap > ALERT_GAP, ALERT)
        .when(gap.isNotNull(), NORMAL)
        .otherwise(NO_DATA)
    )


def reporting_band(days: Column) -> Column:
    """Classify a project's reporting status by days since its last report."""
    return (
        when(days > STALLED_DAYS, STALLED)
        .when(days > LAGGING_DAYS, "REZAGADO")
        .when(days.isNotNull(), "AL DIA")
        .otherwise(NO_DATA)
    )


def cost_band(cost: Column) -> Column:
    """Classify a project's size by its current cost."""
    return (
        when(cost >= MEGA_COST, "MEGAPROYECTO")
        .when(cost >= LARGE_COST, "GRANDE")
        .when(cost >= MEDIUM_COST, "MEDIANO")
        .when(cost.isNotNull(), "PEQUENO")
        .otherwise(NO_DATA)
    )


def bin_index(
    value: Column, low: Column | float, high: Column | float, bins: int
) -> Column:
    """Return the zero-based equal-width bin index; values >= `high` fall in the last bin."""
    position = coalesce(try_divide((value - low) * bins, lit(high - low)), lit(0.0))
    return floor(least(position, lit(bins - 1.0))).cast("int")
