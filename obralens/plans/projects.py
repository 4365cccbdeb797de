"""Projects: gold deduplicated to one row per code and segmented into bands.

Deduplication prefers active over closed listings, then the earliest source row, then the earliest
form. All rows with a null code are treated as a single project.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from obralens.functions.measures import (
    budget_spent_pct,
    cost_band,
    gap_band,
    reporting_band,
)
from obralens.operators.joins import shuffle_join
from obralens.operators.ordering import first_per_key
from obralens.plans.gold import build_gold
from obralens.plans.silver import coalesce_physical_progress
from obralens.schema import CODE

BAND_COLUMNS = ("semaforo_brecha", "semaforo_reporte", "rango_costo")

# ACTIVE sorts before CLOSED.
LISTING_ORDER = ("lifecycle", "row_no")


def projects_from_gold(gold: DataFrame) -> DataFrame:
    """Build the projects table by deduplicating gold by code and adding bands."""
    return with_bands(first_per_key(gold, [CODE], [*LISTING_ORDER, "f12b_row_no"]))


def build_projects_from_sources(
    listings: DataFrame, forms: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the same result as `projects_from_gold` without building the full gold table."""
    return derive_project_metrics(join_first_listings_and_forms(listings, forms), as_of)


def join_first_listings_and_forms(
    listings: DataFrame, forms: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each code's first listing to its first form; an inner join drops codes without a form.

    Both sides are deduplicated by code before the join. This avoids fan-out and key skew, and lets
    the join reuse the two deduplication shuffles.
    """
    return shuffle_join(
        deduplicate_listings(listings), deduplicate_forms(forms), [CODE], how
    )


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep the first listing per code, ordered by `LISTING_ORDER`."""
    return first_per_key(listings, [CODE], LISTING_ORDER)


def deduplicate_forms(forms: DataFrame) -> DataFrame:
    """Keep the first form per non-null code and rename `row_no` to `f12b_row_no`."""
    forms_with_code = forms.where(col(CODE).isNotNull())
    return first_per_key(forms_with_code, [CODE], ["row_no"]).withColumnRenamed(
        "row_no", "f12b_row_no"
    )


def derive_project_metrics(joined_df: DataFrame, as_of: datetime) -> DataFrame:
    """Apply the silver and gold rules and add bands to listings joined to one form each."""
    return with_bands(build_gold(coalesce_physical_progress(joined_df), as_of))


def with_bands(gold: DataFrame) -> DataFrame:
    """Add the gap, reporting delay and cost bands, and the percentage of budget spent."""
    cost = col("costo_actualizado")
    return gold.withColumns(
        {
            "semaforo_brecha": gap_band(col("brecha")),
            "semaforo_reporte": reporting_band(col("dias_sin_reporte")),
            "rango_costo": cost_band(cost),
            "pct_ejecucion_presupuestal": budget_spent_pct(
                col("devengado_acumulado"), cost
            ),
        }
    )
