"""The star schema for BI tools: a fact table with one row per project, and five dimensions."""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count

from obralens.functions.dates import to_date_key
from obralens.operators.joins import lookup_join, shuffle_join
from obralens.plans.dimensions import (
    KEYED_DIMENSIONS,
    PROJECT_ATTRIBUTES,
    build_date_dimension,
    build_project_dimension,
)
from obralens.plans.projects import BAND_COLUMNS
from obralens.schema import CATEGORY, CODE, DECLARED_AT, PROBLEM
from obralens.session import run_concurrently_by_name
from obralens.sources.csv_export import exported

FACT = "fact_inversiones"
PROJECT_DIMENSION = "dim_proyecto"
CALENDAR = "dim_tiempo"
FACT_KEY = "sk_proyecto"

SURROGATE_KEYS = tuple(dimension.surrogate_key for dimension in KEYED_DIMENSIONS)
NATURAL_KEYS = tuple(
    name for dimension in KEYED_DIMENSIONS for name in dimension.natural_key
)

# Timestamp columns that reference the role-playing date dimension, and their foreign keys.
DATE_ROLES = (
    "fecha_registro",
    "fecha_viabilidad",
    "fec_ini_ejecucion",
    "fec_fin_ejecucion",
    DECLARED_AT,
)
DATE_KEYS = {role: f"sk_tiempo_{role}" for role in DATE_ROLES}

# Non-key columns of the fact table, which follow its keys.
FACT_MEASURES = (
    "lifecycle",
    "costo_actualizado",
    "monto_viable",
    "devengado_acumulado",
    "pct_ejecucion_presupuestal",
    "avance_fisico",
    "avance_ejecucion",
    "brecha",
    "dias_sin_reporte",
    "dias_arranque",
    "dias_planificados",
    *BAND_COLUMNS,
    "num_habitantes_benef",
    "flag_sin_avance_fisico",
    "flag_fechas_inconsistentes",
)

# The six star schema tables, keyed by name.
StarTables = Mapping[str, DataFrame]


def build_star(projects: DataFrame, dimensions: Mapping[str, DataFrame]) -> StarTables:
    """Build the star schema from the projects and the `keyed_dimensions` of their listings."""
    return {
        FACT: build_fact(projects, dimensions),
        PROJECT_DIMENSION: build_project_dimension(projects),
        **dimensions,
        CALENDAR: build_date_dimension(projects.sparkSession),
    }


def select_star_columns(projects: DataFrame) -> DataFrame:
    """Select only the project columns needed by the star schema and its segment report."""
    required_cols = {
        *PROJECT_ATTRIBUTES,
        *NATURAL_KEYS,
        *DATE_ROLES,
        *FACT_MEASURES,
        "departamento",
    }
    return projects.select(
        *(name for name in projects.columns if name in required_cols)
    )


def keyed_dimensions(listings: DataFrame) -> dict[str, DataFrame]:
    """Build the three surrogate-keyed dimensions from all listings, including duplicate codes."""
    builders = {dimension.table: dimension.build for dimension in KEYED_DIMENSIONS}
    spark = listings.sparkSession
    return run_concurrently_by_name(
        spark, builders, lambda name: builders[name](listings)
    )


def build_fact(projects: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Build the fact table by looking up surrogate keys, which are null for null natural keys."""
    for dimension in KEYED_DIMENSIONS:
        lookup_df = dimensions[dimension.table].select(
            dimension.surrogate_key, *dimension.natural_key
        )
        projects = lookup_join(
            projects, lookup_df, dimension.natural_key, spread_by=CODE
        )
    return select_fact_columns(projects)


def select_fact_columns(keyed_projects: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fact columns and `extra_cols` from projects that already have surrogate keys."""
    date_keys = (to_date_key(role).alias(key) for role, key in DATE_KEYS.items())
    return keyed_projects.select(
        col(CODE).alias(FACT_KEY),
        *SURROGATE_KEYS,
        *date_keys,
        *FACT_MEASURES,
        *extra_cols,
    )


def workbook_header(name: str) -> str:
    """Format a column name for the BI workbook: uppercase, except for keys like `SK_Proyecto`."""
    return re.sub("(?<=^SK_)[A-Z]+", lambda match: match[0].title(), name.upper())


def export_star(
    star: StarTables, output_dir: str, format_header: Callable[[str], str] = str
) -> StarTables:
    """Write each table to `<output_dir>/<name>` as CSV and return the tables read back."""
    spark = star[FACT].sparkSession
    return run_concurrently_by_name(
        spark,
        star,
        lambda name: exported(star[name], f"{output_dir}/{name}", format_header),
    )


def denormalize_fact(star: StarTables) -> DataFrame:
    """Join the fact table to its dimensions, as a BI tool would."""
    fact_df = star[FACT]
    for dimension in KEYED_DIMENSIONS:
        lookup_df = star[dimension.table].select(
            dimension.surrogate_key, *dimension.natural_key
        )
        fact_df = lookup_join(
            fact_df, lookup_df, [dimension.surrogate_key], spread_by=FACT_KEY
        )
    registration_key = DATE_KEYS["fecha_registro"]
    dates = (
        star[CALENDAR]
        .select("sk_tiempo", "fecha")
        .toDF(registration_key, "fecha_registro")
    )
    problems = star[PROJECT_DIMENSION].select(
        col(CODE).alias(FACT_KEY), CATEGORY, PROBLEM
    )
    fact_df = fact_df.join(broadcast(dates), registration_key, "left")
    return shuffle_join(fact_df, problems, [FACT_KEY]).select(
        FACT_KEY,
        "lifecycle",
        "costo_actualizado",
        "brecha",
        "semaforo_brecha",
        *NATURAL_KEYS,
        CATEGORY,
        PROBLEM,
        "fecha_registro",
    )


def totals_by_quarter(projects: DataFrame) -> DataFrame:
    """Aggregate project count, total cost and mean gap by date role and calendar quarter.

    Dates that are null or outside the date dimension form one row per role with a null quarter.
    """
    date_keys = [to_date_key(role).alias(role) for role in DATE_ROLES]
    quarters = build_date_dimension(projects.sparkSession).select(
        "sk_tiempo", "anio", "trimestre"
    )
    return (
        projects.unpivot(
            ["costo_actualizado", "brecha"], date_keys, "date_role", "sk_tiempo"
        )
        .join(broadcast(quarters), "sk_tiempo", "left")
        .groupBy("date_role", "anio", "trimestre")
        .agg(
            count("*").alias("n_projects"),
            F.sum("costo_actualizado").alias("total_cost"),
            avg("brecha").alias("mean_gap"),
        )
    )
