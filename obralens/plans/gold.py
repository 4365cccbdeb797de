"""Gold layer: progress rules, the financial vs. physical gap, durations and data quality flags."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from obralens.functions.dates import elapsed_days, timestamp_ntz_literal
from obralens.functions.measures import COMPLETE_PCT, capped
from obralens.schema import CLOSED, DECLARED_AT, PROGRESS_COLUMNS


def build_gold(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Derive measures for each silver row. Physical progress defaults to 100 for closed projects."""
    default_progress = when(col("lifecycle") == CLOSED, COMPLETE_PCT)
    start = col("fec_ini_ejecucion")
    end = col("fec_fin_ejecucion")
    progress = {
        "avance_fisico": coalesce(capped(col("avance_fisico")), default_progress),
        "avance_ejecucion": capped(col("avance_ejecucion")),
    }
    measures = {
        "brecha": _gap_expr(),
        "dias_sin_reporte": elapsed_days(
            col(DECLARED_AT), timestamp_ntz_literal(as_of)
        ),
        **schedule_duration_columns(),
        "flag_sin_avance_fisico": isnull("avance_fisico").cast("tinyint"),
        "flag_fechas_inconsistentes": (end <= start).cast("tinyint"),
    }
    return silver.withColumns(progress).withColumns(measures)


def with_gap(df: DataFrame) -> DataFrame:
    """Cap both progress columns at 100 and add `brecha`: financial minus physical progress."""
    df = df.withColumns({name: capped(col(name)) for name in PROGRESS_COLUMNS})
    return df.withColumn("brecha", _gap_expr())


def schedule_duration_columns() -> dict[str, Column]:
    """Return expressions for the days from registration to start and from start to planned end.

    Neither depends on monitoring form data.
    """
    start = col("fec_ini_ejecucion")
    return {
        "dias_arranque": elapsed_days(col("fecha_registro"), start),
        "dias_planificados": elapsed_days(start, col("fec_fin_ejecucion")),
    }


def _gap_expr() -> Column:
    return col("avance_ejecucion") - col("avance_fisico")
