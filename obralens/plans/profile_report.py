"""Write the bronze layer's profile: chart data, a cleaning plan and a Markdown summary."""

from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when

from obralens.operators.shaping import union_all
from obralens.plans import profile
from obralens.schema import CODE, PROGRESS_COLUMNS
from obralens.session import run_concurrently
from obralens.sources import storage
from obralens.sources.storage import TableBuilders

MAX_INCOMPLETE_COLUMNS = 25
MIN_SHARED_CODES = 10
MAX_SITUATIONS_SHOWN = 5

# Monetary columns whose outliers are legitimate large projects.
HIGH_VALUE_COLUMNS = (
    "costo_actualizado",
    "monto_viable",
    "devengado_acumulado",
    "deven_acumul_anio_ant",
)


def write_profile(
    bronze: profile.BronzeTables, output_dir: str, as_of: datetime
) -> DataFrame:
    """Write the profiles (Parquet) and `profile.md` to `output_dir`; return the cleaning plan."""
    spark = bronze["detalle"].sparkSession

    def write_group(
        factory: Callable[[profile.BronzeTables], TableBuilders],
    ) -> dict[str, DataFrame]:
        return storage.write_tables(spark, factory(bronze), output_dir)

    factories = (
        _numeric_profile_builders,
        _code_profile_builders,
        partial(_column_profile_builders, as_of=as_of),
    )
    profiles = ChainMap(
        *run_concurrently(
            spark, (partial(write_group, factory) for factory in factories)
        )
    )
    cleaning_plan = storage.stored(
        build_cleaning_plan(profiles), f"{output_dir}/cleaning_plan"
    )
    lines = (f"{line}\n".encode() for line in _render_markdown(profiles, cleaning_plan))
    storage.write_file(spark, f"{output_dir}/profile.md", lines)
    return cleaning_plan


def build_cleaning_plan(profiles: Mapping[str, DataFrame]) -> DataFrame:
    """Assign a cleaning strategy to each missing-value, outlier, date and key-overlap finding."""
    pct_missing = col("pct_missing")
    variable = col("variable")
    missing_strategy = (
        when(pct_missing >= 50, "Estructuralmente disperso, solo marcar")
        .when(pct_missing >= 20, "Marcar columna, sin imputación")
        .when(pct_missing > 0, "Conservar nulo")
        .otherwise("Sin acción")
    )
    outlier_strategy = (
        when(variable.isin(*PROGRESS_COLUMNS), "Limitar a 100")
        .when(variable.isin(*HIGH_VALUE_COLUMNS), "Conservar (proyectos de alto valor)")
        .otherwise("Conservar por defecto")
    )
    date_strategy = when(col("issue") == "FUTURE", "Anular en Silver").otherwise(
        "Marcar como INCONSISTENTE en Gold"
    )
    low_overlap_strategy = lit("Usar F12B como puente")

    missing_df = profiles["missing_profile"].where(
        col("place") <= MAX_INCOMPLETE_COLUMNS
    )
    outliers_df = profiles["numeric_outliers"]
    date_anomalies_df = profiles["date_anomalies"].where(col("n") > 0)
    low_overlap_df = profiles["key_overlap"].where(
        (col("code_set") == "detalle_cierre") & (col("n_codes") < MIN_SHARED_CODES)
    )
    findings = [
        missing_df.select(
            "dataset", "variable", lit("MISSING"), "n_missing", missing_strategy
        ),
        outliers_df.select(
            "dataset", "variable", lit("OUTLIERS"), "n_outliers", outlier_strategy
        ),
        date_anomalies_df.select(
            lit("detalle"), "variable", "issue", "n", date_strategy
        ),
        low_overlap_df.select(
            "code_set", lit(CODE), lit("FEW_SHARED"), "n_codes", low_overlap_strategy
        ),
    ]
    columns = ("dataset", "variable", "issue", "n", "strategy")
    return union_all(df.toDF(*columns) for df in findings)


def _numeric_profile_builders(bronze: profile.BronzeTables) -> TableBuilders:
    counts = profile.numeric_distribution(bronze)
    return {
        "numeric_outliers": partial(profile.numeric_outliers, counts),
        "numeric_histograms": partial(profile.numeric_histograms, counts, weight="n"),
    }


def _code_profile_builders(bronze: profile.BronzeTables) -> TableBuilders:
    totals = storage.checkpoint_reliably(profile.compute_code_totals(bronze))
    return {
        "dataset_summary": partial(profile.dataset_summary, totals),
        "key_overlap": partial(profile.key_overlap, totals),
    }


def _column_profile_builders(
    bronze: profile.BronzeTables, as_of: datetime
) -> TableBuilders:
    detalle = bronze["detalle"]
    return {
        "missing_profile": partial(profile.missing_profile, bronze),
        "yearly_activity": partial(profile.yearly_activity, detalle),
        "date_anomalies": partial(profile.date_anomalies, detalle, as_of),
        "form_consistency_crosstab": partial(profile.form_consistency, detalle),
        "top_situations": partial(profile.top_situations, detalle),
        "type_by_progress_crosstab": partial(profile.type_by_progress, detalle),
    }


def _render_markdown(
    profiles: Mapping[str, DataFrame], cleaning_plan: DataFrame
) -> Iterator[str]:
    situations = profiles["top_situations"].where(col("place") <= MAX_SITUATIONS_SHOWN)
    sections = {
        "Dataset sizes": (profiles["dataset_summary"], ["dataset"]),
        "Overlap of project codes": (profiles["key_overlap"], ["code_set"]),
        "Cleaning plan": (cleaning_plan, ["issue", "dataset", desc("n"), "variable"]),
        "Most common situations": (situations, ["place"]),
        "Kind of investment by claimed physical progress": (
            profiles["type_by_progress_crosstab"],
            ["tipo_inversion", "tiene_avan_fisico"],
        ),
    }
    yield "# Profile of the bronze layer"
    for title, (df, order_by) in sections.items():
        yield f"\n## {title}\n"
        yield _format_markdown_row(df.columns)
        yield _format_markdown_row(["---"] * len(df.columns))
        yield from map(_format_markdown_row, df.orderBy(*order_by).toLocalIterator())


def _format_markdown_row(values) -> str:
    def format_cell(value) -> str:
        if isinstance(value, float):
            return f"{value:.1f}"
        if isinstance(value, int):
            return f"{value:,}"
        return (
            "(none)" if value is None else " ".join(value.replace("|", r"\|").split())
        )

    return "| " + " | ".join(map(format_cell, values)) + " |"
