"""Data quality profiles of the bronze layer: missing values, outliers and inconsistencies."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    length,
    lit,
    row_number,
    substring,
    when,
    year,
)

from obralens.functions.cleaning import (
    parse_number,
    parse_timestamp,
    clean_text,
    is_not_blank,
    string_array_literal,
)
from obralens.functions.measures import bin_index, percent
from obralens.operators.ordering import top_ranked
from obralens.operators.quantiles import count_where, exact_quantiles, value_counts
from obralens.operators.shaping import (
    stack_rows,
    select_cleaned_columns,
    percent_of_total,
    union_with_label,
)
from obralens.plans.bronze import get_data_columns
from obralens.schema import CODE, DATASETS

# Bronze tables keyed by dataset name.
BronzeTables = Mapping[str, DataFrame]

VARIABLE_KEY = ["dataset", "variable"]
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5

# Numeric columns whose distribution is profiled.
PROFILED_NUMERIC_COLUMNS = {
    "detalle": (
        "dev_anio_actual",
        "avance_fisico",
        "pim_anio_actual",
        "deven_acumul_anio_ant",
        "costo_actualizado",
        "monto_viable",
        "avance_ejecucion",
        "num_habitantes_benef",
    ),
    "f12b": ("avance_fisico", "devengado_acumulado", "avance_ejecucion"),
}

# Project code sets to count, each mapped to the sources its codes must appear in.
CODE_SETS = {
    "detalle": ("detalle",),
    "f12b": ("f12b",),
    "cierre": ("cierre",),
    "detalle_f12b": ("detalle", "f12b"),
    "detalle_cierre": ("detalle", "cierre"),
    "f12b_cierre": ("f12b", "cierre"),
    "all_three": DATASETS,
}

# Active project timestamps that are flagged when more than five years after the as-of year.
PROFILED_TIMESTAMP_COLUMNS = (
    "fecha_registro",
    "fecha_viabilidad",
    "fec_ini_ejecucion",
    "fec_fin_ejecucion",
)
SUSPECT_YEARS_AHEAD = 5


def count_rows_per_code(bronze: BronzeTables) -> DataFrame:
    """Count each source's rows per cleaned code, including null, in a single shuffle."""
    code_dfs = {
        name: select_cleaned_columns(df, [CODE, "tiene_f12b"])
        for name, df in bronze.items()
    }
    claims_form = (col("dataset") == "detalle") & (col("tiene_f12b") == "SI")
    return (
        union_with_label(code_dfs, "dataset")
        .groupBy(CODE)
        .agg(
            *(count_if(col("dataset") == name).alias(name) for name in bronze),
            bool_or(claims_form).alias("claims_form"),
        )
    )


def compute_code_totals(bronze: BronzeTables) -> DataFrame:
    """Return one row with the row and code counts used by `dataset_summary` and `key_overlap`."""
    has_code = isnotnull(CODE)
    totals = {
        f"{name}_codes": count_if(
            reduce(and_, (col(source) > 0 for source in sources), has_code)
        )
        for name, sources in CODE_SETS.items()
    }
    for name, df in bronze.items():
        row_count = col(name)
        totals[f"{name}_rows"] = F.sum(row_count)
        totals[f"{name}_columns"] = lit(len(get_data_columns(df)))
        totals[f"{name}_keyless"] = F.sum(when(~has_code, row_count))
        totals[f"{name}_repeated_rows"] = F.sum(
            when(has_code & (row_count > 1), row_count)
        )
    agg_exprs = (coalesce(total, lit(0)).alias(name) for name, total in totals.items())
    return count_rows_per_code(bronze).agg(*agg_exprs)


def dataset_summary(totals: DataFrame) -> DataFrame:
    """Count rows, columns, distinct codes, null-code rows and duplicate-code rows per source."""
    metrics = ("rows", "columns", "codes", "keyless", "repeated_rows")
    rows = (
        [name, *(col(f"{name}_{metric}") for metric in metrics)] for name in DATASETS
    )
    return totals.select(
        stack_rows(["dataset", *(f"n_{metric}" for metric in metrics)], rows)
    )


def key_overlap(totals: DataFrame) -> DataFrame:
    """Return code counts per source and intersection, also as a percentage of detalle's codes."""
    sizes = {name: col(f"{name}_codes") for name in CODE_SETS}
    rows = (
        [name, size, percent(size, sizes["detalle"])] for name, size in sizes.items()
    )
    return totals.select(stack_rows(["code_set", "n_codes", "pct_of_detalle"], rows))


def missing_profile(bronze: BronzeTables) -> DataFrame:
    """Count missing values per column in one scan, ranked most missing first within each source.

    Blank and quote-only values count as missing, as do unparseable values in the profiled numeric
    columns.
    """
    populated_counts = {
        name: _count_populated_values(df, name) for name, df in bronze.items()
    }
    n_missing = col("n_rows") - col("n_filled")
    rank_window = Window.partitionBy("dataset").orderBy("n_filled", "variable")
    return union_with_label(populated_counts, "dataset").select(
        *VARIABLE_KEY,
        n_missing.alias("n_missing"),
        percent(n_missing, col("n_rows")).alias("pct_missing"),
        row_number().over(rank_window).alias("place"),
    )


def get_variable_names(df: DataFrame) -> list[str]:
    """Return a bronze table's data column names in lowercase, as used in the profiles."""
    return [name.lower() for name in get_data_columns(df)]


def unpivot_numeric_columns(bronze: BronzeTables) -> DataFrame:
    """Unpivot the profiled numeric columns to `dataset`, `variable` and `value`, dropping nulls."""

    def unpivot_dataset(dataset: str) -> DataFrame:
        columns = PROFILED_NUMERIC_COLUMNS[dataset]
        cleaned_df = select_cleaned_columns(bronze[dataset], columns)
        parsed_df = cleaned_df.withColumns(
            {name: parse_number(name) for name in columns}
        )
        return parsed_df.unpivot([], list(columns), "variable", "value")

    return union_with_label(
        {name: unpivot_dataset(name) for name in PROFILED_NUMERIC_COLUMNS}, "dataset"
    ).dropna()


def numeric_distribution(bronze: BronzeTables) -> DataFrame:
    """Return value counts `n` for `unpivot_numeric_columns`, materialized in ordered slices."""
    return value_counts(unpivot_numeric_columns(bronze), VARIABLE_KEY, "value")


def with_outlier_bounds(quartiles: DataFrame) -> DataFrame:
    """Add the lower and upper IQR outlier bounds (Tukey's fences)."""
    q1, q3 = col("q1"), col("q3")
    margin = IQR_MULTIPLIER * (q3 - q1)
    return quartiles.withColumns(
        {"lower_fence": q1 - margin, "upper_fence": q3 + margin}
    )


def is_outlier() -> Column:
    """Return whether `value` is strictly outside the outlier bounds."""
    return (col("value") < col("lower_fence")) | (col("value") > col("upper_fence"))


def numeric_outliers(counts: DataFrame) -> DataFrame:
    """Compute exact box-plot statistics and outlier counts per `numeric_distribution` variable."""
    # Small enough to broadcast: one row per profiled column.
    bounds_df = broadcast(
        with_outlier_bounds(exact_quantiles(counts, VARIABLE_KEY, QUARTILES))
    )
    value = col("value")
    return (
        counts.join(bounds_df, VARIABLE_KEY)
        .groupBy(*VARIABLE_KEY)
        .agg(
            F.sum("n").alias("n"),
            F.min(value).alias("min_value"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.max(value).alias("max_value"),
            *(F.max(name).alias(name) for name in ("lower_fence", "upper_fence")),
            count_where(is_outlier()).alias("n_outliers"),
            percent(count_where(is_outlier()), F.sum("n")).alias("pct_outliers"),
            count_where(value < 0).alias("n_negative"),
            count_where(value > 100).alias("n_over_100"),
        )
    )


def numeric_histograms(
    values: DataFrame, weight: str | None = None, bins: int = 60
) -> DataFrame:
    """Compute an equal-width histogram per variable from `unpivot_numeric_columns` output.

    Empty bins are omitted. Each row counts once unless `weight` names a weight column.
    """
    # The ranges are small enough to broadcast: one row per profiled column.
    min_max_exprs = F.min("value").alias("low"), F.max("value").alias("high")
    ranges_df = values.groupBy(*VARIABLE_KEY).agg(*min_max_exprs)
    low, high = col("low"), col("high")
    return (
        values.join(broadcast(ranges_df), VARIABLE_KEY)
        .groupBy(
            *VARIABLE_KEY,
            low,
            high,
            bin_index(col("value"), low, high, bins).alias("bin"),
        )
        .agg((F.sum(weight) if weight else count("*")).alias("n"))
        .withColumn("bin_start", low + col("bin") * (high - low) / bins)
        .select(*VARIABLE_KEY, "bin", "bin_start", "n")
    )


def yearly_activity(detalle: DataFrame) -> DataFrame:
    """Count registrations, execution starts and first payments per year, even implausible years."""
    timestamp_cols = ["fecha_registro", "fec_ini_ejecucion"]
    month_col = "primer_devengado"
    year_exprs = {
        name: when(col(name).contains(":"), year(parse_timestamp(name)))
        for name in timestamp_cols
    }
    has_year = col(month_col).rlike("^[0-9]{4}") & (length(month_col) == 6)
    year_exprs[month_col] = when(has_year, substring(month_col, 1, 4).cast("int"))
    return (
        select_cleaned_columns(detalle, list(year_exprs))
        .withColumns(year_exprs)
        .unpivot([], list(year_exprs), "variable", "anio")
        .dropna()
        .groupBy("variable", "anio")
        .agg(count("*").alias("n"))
    )


def date_anomalies(detalle: DataFrame, as_of: datetime) -> DataFrame:
    """Count far-future timestamps and schedules that end at or before their start."""
    cleaned_df = select_cleaned_columns(detalle, PROFILED_TIMESTAMP_COLUMNS)
    parsed_df = cleaned_df.withColumns(
        {name: parse_timestamp(name) for name in PROFILED_TIMESTAMP_COLUMNS}
    )
    max_year = as_of.year + SUSPECT_YEARS_AHEAD
    checks = {
        ("FUTURE", name): year(name) > max_year for name in PROFILED_TIMESTAMP_COLUMNS
    }
    checks["INVERTED", "fechas"] = col("fec_ini_ejecucion") >= col("fec_fin_ejecucion")
    rows = (
        [*key, count(is_anomaly), count_if(is_anomaly)]
        for key, is_anomaly in checks.items()
    )
    return parsed_df.agg(stack_rows(["issue", "variable", "n_checked", "n"], rows))


def form_consistency(detalle: DataFrame) -> DataFrame:
    """Cross-tabulate the physical progress flag and the monitoring form flag, in wide format."""
    form_flag = col("tiene_f12b")
    pivot_label = (
        when(form_flag == "SI", "n_si")
        .when(form_flag == "NO", "n_no")
        .when(form_flag.isNotNull(), "n_other")
        .otherwise("n_missing")
    )
    return (
        select_cleaned_columns(detalle, ["tiene_avan_fisico", "tiene_f12b"])
        .withColumn("heading", pivot_label)
        .groupBy("tiene_avan_fisico")
        .pivot("heading", ["n_si", "n_no", "n_other", "n_missing"])
        .count()
    )


def compute_value_frequencies(df: DataFrame, *columns: str) -> DataFrame:
    """Return count `n` and percentage `pct` per combination of cleaned values, including nulls."""
    counts = (
        select_cleaned_columns(df, columns).groupBy(*columns).agg(count("*").alias("n"))
    )
    return counts.withColumn("pct", percent_of_total(counts, "n"))


def top_situations(detalle: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most common appraisal statuses with their percentage of all rows."""
    order_by = [desc("n"), asc_nulls_last("situacion")]
    return top_ranked(compute_value_frequencies(detalle, "situacion"), order_by, k)


def type_by_progress(detalle: DataFrame) -> DataFrame:
    """Cross-tabulate investment type and the physical progress flag, in long format."""
    return compute_value_frequencies(detalle, "tipo_inversion", "tiene_avan_fisico")


def _count_populated_values(df: DataFrame, dataset: str) -> DataFrame:
    columns = get_variable_names(df)
    numeric_cols = [
        name for name in PROFILED_NUMERIC_COLUMNS.get(dataset, ()) if name in columns
    ]
    cleaned_df = df.withColumns({name: clean_text(name) for name in numeric_cols})
    populated_exprs = (
        parse_number(name) if name in numeric_cols else when(is_not_blank(name), 1)
        for name in columns
    )
    totals = cleaned_df.agg(
        count("*").alias("n_rows"),
        string_array_literal(columns).alias("variable"),
        array(*map(count, populated_exprs)).cast("array<bigint>").alias("n_filled"),
    )
    return totals.select("n_rows", inline(arrays_zip("variable", "n_filled")))
