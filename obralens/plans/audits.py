"""Data quality audits that flag source codes and values for manual review."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    avg,
    col,
    count,
    explode,
    expr,
    get,
    isnotnull,
    struct,
    when,
)

from obralens import schema
from obralens.functions.cleaning import (
    parse_month,
    parse_number,
    parse_timestamp,
    clean_text,
    quoted,
    string_array_literal,
)
from obralens.functions.measures import capped, percent
from obralens.operators.joins import lookup_join, shuffle_join
from obralens.operators.ordering import first_per_key
from obralens.operators.shaping import (
    stack_rows,
    select_cleaned_columns,
    union_with_label,
)
from obralens.plans.profile import BronzeTables, count_rows_per_code, get_variable_names
from obralens.plans.projects import deduplicate_forms
from obralens.plans.silver import max_valid_year, clean_and_cast
from obralens.schema import CODE, PROGRESS_COLUMNS
from obralens.session import run_concurrently_by_name
from obralens.sources.storage import checkpoint_reliably


def reconcile_codes(bronze: BronzeTables) -> DataFrame:
    """Find codes that are both active and closed, only monitored, or missing a declared form."""
    is_active, is_closed, is_monitored = (
        col(name) > 0 for name in ("detalle", "cierre", "f12b")
    )
    findings = array(
        when(is_active & is_closed, "ACTIVE_AND_CLOSED"),
        when(is_monitored & ~is_active & ~is_closed, "MONITORED_ONLY"),
        when(col("claims_form") & ~is_monitored, "FORM_MISSING"),
    )
    return (
        count_rows_per_code(bronze)
        .where(col(CODE).isNotNull())
        .select(
            CODE,
            explode(array_compact(findings)).alias("finding"),
            *(col(name).alias(f"n_{name}") for name in ("detalle", "cierre", "f12b")),
        )
    )


def find_duplicate_codes(bronze: BronzeTables) -> DataFrame:
    """Report the distinct version count and differing columns of codes duplicated in a source.

    Duplicates are detected from the codes alone, so only their rows are fully cleaned and shuffled.
    """
    max_row_count = array_max(array(*bronze))
    duplicates = checkpoint_reliably(
        count_rows_per_code(bronze).where(max_row_count > 1).select(CODE, *bronze)
    )

    def audit_dataset(name: str) -> DataFrame:
        duplicate_codes = duplicates.where(col(name) > 1).select(
            col(CODE).alias("_code")
        )
        return _versions(bronze[name], duplicate_codes)

    return union_with_label(
        run_concurrently_by_name(duplicates.sparkSession, bronze, audit_dataset),
        "dataset",
    )


def find_cast_failures(bronze: BronzeTables, as_of: datetime) -> DataFrame:
    """Return values that are non-null after cleaning but null after casting, with the reason."""
    failures_by_dataset = {
        name: _find_table_cast_failures(
            df, schema.SELECTED_COLUMNS[name], max_valid_year(as_of)
        )
        for name, df in bronze.items()
    }
    variable = col("variable")
    reason = (
        when(variable.isin(*schema.NUMERIC_COLUMNS), "NOT_NUMBER")
        .when(variable.isin(*schema.MONTH_COLUMNS), "NOT_MONTH")
        .when(parse_timestamp("lost_value").isNull(), "NOT_TIME")
        .otherwise("FAR_FUTURE")
    )
    return union_with_label(failures_by_dataset, "dataset").withColumn("reason", reason)


def compare_progress_sources(
    detalle: DataFrame, forms: DataFrame, as_of: datetime, tolerance: float = 1.0
) -> DataFrame:
    """Compare each progress metric, capped at 100, between the active project list and the forms.

    The silver layer prefers the form's physical progress and never uses the list's financial
    progress. This audit shows what those rules override or ignore. Differences are form minus list.
    """
    active_df = first_per_key(
        clean_and_cast(detalle, [CODE, *PROGRESS_COLUMNS], as_of), [CODE], ["row_no"]
    )
    active_df = active_df.select(CODE, struct(*PROGRESS_COLUMNS).alias("listed"))
    progress_rows = (
        [name, capped(col(name)), capped(col("listed")[name])]
        for name in PROGRESS_COLUMNS
    )
    difference = col("in_form") - col("in_list")
    n = count("*")
    agreement = (
        when(difference > tolerance, "FORM_HIGHER")
        .when(difference < -tolerance, "LIST_HIGHER")
        .when(difference.isNotNull(), "AGREE")
        .when(isnotnull("in_form"), "FORM_ONLY")
        .when(isnotnull("in_list"), "LIST_ONLY")
        .otherwise("NEITHER")
    )
    return (
        shuffle_join(active_df, deduplicate_forms(forms), [CODE])
        .select(stack_rows(["variable", "in_form", "in_list"], progress_rows))
        .groupBy("variable", agreement.alias("agreement"))
        .agg(
            n.alias("n_projects"),
            percent(n, F.sum(n).over(Window.partitionBy("variable"))).alias("pct"),
            avg(difference).alias("mean_difference"),
        )
    )


def _versions(df: DataFrame, duplicate_codes: DataFrame) -> DataFrame:
    compare_cols = sorted(set(get_variable_names(df)) - {CODE})
    duplicates_df = lookup_join(
        df.withColumn("_code", clean_text(CODE)),
        duplicate_codes,
        ["_code"],
        "row_no",
        "inner",
    )
    versions = (
        select_cleaned_columns(
            duplicates_df, compare_cols, keep=[f"_code AS {CODE}", "row_no"]
        )
        .groupBy(CODE, *map(quoted, compare_cols))
        .agg(count("*").alias("_n_rows"), F.min("row_no").alias("row_no"))
    )
    # Cleaned values are never empty, so the empty string is a safe null sentinel in comparisons.
    value_exprs = (f"ifnull({quoted(name)}, '')" for name in compare_cols)
    diff_flags = expr(
        "array({})".format(", ".join(f"min({v}) < max({v})" for v in value_exprs))
    )
    code_summary = versions.groupBy(CODE).agg(
        F.sum("_n_rows").alias("n_rows"),
        F.min("row_no").alias("first_row_no"),
        count("*").alias("n_versions"),
        diff_flags.cast("array<boolean>").alias("varies"),
    )
    differing_cols = F.filter(
        string_array_literal(compare_cols), lambda _, i: get("varies", i)
    )
    return code_summary.withColumn(
        "differing_columns", array_join(differing_cols, ",")
    ).drop("varies")


def _find_table_cast_failures(
    df: DataFrame, columns: tuple[str, ...], max_year: int
) -> DataFrame:
    parsed_cols: dict[str, Column] = {}
    for name in columns:
        if name in schema.NUMERIC_COLUMNS:
            parsed_cols[name] = parse_number(name)
        elif name in schema.TIMESTAMP_COLUMNS:
            parsed_cols[name] = parse_timestamp(name, max_year)
        elif name in schema.MONTH_COLUMNS:
            parsed_cols[name] = parse_month(name)
    failed_values = {
        name: when(value.isNull(), col(name)) for name, value in parsed_cols.items()
    }
    return (
        select_cleaned_columns(df, list(parsed_cols), keep=["row_no"])
        .withColumns(failed_values)
        .unpivot(["row_no"], list(parsed_cols), "variable", "lost_value")
        .where(col("lost_value").isNotNull())
    )
