"""The silver layer: active and closed projects, cleaned, typed and joined to monitoring forms."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from obralens import schema
from obralens.functions.cleaning import parse_month, parse_number, parse_timestamp
from obralens.operators.joins import salted_join
from obralens.operators.shaping import select_cleaned_columns, union_with_label
from obralens.plans.problems import KeywordClassifier
from obralens.schema import ACTIVE, CLOSED, CODE

# Timestamps more than this many years after the as-of year are treated as data entry errors.
YEARS_AHEAD = 10

# Physical progress from the active project listing, as opposed to the monitoring form.
LISTED_PROGRESS = "listed_avance_fisico"


def max_valid_year(as_of: datetime) -> int:
    """Return the latest year accepted in a timestamp."""
    return as_of.year + YEARS_AHEAD


def clean_and_cast(
    df: DataFrame,
    columns: Sequence[str],
    as_of: datetime,
    keep: Sequence[str] = ("row_no",),
) -> DataFrame:
    """Select and clean `columns` from a bronze table, parsing numbers and timestamps leniently."""
    max_year = max_valid_year(as_of)
    numeric_exprs = {
        name: parse_number(name) for name in columns if name in schema.NUMERIC_COLUMNS
    }
    timestamp_exprs = {
        name: parse_timestamp(name, max_year)
        for name in columns
        if name in schema.TIMESTAMP_COLUMNS
    }
    return select_cleaned_columns(df, columns, keep).withColumns(
        numeric_exprs | timestamp_exprs
    )


def monitoring_forms(
    f12b: DataFrame, as_of: datetime, classifier: KeywordClassifier | None = None
) -> DataFrame:
    """Clean and cast the monitoring forms, adding a problem category if a classifier is given."""
    month_exprs = {f"fec_{name}": parse_month(name) for name in schema.MONTH_COLUMNS}
    forms = clean_and_cast(f12b, schema.FORM_COLUMNS, as_of).withColumns(month_exprs)
    return classifier.categorise(forms) if classifier else forms


def project_listings(
    detalle: DataFrame, cierre: DataFrame | None, as_of: datetime
) -> DataFrame:
    """Union the active and closed listings into a common schema with a `lifecycle` column.

    Null and duplicate codes are kept. If `cierre` is None, only active projects are returned.
    """
    listings_by_lifecycle = {
        ACTIVE: clean_and_cast(detalle, schema.ACTIVE_COLUMNS, as_of)
    }
    if cierre is not None:
        listings_by_lifecycle[CLOSED] = clean_and_cast(
            cierre, schema.CLOSED_COLUMNS, as_of
        )
    return (
        union_with_label(listings_by_lifecycle, "lifecycle")
        .fillna(schema.UNKNOWN, list(schema.IMPUTED_CATEGORICAL_COLUMNS))
        .withColumnRenamed("avance_fisico", LISTED_PROGRESS)
    )


def build_silver(listings: DataFrame, forms: DataFrame) -> DataFrame:
    """Left join each listing to every form with the same code; unmatched listings appear once."""
    forms = forms.withColumnRenamed("row_no", "f12b_row_no")
    joined_df = salted_join(listings, forms, [CODE], "row_no", "f12b_row_no")
    return coalesce_physical_progress(
        joined_df.selectExpr(*listings.columns, *forms.drop(CODE).columns)
    )


def coalesce_physical_progress(joined_df: DataFrame) -> DataFrame:
    """Use the form's physical progress, else the listing's, else 0 if the listing reports none."""
    zero_if_no_progress = when(col("tiene_avan_fisico") == "NO", 0.0)
    progress = coalesce("avance_fisico", LISTED_PROGRESS, zero_if_no_progress)
    return joined_df.withColumn("avance_fisico", progress).drop(LISTED_PROGRESS)
