"""Select, clean, filter and reshape DataFrames without a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from obralens.functions.cleaning import clean_text_sql, quoted
from obralens.functions.measures import percent


def select_cleaned_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns unchanged, followed by the cleaned `columns`.

    Names in `columns` are matched case-insensitively, and missing columns are filled with nulls.
    """
    clean_sql_by_name = {
        name.lower(): clean_text_sql(
            quoted(name) if dtype == "string" else f"string({quoted(name)})"
        )
        for name, dtype in df.dtypes
    }
    exprs = (
        f"{clean_sql_by_name.get(name.lower(), 'string(NULL)')} AS {quoted(name)}"
        for name in columns
    )
    return df.selectExpr(*keep, *exprs)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Catalyst pushes a plain filter below a projection by inlining each column's expression at every
    reference, which parses a value dozens of times and prunes nothing at the scan. An `explode`
    that yields zero or one row is not pushed down.
    """
    marker = explode(when(condition, array(lit(True))))
    return df.select("*", marker.alias("_kept")).drop("_kept")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending each one's mapping key as `label_col`."""
    return union_all(
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def explode_dimensions(
    df: DataFrame, dimensions: Mapping[str, Column], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot `dimensions` to (`axis`, `label`), keeping `value_cols`, for a single aggregation."""
    labels = [label.alias(dimension) for dimension, label in dimensions.items()]
    return df.unpivot(list(value_cols), labels, "axis", "label")


def build_label_combinations(
    spark: SparkSession, **labels_by_column: Sequence[str]
) -> DataFrame:
    """Build the Cartesian product of small, fixed label sets for reports that show empty groups."""
    df = spark.range(1, numPartitions=1)
    for name, labels in labels_by_column.items():
        df = df.withColumn(name, explode(lit(list(labels))))
    return df.select(*labels_by_column)


def stack_rows(
    column_names: Sequence[str], rows: Iterable[Sequence[Column | str | None]]
) -> Column:
    """Return a generator expression that unpivots one row, such as an aggregate, into several."""
    row_fields = (
        [lit(value).alias(name) for name, value in zip(column_names, row)]
        for row in rows
    )
    return inline(array(*map(struct, row_fields)))


def percent_of_total(counts: DataFrame, count_col: str) -> Column:
    """Return `count_col` as a percentage of its total, without an unpartitioned window."""
    return percent(col(count_col), counts.agg(F.sum(count_col)).scalar())
