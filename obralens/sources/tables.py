"""Schemas and readers for the input tables, each stored as a `<name>.parquet` file or directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from obralens.schema import FORM_COLUMNS


def _string_fields_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


# The three source tables are not declared here because their schemas drift between exports.
SCHEMAS = {
    "f12b_feed": f"report_id bigint, received_at timestamp_ntz, {_string_fields_ddl(FORM_COLUMNS)}",
    "csv_records": (
        "fetch_id bigint, dataset string, file_name string, fetched_at timestamp_ntz, "
        "record_no bigint, record_text string"
    ),
    "export_series": (
        "file_id bigint, exported_at timestamp_ntz, dataset string, file_name string, "
        "record_no bigint, record_text string"
    ),
    "problem_anchors": "categoria string, anchor_no bigint, anchor_text string",
    "word_vectors": "word string, embedding array<float>",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in `folder`."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


def read_source(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str]
) -> DataFrame:
    """Read `row_no` and the given string columns from a source table; missing columns are null."""
    schema = f"row_no bigint, {_string_fields_ddl(columns)}"
    return spark.read.schema(schema).parquet(table_path(folder, name))
