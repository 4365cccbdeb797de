"""CSV exports for BI tools, written with headers and doubled quotes so that values round-trip."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from obralens.sources.storage import table_writer

# Multiline CSV is not splittable, so cap the file size to limit the work per read task.
MAX_RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def exported(
    table: DataFrame, path: str, header: Callable[[str], str] = str
) -> DataFrame:
    """Write a table as CSV, overwriting any previous export, and read it back.

    `header` maps each column name to its name in the CSV header.
    """
    writer = table_writer(table.toDF(*map(header, table.columns)), path)
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE).csv(path)
    return read_exported_table(table.sparkSession, path, table.schema)


def read_exported_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read an exported table, matching columns by position rather than by header name."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        path, schema
    )
