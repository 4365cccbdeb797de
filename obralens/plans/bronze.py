"""Bronze layer: raw landed data as string columns with normalised names."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    explode,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from obralens.functions.cleaning import normalised_header, quoted, string_array_literal
from obralens.operators.joins import lookup_join
from obralens.schema import DATASETS
from obralens.session import run_concurrently_by_name
from obralens.sources import storage
from obralens.sources.csv_files import (
    FILE_KEY,
    CsvFiles,
    header_spellings,
    read_csv_files,
    parse_record_fields,
)
from obralens.sources.tables import table_path

# Lineage columns: the source file and the record's 1-based position after the header.
SOURCE_FILE = "_source_file"
SOURCE_RECORD = "_source_record"
LINEAGE_COLUMNS = (SOURCE_FILE, SOURCE_RECORD, "row_no")

MAX_COLUMNS = 4_096

# Streaming writes each micro-batch to a table subdirectory named with this prefix and a number.
BATCH_PREFIX = "batch-"


class HeaderError(ValueError):
    """Raised when the landed files' headers do not form a valid table schema."""


def ingest(
    spark: SparkSession, landing_dir: str, bronze_dir: str
) -> dict[str, DataFrame]:
    """Ingest landed files into one Parquet table per dataset, overwriting existing tables."""
    if not storage.exists(spark, landing_dir):
        raise storage.MissingTableError(f"No files have been landed in {landing_dir}")
    tables = parse_files(read_csv_files(spark, [landing_dir]))
    paths = {name: table_path(bronze_dir, name) for name in tables}
    return run_concurrently_by_name(
        spark, tables, lambda name: storage.stored(tables[name], paths[name])
    )


def read_bronze(spark: SparkSession, path: str, is_external: bool = False) -> DataFrame:
    """Read a bronze table from a single write or appended batches, merging their schemas.

    Incomplete table or batch writes are rejected. Spark's `_SUCCESS` marker may be missing only
    when `is_external` is set, e.g. for a table written by another tool.
    """
    entries = storage.list_folder(spark, path)
    batch_paths = [
        f"{path}/{name}" for name in entries if name.startswith(BATCH_PREFIX)
    ]
    if batch_paths or not is_external or "_temporary" in entries:
        for write_path in batch_paths or [path]:
            storage.require_complete(spark, write_path)
    try:
        return spark.read.parquet(path, mergeSchema=True, recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise storage.MissingTableError(
                f"No bronze table is stored at {path}"
            ) from error
        raise


def parse_files(
    files: CsvFiles, datasets: Sequence[str] = DATASETS
) -> dict[str, DataFrame]:
    """Parse CSV files into one DataFrame per dataset, using each file's own header.

    Files are unioned by column name. Short records are padded with nulls and extra fields are
    dropped. Records are joined to their file's column positions, so each dataset is scanned once
    regardless of the number of files or header layouts.
    """
    headers = storage.checkpoint_reliably(
        files.headers.where(col("dataset").isin(*datasets))
    )
    column_names, widths = _collect_dataset_columns(
        parse_header_fields(headers), datasets
    )

    def parse_dataset(dataset: str) -> DataFrame:
        in_dataset = col("dataset") == dataset
        return _map_fields_to_columns(
            files.records.where(in_dataset),
            headers.where(in_dataset),
            column_names[dataset],
            widths[dataset],
        )

    return run_concurrently_by_name(headers.sparkSession, datasets, parse_dataset)


def parse_header_fields(headers: DataFrame) -> DataFrame:
    """Return one row per header field with its 1-based `position`, `spelling` and `column_name`."""
    spellings = posexplode(header_spellings(col("record_text")))
    return headers.select(*FILE_KEY, spellings.alias("index", "spelling")).select(
        *FILE_KEY,
        (col("index") + 1).alias("position"),
        "spelling",
        normalised_header(col("spelling")).alias("column_name"),
    )


def detect_header_drift(files: CsvFiles) -> DataFrame:
    """Report file coverage, spelling count and position range for each column of each dataset."""
    fields = storage.checkpoint_reliably(parse_header_fields(files.headers))
    file_counts = fields.where(col("position") == 1).groupBy("dataset").count()
    column_stats = fields.groupBy("dataset", "column_name").agg(
        count_distinct("file_name").alias("n_files"),
        count_distinct("spelling").alias("n_spellings"),
        F.min("position").alias("min_position"),
        F.max("position").alias("max_position"),
    )
    n_files_without = (col("count") - col("n_files")).alias("n_files_without")
    return column_stats.join(file_counts, "dataset").select(
        "dataset",
        "column_name",
        "n_files",
        n_files_without,
        "n_spellings",
        "min_position",
        "max_position",
    )


def get_data_columns(table: DataFrame) -> list[str]:
    """Return a bronze table's source column names, excluding lineage columns."""
    return [name for name in table.columns if name not in LINEAGE_COLUMNS]


def with_source_order(table: DataFrame) -> DataFrame:
    """Add a `row_no` column that orders an ingested table by file name and record position.

    Using a struct instead of a sequential number avoids an extra pass over the table and keeps
    every silver and gold row traceable to its source record.
    """
    if SOURCE_FILE not in table.columns:
        return table
    lineage = struct(col(SOURCE_FILE).alias("file"), col(SOURCE_RECORD).alias("record"))
    return table.withColumn("row_no", lineage)


def row_position(df: DataFrame) -> Column:
    """Return a row's position in its source file, whether `row_no` is a struct or a number."""
    is_struct = isinstance(df.schema["row_no"].dataType, StructType)
    return col("row_no.record" if is_struct else "row_no")


def summarise_records(table: DataFrame, selected_columns: Sequence[str]) -> DataFrame:
    """Return each record's lineage, selected values, non-null field count and total length."""
    quoted_columns = {name.lower(): quoted(name) for name in get_data_columns(table)}
    fields_sql = ", ".join(["''", *quoted_columns.values()])
    concat_sql = f"concat_ws('', {fields_sql})"
    return table.selectExpr(
        f"{SOURCE_FILE} AS file_name",
        f"{SOURCE_RECORD} AS record_no",
        *(
            f"string({quoted_columns.get(name, 'NULL')}) AS {name}"
            for name in selected_columns
        ),
        # The leading empty string makes `concat_ws` emit one separator per non-null field.
        f"octet_length(concat_ws(',', {fields_sql})) - octet_length({concat_sql}) AS n_filled",
        f"bigint(length({concat_sql})) AS n_chars",
    )


def _collect_dataset_columns(
    fields: DataFrame, datasets: Sequence[str]
) -> tuple[dict[str, list[str]], dict[str, int]]:
    """Collect each dataset's column names, in first-seen order, and its maximum header width."""
    column_stats = (
        fields.groupBy(*FILE_KEY, "column_name")
        .agg(count("*").alias("n"), F.max("position").alias("position"))
        .groupBy("dataset", "column_name")
        .agg(
            F.min(struct("file_name", "position")).alias("first_seen"),
            F.max("position").alias("last"),
            F.min(when(col("n") > 1, col("file_name"))).alias("twice_in"),
        )
        .orderBy("first_seen")
        .limit(MAX_COLUMNS + 1)
        .collect()
    )
    if len(column_stats) > MAX_COLUMNS:
        raise HeaderError(
            f"The files name over {MAX_COLUMNS} columns; do they all have a header?"
        )
    column_names = {dataset: [] for dataset in datasets}
    widths = dict.fromkeys(datasets, 1)
    for dataset, name, _, last_position, file_with_duplicate in column_stats:
        if file_with_duplicate:
            raise HeaderError(
                f"{dataset}/{file_with_duplicate} has two columns named {name!r}"
            )
        column_names[dataset].append(name)
        widths[dataset] = max(widths[dataset], last_position)
    return column_names, widths


def _map_fields_to_columns(
    records: DataFrame, headers: DataFrame, column_names: Sequence[str], width: int
) -> DataFrame:
    file_columns = transform(header_spellings(col("record_text")), normalised_header)
    indexes = transform(
        string_array_literal(column_names),
        lambda name: array_position("own_names", name) - 1,
    )
    layouts = headers.withColumn("own_names", file_columns).select(
        "file_name", indexes.cast("array<int>").alias("indexes")
    )
    column_exprs = (
        f"get(fields, get(indexes, {i})) AS {quoted(name)}"
        for i, name in enumerate(column_names)
    )
    # `explode` blocks predicate pushdown, so each record is parsed once despite downstream filters.
    return (
        lookup_join(records, layouts, ["file_name"], spread_by="record_no", how="inner")
        .withColumn(
            "fields", explode(array(parse_record_fields(col("record_text"), width)))
        )
        .withColumn("fields", array("fields.*"))
        .selectExpr(
            f"file_name AS {SOURCE_FILE}",
            f"record_no AS {SOURCE_RECORD}",
            *column_exprs,
        )
    )
