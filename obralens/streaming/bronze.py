"""Load CSV files into the bronze layer as they land, each exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from obralens.functions.cleaning import clean_text
from obralens.operators.shaping import union_with_label
from obralens.plans.bronze import (
    BATCH_PREFIX,
    SOURCE_FILE,
    SOURCE_RECORD,
    parse_files,
    read_bronze,
    summarise_records,
)
from obralens.schema import CODE, DATASETS
from obralens.session import run_concurrently_by_name
from obralens.sources import storage
from obralens.sources.csv_files import read_csv_files
from obralens.sources.tables import table_path
from obralens.streaming.runtime import file_stream_reader, start

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def load_landing_files(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    files_per_batch: int = 10_000,
    every: str | None = None,
) -> StreamingQuery:
    """Append new files under `landing_dir` to their datasets' tables in `bronze_dir`.

    The stream contains only file paths, at most `files_per_batch` per micro-batch. Each batch
    writes to its own folder in each table, so a replayed batch overwrites its own output.
    """
    if any(
        storage.exists(spark, f"{table_path(bronze_dir, name)}/_SUCCESS")
        for name in DATASETS
    ):
        raise FileExistsError(
            f"{bronze_dir} was ingested at once; a stream would load its files again"
        )

    def write_batch(files: DataFrame, batch_id: int) -> None:
        paths = [file.path for file in files.collect()]
        if not paths:
            return
        tables = parse_files(read_csv_files(spark, paths))
        batch_name = f"{BATCH_PREFIX}{batch_id:010d}"
        folders = {
            name: f"{table_path(bronze_dir, name)}/{batch_name}" for name in tables
        }
        run_concurrently_by_name(
            spark, tables, lambda name: storage.stored(tables[name], folders[name])
        )

    reader = file_stream_reader(spark, _FILE_SCHEMA, files_per_batch)
    new_files = reader.load(landing_dir, format="binaryFile", recursiveFileLookup=True)
    return start(new_files.select("path"), write_batch, bronze_dir, every)


def file_totals(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count records, records without a code, populated fields and characters per loaded file."""

    def read_or_empty(path: str) -> DataFrame:
        if storage.exists(spark, path):
            return read_bronze(spark, path)
        return storage.empty_table(
            spark, f"{SOURCE_FILE} string, {SOURCE_RECORD} bigint"
        )

    record_stats = {
        name: summarise_records(read_or_empty(table_path(bronze_dir, name)), [CODE])
        for name in DATASETS
    }
    return (
        union_with_label(record_stats, "dataset")
        .groupBy("dataset", "file_name")
        .agg(
            count("*").alias("n_records"),
            count_if(clean_text(CODE).isNull()).alias("n_keyless"),
            F.sum("n_filled").alias("n_filled"),
            F.sum("n_chars").alias("n_chars"),
        )
    )
