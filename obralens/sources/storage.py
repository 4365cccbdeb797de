"""Helpers for shared cluster storage and for intermediate results that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from obralens.session import run_concurrently_by_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # By default Parquet checks page size every 100 to 10,000 rows, too rarely for very large rows.
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}

# Maps each table name to a function that builds the table.
TableBuilders = Mapping[str, Callable[[], DataFrame]]


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist or was only partially written."""


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="obralens-"))
    return context.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden temporary folder in `parent` and delete only that folder on exit."""
    folder = f"{parent}/_temporary-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame and truncate its lineage with a reliable checkpoint."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def table_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites previous Spark output at `path`, but never other data."""
    spark = rows.sparkSession
    marker_paths = (f"{path}/{marker}" for marker in ("_SUCCESS", "_temporary"))
    path_exists = exists(spark, path)
    is_spark_output = path_exists and any(
        exists(spark, marker) for marker in marker_paths
    )
    if path_exists and not is_spark_output and list_folder(spark, path):
        raise FileExistsError(
            f"{path} holds something other than a table written by Spark"
        )
    return rows.write.options(**WRITE_OPTIONS).mode(
        "overwrite" if is_spark_output else "append"
    )


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous one, and read it back."""
    table_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    spark: SparkSession, builders: TableBuilders, folder: str
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each to `<folder>/<name>`."""
    return run_concurrently_by_name(
        spark, builders, lambda name: stored(builders[name](), f"{folder}/{name}")
    )


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `stored`, raising if it is missing or only partially written."""
    require_complete(spark, path)
    return spark.read.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at `path` has the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise MissingTableError unless the table at `path` was fully written."""
    if not is_complete(spark, path):
        raise MissingTableError(f"No complete table is stored at {path}")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    return spark.createDataFrame([], schema).limit(0)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def get_task_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `qualify_path` result to a PyArrow filesystem and path for tasks without a JVM."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(path, safe=":/@")))


def read_file(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read a single file, such as a model. Raise ValueError if it exceeds `max_bytes`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if filesystem.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} has over {max_bytes:,} bytes")
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> None:
    """Write a single small file, such as a human-readable report."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, True)) as stream:
        for chunk in chunks:
            stream.write(chunk)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
