"""Land fetched files idempotently: non-empty files are never modified, empty ones are replaced.

The input has one row per CSV record, with the columns `fetch_id` (one download attempt),
`dataset`, `file_name`, `fetched_at`, `record_no` and `record_text`.
"""

import posixpath
import shutil
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    lit,
    octet_length,
    struct,
    when,
)

from obralens.operators.joins import lookup_join
from obralens.sources import storage
from obralens.sources.csv_files import (
    FILE_KEY,
    CsvFiles,
    parse_file_uri,
    escape_file_name,
)

LANDED = "LANDED"
SKIPPED = "SKIPPED"
EMPTY = "EMPTY"

RECORDS_PER_PART = 250_000
# Small files are packed into one task up to about this size.
TASK_BYTES = 8 * 2**20
COPY_BUFFER_BYTES = 8 * 2**20

# Reject path traversal and folder names that Spark's readers would treat as hidden.
_SAFE_FILE_NAME_PATTERN = r"^[^/\\\x00]+\z"
_SAFE_FOLDER_NAME_PATTERN = r"^(?![._])[^/\\:\x00]+\z"


def land_files(
    fetched_records: DataFrame,
    landing: str,
    records_per_part: int = RECORDS_PER_PART,
    folders: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Write each file's first non-empty fetch attempt to `<landing>/<dataset>/<file_name>`.

    Returns one row per attempt with its `outcome`, its size `n_bytes` and the final file size
    `landed_bytes`. Empty attempts write no file: a file stream tracks every path it has seen, so a
    placeholder would cause it to skip the real file. Names that Spark cannot handle, such as
    `_a.csv` or `10:30.csv`, are escaped on disk and restored on read.

    `folders` defines partition folders between `landing` and the dataset, as expressions of
    `fetched_at`. This lands files from any number of fetch times separately in the same two scans.
    """
    spark = fetched_records.sparkSession
    folders = folders or {}
    folder_columns = list(folders)
    join_keys = ["fetch_id", "fetched_at"] if folders else ["fetch_id"]
    landing = storage.qualify_path(spark, landing)
    already_landed = list_landed_files(spark, landing, folder_columns)
    attempts = storage.checkpoint_reliably(
        classify_attempts(fetched_records, already_landed, folders)
    )
    attempts_to_land = _with_byte_offsets(attempts.where(col("outcome") == LANDED))
    require_safe_names(attempts_to_land, folder_columns)
    n_tasks = (attempts_to_land.agg(F.sum("n_bytes")).first()[0] or 0) // TASK_BYTES + 1

    # Sorting and encoding are distributed across tasks by part; only concatenation runs per file.
    with storage.temporary_folder(spark, landing) as temp_folder:
        (
            _get_attempt_records(
                fetched_records, attempts_to_land.select(*join_keys, "start"), join_keys
            )
            .withColumn("part", expr(f"record_no div {records_per_part}"))
            .repartitionById(
                n_tasks, expr(f"int((start div {TASK_BYTES} + part) % {n_tasks})")
            )
            .sortWithinPartitions("start", "part", "record_no")
            .select("start", "part", "record_text")
            .write.partitionBy("start", "part")
            .text(f"{temp_folder}/records", compression="none", lineSep="\n")
        )
        publish = partial(_publish_files, landing, f"{temp_folder}/records")
        files = with_target_path(attempts_to_land, folder_columns).select(
            "start", "target"
        )
        files = files.repartition(spark.sparkContext.defaultParallelism)
        files.mapInArrow(publish, files.schema).write.format("noop").mode(
            "append"
        ).save()

    landed_bytes = coalesce("length", lit(0)).alias("landed_bytes")
    return attempts.join(
        list_landed_files(spark, landing, folder_columns),
        [*folder_columns, *FILE_KEY],
        "left",
    ).select("fetch_id", *folder_columns, *FILE_KEY, "outcome", "n_bytes", landed_bytes)


def classify_attempts(
    fetched_records: DataFrame,
    already_landed: DataFrame | None = None,
    folders: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per fetch attempt with its size and outcome: LANDED, SKIPPED or EMPTY."""
    has_text = col("record_text") != ""
    attempts = fetched_records.groupBy("fetch_id", *FILE_KEY, "fetched_at").agg(
        F.sum(when(has_text, octet_length("record_text") + 1).otherwise(0)).alias(
            "n_bytes"
        ),
        F.min(when(has_text, col("record_no"))).alias("header_no"),
    )
    folders = dict(folders or {})
    attempts = storage.checkpoint_reliably(attempts.withColumns(folders))
    file_keys = [*folders, *FILE_KEY]
    attempt_order = struct("fetched_at", "fetch_id")
    first_non_empty = (
        attempts.where(col("n_bytes") > 0)
        .groupBy(*file_keys)
        .agg(F.min(attempt_order).alias("winner"))
    )
    attempts = attempts.join(first_non_empty, file_keys, "left")

    should_skip = attempt_order > col("winner")
    if already_landed is not None:
        attempts = attempts.join(already_landed, file_keys, "left")
        should_skip |= col("length") > 0
    outcome = (
        when(should_skip, SKIPPED).when(col("n_bytes") == 0, EMPTY).otherwise(LANDED)
    )
    return attempts.select(
        "fetch_id",
        *file_keys,
        "fetched_at",
        outcome.alias("outcome"),
        "n_bytes",
        "header_no",
    )


def get_files_to_land(fetched_records: DataFrame) -> CsvFiles:
    """Return the files that would land in an empty folder, without writing them there."""
    attempts_to_land = classify_attempts(fetched_records).where(
        col("outcome") == LANDED
    )
    records = _get_attempt_records(
        fetched_records,
        storage.checkpoint_reliably(attempts_to_land.select("fetch_id", "header_no")),
    )
    record_no = col("record_no") - col("header_no")
    return CsvFiles.of(
        records.select(*FILE_KEY, record_no.alias("record_no"), "record_text")
    )


def list_landed_files(
    spark: SparkSession, landing: str, folders: Sequence[str] = ()
) -> DataFrame:
    """List non-empty files under `landing` with `folders`, `dataset`, `file_name` and `length`."""
    if not storage.exists(spark, landing):
        key_schema = ", ".join(f"{name} string" for name in (*folders, *FILE_KEY))
        return storage.empty_table(spark, f"{key_schema}, length bigint")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing)
    )
    return files.select(*parse_file_uri(col("_metadata.file_path"), folders), "length")


def require_safe_names(files: DataFrame, folders: Sequence[str] = ()) -> None:
    """Raise ValueError if a path component would escape its folder or create a hidden folder."""
    folder_columns = [*folders, "dataset"]
    is_safe = col("file_name").rlike(_SAFE_FILE_NAME_PATTERN)
    for column in folder_columns:
        is_safe &= col(column).rlike(_SAFE_FOLDER_NAME_PATTERN)
    unsafe_file = files.where(~is_safe).first()
    if unsafe_file:
        folder = "/".join(str(unsafe_file[column]) for column in folder_columns)
        raise ValueError(
            f"Cannot land {unsafe_file.file_name!r} in {folder!r}: not a plain name"
        )


def with_target_path(files: DataFrame, folders: Sequence[str] = ()) -> DataFrame:
    """Add `target`, each file's path relative to the landing folder."""
    escaped_name = escape_file_name(col("file_name"))
    return files.withColumn("target", concat_ws("/", *folders, "dataset", escaped_name))


def publish_if_absent(
    landing: str, file: Mapping[str, str], stage_file: Callable[[], str]
) -> None:
    """Move `stage_file`'s output into place if the target is missing or empty. Runs in a task."""
    filesystem, root = storage.get_task_filesystem(landing)
    target = f"{root}/{file['target']}"
    if not filesystem.get_file_info(target).size:
        filesystem.create_dir(posixpath.dirname(target))
        filesystem.move(stage_file(), target)


def _with_byte_offsets(files: DataFrame) -> DataFrame:
    """Add `start`, each file's byte offset if all files were concatenated, largest first.

    The offset uniquely identifies a non-empty file and, unlike a hash, balances tasks by size.
    """
    cumulative_window = Window.orderBy(desc("n_bytes")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    start_offset = F.sum("n_bytes").over(cumulative_window) - col("n_bytes")
    return storage.checkpoint_reliably(files.withColumn("start", start_offset))


def _get_attempt_records(
    fetched_records: DataFrame,
    attempts: DataFrame,
    join_keys: Sequence[str] = ("fetch_id",),
) -> DataFrame:
    records = fetched_records.where(col("record_text") != "")
    return lookup_join(records, attempts, join_keys, spread_by="record_no", how="inner")


def _publish_files(
    landing: str, parts: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = storage.get_task_filesystem(parts)
    for batch in batches:
        for file in batch.to_pylist():
            parts_folder = f"{folder}/start={file['start']}"
            publish_if_absent(
                landing, file, partial(_concatenate_parts, filesystem, parts_folder)
            )
        yield batch


def _concatenate_parts(filesystem: fs.FileSystem, folder: str) -> str:
    entries = filesystem.get_file_info(fs.FileSelector(folder, recursive=True))
    parts = [
        entry.path for entry in entries if entry.is_file and entry.extension == "txt"
    ]
    if len(parts) == 1:
        return parts[0]
    parts.sort(key=lambda path: (int(posixpath.dirname(path).rpartition("=")[2]), path))
    merged_path = f"{folder}/{uuid.uuid4().hex}.joined"
    with filesystem.open_output_stream(merged_path) as sink:
        for part in parts:
            with filesystem.open_input_stream(part) as source:
                shutil.copyfileobj(source, sink, COPY_BUFFER_BYTES)
    return merged_path
