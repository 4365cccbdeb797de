"""Corpus table I/O and Spark utilities shared by the operators."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, lit, nullif, xxhash64

from obralens.session import filter_unset_settings, apply_runtime_settings
from obralens.sources import storage
from obralens.sources.tables import read_table, table_path

T = TypeVar("T")

SaveFn = Callable[[DataFrame, str], DataFrame]

# Sentinel for null ids where a numeric id is required. Sorts after all other ids.
NULL_ID = 2**63 - 1

# Composite key added by `with_document_keys` to distinguish documents that share an id.
DOCUMENT_KEY_COLUMNS = ["id", "text_hash"]

# Keep batches small: a task's working memory is about 30x the size of a text batch.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`."""
    return read_table(configure_corpus_session(spark), folder, name)


def configure_corpus_session(spark: SparkSession) -> SparkSession:
    """Apply the library defaults and `BATCH_SETTINGS` without overriding user-set values."""
    for key, value in filter_unset_settings(spark, BATCH_SETTINGS).items():
        spark.conf.set(key, value)
    return apply_runtime_settings(spark)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def saved(rows: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint `rows` to a new Parquet table in the shared folder to survive executor loss."""
    return storage.stored(rows, storage.new_work_folder(rows.sparkSession, purpose))


def load_or_build_table(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed table from an earlier attempt under `folder`, or build and save a new one.

    Each attempt writes to a unique subfolder, so incomplete writes are skipped.
    """
    for attempt in storage.list_folder(spark, folder):
        if storage.is_complete(spark, f"{folder}/{attempt}"):
            return spark.read.parquet(f"{folder}/{attempt}")
    return storage.stored(build(), f"{folder}/{uuid.uuid4().hex}")


def fingerprint_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> str:
    """Hash the tables' file paths, sizes and modification times without reading their contents."""
    paths = [table_path(folder, name) for name in names]
    files_df = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function like `saved` that writes temporary tables, which are deleted on exit."""
    with storage.temporary_folder(spark, storage.get_shared_folder(spark)) as folder:
        yield lambda rows, name: storage.stored(rows, f"{folder}/{name}")


def encode_nullable_id(col_name: str) -> Column:
    """Cast an id column to bigint, replacing nulls with `NULL_ID`."""
    return coalesce(col(col_name).cast("bigint"), lit(NULL_ID))


def decode_nullable_id(col_name: str) -> Column:
    """Reverse `encode_nullable_id`, keeping the column name."""
    return nullif(col(col_name), lit(NULL_ID)).alias(col_name)


def with_document_keys(documents: DataFrame) -> DataFrame:
    """Add `id` and `text_hash`, nesting input columns in a `row` struct to avoid name clashes."""
    return documents.select(
        F.struct("*").alias("row"),
        encode_nullable_id("doc_id").alias("id"),
        xxhash64("text").alias("text_hash"),
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns of the same name."""
    temp_col = "_" * (1 + max(map(len, rows.columns)))
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


class WorkerCache(Generic[T]):
    """Lazily builds a bounded-size object once per Python worker and reuses it across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], T]) -> None:
        self._slot = configure_corpus_session(spark).sparkContext.broadcast(
            {"build": cloudpickle.dumps(build)}
        )

    def get(self) -> T:
        """Return this process's cached instance, building it on first access."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]
