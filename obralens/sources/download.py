"""Download source files directly to the landing folder in parallel tasks."""

import shutil
import uuid
from collections.abc import Iterator
from functools import partial
from http.client import HTTPException
from urllib.request import Request, urlopen

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from obralens.sources import storage
from obralens.sources.csv_files import FILE_KEY
from obralens.sources.landing import (
    COPY_BUFFER_BYTES,
    LANDED,
    SKIPPED,
    list_landed_files,
    publish_if_absent,
    require_safe_names,
    with_target_path,
)

DOWNLOAD_SCHEMA = "dataset string, file_name string, urls array<string>"

MAX_CONNECTIONS = 16
TIMEOUT_SECONDS = 120


class DownloadError(OSError):
    """Raised when a file cannot be fully downloaded from any of its URLs."""


def download_files(manifest: DataFrame, landing: str) -> DataFrame:
    """Download each missing file to `<landing>/<dataset>/<file_name>`.

    `manifest` has the columns `dataset`, `file_name` and `urls`; the URLs are tried in order.
    Files are published only once complete, so a failed run is safe to retry. Returns one row per
    file with its `outcome` and its size in `landed_bytes`.
    """
    spark = manifest.sparkSession
    landing = storage.qualify_path(spark, landing)
    require_safe_names(manifest)
    if duplicate := manifest.groupBy(*FILE_KEY).count().where(col("count") > 1).first():
        raise ValueError(
            f"Several downloads are named {duplicate.dataset}/{duplicate.file_name}"
        )
    outcome = when(col("length") > 0, SKIPPED).otherwise(LANDED).alias("outcome")
    files = manifest.join(list_landed_files(spark, landing), FILE_KEY, "left").select(
        *FILE_KEY, "urls", outcome
    )
    files = storage.checkpoint_reliably(files)

    with storage.temporary_folder(spark, landing) as temp_folder:
        missing_files = (
            with_target_path(files)
            .where(col("outcome") == LANDED)
            .repartition(MAX_CONNECTIONS)
        )
        downloads = missing_files.mapInArrow(
            partial(_download_batches, landing, temp_folder), missing_files.schema
        )
        downloads.write.format("noop").mode("append").save()

    sizes = list_landed_files(spark, landing).withColumnRenamed(
        "length", "landed_bytes"
    )
    return files.drop("urls").join(sizes, FILE_KEY)


def _download_batches(
    landing: str, work: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = storage.get_task_filesystem(work)
    for batch in batches:
        for file in batch.to_pylist():
            publish_if_absent(
                landing,
                file,
                partial(_download_with_fallback, filesystem, folder, file["urls"]),
            )
        yield batch


def _download_with_fallback(
    filesystem: fs.FileSystem, folder: str, urls: list[str]
) -> str:
    failures = []
    for url in urls:
        path = f"{folder}/{uuid.uuid4().hex}"
        try:
            with filesystem.open_output_stream(path) as sink:
                _download_url(url, sink)
            return path
        except (OSError, HTTPException) as error:
            failures.append(f"{url}: {error}")
    raise DownloadError("; ".join(failures))


def _download_url(url: str, sink: pa.NativeFile) -> None:
    request = Request(url, headers={"User-Agent": "obralens"})
    with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
        shutil.copyfileobj(response, sink, COPY_BUFFER_BYTES)
        # A dropped connection can look like a normal EOF, so verify the size.
        expected_bytes = max(int(response.headers.get("Content-Length", 0)), 1)
    if sink.tell() < expected_bytes:
        raise DownloadError(f"ended after {sink.tell()} bytes")
