"""Successive full snapshots of the project register, each landed and read independently."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rpad, struct, translate, when

from obralens.plans import bronze, silver, star
from obralens.plans.problems import KeywordClassifier
from obralens.plans.projects import build_projects_from_sources
from obralens.session import MAX_CONCURRENT_JOBS, run_concurrently
from obralens.sources import storage
from obralens.sources.landing import land_files


class ExportSnapshot(NamedTuple):
    """An export's timestamp, its active and closed listings, and its persisted projects."""

    exported_at: datetime
    listings: DataFrame
    projects: DataFrame


def folder_name(exported_at: datetime) -> str:
    """Format an export timestamp as an ISO 8601 folder name that sorts chronologically."""
    return exported_at.isoformat().replace("-", "").replace(":", "")


def read_exports(
    records: DataFrame, root: str, as_of: datetime, classifier: KeywordClassifier
) -> Iterator[ExportSnapshot]:
    """Yield exports from a table of CSV records, oldest first, reading several concurrently.

    `records` has `file_id`, `exported_at`, `dataset`, `file_name`, `record_no` and `record_text`.
    All files are landed up front, so it is scanned twice regardless of the number of exports.
    """
    spark = records.sparkSession
    fetched = records.withColumnsRenamed(
        {"file_id": "fetch_id", "exported_at": "fetched_at"}
    )
    folders = {"export": _folder_name_expr(col("fetched_at")), "layer": lit("landing")}
    landed = land_files(fetched, root, folders=folders)

    def read_snapshot(exported_at: datetime) -> ExportSnapshot:
        folder = f"{root}/{folder_name(exported_at)}"
        # An export with only empty files lands nothing but must still be processed.
        storage.make_folder(spark, f"{folder}/landing")
        return read_export(spark, folder, exported_at, as_of, classifier)

    export_names = (
        landed.select("export").distinct().orderBy("export").toLocalIterator()
    )
    timestamps = (datetime.fromisoformat(name) for (name,) in export_names)
    while batch := list(islice(timestamps, MAX_CONCURRENT_JOBS)):
        yield from run_concurrently(
            spark, (partial(read_snapshot, timestamp) for timestamp in batch)
        )


def read_export(
    spark: SparkSession,
    folder: str,
    exported_at: datetime,
    as_of: datetime,
    classifier: KeywordClassifier,
) -> ExportSnapshot:
    """Ingest the export in `<folder>/landing` and persist its tables under `folder`."""
    tables = bronze.ingest(spark, f"{folder}/landing", f"{folder}/bronze")
    detalle, f12b, cierre = map(bronze.with_source_order, tables.values())
    listings = silver.project_listings(detalle, cierre, as_of)
    forms = silver.monitoring_forms(f12b, as_of, classifier)
    projects = star.select_star_columns(
        build_projects_from_sources(listings, forms, as_of)
    )
    return ExportSnapshot(
        exported_at, listings, storage.stored(projects, f"{folder}/projects")
    )


@dataclass(frozen=True)
class ProcessedExportLog:
    """Tracks the exports a job has processed, using one empty marker file per export."""

    spark: SparkSession
    folder: str

    def finished(self) -> list[datetime]:
        """Return the timestamps of processed exports, oldest first."""
        return list(
            map(datetime.fromisoformat, storage.list_folder(self.spark, self.folder))
        )

    def is_due(self, exported_at: datetime) -> bool:
        """Return whether the export is unprocessed; raise `ValueError` if it is out of order."""
        processed = self.finished()
        if exported_at not in processed and exported_at < max(
            processed, default=exported_at
        ):
            raise ValueError(
                f"The export of {exported_at} comes after that of {processed[-1]}"
            )
        return exported_at not in processed

    def enter(self, exported_at: datetime) -> None:
        """Mark the export as processed."""
        storage.write_file(self.spark, f"{self.folder}/{folder_name(exported_at)}", [])


def join_snapshots(previous: DataFrame, current: DataFrame, join_key: str) -> DataFrame:
    """Pair two snapshots' rows as `before` and `now` structs with a null-safe full outer join."""
    previous, current = (
        df.select(struct("*").alias(name))
        for name, df in (("before", previous), ("now", current))
    )
    return previous.join(
        current, col("before")[join_key].eqNullSafe(col("now")[join_key]), "full"
    )


def _folder_name_expr(exported_at: Column) -> Column:
    """Format a column like `folder_name`; `date_format` would shift timestamps in a DST gap."""
    name = translate(exported_at.cast("string"), " -:", "T")
    with_microseconds = rpad(name, len(folder_name(datetime.max)), "0")
    return when(name.contains("."), with_microseconds).otherwise(name)
