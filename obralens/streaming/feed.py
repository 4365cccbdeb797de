"""Streaming jobs on the feed of monitoring reports.

Each job stores its output table and checkpoint in one folder. Results are unaffected by arrival
order, duplicate deliveries, micro-batch boundaries and restarts.
"""

from abc import ABC, abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    lead,
    least,
    lit,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from obralens.functions.dates import elapsed_days, month_start, timestamp_ntz_literal
from obralens.functions.measures import ALERT_GAP, STALLED_DAYS
from obralens.operators.joins import lookup_join
from obralens.operators.shaping import filter_without_pushdown
from obralens.plans.incremental import get_reports_newer_than_stored
from obralens.plans.problems import with_keyword_category
from obralens.plans.projects import deduplicate_listings
from obralens.plans.reports import get_latest_reports, get_valid_reports, with_gap_band
from obralens.schema import ACTIVE, CATEGORY, CODE, DECLARED_AT, PROGRESS_COLUMNS
from obralens.sources import storage
from obralens.sources.keyed_table import KeyedTable
from obralens.sources.tables import SCHEMAS
from obralens.streaming.runtime import file_stream_reader, deduplicate_stream, start

LATENESS_THRESHOLD = timedelta(hours=720)


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read the feed as a stream from a folder of incoming Parquet files or from a single file."""
    parent, _, name = storage.qualify_path(spark, path).rpartition("/")
    reader = file_stream_reader(spark, SCHEMAS["f12b_feed"], files_per_batch)
    # The file stream source accepts a single file only as a glob pattern.
    return reader.parquet(f"{parent}/{{{name}}}")


class FeedJob(ABC):
    """Base class for jobs that maintain a table in `folder` from a stream of raw reports."""

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. With no trigger interval `every`, it stops once caught up."""
        changes = self._changes(get_valid_reports(feed, self.as_of))
        return start(changes, self._store, self.folder, every)

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all reports that have arrived since the last run and return the output table."""
        self.start(feed).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the output table."""

    @abstractmethod
    def _changes(self, reports: DataFrame) -> DataFrame:
        """Transform the stream of valid reports into the stream of rows to write."""

    @abstractmethod
    def _store(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes. Implementations must be idempotent."""


class LatestMonitoring(FeedJob):
    """Maintain the latest report and gap band for each code. The output table is the only state."""

    _COLUMNS = (
        CODE,
        "report_id",
        DECLARED_AT,
        *PROGRESS_COLUMNS,
        "brecha",
        "semaforo_brecha",
    )

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime):
        super().__init__(spark, folder, as_of)
        self._table = KeyedTable(spark, f"{folder}/latest", [CODE])

    def read(self) -> DataFrame:
        """Return one row per code that has a valid report."""
        return self._table.read()

    def _changes(self, reports: DataFrame) -> DataFrame:
        return with_gap_band(reports).select(*self._COLUMNS)

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        if self._table.exists():
            self._table.upsert(
                get_reports_newer_than_stored(changes, self._table).drop("previous")
            )
        else:
            self._table.replace(get_latest_reports(changes))


class GapAlerts(FeedJob):
    """Alert on each report where an active project's spending far exceeds its physical progress."""

    def __init__(
        self, spark: SparkSession, folder: str, as_of: datetime, listings: DataFrame
    ):
        super().__init__(spark, folder, as_of)
        active_projects = deduplicate_listings(
            listings.where(col("lifecycle") == ACTIVE)
        )
        self._projects = storage.checkpoint_reliably(
            active_projects.select(CODE, "sector", "departamento")
        )

    def read(self) -> DataFrame:
        """Return one row per report that raised an alert, with its project's sector and region."""
        return self.spark.read.parquet(
            f"{self.folder}/alerts", recursiveFileLookup=True
        )

    def _changes(self, reports: DataFrame) -> DataFrame:
        # Filter before deduplicating so that the state store holds only the report IDs of alerts.
        alerts = filter_without_pushdown(
            with_gap_band(reports), col("brecha") > ALERT_GAP
        )
        alerts = with_keyword_category(alerts).select(
            "report_id", CODE, DECLARED_AT, "brecha", "semaforo_brecha", CATEGORY
        )
        return deduplicate_stream(alerts, "report_id")

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        alerts = lookup_join(
            storage.checkpoint_reliably(changes),
            self._projects,
            [CODE],
            "report_id",
            "inner",
        )
        alerts = alerts.select(
            *changes.drop(CATEGORY).columns, "sector", "departamento", CATEGORY
        )
        storage.stored(alerts, f"{self.folder}/alerts/batch-{batch_id:010d}")


class MonthlyReports(FeedJob):
    """Maintain running counts of total and late reports per declared month and gap band."""

    _KEYS = ("month_start", "semaforo_brecha")

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime):
        super().__init__(spark, folder, as_of)
        self._table = KeyedTable(spark, f"{folder}/totals", self._KEYS)

    def read(self) -> DataFrame:
        """Return one row per month and gap band that has reports."""
        return self._table.read()

    def _changes(self, reports: DataFrame) -> DataFrame:
        report_metrics = with_gap_band(reports).select(
            "report_id",
            month_start(DECLARED_AT).alias("month_start"),
            "semaforo_brecha",
            "brecha",
            (col("received_at") - col(DECLARED_AT) > lit(LATENESS_THRESHOLD)).alias(
                "is_late"
            ),
        )
        return (
            deduplicate_stream(report_metrics, "report_id")
            .groupBy(*self._KEYS)
            .agg(
                count("*").alias("n_reports"),
                count_if("is_late").alias("n_late"),
                avg("brecha").alias("mean_gap"),
            )
        )

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        self._table.upsert(changes)


class SilenceSpells(FeedJob):
    """Track periods of over 90 days, up to the as-of time, in which a code sent no report.

    Such a period cannot fit inside a 90-day tumbling window, so the state holds only each code's
    first and last receipt time per window, regardless of report volume. This also lets a
    late-arriving report split or remove an inactivity period. Durations are computed against the
    as-of time on read, so an ongoing period grows without any writes.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime):
        super().__init__(spark, folder, as_of)
        self._table = KeyedTable(spark, f"{folder}/pauses", [CODE])

    def read(self) -> DataFrame:
        """Return one row per inactivity period; `resumed_at` is null if the period is ongoing."""
        as_of = timestamp_ntz_literal(self.as_of)
        resumed_at = col("resumed_at")
        inactivity_periods = self._table.read().select(
            CODE,
            "silent_from",
            when(resumed_at <= as_of, resumed_at).alias("resumed_at"),
            elapsed_days(col("silent_from"), least(resumed_at, as_of)).alias(
                "days_silent"
            ),
        )
        return inactivity_periods.where(col("days_silent") > STALLED_DAYS)

    def _changes(self, reports: DataFrame) -> DataFrame:
        period = floor(unix_date(to_date("received_at")) / STALLED_DAYS)
        return reports.groupBy(CODE, period.alias("period")).agg(
            F.min("received_at").alias("heard_at"),
            F.max("received_at").alias("silent_from"),
        )

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        """Recompute and upsert the inactivity after each window for every code in the batch."""
        periods = changes
        if self._table.exists():
            changes = storage.checkpoint_reliably(changes)
            stored_periods = self._table.read_for(changes).select(*changes.columns)
            affected_periods = stored_periods.join(changes, CODE, "left_semi")
            periods = changes.unionByName(
                affected_periods.join(changes, [CODE, "period"], "left_anti")
            )
        resumed_at = lead("heard_at").over(Window.partitionBy(CODE).orderBy("period"))
        self._table.upsert(periods.withColumn("resumed_at", resumed_at))
