"""Medallion pipeline queries: landing, bronze, silver, gold and the star schema export."""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from obralens.operators.shaping import union_with_label
from obralens.plans import bronze
from obralens.plans.gold_report import write_gold_report
from obralens.plans.medallion import Medallion
from obralens.plans.profile_report import write_profile
from obralens.plans.projects import BAND_COLUMNS
from obralens.plans.run_record import read_run_records
from obralens.plans.silver import LISTED_PROGRESS
from obralens.plans.star import FACT, FACT_KEY, denormalize_fact
from obralens.queries.portfolio import Portfolio
from obralens.schema import CODE, PROBLEM
from obralens.sources.landing import land_files
from obralens.sources.storage import MissingTableError, new_work_folder


def land_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write downloads to the landing zone and report each attempt as landed, skipped or empty.

    One row per download attempt. The first non-empty attempt is written and never overwritten, so
    a rerun cannot change the input the layers were built from. `n_bytes` is the size of the attempt
    and `landed_bytes` is the size of the retained file.
    """
    downloads = Portfolio(spark, data_dir).table("csv_records")
    return land_files(downloads, new_work_folder(spark, "landing"))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the downloaded files, ingest them into bronze and summarise each ingested record.

    Bronze stores every field as a string to preserve malformed values for auditing. One row per
    record read back from bronze, with its file, position, four sample fields, and the count and
    total length of its populated fields, for reconciling the load against the source file.
    """
    root = new_work_folder(spark, "ingest")
    land_files(Portfolio(spark, data_dir).table("csv_records"), f"{root}/landing")
    tables = bronze.ingest(spark, f"{root}/landing", f"{root}/bronze")
    columns = [CODE, "entidad", "costo_actualizado", PROBLEM]
    summaries = {
        name: bronze.summarise_records(table, columns) for name, table in tables.items()
    }
    return union_with_label(summaries, "dataset")


def bronze_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a data profile of the raw sources and return the resulting cleaning plan.

    One row per finding: the 25 least complete columns of each source, outliers in each numeric
    column, invalid dates, and low code overlap between the two lists. Each has a count `n` and a
    cleaning `strategy`. The chart data and `profile.md` are written alongside the plan.
    """
    portfolio = Portfolio(spark, data_dir)
    return write_profile(
        portfolio.bronze(), new_work_folder(spark, "profile"), portfolio.as_of
    )


def f12b_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and typed monitoring forms.

    One row per form, including duplicates. Quotes and padding are stripped, invalid numbers,
    timestamps and months become null, and the first and last spend months are also given as dates.
    """
    return Portfolio(spark, data_dir).forms()


def project_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and typed union of active and closed projects.

    One row per source row, labelled ACTIVE or CLOSED. The lists have very few codes in common, so
    they are unioned rather than joined. Missing categories default to DESCONOCIDO so that those
    projects appear in every breakdown.
    """
    return Portfolio(spark, data_dir).listings().drop(LISTED_PROGRESS)


def silver_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver layer and return it.

    Listings are left-joined to monitoring forms on project code. The form supplies progress, spend
    and the problem category. No values are capped and no rows are dropped at this stage, so silver
    still reflects the source data.
    """
    return _run_until("silver", spark, data_dir).read("silver")


def gold_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver and gold layers and return the gold table.

    One row per silver row, with progress capped at 100 and closed projects treated as complete.
    Adds the gap (`brecha`), days since the last report, start delay and planned duration in days,
    and two data quality flags.
    """
    return _run_until("gold", spark, data_dir).read("gold")


def gold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report problem category shares, median gaps and stale projects from the gold table.

    One row per `section` and `label`. `figure` is the percentage of classified rows for CATEGORY,
    the median gap of one of the ten largest sectors for SECTOR_MEDIAN, and the percentage of
    reporting active rows whose last report is over 30, 90 or 180 days old for STALE.
    """
    pipeline = _run_until("gold", spark, data_dir)
    return write_gold_report(pipeline.read("gold"), f"{pipeline.root}/reports/gold")


def star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export gold as a star schema in CSV and read back the denormalized fact table.

    One row per project, as a BI tool would see it after joining the five dimensions. Reading the
    export back shows that accents, line breaks and leading zeros survive the round trip. Nothing is
    exported if a project is duplicated.
    """
    pipeline = _run_until("gold", spark, data_dir)
    pipeline.run(first="star_schema")
    return denormalize_fact(pipeline.export)


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven steps on the downloaded files and return the denormalized fact export.

    Equivalent to the `run` command, in a new directory. It reads `csv_records` instead of the three
    source tables, so it covers the projects in that export. The output schema matches
    `star_export`.
    """
    pipeline = _run_from_files(spark, data_dir)
    pipeline.run()
    return denormalize_fact(pipeline.export)


def medallion_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of a failed run (started at gold without silver) and a full run.

    One row per run, started step and output table, with status, duration in seconds, and row and
    column counts. The `total` step covers the whole run. Operators can use this to see what failed
    and whether a layer has shrunk.
    """
    pipeline = _run_from_files(spark, data_dir)
    with suppress(MissingTableError):
        pipeline.run(first="gold")
    pipeline.run()
    return read_run_records(spark, pipeline.root).drop("ended_at", "error")


def medallion_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run through gold as of the previous quarter end, then resume with the current as-of time.

    Shows how to apply a changed rule or as-of time without cleaning the sources again: the existing
    silver table is reused and all downstream outputs are overwritten. One row per project in the
    exported fact table.
    """
    pipeline = Portfolio(spark, data_dir).medallion()
    replace(pipeline, as_of=_previous_quarter_end(pipeline.as_of)).run(
        first="silver", last="gold"
    )
    pipeline.run(first="gold")
    fact = pipeline.export[FACT]
    return fact.select(
        FACT_KEY, "lifecycle", "brecha", "dias_sin_reporte", *BAND_COLUMNS
    )


def _run_from_files(spark: SparkSession, data_dir: str) -> Medallion:
    portfolio = Portfolio(spark, data_dir)
    root = new_work_folder(spark, "medallion")
    downloads = portfolio.table("csv_records")
    return Medallion(spark, root, portfolio.as_of, downloads, portfolio.classifier())


def _run_until(last: str, spark: SparkSession, data_dir: str) -> Medallion:
    pipeline = Portfolio(spark, data_dir).medallion()
    pipeline.run(first="silver", last=last)
    return pipeline


def _previous_quarter_end(as_of: datetime) -> datetime:
    return datetime(as_of.year, as_of.month - (as_of.month - 1) % 3, 1) - timedelta(
        days=1
    )
