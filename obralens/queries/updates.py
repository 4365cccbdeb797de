"""Incremental updates to stored tables through batch merges and streaming jobs."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from obralens.functions.dates import timestamp_ntz_literal
from obralens.plans import incremental
from obralens.plans.deliveries import StarChangeExporter
from obralens.plans.dimensions import INSTITUTION
from obralens.plans.history import ProjectHistory
from obralens.plans.star import DATE_KEYS, FACT_KEY
from obralens.queries.portfolio import Portfolio
from obralens.queries.star import fact_investments
from obralens.schema import CODE, DECLARED_AT, PROGRESS_COLUMNS
from obralens.session import run_concurrently
from obralens.sources.keyed_table import KeyedTable
from obralens.sources.landing import land_files
from obralens.sources.storage import new_work_folder
from obralens.sources.tables import table_path
from obralens.streaming import feed
from obralens.streaming.bronze import file_totals, load_landing_files


def monitoring_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reports from prior years, then the as-of year, and return each code's latest state.

    Returns one row per code. `origin` indicates whether its form was KEPT, UPDATED by a newer report,
    or missing and INSERTED. Invalid reports go to a quarantine table, and the merge is idempotent.
    """
    portfolio = Portfolio(spark, data_dir)
    state = incremental.MonitoringState(spark, new_work_folder(spark, "monitoring"))
    state.start_from(portfolio.forms())
    is_prior_year = col("received_at") < timestamp_ntz_literal(
        datetime(portfolio.as_of.year, 1, 1)
    )
    for batch_filter in (is_prior_year, ~is_prior_year):
        state.merge(portfolio.table("f12b_feed").where(batch_filter), portfolio.as_of)
    return state.table.read()


def fact_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the fact table for projects with reports newer than their form.

    Returns one row per project, with a `refreshed` flag and its `previous_band`. Only refreshed rows
    are recomputed and written, but the result matches a full rebuild.
    """
    portfolio = Portfolio(spark, data_dir)
    fact_table = KeyedTable(spark, new_work_folder(spark, "fact"), [FACT_KEY])
    incremental.write_fact_snapshot(fact_table, fact_investments(spark, data_dir))
    state_df = incremental.build_initial_state(portfolio.forms())
    newer_reports_df = incremental.get_newer_reports(portfolio.reports(), state_df)
    return incremental.refresh_fact(
        fact_table, portfolio.listings(), newer_reports_df, portfolio.as_of
    ).select(
        FACT_KEY,
        "refreshed",
        "previous_band",
        *PROGRESS_COLUMNS,
        "brecha",
        "devengado_acumulado",
        "dias_sin_reporte",
        DATE_KEYS[DECLARED_AT],
        "semaforo_brecha",
        "semaforo_reporte",
    )


def project_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched export into the stored project list and report the changes.

    Returns one row per code, marked NEW, CLOSED, REOPENED, CHANGED, UNCHANGED, or KEPT if it is not
    in the export. Exports are partial, so a project missing from one is never deleted.
    """
    portfolio = Portfolio(spark, data_dir)
    projects_table = KeyedTable(spark, new_work_folder(spark, "projects"), [CODE])
    write_projects = partial(
        projects_table.replace, incremental.build_project_list(portfolio.listings())
    )
    _, export_df = run_concurrently(spark, [write_projects, portfolio.export_listings])
    return incremental.upsert_export(projects_table, export_df)


def dim_institution_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fetched export's entities to the institution dimension and compare keys before and after.

    Returns one row per sector and entity. Existing surrogate keys are preserved and new members are
    numbered after them, so previously exported facts remain valid.
    """
    portfolio = Portfolio(spark, data_dir)
    surrogate_key = INSTITUTION.surrogate_key
    natural_key = list(INSTITUTION.natural_key)
    dim_table = KeyedTable(spark, new_work_folder(spark, "institutions"), natural_key)
    build_dimension = partial(INSTITUTION.build, portfolio.listings())
    members_df, export_df = run_concurrently(
        spark, [build_dimension, portfolio.export_listings]
    )
    dim_table.replace(members_df)
    previous_df = dim_table.read().select(
        *natural_key, col(surrogate_key).alias("previous_sk")
    )
    INSTITUTION.add_members(dim_table, export_df)
    is_new = isnull("previous_sk").alias("is_new")
    return (
        dim_table.read()
        .join(previous_df, natural_key, "left")
        .select(*natural_key, is_new, "previous_sk", surrogate_key)
    )


def dim_project_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 project dimension by merging each weekly export.

    Returns one row per code and version, with validity periods for point-in-time queries. A version
    is closed when an export changes or omits the project; a project that reappears gets a new one.
    """
    work_dir = new_work_folder(spark, "history")
    history = ProjectHistory(spark, work_dir)
    for export in Portfolio(spark, data_dir).exports(f"{work_dir}/exports"):
        history.merge(export)
    return history.read()


def star_incremental_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema rows changed by each weekly export to CSV and read back the change log.

    Returns one row per export, table and member, marked INSERT, UPDATE or DELETE, with a subset of
    the new values. Applying the changes in order reproduces each export's star schema without a
    full reload of the fact table.
    """
    work_dir = new_work_folder(spark, "deliveries")
    exporter = StarChangeExporter(spark, work_dir)
    for export in Portfolio(spark, data_dir).exports(f"{work_dir}/exports"):
        exporter.deliver(export)
    return exporter.change_log()


def stream_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files into the bronze layer and return per-file totals.

    Returns one row per file that has records. The stream is checkpointed, so a restart loads only
    new files, and an interrupted batch overwrites its own rows when retried.
    """
    work_dir = new_work_folder(spark, "stream")
    landing_path = f"{work_dir}/landing"
    bronze_path = f"{work_dir}/bronze"
    land_files(Portfolio(spark, data_dir).table("csv_records"), landing_path)
    load_landing_files(spark, landing_path, bronze_path).awaitTermination()
    return file_totals(spark, bronze_path)


def stream_latest_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to compute each code's current progress and gap band.

    Returns one row per code with its latest report by declared time. Late or duplicate reports never
    overwrite a newer one.
    """
    return _run_feed_job(feed.LatestMonitoring, Portfolio(spark, data_dir))


def stream_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each streamed report of an active project with a gap above ten points.

    Returns one row per report, with the project's sector and region and the keyword-based problem
    category. Alerts are deduplicated per report, no matter how late it is redelivered.
    """
    portfolio = Portfolio(spark, data_dir)
    return _run_feed_job(
        feed.GapAlerts, portfolio, listings=portfolio.listings(closed=False)
    )


def stream_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed reports by month and gap band, including late arrivals.

    Returns one row per declared month and band. Each report is counted once, in the month of its
    declared time; `n_late` counts those received more than 30 days after that time.
    """
    return _run_feed_job(feed.MonthlyReports, Portfolio(spark, data_dir))


def stream_silence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to find each code's inactivity periods longer than 90 days.

    Returns one row per period between two received reports, or since the last one, in which case
    `resumed_at` is null. An out-of-order report splits or removes a stored period.
    """
    return _run_feed_job(feed.SilenceSpells, Portfolio(spark, data_dir))


def _run_feed_job(
    job_class: type[feed.FeedJob], portfolio: Portfolio, **inputs: DataFrame
) -> DataFrame:
    spark = portfolio.spark
    job = job_class(spark, new_work_folder(spark, "stream"), portfolio.as_of, **inputs)
    return job.catch_up(
        feed.read_feed(spark, table_path(portfolio.folder, "f12b_feed"))
    )
