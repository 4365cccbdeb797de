"""Validate the monitoring report feed and derive the progress gap history from it.

Reports are delivered at least once and may arrive out of order. They are ordered by declared (event)
time, then by `report_id`, so that a correction follows the report it corrects.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from obralens.functions.dates import elapsed_days, month_range, month_start
from obralens.functions.measures import gap_band, percent
from obralens.operators.ordering import first_per_key
from obralens.operators.shaping import filter_without_pushdown
from obralens.operators.spells import compute_spells
from obralens.plans.gold import with_gap
from obralens.plans.silver import clean_and_cast
from obralens.schema import CODE, DECLARED_AT, FORM_COLUMNS

DELIVERY_COLUMNS = ("report_id", "received_at")
REPORT_ORDER = (DECLARED_AT, "report_id")


def get_valid_reports(feed: DataFrame, as_of: datetime) -> DataFrame:
    """Return typed reports with a code and a declared time not after receipt; keep duplicates."""
    return filter_without_pushdown(
        clean_and_cast(feed, FORM_COLUMNS, as_of, keep=DELIVERY_COLUMNS),
        _rejection_reason().isNull(),
    )


def get_invalid_reports(feed: DataFrame, as_of: datetime) -> DataFrame:
    """Return the distinct invalid reports with their raw values and a rejection `reason`."""
    raw_df = feed.withColumn("_delivered", struct("*"))
    reports = clean_and_cast(
        raw_df, [CODE, DECLARED_AT], as_of, keep=["received_at", "_delivered"]
    )
    invalid_df = filter_without_pushdown(reports, _rejection_reason().isNotNull())
    return invalid_df.select(
        "_delivered.*", _rejection_reason().alias("reason")
    ).distinct()


def feed_health(feed: DataFrame, as_of: datetime) -> DataFrame:
    """Count reports and redeliveries by month received and status (VALID or a rejection reason)."""
    validation_status = coalesce(_rejection_reason(), lit("VALID")).alias("verdict")
    return (
        clean_and_cast(feed, [CODE, DECLARED_AT], as_of, keep=DELIVERY_COLUMNS)
        .groupBy(
            "report_id",
            month_start("received_at").alias("month_start"),
            validation_status,
        )
        .count()
        .groupBy("month_start", "verdict")
        .agg(
            count("*").alias("n_reports"),
            F.sum(col("count") - 1).alias("n_redeliveries"),
        )
    )


def with_gap_band(reports: DataFrame) -> DataFrame:
    """Cap each report's progress values and add its gap and gap band."""
    return with_gap(reports).withColumn("semaforo_brecha", gap_band(col("brecha")))


def get_latest_reports(reports: DataFrame, keys: Sequence[str] = (CODE,)) -> DataFrame:
    """Return the latest report per key (the code by default), according to `REPORT_ORDER`."""
    return first_per_key(reports, keys, [desc(name) for name in REPORT_ORDER])


def gap_band_history(reports: DataFrame) -> DataFrame:
    """Return each code's spells (consecutive reports in one gap band) with their validity periods.

    Reports with a null gap are ignored and do not end a spell.
    """
    reports_with_gap = filter_without_pushdown(with_gap(reports), isnotnull("brecha"))
    deduplicated_df = reports_with_gap.select(CODE, *REPORT_ORDER, "brecha").distinct()
    banded_df = deduplicated_df.withColumn("semaforo_brecha", gap_band(col("brecha")))
    history = compute_spells(
        banded_df, CODE, *REPORT_ORDER, state="semaforo_brecha", measure="brecha"
    )
    return history.withColumnsRenamed({"n_rows": "n_reports", "peak": "max_gap"})


def gap_band_transitions(history: DataFrame) -> DataFrame:
    """Compute the frequency of each gap band transition and the mean days before it occurs.

    `to_band` is null for open spells. The next spell is found by a self-join on code and spell
    number, which avoids shuffling all of a code's spells to a single task.
    """
    band = col("semaforo_brecha")
    previous_spell_no = (col("spell_no") - 1).alias("spell_no")
    next_spells = history.select(CODE, previous_spell_no, band.alias("to_band"))
    n_spells = col("n_spells")
    return (
        history.join(next_spells, [CODE, "spell_no"], "left")
        .groupBy(band.alias("from_band"), "to_band")
        .agg(
            count("*").alias("n_spells"),
            avg(elapsed_days(col("valid_from"), col("valid_to"))).alias("mean_days"),
        )
        .withColumn(
            "pct",
            percent(n_spells, F.sum(n_spells).over(Window.partitionBy("from_band"))),
        )
    )


def gap_month_end_trend(
    reports: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Summarize gap bands as of each month end, using only the reports received by then.

    Reports are first deduplicated to one per code and month received, so window partitions stay
    small even for hot keys. Each state is then forward-filled until the code's next month with a
    report.
    """
    baseline_month = add_months(lit(first_month), -1)
    received_df = reports.withColumn(
        "received", greatest(month_start("received_at"), baseline_month)
    )
    in_period_df = received_df.where(col("received") <= last_month)
    monthly_df = get_latest_reports(with_gap(in_period_df), [CODE, "received"])

    code_window = Window.partitionBy(CODE).orderBy("received")
    valid_until = coalesce(
        add_months(lead("received").over(code_window), -1), lit(last_month)
    )
    states = monthly_df.select(
        col("received").alias("since"),
        valid_until.alias("until"),
        F.max(struct(*REPORT_ORDER, "brecha", "received"))
        .over(code_window)
        .alias("state"),
    )
    gap = col("state.brecha")
    periods = states.groupBy(
        "since", "until", "state.received", gap_band(gap).alias("semaforo_brecha")
    ).agg(count("*").alias("n"), F.sum(gap).alias("gap"))

    n_forward_filled = when(col("received") < col("month_start"), col("n")).otherwise(0)
    return (
        periods.withColumn(
            "month_start", explode(month_range(col("since"), col("until")))
        )
        .where(col("month_start") >= first_month)
        .groupBy("month_start", "semaforo_brecha")
        .agg(
            F.sum("n").alias("n_codes"),
            F.sum(n_forward_filled).alias("n_carried"),
            (F.sum("gap") / F.sum("n")).alias("mean_gap"),
        )
    )


def _rejection_reason() -> Column:
    return (
        when(isnull(CODE), "NO_CODE")
        .when(isnull(DECLARED_AT), "NO_TIME")
        .when(col(DECLARED_AT) > col("received_at"), "DECLARED_AFTER_RECEIPT")
    )
