"""Tests for the feed's streaming jobs with out-of-order data, redeliveries, restarts and a crash."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from obralens.schema import CODE, DECLARED_AT
from obralens.sources.tables import SCHEMAS
from obralens.streaming import feed
from tests.support import collect_sorted_tuples, write_parquet

AS_OF = datetime(2026, 6, 30)

JOBS = {
    "stream_latest_monitoring": feed.LatestMonitoring,
    "stream_gap_alerts": feed.GapAlerts,
    "stream_monthly_reports": feed.MonthlyReports,
    "stream_silence_spells": feed.SilenceSpells,
}


def test_late_report_splits_or_removes_inactivity_period(spark, tmp_path):
    def days_ago(days: float) -> datetime:
        return AS_OF - timedelta(days=days)

    def ingest_and_get_periods(*ages_in_days: float) -> list[tuple]:
        report = {CODE: "1", DECLARED_AT: "2020-01-01"}
        rows = [
            report | {"report_id": int(days), "received_at": days_ago(days)}
            for days in ages_in_days
        ]
        write_parquet(
            tmp_path / f"feed/{ages_in_days[0]}.parquet", SCHEMAS["f12b_feed"], rows
        )
        job = feed.SilenceSpells(spark, f"{tmp_path}/job", AS_OF)
        return collect_sorted_tuples(
            job.catch_up(feed.read_feed(spark, f"{tmp_path}/feed")).drop(CODE)
        )

    assert ingest_and_get_periods(400, 100, -5) == [
        (days_ago(400), days_ago(100), 300),
        (days_ago(100), None, 100),
    ]
    assert ingest_and_get_periods(309, 10) == [
        (days_ago(400), days_ago(309), 91),
        (days_ago(309), days_ago(100), 209),
    ]
    assert ingest_and_get_periods(399.5) == [(days_ago(309), days_ago(100), 209)]


def test_inactivity_periods_support_point_in_time_reads(spark, tmp_path):
    def day(offset: int) -> datetime:
        return AS_OF + timedelta(days=offset)

    def make_job(as_of: datetime) -> feed.SilenceSpells:
        return feed.SilenceSpells(spark, f"{tmp_path}/job", as_of)

    report = {CODE: "1", DECLARED_AT: "2020-01-01"}
    rows = [
        report | {"report_id": offset, "received_at": day(offset)}
        for offset in (-1, 1, 200)
    ]
    write_parquet(tmp_path / "feed/0.parquet", SCHEMAS["f12b_feed"], rows)
    assert (
        collect_sorted_tuples(
            make_job(day(0)).catch_up(feed.read_feed(spark, f"{tmp_path}/feed"))
        )
        == []
    )
    assert collect_sorted_tuples(make_job(day(199)).read()) == [
        ("1", day(1), None, 198)
    ]
    assert collect_sorted_tuples(make_job(day(291)).read()) == [
        ("1", day(1), day(200), 199),
        ("1", day(200), None, 91),
    ]
