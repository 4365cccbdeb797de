"""Tests for peer comparisons and the coordinate audit, with hand-computed expected results."""

from datetime import datetime, timedelta

import pytest

from obralens.plans import geography, peers, silver
from obralens.schema import CODE
from tests.support import assert_same_rows, source, table, collect_sorted_tuples

AS_OF = datetime(2026, 6, 30)
PROJECT_SCHEMA = "departamento string, sector string, brecha double, lifecycle string, rango_costo string"


def test_coordinate_audit_classifies_each_error_type(spark):
    sites = [(f"right {i}", "A", -12.0, -77.0) for i in range(5)]
    sites += [
        ("near", "A", -12.5, -77.0),
        ("far", "A", -14.0, -77.0),
        ("swapped", "A", -77.0, -12.0),
        ("zero", "A", 0.0, 0.0),
        ("off", None, 91.0, 0.0),
        ("half", "A", None, -77.0),
        ("alone", "B", 40.0, 3.0),
        ("nowhere", None, 40.0, 3.0),
    ]
    sites_df = table(
        spark, f"{CODE} string, ubigeo string, latitud double, longitud double", sites
    )
    assert collect_sorted_tuples(
        geography.coordinate_audit(sites_df), CODE, "finding", "distance_km"
    ) == [
        ("far", "FAR", pytest.approx(222.39, abs=0.01)),
        ("off", "OFF_GLOBE", None),
        ("swapped", "SWAPPED", pytest.approx(8_096, abs=1)),
        ("zero", "ZERO", None),
    ]


def test_schedule_realism_requires_minimum_peer_count(spark):
    def make_project_row(
        start_col: str, end_col: str, days: int, category: str = "AGUA"
    ) -> dict:
        dates = {start_col: str(AS_OF), end_col: str(AS_OF + timedelta(days=days))}
        return {CODE: f"{category} {days}", "funcion": category, **dates}

    closed_rows = [
        make_project_row("inicio_ejec_fisica", "culmina_ejec_fisica", days)
        for days in range(100, 201)
    ]
    schedules = [(109,), (110,), (190,), (191,), (0,), (5, "SALUD")]
    active_rows = [
        make_project_row("fec_ini_ejecucion", "fec_fin_ejecucion", *schedule)
        for schedule in schedules
    ]
    listings_df = silver.project_listings(
        source(spark, *active_rows), source(spark, *closed_rows), AS_OF
    )
    assert collect_sorted_tuples(
        peers.schedule_realism(listings_df), CODE, "n_peers", "verdict"
    ) == [
        ("AGUA 109", 101, "OPTIMISTIC"),
        ("AGUA 110", 101, "USUAL"),
        ("AGUA 190", 101, "USUAL"),
        ("AGUA 191", 101, "INFLATED"),
        ("SALUD 5", 0, "TOO_FEW_PEERS"),
    ]


def test_unmeasured_projects_use_peer_alert_rate_with_lifecycle_fallback(spark):
    groups = [
        ("OPEN", "AGUA", 50.0, 3),
        ("OPEN", "AGUA", 0.0, 1),
        ("OPEN", "SALUD", 0.0, 2),
        ("QUIET", "AGUA", None, 8),
        ("QUIET", "SALUD", None, 2),
    ]
    rows = [(*group, "ACTIVE", "GRANDE") for *group, n in groups for _ in range(n)]
    estimates_df = peers.estimate_undetected_alerts(
        table(spark, PROJECT_SCHEMA, rows), min_peers=4
    )
    expected = [
        ("OPEN", 6, 6, 3, 0.0, 50.0),
        ("QUIET", 10, 0, 0, 8 * 0.75 + 2 * 0.5, 70.0),
    ]
    assert_same_rows(collect_sorted_tuples(estimates_df), expected)
