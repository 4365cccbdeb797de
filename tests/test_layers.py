"""Tests for silver and gold transformation rules on handcrafted rows, and their physical plans."""

import re
from datetime import datetime

from obralens.plans import silver
from obralens.plans.gold import build_gold
from obralens.queries import oversight
from obralens.schema import CODE, DECLARED_AT
from tests.support import get_physical_plan, source, collect_sorted_tuples

AS_OF = datetime(2026, 6, 30)


def build_gold_from_sources(
    spark,
    active_rows: list[dict],
    closed_rows: list[dict],
    form_rows: list[dict],
    as_of=AS_OF,
):
    listings_df = silver.project_listings(
        source(spark, *active_rows), source(spark, *closed_rows), as_of
    )
    silver_df = silver.build_silver(
        listings_df, silver.monitoring_forms(source(spark, *form_rows), as_of)
    )
    return build_gold(silver_df, as_of)


def test_physical_progress_uses_first_non_null_source(spark):
    active_rows = [
        {CODE: "form", "avance_fisico": "1"},
        {CODE: "list", "avance_fisico": "7", "tiene_avan_fisico": "NO"},
        {CODE: "none", "tiene_avan_fisico": "NO"},
        {CODE: "unknown", "tiene_avan_fisico": "no"},
    ]
    form_rows = [
        {CODE: "form", "avance_fisico": "352"},
        {CODE: "list", "avance_fisico": "n/d"},
    ]
    gold_df = build_gold_from_sources(
        spark, active_rows, [{CODE: "closed", "avance_fisico": "3"}], form_rows
    )
    assert collect_sorted_tuples(
        gold_df, CODE, "avance_fisico", "flag_sin_avance_fisico"
    ) == [
        ("closed", 100.0, 0),
        ("form", 100.0, 0),
        ("list", 7.0, 0),
        ("none", 0.0, 0),
        ("unknown", None, 1),
    ]


def test_duplicate_join_keys_fan_out_and_null_keys_do_not_match(spark):
    rows = [{CODE: "1"}, {CODE: ' "1" '}, {CODE: None}]
    gold_df = build_gold_from_sources(spark, rows, [], [*rows, {CODE: "01"}])
    assert collect_sorted_tuples(gold_df, "row_no", "f12b_row_no") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        (3, None),
    ]


def test_columns_match_case_insensitively_and_default_to_null_or_unknown(spark):
    gold_df = build_gold_from_sources(
        spark, [{"UBIGEO": "010101", "Sector": " "}], [], []
    )
    assert collect_sorted_tuples(
        gold_df, "ubigeo", "sector", "entidad", "latitud", "flag_fechas_inconsistentes"
    ) == [("010101", "DESCONOCIDO", "DESCONOCIDO", None, None)]


def test_as_of_determines_reporting_lag_and_max_valid_year(spark):
    active_rows = [
        {
            CODE: "1",
            "fec_ini_ejecucion": "2040-01-01",
            "fec_fin_ejecucion": "2040-01-01",
        }
    ]
    form_rows = [{CODE: "1", DECLARED_AT: "2026-06-28 01:00:00"}]
    selected_cols = (
        "dias_sin_reporte",
        "dias_planificados",
        "flag_fechas_inconsistentes",
    )
    assert collect_sorted_tuples(
        build_gold_from_sources(spark, active_rows, [], form_rows), *selected_cols
    ) == [(1, None, None)]
    later_gold_df = build_gold_from_sources(
        spark, active_rows, [], form_rows, datetime(2030, 6, 30)
    )
    assert collect_sorted_tuples(later_gold_df, *selected_cols) == [(1462, 0, 1)]


def test_report_filter_does_not_reparse_values(spark, tiny_dir):
    assert (
        get_physical_plan(oversight.gap_month_end_trend(spark, tiny_dir)).count("RLIKE")
        == 3
    )
