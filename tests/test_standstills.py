"""Tests for stalled project detection on synthetic reports, with and without key skew."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import array_repeat, explode, lit

from obralens.operators.joins import has_hot_key
from obralens.plans.standstills import stalled_works
from obralens.schema import CODE, DECLARED_AT
from tests.support import count_shuffled_records, table, collect_sorted_tuples

REPORT_SCHEMA = (
    f"{CODE} string, {DECLARED_AT} timestamp_ntz, report_id bigint, avance_fisico double, "
    "devengado_acumulado double"
)
N_REPORTS = 50_000


def day(offset: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=offset)


def projects(spark, *codes: str | None):
    schema = f"{CODE} string, sector string, departamento string"
    return table(spark, schema, [(code, "SALUD", "LIMA") for code in codes])


def skewed_reports(spark):
    """Generate hourly reports, 20% with the same code; progress increases every 10,000 hours."""
    return spark.range(N_REPORTS).selectExpr(
        f"if(id % 5 = 0, 'hot', string(id % 1000)) AS {CODE}",
        f"timestampadd(HOUR, id, timestamp_ntz'2024-01-01') AS {DECLARED_AT}",
        "id AS report_id",
        "double(id div 10000) AS avance_fisico",
        "double(id) AS devengado_acumulado",
    )


def test_only_hot_key_rows_are_shuffled_more_than_once(at_scale):
    def collect_stalls() -> None:
        stalls_df = stalled_works(
            skewed_reports(at_scale), projects(at_scale, "hot", "1")
        )
        stalls.extend(
            collect_sorted_tuples(stalls_df, CODE, "n_reports", "spent_meanwhile")
        )

    stalls = []
    assert count_shuffled_records(at_scale, collect_stalls) < 1.5 * N_REPORTS
    assert stalls == [("1", 10, 9_000.0)] * 5 + [("hot", 2_000, 9_995.0)] * 5


def test_code_with_one_fifth_of_reports_is_detected_as_hot_key(spark):
    reports_df = skewed_reports(spark)
    hot_key_df = reports_df.where(has_hot_key(reports_df, [CODE]))
    assert collect_sorted_tuples(hot_key_df.groupBy(CODE).count()) == [
        ("hot", N_REPORTS // 5)
    ]


@pytest.mark.parametrize("n_copies", [0, 1, 2, 5_000])
def test_edge_case_reports_are_deduplicated(at_scale, n_copies):
    rows = [
        ("a", day(0), 1, 5.0, None),
        ("a", day(10), 2, 5.0, 0.0),
        ("a", day(20), 3, 5.0, 7.0),
        ("a", day(20), 3, 5.0, 8.0),
        ("a", day(100), 1, -0.0, -0.0),
        ("a", day(110), 4, None, 9.0),
        ("a", day(120), None, 6.0, None),
        (None, day(0), 5, 1.0, None),
        (None, day(200), 6, 1.0, None),
    ]
    replicate_expr = explode(array_repeat(lit(0), n_copies))
    reports_df = table(at_scale, REPORT_SCHEMA, rows).withColumn("copy", replicate_expr)
    stalls = collect_sorted_tuples(
        stalled_works(reports_df, projects(at_scale, "a", None))
    )
    expected = [("a", day(0), day(100), day(120), 100, 5, 0.0, 0.0, "SALUD", "LIMA")]
    assert repr(stalls) == repr(expected if n_copies else [])
