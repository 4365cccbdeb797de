"""Tests for queries on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from obralens.functions.text import PROBLEM_KEYWORDS
from obralens.plans import problems
from obralens.plans.dimensions import KEYED_DIMENSIONS
from obralens.queries.portfolio import Portfolio
from obralens.schema import CATEGORY, CODE, DECLARED_AT, PROBLEM
from obralens.sources.tables import SCHEMAS
from tests.support import table, collect_sorted_tuples, write_parquet

LISTING_COLUMNS = f"{CODE} sector entidad departamento ubigeo monto_viable costo_actualizado fecha_registro"

# The progress gaps by project are A 40, B 20, C 40, D 0, F -10 and G 50; E and H have no value.
SOURCES = {
    "detalle": f"""
        {LISTING_COLUMNS}                                avance_fisico tiene_avan_fisico
        A AGUA  UNO  NORTE 01 100 125 2019-05-01 50.5 SI
        B AGUA  DOS  SUR   01 100 126 2026-05-31 30   SI
        C SALUD TRES SUR   -  100 100 2026-06-01 -    NO
        D AGUA  SEIS NORTE -  100 50  2026-06-01 140  SI
        E AGUA  OCHO NORTE -  0   10  -          -    -
    """,
    "cierre": f"""
        {LISTING_COLUMNS}                                fec_cierre
        F SALUD TRES SUR  02 100 100 2026-04-10 2026-06-02
        G SALUD TRES ESTE 02 100 -   2026-05-10 2026-01-01
        H SALUD TRES SUR  02 -   6e5 2026-05-10 -
        A AGUA  UNO  NORTE 01 1  1   2019-05-01 2020-01-01
    """,
    "f12b": f"""
        {CODE} avance_fisico avance_ejecucion {DECLARED_AT}
        A 50  90  2026-01-01
        A 0   0   2026-06-01
        B -   50  2026-06-29
        C -   40  -
        D 100 250 -
        F -   90  -
        G -5  45  -
    """,
}

FEED = f"""
    report_id received_at {CODE} {DECLARED_AT} avance_fisico avance_ejecucion devengado_acumulado
    1 2026-04-02 A 2026-01-01 50 55 100
    2 2026-04-03 A 2026-01-11 50 90 -
    2 2026-04-03 A 2026-01-11 50 90 -
    3 2026-04-20 A 2026-04-15 45 90 170
    4 2026-04-21 A 2026-04-15 60 60 200
    5 2026-06-01 A 2026-02-01 -  90 -
    6 2026-05-05 B 2026-05-01 -  10 -
    7 2026-05-05 - 2026-05-01 1  1  -
    8 2026-05-05 B 2026-05-06 1  1  -
    9 2026-05-05 B -          1  1  -
"""

APRIL, MAY, JUNE = (date(2026, month, 1) for month in (4, 5, 6))


def records(text: str) -> list[dict]:
    header, *rows = (line.split() for line in text.strip().splitlines())
    return [
        {name: None if cell == "-" else cell for name, cell in zip(header, row)}
        for row in rows
    ]


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("example")
    for name, text in SOURCES.items():
        rows = records(text)
        schema = ", ".join(
            ["row_no bigint", *(f"{column} string" for column in rows[0])]
        )
        numbered_rows = (row | {"row_no": i} for i, row in enumerate(rows))
        write_parquet(folder / f"{name}.parquet", schema, numbered_rows)
    reports = records(FEED)
    for report in reports:
        report["report_id"] = int(report["report_id"])
        report["received_at"] = datetime.fromisoformat(report["received_at"])
    write_parquet(folder / "f12b_feed.parquet", SCHEMAS["f12b_feed"], reports)
    return str(folder)


def test_keyword_with_substring_matches_in_other_categories_is_not_suggested(spark):
    texts = [f"huelga al vecino {i}" for i in range(5)] + [
        f"falta pago {i}" for i in range(4)
    ]
    texts += ["al", "al", "vecino", "vecinos"]
    suggestions_df = problems.suggest_keywords(
        table(spark, f"{PROBLEM} string", zip(texts))
    )
    assert collect_sorted_tuples(suggestions_df) == [("vecino", "SOCIAL", 5, 1.0, 2, 1)]


def test_suggested_keywords_report_correct_coverage_gain_and_precision(
    spark, sample_dir
):
    forms_df = Portfolio(spark, sample_dir).forms()
    n_unclassified = problems.filter_unclassified(forms_df).count()
    labelled_rows = (
        problems.with_keyword_category(problems.count_problem_texts(forms_df))
        .dropna()
        .collect()
    )
    suggestions = problems.suggest_keywords(forms_df, per_category=1).collect()
    assert suggestions
    for keyword, category, _, precision, n_newly_classified, _ in suggestions:
        rules = PROBLEM_KEYWORDS | {category: (*PROBLEM_KEYWORDS[category], keyword)}
        assert (
            n_unclassified - problems.filter_unclassified(forms_df, rules).count()
            == n_newly_classified
        )
        matched_categories = [
            row[CATEGORY] for row in labelled_rows if keyword in row[PROBLEM].lower()
        ]
        assert matched_categories.count(category) / len(matched_categories) == precision


def test_conflicts_are_counted_over_all_dimension_members(spark, odd_dir):
    listings_df = Portfolio(spark, odd_dir).listings()
    for dimension in KEYED_DIMENSIONS:
        assert (
            dimension.conflicts(listings_df).first().n_members
            == dimension.build(listings_df).count()
        )
