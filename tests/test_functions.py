"""Edge-case tests for cleaning, type parsing, date arithmetic, bands and keyword rules."""

from datetime import date, datetime

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from obralens.functions import cleaning, dates, measures, text
from tests.support import column, table


def evaluate(spark, expression, values, data_type="string") -> list:
    df = table(spark, f"row_no int, x {data_type}", enumerate(values))
    return column(df.withColumn("y", expression), "y")


def assert_evaluates_to(spark, expression, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_clean_text_only_removes_quotes_and_trims_whitespace(spark):
    cases = {
        '"\t a "': "a",
        "\xa0Año  1\u3000": "Año  1",
        'x "y" z': "x y z",
        "a\nb\n": "a\nb",
        '" "" "': None,
        "": None,
        None: None,
        "\u200ba\x1f": "\u200ba\x1f",
    }
    assert_evaluates_to(spark, cleaning.clean_text("x"), cases)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.sampled_from(cleaning.WHITESPACE + "\"añ🚧\x00'\\")), min_size=50
    )
)
def test_cleaning_matches_unicode_whitespace_definition(spark, texts):
    trim_pattern = regex.compile(r"\A\p{White_Space}+|\p{White_Space}+\Z")
    expected = [trim_pattern.sub("", value.replace('"', "")) or None for value in texts]
    assert evaluate(spark, cleaning.clean_text("x"), texts) == expected
    assert evaluate(spark, cleaning.is_not_blank("x"), texts) == list(
        map(bool, expected)
    )


@pytest.mark.parametrize("texts", [[], ["", "año", "it's \\ `${x}`"]])
def test_string_array_literal_preserves_arbitrary_strings(spark, texts):
    assert evaluate(spark, cleaning.string_array_literal(texts), [None]) == [texts]


def test_parse_number(spark):
    valid = {
        "1250.5": 1250.5,
        "+12": 12.0,
        ".5": 0.5,
        "7.": 7.0,
        "1.5E1": 15.0,
        "-3e-1": -0.3,
    }
    invalid = "n/d 12,5 45% NaN Infinity 1d 1f 0x1p3 . 1.2.3 1e 1e999".split()
    assert_evaluates_to(
        spark,
        cleaning.parse_number("x"),
        valid | dict.fromkeys([*invalid, "-1e999", "١", None]),
    )


def test_parse_timestamp(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "0001-01-01": datetime(1, 1, 1),
        "2024-09-08 00:30:00": datetime(2024, 9, 8, 0, 30),
        "2036-12-31 23:59:59": datetime(2036, 12, 31, 23, 59, 59),
    }
    invalid = ["2037-01-01", "0000-01-01", "2023-02-30", "15/03/2022", "2024-1-1"]
    invalid += ["2024-01-01 24:00:00", "2024-01-01 23:59:60"]
    assert_evaluates_to(
        spark,
        cleaning.parse_timestamp("x", 2036),
        valid | dict.fromkeys([*invalid, "2024-01-01T10:00:00"]),
    )
    assert_evaluates_to(
        spark, cleaning.parse_timestamp("x"), {"9999-12-31": datetime(9999, 12, 31)}
    )


def test_parse_month(spark):
    invalid = dict.fromkeys(["202413", "202400", "20242", "2023AB", "000001", None])
    valid = {"202402": date(2024, 2, 1), "000101": date(1, 1, 1)}
    assert_evaluates_to(spark, cleaning.parse_month("x"), valid | invalid)


def test_header_normalisation_removes_quotes_last(spark):
    cases = {" Dev Año Vig\t": "DEV_AÑO_VIG", '"codigo"': "CODIGO", '" a "': "_A_"}
    assert_evaluates_to(spark, cleaning.normalised_header(col("x")), cases)


def test_elapsed_days_truncates_toward_zero(spark):
    elapsed_days = dates.elapsed_days(
        dates.timestamp_ntz_literal(datetime(2024, 9, 7, 23)), col("x")
    )
    cases = {
        datetime(2024, 9, 8, 1): 0,
        datetime(2024, 9, 8, 23): 1,
        datetime(2024, 9, 6, 21): -1,
        datetime(2024, 9, 7, 1): 0,
        None: None,
    }
    assert_evaluates_to(spark, elapsed_days, cases, "timestamp_ntz")


def test_to_date_key(spark):
    cases = {
        datetime(2026, 12, 31, 23): 20261231,
        datetime(1900, 1, 2): 19000102,
        None: -1,
    }
    assert_evaluates_to(spark, dates.to_date_key("x"), cases, "timestamp_ntz")


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (measures.capped, {100.0: 100.0, 352.0: 100.0, -5.0: -5.0, None: None}),
        (
            measures.gap_band,
            {-50: "NORMAL", 10: "NORMAL", 10.01: "ALERTA", 30: "ALERTA"},
        ),
        (measures.gap_band, {30.01: "CRITICO", None: "SIN DATO"}),
        (
            measures.reporting_band,
            {-1: "AL DIA", 30: "AL DIA", 31: "REZAGADO", 90: "REZAGADO"},
        ),
        (measures.reporting_band, {91: "PARALIZADO", None: "SIN DATO"}),
        (measures.cost_band, {499_999.99: "PEQUENO", 5e5: "MEDIANO", 5e6: "GRANDE"}),
        (measures.cost_band, {5e7: "MEGAPROYECTO", None: "SIN DATO"}),
    ],
)
def test_caps_and_bands_at_boundary_values(spark, function, cases):
    assert_evaluates_to(spark, function(col("x")), cases, "double")


def test_budget_spent_pct_rounds_half_away_from_zero(spark):
    cases = {3.0: 33.33, 800.0: 0.13, -800.0: -0.13, 0.0: None, None: None}
    assert_evaluates_to(
        spark, measures.budget_spent_pct(lit(1.0), col("x")), cases, "double"
    )


def test_bin_index_assigns_max_value_to_last_bin(spark):
    bin_index = measures.bin_index(col("x"), -100.0, 100.0, 60)
    assert_evaluates_to(spark, bin_index, {-100: 0, 0: 30, 99: 59, 100: 59}, "double")
    assert_evaluates_to(
        spark, measures.bin_index(col("x"), 7.0, 7.0, 60), {7: 0}, "double"
    )


def test_words_splits_on_non_letters(spark):
    cases = {
        "Año 2020: obra_NUEVA": ["año", "obra", "nueva"],
        "disen\u0303o": ["disen", "o"],
        "?": [],
    }
    assert_evaluates_to(spark, text.words("x"), cases)


def test_first_matching_rule_takes_precedence(spark):
    cases = {
        "pago tras la huelga": "SOCIAL",
        "normal": "CONTRATACION",
        "técnico": None,
        None: None,
    }
    assert_evaluates_to(
        spark, text.first_matching_rule(col("x"), text.PROBLEM_KEYWORDS), cases
    )
