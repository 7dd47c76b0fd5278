"""Tests for column expressions and distribution survival functions."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from demandloom.functions import dates, numbers, tails, text
from demandloom.operators.frames import create_literal_df
from tests import brute_force


def assert_function_outputs(
    spark, func, cases: dict, input_type: str = "string"
) -> None:
    df = create_literal_df(spark, [(value,) for value in cases], f"x {input_type}")
    assert [row[0] for row in df.select(func("x")).collect()] == list(cases.values())


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    march = datetime.date(2020, 3, 1)
    invalid = [
        "31/02/2020",
        "1/3/20",
        "2020-3-1",
        "2020-03-01x",
        "0000-01-01",
        "1/3/2020\n",
        "",
    ]
    valid = {"1/3/2020": march, " 01/03/2020 ": march, "2020-03-01": march, None: None}
    assert_function_outputs(
        spark, dates.parse_date, {**valid, **dict.fromkeys(invalid)}
    )


def test_month_from_parts_returns_null_for_invalid_months(spark):
    cases = {12: datetime.date(2020, 12, 1), 13: None, 0: None, None: None}
    assert_function_outputs(
        spark, lambda x: dates.month_from_parts(lit(2020), x), cases, "int"
    )


def test_parses_decimal_commas_and_thousands_separators(spark):
    invalid = ["", "-", "n/d", "1,2,3", "1e3", "NaN", "9" * 400]
    valid = {"-3,87": -3.87, " 9 ": 9.0, "525.510": 525510.0, "1.234,5": 1234.5}
    assert_function_outputs(
        spark, numbers.parse_decimal_comma, {**valid, **dict.fromkeys(invalid)}
    )


def test_parse_integer_rejects_non_integers_and_overflow(spark):
    cases = {
        "07": 7,
        "2021.0": 2021,
        "-3": -3,
        "2.5": None,
        "2147483648": None,
        "x": None,
    }
    assert_function_outputs(spark, lambda x: numbers.parse_integer(x, "int"), cases)


def test_fold_name_strips_precomposed_and_combining_accents(spark):
    cases = {
        " SÃO JOÃO ": "sao joao",
        "Sa\u0303o": "sao",
        "Açu d'Oeste": "acu d'oeste",
        None: None,
    }
    assert_function_outputs(spark, text.fold_name, cases)


def test_significance_stars_require_p_value_strictly_below_threshold(spark):
    cases = {0.009: "***", 0.01: "**", 0.05: "*", 0.1: "", None: ""}
    assert_function_outputs(spark, text.significance_stars, cases, "double")


def test_pearson_corr_returns_null_for_constant_column(spark):
    rows = [(0.1, 1.0, 2.0), (0.1, 2.0, 4.0), (0.1, 3.0, 6.0), (5.0, None, 0.0)]
    df = create_literal_df(spark, rows, "flat double, x double, y double")
    actual = df.agg(
        numbers.pearson_corr("flat", "x"), numbers.pearson_corr("x", "y")
    ).first()
    assert tuple(actual) == (None, pytest.approx(1.0))


@settings(deadline=None, database=None, derandomize=True)
@given(st.floats(0.01, 1300), st.integers(1, 12))
def test_chi2_sf_is_accurate_for_small_p_values(statistic, dof):
    expected = brute_force.chi2_p(statistic, dof)
    assert tails.chi2_sf(np.array([statistic]), dof)[0] == pytest.approx(
        expected, 1e-9, 0
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.floats(0.01, 100),
    st.integers(1, 11),
    st.sampled_from([1, 2, 7, 100, 19_999, 500_000]),
)
def test_f_sf_is_accurate_for_small_p_values(statistic, dof_between, dof_within):
    actual = tails.f_sf(np.array([statistic]), dof_between, dof_within)[0]
    assert actual == pytest.approx(
        brute_force.f_p(statistic, dof_between, dof_within), 1e-8, 0
    )


def test_survival_functions_handle_limiting_cases():
    statistics = np.array([0.0, 1e9, np.nan])
    np.testing.assert_equal(tails.chi2_sf(statistics, 3), [1.0, 0.0, np.nan])
    np.testing.assert_equal(tails.f_sf(statistics, 11, 1000), [1.0, 0.0, np.nan])
    asymptotic_p_value = tails.f_sf(np.array([3.0]), 11, 1e12)[0]
    assert asymptotic_p_value == pytest.approx(brute_force.chi2_p(33.0, 11), 1e-5)


@pytest.mark.parametrize("degrees", [5, 12])
def test_chi2_p_value_column_expression(spark, degrees):
    cases = {
        x: pytest.approx(brute_force.chi2_p(x, degrees), 1e-9, 0)
        for x in (3.0, 900.0, 1500.0)
    }
    assert_function_outputs(
        spark, lambda x: tails.chi2_p_value(x, degrees), {**cases, None: None}, "double"
    )


def test_studentized_range_matches_published_tables(spark):
    critical_values = [
        (2, 1, 17.969),
        (12, 1, 51.957),
        (3, 10, 3.877),
        (5, 20, 4.232),
        (12, 10**9, 4.622),
    ]
    df = create_literal_df(spark, critical_values, "k int, n long, q double")
    for row in df.select(
        "q", tails.studentized_range_test("q", "k", "n", 0.05).alias("test")
    ).collect():
        assert row.test.critical == pytest.approx(row.q, abs=1e-3)
        assert row.test.tail == pytest.approx(0.05, abs=1e-4)


@pytest.mark.parametrize("degrees", [1, 4, 60, 500_000])
def test_studentized_range_matches_t_test_for_two_groups(degrees):
    sf = tails.make_studentized_range_sf(2, degrees)
    for q in (0.1, 1.0, math.e, 6.0, 40.0):
        assert sf(q) == pytest.approx(brute_force.f_p(q * q / 2, 1, degrees), abs=1e-6)
