"""Tests for Granger causality, driver selection and lag selection against reference regressions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from demandloom.operators.frames import create_literal_df
from demandloom.operators.granger import granger_tests, select_drivers
from demandloom.operators.lag_models import select_lags, score_var_orders
from demandloom.plans.economy.indicators import INDICATORS
from tests import brute_force
from tests.support import (
    assert_same_frame,
    run_sql_definition,
    to_sorted_pandas,
    month,
    make_monthly_series,
    collect_sorted_rows,
)

INDICATOR_NAMES = list(INDICATORS)
NOISE = np.random.default_rng(3).normal(size=(4, 60))


@pytest.fixture
def planted(spark):
    """Build sales that lag ``leader`` by two months, plus an unrelated and a constant indicator."""
    rows = [(month(i), 1e6 * NOISE[0, i], NOISE[1, i], 0.1) for i in range(60)]
    indicators = create_literal_df(
        spark, rows, "periodo date, leader double, other double, flat double"
    )
    lagged = 50 + 10 * np.roll(NOISE[0], 2)
    return (
        make_monthly_series(
            spark, {"led": lagged + NOISE[2], "exact": lagged, "still": [4] * 60}
        ),
        indicators,
    )


def load_family_frames(input_dir: str):
    return run_sql_definition(input_dir, "family_indicator_frame", "periodo").groupby(
        "familia"
    )


def load_filled_indicators(input_dir: str) -> pd.DataFrame:
    long_pdf = run_sql_definition(input_dir, "indicator_interpolation")
    return long_pdf.pivot(
        index="periodo", columns="indicator", values="indicator_value"
    )


def load_totals_with_indicators(
    input_dir: str, indicator_names: list[str]
) -> pd.DataFrame:
    totals = (
        run_sql_definition(input_dir, "macro_month_totals").set_index("periodo").venda
    )
    return (
        load_filled_indicators(input_dir)[indicator_names]
        .dropna()
        .assign(qty=totals)
        .fillna(0)
    )


def correlations(input_dir: str) -> pd.Series:
    return (
        run_sql_definition(input_dir, "macro_month_totals")
        .drop(columns="periodo")
        .corr()
        .venda[INDICATOR_NAMES]
    )


def assert_rows(actual: pd.DataFrame, expected_rows: list[tuple], **tolerances) -> None:
    assert_same_frame(
        actual, pd.DataFrame(expected_rows, columns=actual.columns), **tolerances
    )


def test_detects_known_lag_and_skips_degenerate_series(planted):
    sales, indicators = planted
    drivers = select_drivers(sales, ["key"], indicators, alpha=1e-6)
    assert collect_sorted_rows(drivers, "key", "indicator", "best_lag") == [
        ("led", "leader", 2)
    ]
    actual = (
        granger_tests(sales, ["key"], indicators, max_lag=2)
        .where("lag_months = 2")
        .dropna()
    )
    testable_pairs = [("exact", "other"), ("led", "leader"), ("led", "other")]
    assert collect_sorted_rows(actual, "key", "indicator") == testable_pairs


def test_feature_elimination_is_scale_dependent_unless_standardized(spark, planted):
    df = planted[0].join(planted[1], "periodo")
    predictors = create_literal_df(
        spark, [("led", ["leader", "other"])], "key string, predictors array<string>"
    )

    def select_top_feature(standardize: bool) -> str:
        return (
            select_lags(df, ["key"], predictors, keep=1, standardize=standardize)
            .first()
            .feature
        )

    assert select_top_feature(standardize=True) == "leader_lag2"
    assert select_top_feature(standardize=False) != "leader_lag2"


def test_var_orders_are_unscored_for_collinear_variables(spark, planted):
    rows = [("exact", ["leader"]), ("still", [])]
    predictors = create_literal_df(spark, rows, "key string, predictors array<string>")
    orders = score_var_orders(
        planted[0].join(planted[1], "periodo"), ["key"], predictors
    )
    assert collect_sorted_rows(orders.dropna(), "key", "var_order") == [
        ("exact", 0),
        ("exact", 1),
    ]
    assert collect_sorted_rows(orders.where("best_aic"), "key") == [("exact",)]


def test_underdetermined_lag_selection_uses_minimum_norm_solution(spark):
    columns = {"qty": NOISE[0], "a": 100 * NOISE[1], "b": NOISE[2] / 100, "c": NOISE[3]}
    pdf = pd.DataFrame(columns)[:12]
    df = spark.createDataFrame(pdf.assign(key=1, periodo=[month(i) for i in range(12)]))
    predictors = create_literal_df(
        spark, [(1, ["a", "b", "c"])], "key long, predictors array<string>"
    )
    actual = select_lags(df, ["key"], predictors).drop("key", "feature")
    assert_rows(
        to_sorted_pandas(actual), brute_force.select_lag_features(pdf), rtol=1e-6
    )
    assert select_lags(df.where(df.periodo < month(5)), ["key"], predictors).isEmpty()
