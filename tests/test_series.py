"""Tests for gap filling, window functions, baselines and scoring on hand-checkable examples."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from demandloom.operators.allocation import allocate_forecasts
from demandloom.operators.frames import create_literal_df
from demandloom.operators.profiles import get_numeric_columns
from demandloom.operators.scoring import score_models
from demandloom.operators.series import MonthSpan, fill_missing_months, explode_horizon
from demandloom.operators.windows import interpolate, with_lags_and_rolling_means
from demandloom.plans.daily.demand import holdout_split
from tests.support import month, make_monthly_series, collect_sorted_rows

SCHEMA = "key string, periodo date, qty double"


def collect_in_time_order(df, column: str) -> list:
    return [value for _, value in collect_sorted_rows(df, "periodo", column)]


def test_fills_missing_months_within_series_or_given_span(spark):
    sales = create_literal_df(
        spark, [("a", month(0), 4.0), ("a", month(2), 6.0)], SCHEMA
    )

    def get_filled_qty(span=None) -> list:
        return collect_in_time_order(
            fill_missing_months(sales, ["key"], {"qty": 0.0}, span), "qty"
        )

    assert get_filled_qty() == [4, 0, 6]
    assert get_filled_qty(MonthSpan(month(-1), month(3))) == [0, 4, 0, 6, 0]
    assert get_filled_qty(MonthSpan(month(1), month(2))) == [0, 6]
    assert get_filled_qty(MonthSpan(month(5), month(6))) == [0, 0]
    assert get_filled_qty(MonthSpan(None, None)) == []


def test_interpolate_keeps_leading_nulls_and_forward_fills_trailing_nulls(spark):
    values = [None, 1.0, None, None, 4.0, None]
    series = create_literal_df(
        spark, [("a", month(i), y) for i, y in enumerate(values)], SCHEMA
    )
    filled = interpolate(series, ["key"], "periodo", "qty")
    assert collect_in_time_order(filled, "qty") == [None, 1, 2, 3, 4, 4]
    assert collect_in_time_order(filled, "was_filled") == [
        False,
        False,
        True,
        True,
        False,
        True,
    ]


def test_rolling_mean_is_null_until_window_is_full(spark):
    history = with_lags_and_rolling_means(
        make_monthly_series(spark, {"a": [1, 2, 3, 4]}), ["key"], "periodo", "qty"
    )
    assert collect_in_time_order(history, "rolling_mean_3") == [None, None, 2, 3]


def test_weighted_rmse_is_not_pooled_and_ties_select_first_model(spark):
    errors = [("a", 3.0), ("b", 1.0), ("b", 1.0), ("b", 1.0), ("b", None)]
    rows = [(model, key, y, 0.0) for model in ("x", "y") for key, y in errors]
    forecasts = create_literal_df(
        spark, rows, "model string, key string, y double, y_pred double"
    )
    scores = score_models(forecasts, ["unscored", "y", "x"], ["key"])
    assert collect_sorted_rows(
        scores, "model", "n_scored", "weighted_rmse", "is_best"
    ) == [
        ("unscored", 0, None, False),
        ("x", 4, 1.5, False),
        ("y", 4, 1.5, True),
    ]


def test_allocates_forecast_by_recent_sales_share(spark):
    raw_sales = [
        ("g", 1, 9, 3.0),
        ("g", 2, 4, 1.0),
        ("g", 2, 3, 50.0),
        ("idle", 3, 0, 8.0),
    ]
    rows = [
        (group, member, month(offset), qty) for group, member, offset, qty in raw_sales
    ]
    sales = create_literal_df(
        spark, rows, "grp string, member int, periodo date, qty double"
    )
    forecast_rows = [("g", month(10), 100.0), ("idle", month(10), 5.0)]
    forecasts = create_literal_df(
        spark, forecast_rows, "grp string, periodo date, y_pred double"
    )
    allocated = allocate_forecasts(forecasts, sales, "grp", "member", lit(month(9)))
    assert collect_sorted_rows(
        allocated, "member", "share", "member_qty", "total_qty"
    ) == [
        (1, 0.75, 75, 105),
        (2, 0.25, 25, 105),
        (3, 0, None, 105),
    ]


def test_saved_train_test_split_is_disjoint_and_complete(spark, awkward_dir, tmp_path):
    all_rows = collect_sorted_rows(
        holdout_split(spark, awkward_dir, tmp_path), "unique_id", "ds", "y"
    )
    train_df, test_df = (
        spark.read.parquet(f"{tmp_path}/{split}_days") for split in ("training", "test")
    )
    assert collect_sorted_rows(train_df.union(test_df)) == all_rows
    assert test_df.count() == 7 * test_df.select("unique_id").distinct().count()


def test_explode_horizon_rejects_zero_horizon(spark):
    with pytest.raises(ValueError, match="horizon"):
        explode_horizon(make_monthly_series(spark, {"a": [1]}), 0, "periodo", "month")


def test_get_numeric_columns_excludes_keys_and_non_numeric_types(spark):
    df = create_literal_df(
        spark, [], "codigo long, name string, periodo date, ipca double, n int"
    )
    assert get_numeric_columns(df, without=["codigo"]) == ["ipca", "n"]
