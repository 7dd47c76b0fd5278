"""Tests for seasonal ARIMA forecasts of products, families and clusters."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from demandloom.operators.frames import create_literal_df
from demandloom.operators.sarimax import sarimax_forecast
from demandloom.plans.economy.forecasts import (
    cluster_forecast,
    forecast_panel,
)
from demandloom.plans.economy.panel import macro_panel
from demandloom.plans.products.forecasts import (
    product_forecast_backtest,
    product_sarima_forecast,
)
from demandloom.session import run_concurrently
from demandloom.sources.tables import read_table, get_table_path
from tests.support import (
    assert_same_frame,
    run_sql_definition,
    to_sorted_pandas,
    month,
    make_monthly_series,
    collect_sorted_rows,
    write_inputs,
)

SEASONAL_COMPONENT = np.tile([30.0, 20, 5, -5, -15, -25, -30, -10, 0, 5, 10, 15], 20)


@pytest.fixture(scope="module")
def earlier_dir(spark, medium_dir, tmp_path_factory) -> str:
    """Copy the generated tables, holding out the last three months of sales."""
    train_dir = tmp_path_factory.mktemp("earlier")
    cutoff = sorted(run_sql_definition(medium_dir, "sales_calendar").periodo)[-3]
    for name in ("product_sales", "product_families", "indicator_lines"):
        df = read_table(spark, medium_dir, name)
        if name == "product_sales":
            df = df.where(f"ano * 12 + mes < {cutoff.year * 12 + cutoff.month}")
        df.write.parquet(get_table_path(train_dir, name))
    return str(train_dir)


def run_forecasts(spark, series: dict, **options) -> dict[str, pd.DataFrame]:
    forecasts = to_sorted_pandas(
        sarimax_forecast(make_monthly_series(spark, series), ["key"], 3, **options),
        "periodo",
    )
    return dict(list(forecasts.groupby("key")))


def regressors(spark, values_by_key: dict):
    rows = [
        (key, "x", month(i), x)
        for key, xs in values_by_key.items()
        for i, x in enumerate(xs)
    ]
    return create_literal_df(
        spark, rows, "key string, feature string, periodo date, feature_value double"
    )


def test_extrapolates_linear_trend_with_yearly_seasonality(spark):
    y = 500 + 0.7 * np.arange(39) + SEASONAL_COMPONENT[:39]
    forecasts = run_forecasts(spark, {"a": y[:36], "zero": [0] * 36})
    np.testing.assert_allclose(forecasts["a"].y_pred, y[36:])
    assert forecasts["a"].periodo.tolist() == [month(36), month(37), month(38)]
    assert forecasts["zero"].y_pred.tolist() == [0, 0, 0]


def test_forecasts_approximate_true_model(spark):
    ma_poly = np.convolve([1, -0.7], [1, *[0] * 11, -0.5])
    ar_poly = np.convolve(np.convolve([1, -0.3], [1, -1]), [1, *[0] * 11, -1])
    series, expected = {}, {}
    for seed in range(30):
        shocks = np.append(np.random.default_rng(seed).normal(size=400), [0, 0, 0])
        y = [0.0] * 14
        for ma_term in np.convolve(shocks, ma_poly)[:403]:
            y.append(ma_term - ar_poly[1:] @ y[:-15:-1])
        series[str(seed)], expected[str(seed)] = y[14:-3], y[-3:]
    errors = [
        forecast.y_pred - expected[key]
        for key, forecast in run_forecasts(spark, series).items()
    ]
    assert np.abs(errors).mean() < 0.12


def test_uses_exogenous_regressor_unless_history_is_too_short(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(5e5, 1e4, 63)
    y = SEASONAL_COMPONENT[:63] + 0.01 * x + rng.normal(0, 0.5, 63)
    exog = {"led": x, "brief": x[-20:], "flat": np.full(63, 0.1)}
    series = dict.fromkeys([*exog, "alone"], y[:60])
    forecasts = run_forecasts(spark, series, regressors=regressors(spark, exog))
    np.testing.assert_allclose(forecasts["led"].y_pred, y[60:], atol=3)
    np.testing.assert_allclose(
        forecasts["flat"].y_pred, forecasts["alone"].y_pred, rtol=1e-6
    )
    assert {
        key: (pdf.status.max(), pdf.n_drivers.max()) for key, pdf in forecasts.items()
    } == {
        "led": ("with_drivers", 1),
        "flat": ("with_drivers", 1),
        "brief": ("no_drivers", 1),
        "alone": ("no_drivers", 0),
    }


def test_floor_clips_declining_forecast_at_zero(spark):
    assert run_forecasts(spark, {"a": range(40, 1, -1)}, floor=0)[
        "a"
    ].y_pred.tolist() == [1, 0, 0]


def test_flags_non_convergence_at_max_iterations(spark):
    series = {
        "noisy": np.random.default_rng(1).normal(size=60).cumsum(),
        "short": [1.0] * 5,
    }
    for max_iterations, expected in ((1, False), (50, True)):
        forecasts = sarimax_forecast(
            make_monthly_series(spark, series),
            ["key"],
            1,
            max_iterations=max_iterations,
        )
        assert collect_sorted_rows(forecasts, "key", "converged") == [
            ("noisy", expected),
            ("short", None),
        ]


def test_short_series_fall_back_to_seasonal_naive_and_are_reported(spark, tmp_path):
    rows = [(month(i).year, month(i).month, 1, 10.0 + i) for i in range(11)]
    forecasts = product_sarima_forecast(
        spark, write_inputs(tmp_path, product_sales=rows), tmp_path
    )
    assert collect_sorted_rows(forecasts, "step", "y_pred", "status") == [
        (1, 20, "fallback"),
        (2, 10, "fallback"),
        (3, 11, "fallback"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/reports/unfitted_products")
    ) == [(1,)]
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/reports/unconverged_products")
        )
        == []
    )


def test_product_forecasts_beat_seasonal_naive_on_holdout(
    spark, medium_dir, earlier_dir
):
    actuals = run_sql_definition(medium_dir, "dense_product_panel", "periodo")
    actuals["last_year"] = actuals.groupby("codigo").qty.shift(12)
    holdout = to_sorted_pandas(product_sarima_forecast(spark, earlier_dir)).merge(
        actuals
    )
    assert (
        len(holdout) > 500
        and np.isfinite(holdout.y_pred).all()
        and set(holdout.status) == {"fitted"}
    )
    assert (holdout.y_pred - holdout.qty).abs().sum() < (
        holdout.last_year - holdout.qty
    ).abs().sum()

    codes_with_sales = actuals[
        (actuals.periodo < holdout.periodo.min()) & (actuals.qty > 0)
    ].codigo
    eligible = holdout[holdout.codigo.map(codes_with_sales.value_counts()) >= 6]
    expected_rows = [
        (model, periodo, len(group), (predicted - group.qty).abs().mean())
        for periodo, group in eligible.groupby("periodo")
        for model, predicted in (
            ("sarima", group.y_pred),
            ("last_year", group.last_year),
        )
    ]
    backtest = to_sorted_pandas(product_forecast_backtest(spark, medium_dir))
    assert_same_frame(backtest, pd.DataFrame(expected_rows, columns=backtest.columns))


def test_forecasts_stored_panel_without_indicators_or_recent_sales(spark, tmp_path):
    rows = [(month(i).year, month(i).month, 1, 50.0) for i in range(30)] + [
        (2020, 1, 2, 1.0)
    ]
    input_dir = write_inputs(tmp_path, product_sales=rows)
    macro_panel(spark, input_dir, tmp_path)
    forecasts = cluster_forecast(
        spark, input_dir, panel_table=f"{tmp_path}/macro_panel"
    )
    assert collect_sorted_rows(
        forecasts.where(forecasts.periodo == month(30)).drop("periodo")
    ) == [
        (1, 1, [], 1, 50, 50, pytest.approx(50, abs=0.1)),
        (2, 0, [], 0, pytest.approx(0, abs=0.1), None, pytest.approx(50, abs=0.1)),
    ]


def test_infers_candidate_regressors_from_stored_panel_columns(spark, tmp_path):
    rng = np.random.default_rng(3)
    orders = rng.normal(100, 20, 62)
    rows = [
        (n, month(i), n * orders[i] + rng.normal()) for n in (1, 2) for i in range(60)
    ]
    panel = pd.DataFrame(rows, columns=["codigo", "periodo", "venda"])
    panel.to_parquet(tmp_path / "bare")
    incomplete_series = np.append([np.nan, np.inf, np.nan], rng.normal(size=57))
    extra_cols = {
        "qty": np.tile(incomplete_series, 2),
        "note": "text",
        "Pedidos (u.)": np.tile(orders[2:], 2),
    }
    panel.assign(**extra_cols).to_parquet(tmp_path / "own")

    forecasts, baseline = run_concurrently(
        spark,
        lambda: forecast_panel(spark, tmp_path / "own", tmp_path / "out").collect(),
        lambda: cluster_forecast(
            spark, "nowhere", panel_table=tmp_path / "bare"
        ).collect(),
    )
    assert len(forecasts) == len(baseline) == 6 and all(
        row.drivers == [] for row in baseline
    )
    for row in forecasts:
        assert (row.candidates, row.n_months) == (["Pedidos (u.)", "qty"], 57)
        assert row.drivers[0].startswith("Pedidos (u.)_lag")
    drivers = spark.read.csv(f"{tmp_path}/out/cluster_drivers", header=True)
    assert set(collect_sorted_rows(drivers.where("rank_no = 1"), "indicator")) == {
        ("Pedidos (u.)",)
    }
