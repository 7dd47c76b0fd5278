"""Tests for STL decomposition and the features derived from it."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from demandloom.plans.products.dynamics import product_stl, temporal_features
from demandloom.plans.regional.enrichment import COVARIATES
from tests import brute_force
from tests.support import assert_same_frame, run_sql_definition, to_sorted_pandas

SEASONAL_COMPONENT = np.tile([30.0, 20, 5, -5, -15, -25, -30, -10, 0, 5, 10, 15], 8)
TREND_COMPONENT = 200 + 1.5 * np.arange(96)


def make_series_variants(qty: pd.Series) -> dict[str, pd.Series]:
    seasonal = brute_force.stl(qty.to_numpy())[1] if len(qty) >= 24 else 0
    return {"raw": qty, "deseasonalized": qty - seasonal}


def test_product_stl_and_temporal_features(spark, awkward_dir):
    stl_pdf = to_sorted_pandas(product_stl(spark, awkward_dir), "periodo")
    assert_same_frame(
        stl_pdf,
        run_sql_definition(awkward_dir, "dense_product_panel").drop(columns="observed"),
    )
    np.testing.assert_allclose(
        stl_pdf.trend + stl_pdf.seasonal + stl_pdf.resid, stl_pdf.qty, atol=1e-9
    )
    np.testing.assert_allclose(
        stl_pdf.deseasonalized + stl_pdf.seasonal, stl_pdf.qty, atol=1e-9
    )

    features = to_sorted_pandas(temporal_features(spark, awkward_dir)).set_index(
        "codigo"
    )
    assert (
        features.notna().all(axis=None) and features.season_strength.between(0, 1).all()
    )
    for codigo, group in stl_pdf.groupby("codigo"):
        y = group.qty.to_numpy()
        actual = features.loc[codigo]
        centered = y - y.mean()
        acf12 = (
            centered[12:] @ centered[:-12] / (centered @ centered)
            if centered.any()
            else 0
        )
        assert actual.tolist()[:4] == pytest.approx(
            [y.mean(), y.std(), acf12, (y > 0).sum()]
        )
        if (y > 0).mean() > 0.5:
            trend, seasonal = brute_force.stl(y)
            np.testing.assert_allclose(
                [group.trend, group.seasonal], [trend, seasonal], 0, 1e-7 * y.max()
            )
            resid_var = (y - trend - seasonal).var()
            assert actual.season_strength == pytest.approx(
                1 - resid_var / (seasonal.var() + resid_var)
            )


def load_business_totals(input_dir: str) -> dict[str, pd.Series]:
    totals = {
        "product_sales": run_sql_definition(input_dir, "product_month_sales")
        .groupby("periodo")
        .net_qty.sum(),
        "branch_sales": run_sql_definition(input_dir, "dated_sales")
        .groupby("periodo")
        .qcom.sum(),
    }
    return {
        name: qty.rename(pd.Timestamp).asfreq("MS", fill_value=0)
        for name, qty in totals.items()
    }


def assert_covariate_lags(
    actual: pd.DataFrame, monthly_pdf: pd.DataFrame, key_col: str
) -> None:
    expected_rows = []
    for key, group in monthly_pdf.sort_values("periodo").groupby(key_col):
        group = group.set_index(pd.DatetimeIndex(group.periodo)).asfreq("MS")
        expected_rows += [
            (key, variant, covariate, *lag_stats)
            for variant, y in make_series_variants(group.qty.fillna(0)).items()
            for covariate in COVARIATES
            for lag_stats in brute_force.lagged_correlations(y, group[covariate], 12)
        ]
    assert_same_frame(
        actual, pd.DataFrame(expected_rows, columns=actual.columns), atol=1e-8
    )
