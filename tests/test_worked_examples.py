"""Small cases with hand-computed results, to catch bugs shared by a query and its reference SQL."""

from __future__ import annotations

import math

import pytest

from demandloom.plans.daily.baselines import moving_average_backtest
from demandloom.plans.products.sales import quantity_density, quantity_histogram
from demandloom.plans.regional.crops import (
    crop_sheet_fill_down,
    main_crops,
    state_month_prices,
)
from demandloom.plans.regional.sales import (
    history_size_distribution,
    quantity_box_stats,
)
from tests.support import day, month, collect_sorted_rows, write_inputs


def make_sale(
    cod: str = "a", mes: int = 1, tipo: str = "A", qcom: float = 1.0
) -> tuple:
    return 2020, mes, "town", cod, "text", "01", "shop", tipo, qcom


def test_prices_are_averaged_by_state_month_and_crop(spark, tmp_path):
    quotes = [("trigo", "01/02/2020", "XA", 10.0), ("trigo", "2020-02-29", "XA", 15.0)]
    quotes += [("soja", "2/1/2020", "XA", 7.0), ("soja", "30/02/2020", "XA", 99.0)]
    result_df = state_month_prices(spark, write_inputs(tmp_path, crop_prices=quotes))
    assert collect_sorted_rows(
        result_df, "uf", "periodo", "preco_trigo", "preco_soja"
    ) == [
        ("XA", month(0), None, 7),
        ("XA", month(1), 12.5, None),
    ]


def test_blanks_are_forward_filled_per_file_and_column(spark, tmp_path):
    cells = [("a", 2, "Itá", "Soja"), ("a", 3, " ", None), ("a", 9, "", "Uva")]
    cells += [("a", 10, "Açu", None), ("b", 2, None, "Uva")]
    rows = [(*row, "1", 2020, 1, 1.0) for row in cells]
    result_df = crop_sheet_fill_down(spark, write_inputs(tmp_path, crop_output=rows))
    assert collect_sorted_rows(
        result_df, "sheet_file", "row_no", "municipio", "produto", "starts_run"
    ) == [
        ("a", 2, "Itá", "Soja", True),
        ("a", 3, "Itá", "Soja", False),
        ("a", 9, "Itá", "Uva", True),
        ("a", 10, "Açu", "Uva", False),
        ("b", 2, None, "Uva", True),
    ]


def test_main_crops_are_selected_until_cumulative_share_exceeds_90_percent(
    spark, tmp_path
):
    shares_by_town = {"three": [6, 60, 4, 30], "both": [60, 40], "none": [50, 30]}
    rows = [
        (town, index + 2, town, f"crop{share}", "1", 2020, 5, float(share))
        for town, shares in shares_by_town.items()
        for index, share in enumerate(shares)
    ]
    lookup_tables = {"town_aliases": [("town", "Um")], "gazetteer": [("1", "Um", "XA")]}
    input_dir = write_inputs(
        tmp_path, crop_output=rows, branch_sales=[make_sale()], **lookup_tables
    )
    result_df = main_crops(spark, input_dir)
    assert collect_sorted_rows(
        result_df, "municipio", "rank_no", "produto", "cumulative_share"
    ) == [
        ("both", 1, "crop60", 60),
        ("both", 2, "crop40", 100),
        ("three", 1, "crop60", 60),
        ("three", 2, "crop30", 90),
        ("three", 3, "crop6", 96),
    ]


def test_history_size_distribution(spark, tmp_path):
    sales = [make_sale(cod) for cod in "abccdddddd"]
    result_df = history_size_distribution(
        spark, write_inputs(tmp_path, branch_sales=sales)
    )
    assert collect_sorted_rows(result_df.filter("entity = 'cod'").drop("entity")) == [
        (1, 2, 50, True, 2.5, 1.5),
        (2, 1, 75, True, 2.5, 1.5),
        (6, 1, 100, False, 2.5, 1.5),
    ]


def test_box_plot_outliers_are_strictly_beyond_iqr_fence(spark, tmp_path):
    quantities_by_type = {
        "plain": [1, 2, 4, 10],
        "fence": [1, 2, 3, 4, 7],
        "beyond": [1, 2, 3, 4, 7.5],
    }
    sales = [
        make_sale(tipo=tipo, qcom=float(x))
        for tipo, quantities in quantities_by_type.items()
        for x in quantities
    ]
    result_df = quantity_box_stats(spark, write_inputs(tmp_path, branch_sales=sales))
    assert collect_sorted_rows(result_df.drop("ano")) == [
        ("beyond", 5, 2, 3, 4, 1, 4, 1),
        ("fence", 5, 2, 3, 4, 1, 7, 0),
        ("plain", 4, 1.75, 3, 5.5, 1, 10, 0),
    ]


def test_histogram_bins_start_at_group_minimum(spark, tmp_path):
    sales = [
        (2020, 1, 1, -10.0),
        (2020, 1, 2, 509.0),
        (2020, 2, 2, 510.0),
        (2020, 3, 2, 1509.0),
    ]
    input_dir = write_inputs(tmp_path, product_sales=sales, product_families=[(2, "f")])
    assert collect_sorted_rows(quantity_histogram(spark, input_dir)) == [
        ("all", "", 0, 10, 2),
        ("all", "", 1, 510, 1),
        ("all", "", 2, 1010, 1),
        ("family", "f", 0, 509, 2),
        ("family", "f", 2, 1509, 1),
    ]


def test_kernel_density_estimate_of_two_values(spark, tmp_path):
    sales = [(2020, 1, 1, 0.0), (2020, 2, 1, 2.0)]
    input_dir = write_inputs(tmp_path, product_sales=sales, product_families=[(1, "f")])
    grid = collect_sorted_rows(
        quantity_density(spark, input_dir), "grid_no", "x", "bandwidth", "density"
    )
    # The bandwidth is 1.41421 * 0.87055, and the density (1 + exp(-1.31951)) / 2 / 3.08602.
    assert [grid[0], grid[-1]] == [
        pytest.approx((0, 0, 1.23114, 0.20532), abs=1e-5),
        pytest.approx((199, 2, 1.23114, 0.20532), abs=1e-5),
    ]


def test_backtest_uses_every_day_as_forecast_origin(spark, tmp_path):
    demand = [
        ("a", day(0), 2.0),
        ("a", day(1), 6.0),
        ("a", day(2), 1.0),
        ("a", day(4), 9.0),
    ]
    result_df = moving_average_backtest(
        spark, write_inputs(tmp_path, daily_demand=demand)
    )
    # The forecasts from the first three origins are 2, 4 and 3.
    assert collect_sorted_rows(
        result_df, "step", "n_scored", "mae", "weighted_rmse"
    ) == [
        (1, 2, 3.5, pytest.approx(math.sqrt(12.5))),
        (2, 2, 3.5, pytest.approx(math.sqrt(18.5))),
        (3, 1, 5, 5),
        (4, 1, 7, 7),
    ]
