"""Tests for ANOVA, Tukey HSD, partial autocorrelation and sketches against direct computation."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from demandloom.functions.tails import make_studentized_range_sf
from demandloom.plans.regional import sales
from demandloom.sources.tables import get_table_path
from tests import brute_force
from tests.support import (
    assert_same_frame,
    run_sql_definition,
    collect_sorted_rows,
    parametrize_entry_points,
)


def group_values(pdf: pd.DataFrame, group_col: str, value_col: str) -> dict:
    non_null = pdf.dropna(subset=[group_col, value_col])
    return {
        name: rows[value_col].to_numpy() for name, rows in non_null.groupby(group_col)
    }


def load_calendar_groups(input_dir: str) -> dict[str, dict]:
    monthly_sales = run_sql_definition(input_dir, "product_month_sales")
    monthly_sales["mes"] = [date.month for date in monthly_sales.periodo]
    dated_sales = (
        run_sql_definition(input_dir, "dated_sales")
        .query("1 <= mes <= 12")
        .astype({"mes": int})
    )
    return {
        "product_sales": group_values(monthly_sales, "mes", "net_qty"),
        "branch_sales": group_values(dated_sales, "mes", "qcom"),
    }


def assert_tukey(actual: pd.DataFrame, groups: dict, group_col: str) -> None:
    dof = sum(map(len, groups.values())) - len(groups)
    pooled_variance = sum(len(group) * group.var() for group in groups.values()) / dof
    survival_fn = make_studentized_range_sf(len(groups), dof)
    rows = []
    for (a, values_a), (b, values_b) in combinations(sorted(groups.items()), 2):
        mean_diff = values_b.mean() - values_a.mean()
        std_error = (
            pooled_variance / 2 * (1 / len(values_a) + 1 / len(values_b))
        ) ** 0.5
        p = survival_fn(abs(mean_diff) / std_error)
        rows.append(
            (a, b, len(values_a), len(values_b), mean_diff, std_error, p, p < 0.05)
        )
    columns = [
        f"{group_col}_a",
        f"{group_col}_b",
        "n_a",
        "n_b",
        "mean_diff",
        "std_error",
        "p_adj",
        "reject",
    ]
    assert_same_frame(actual, pd.DataFrame(rows, columns=columns))
    for margin in (actual.ci_high - actual.mean_diff, actual.mean_diff - actual.ci_low):
        np.testing.assert_allclose(
            (margin / actual.std_error).map(survival_fn), 0.05, atol=1e-6
        )


@parametrize_entry_points("product_month_anova")
def test_product_month_anova(found, input_dir):
    dated_sales = (
        run_sql_definition(input_dir, "dated_sales")
        .query("1 <= mes <= 12")
        .dropna(subset="qcom")
    )
    rows = []
    for cod, group in dated_sales.groupby("cod"):
        f_stat, p = brute_force.anova(list(group_values(group, "mes", "qcom").values()))
        rows.append((cod, len(group), group.mes.nunique(), f_stat, p, p < 0.05))
    assert_same_frame(found, pd.DataFrame(rows, columns=found.columns), atol=0)


@parametrize_entry_points("type_tukey")
def test_type_tukey(found, input_dir):
    assert_tukey(
        found,
        group_values(run_sql_definition(input_dir, "dated_sales"), "tipo", "qcom"),
        "tipo",
    )


@parametrize_entry_points("product_pacf")
def test_product_pacf(found, input_dir):
    rows = []
    for codigo, group in run_sql_definition(
        input_dir, "product_series", "periodo"
    ).groupby("codigo"):
        confidence_bound = 1.959964 / len(group) ** 0.5
        for lag, pacf in enumerate(
            brute_force.regression_pacf(group.qty.to_numpy()), 1
        ):
            rows.append(
                (codigo, lag, pacf, confidence_bound, abs(pacf) > confidence_bound)
            )
    assert_same_frame(found, pd.DataFrame(rows, columns=found.columns), 1e-6, 1e-8)


@pytest.fixture(scope="module")
def many_sales(spark, tmp_path_factory) -> str:
    """Write sales whose cardinality exceeds sketch capacity, with a third of rows on one product."""
    input_dir = tmp_path_factory.mktemp("many")
    row_id = col("id")
    spark.range(150_000, numPartitions=6).select(
        (2020 + row_id % 2).cast("int").alias("ano"),
        (row_id % 5).cast("int").alias("mes"),
        when(row_id % 3 == 0, "hot")
        .otherwise((row_id % 400).cast("string"))
        .alias("cod"),
        when(row_id % 2 == 0, "").alias("codfil"),
        (row_id % 90_001).cast("string").alias("xmun"),
        when(row_id % 101 > 0, F.hash("id") / 1e6)
        .otherwise(float("nan"))
        .alias("qcom"),
    ).write.parquet(get_table_path(input_dir, "branch_sales"))
    return str(input_dir)


def test_approx_quartiles_are_within_rank_error_bound(spark, many_sales):
    qty_by_product = group_values(
        pd.read_parquet(get_table_path(many_sales, "branch_sales")), "cod", "qcom"
    )
    actual = sales.approx_product_quartiles(spark, many_sales).collect()
    assert len(actual) == len(qty_by_product)
    for row in actual:
        sorted_qty = np.sort(qty_by_product[row.cod])
        assert (row.n, row.min_qty, row.max_qty) == (
            len(sorted_qty),
            sorted_qty[0],
            sorted_qty[-1],
        )
        for estimate, quantile in (
            (row.q1, 0.25),
            (row.median_qty, 0.5),
            (row.q3, 0.75),
        ):
            ranks = np.flatnonzero(sorted_qty == estimate) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.01 * row.n + 1


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, many_sales, tmp_path
):
    sales_pdf = pd.read_parquet(get_table_path(many_sales, "branch_sales")).query(
        "mes > 0"
    )
    sales_by_period = {
        "all": sales_pdf,
        **{str(year): rows for year, rows in sales_pdf.groupby("ano")},
    }
    sales_by_period |= {
        f"{y}-{m:02}": rows for (y, m), rows in sales_pdf.groupby(["ano", "mes"])
    }
    actual = sales.approx_monthly_distincts(spark, many_sales)
    assert [row[0] for row in collect_sorted_rows(actual)] == sorted(sales_by_period)
    for period, n_rows, *estimates in actual.collect():
        exact_counts = (
            sales_by_period[period][["cod", "codfil", "xmun"]].nunique().tolist()
        )
        assert (n_rows, estimates) == (
            len(sales_by_period[period]),
            pytest.approx(exact_counts, rel=0.05),
        )

    sales_df = spark.read.parquet(get_table_path(many_sales, "branch_sales"))
    sales_df.union(sales_df).repartition(5).write.parquet(
        get_table_path(tmp_path, "branch_sales")
    )
    with_duplicates = sales.approx_monthly_distincts(spark, tmp_path)
    assert collect_sorted_rows(with_duplicates.drop("n_rows")) == collect_sorted_rows(
        actual.drop("n_rows")
    )
