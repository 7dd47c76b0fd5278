"""Leading indicator discovery for total sales and individual products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    bround,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
)

from demandloom.functions.dates import MAX_MONTHS
from demandloom.functions.numbers import pearson_corr
from demandloom.functions.reshape import stack_columns
from demandloom.operators.autocorrelation import cross_correlation
from demandloom.operators.frames import create_literal_df, to_local_relation
from demandloom.operators.granger import select_best_lags, screen_indicators
from demandloom.operators.lag_models import select_lags, score_var_orders
from demandloom.plans import query
from demandloom.plans.economy.aligned import (
    SCREENING_LAGS,
    TESTED_LAGS,
    align_with_indicators,
    read_aligned_sales,
)
from demandloom.plans.economy.indicators import INDICATORS, read_monthly_indicators
from demandloom.plans.economy.panel import month_totals, build_total_panel
from demandloom.plans.products.sales import read_product_months
from demandloom.session import run_concurrently
from demandloom.sources.outputs import OutputStore

STRONG_CORRELATION_THRESHOLD = 0.4
_STRONG_INDICATOR_LAGS = 6
_STRONG_INDICATOR_SCHEMA = (
    "indicator string, correlation double, best_lag int, p_value double, var_order int"
)


@query
def driver_discovery(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find leading indicators of total sales through correlation, screening and lag selection.

    Lags are selected by four methods: lowest Granger p-value, strongest cross-correlation, vector
    autoregression (VAR) order and recursive feature elimination. Tests that cannot be run are
    reported.
    """
    return discover_drivers(
        *_read_totals_and_indicators(spark, input_dir), OutputStore(spark, output_dir)
    )


@query
def strong_indicator_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find leading indicators among those strongly correlated with total sales."""
    return strong_leaders(*_read_totals_and_indicators(spark, input_dir))


@query
def product_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select up to six leading indicators and their best lags for each product."""
    return read_aligned_sales(
        spark, input_dir, read_product_months(spark, input_dir), "codigo"
    ).drivers()


def build_total_series(product_months: DataFrame) -> DataFrame:
    """Materialize company-wide monthly ``qty`` as a single series keyed by ``scope``."""
    return to_local_relation(
        month_totals(product_months).withColumn("scope", lit("total")), MAX_MONTHS
    )


def discover_drivers(
    totals: DataFrame, monthly_indicators: DataFrame, outputs: OutputStore
) -> DataFrame:
    """Return one row per indicator with its correlation and, if it passes screening, its lags."""
    aligned_sales = align_with_indicators(totals, "scope", monthly_indicators)
    keys = aligned_sales.keys
    sales_with_indicators = aligned_sales.frame()
    granger_results = to_local_relation(
        aligned_sales.tests(), len(INDICATORS) * TESTED_LAGS
    )
    untested_lags = granger_results.filter(col("f_p").isNull()).select(
        "indicator", "lag_months"
    )
    screened_predictors = to_local_relation(
        screen_indicators(granger_results, keys, SCREENING_LAGS), 1
    )

    granger_lags = select_best_lags(granger_results, keys, "f_p").select(
        "indicator", "best_lag", col("p_min").alias("best_p")
    )
    ccf_lags = (
        cross_correlation(sales_with_indicators, keys, INDICATORS)
        .filter(col("rank_no") == 1)
        .select("indicator", col("lag_months").alias("ccf_lag"))
    )
    rfe_lags = (
        select_lags(sales_with_indicators, keys, screened_predictors)
        .groupBy(col("predictor").alias("indicator"))
        .agg(sort_array(collect_list("lag_months")).alias("selected_lags"))
    )
    selected_indicators = screened_predictors.select(
        explode("predictors").alias("indicator"), lit(True).alias("screened")
    )
    for lag_selection in (granger_lags, ccf_lags, rfe_lags):
        selected_indicators = selected_indicators.join(
            lag_selection, "indicator", "left"
        )

    outputs.report("untested_lags", untested_lags)
    summary = _compute_correlations(totals, monthly_indicators).join(
        selected_indicators, "indicator", "left"
    )
    return summary.select(
        "indicator",
        "correlation",
        col("screened").isNotNull().alias("screened"),
        "best_lag",
        "best_p",
        "ccf_lag",
        _best_var_order_by_aic(
            score_var_orders(sales_with_indicators, keys, screened_predictors)
        ),
        coalesce("selected_lags", array().cast("array<int>")).alias("selected_lags"),
    )


def strong_leaders(totals: DataFrame, monthly_indicators: DataFrame) -> DataFrame:
    """Return the strongly correlated indicators that pass a Granger causality test.

    P-values are rounded to four decimal places before they are compared.
    """
    strong_indicators = _compute_correlations(totals, monthly_indicators).filter(
        F.abs("correlation") > STRONG_CORRELATION_THRESHOLD
    )
    strong_indicators = to_local_relation(strong_indicators, len(INDICATORS))
    indicator_names = sorted(row.indicator for row in strong_indicators.collect())
    if not indicator_names:
        return create_literal_df(totals.sparkSession, [], _STRONG_INDICATOR_SCHEMA)

    aligned_sales = align_with_indicators(
        totals, "scope", monthly_indicators, indicator_names
    )
    granger_results = aligned_sales.tests(_STRONG_INDICATOR_LAGS).withColumn(
        "_rounded", bround("chi2_p", 4)
    )
    best_lags = select_best_lags(
        granger_results, aligned_sales.keys, "_rounded"
    ).withColumnRenamed("p_min", "p_value")
    leading_indicators = best_lags.filter(col("all_feasible") & (col("p_value") < 0.05))
    var_predictors = aligned_sales.members.withColumn(
        "predictors", lit(indicator_names)
    )
    var_order_scores = score_var_orders(
        aligned_sales.frame(),
        aligned_sales.keys,
        var_predictors,
        _STRONG_INDICATOR_LAGS,
    )
    return leading_indicators.join(broadcast(strong_indicators), "indicator").select(
        "indicator",
        "correlation",
        "best_lag",
        "p_value",
        _best_var_order_by_aic(var_order_scores),
    )


def _read_totals_and_indicators(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: build_total_series(read_product_months(spark, input_dir)),
        lambda: read_monthly_indicators(spark, input_dir),
    )


def _compute_correlations(
    totals: DataFrame, monthly_indicators: DataFrame
) -> DataFrame:
    """Compute each indicator's correlation with total sales, using published values only."""
    unpivoted = build_total_panel(totals, monthly_indicators).select(
        "venda", stack_columns(INDICATORS).alias("indicator", "_x")
    )
    correlations = unpivoted.groupBy("indicator").agg(
        pearson_corr("venda", "_x").alias("correlation")
    )
    all_indicators = totals.sparkSession.tvf.explode(lit(list(INDICATORS))).toDF(
        "indicator"
    )
    return all_indicators.join(correlations, "indicator", "left")


def _best_var_order_by_aic(var_order_scores: DataFrame) -> Column:
    return (
        var_order_scores.filter("best_aic")
        .select(F.max("var_order"))
        .scalar()
        .alias("var_order")
    )
