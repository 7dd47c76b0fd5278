"""Leading indicator and lag selection for each product family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, lit

from demandloom.functions.text import significance_stars
from demandloom.operators.autocorrelation import cross_correlation
from demandloom.operators.granger import (
    select_best_lags,
    build_driver_lists,
    screen_indicators,
)
from demandloom.operators.lag_models import (
    build_lag_matrix,
    select_lags,
    score_var_orders,
)
from demandloom.plans import query
from demandloom.plans.economy.aligned import (
    SCREENING_LAGS,
    AlignedSales,
    read_aligned_sales,
)
from demandloom.plans.economy.indicators import INDICATORS
from demandloom.plans.products.sales import read_family_months
from demandloom.session import run_concurrently
from demandloom.sources.outputs import OutputStore
from demandloom.sources.storage import materialize


@query
def family_indicator_frame(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join monthly family sales to the interpolated indicators for months with complete data."""
    return read_aligned_families(spark, input_dir).frame()


@query
def indicator_lag_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a matrix of each family's sales and lagged predictors for regressions and plots."""
    return predictor_lags(read_aligned_families(spark, input_dir))


@query
def family_cross_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the lags at which each indicator correlates most strongly with each family's sales."""
    families = read_aligned_families(spark, input_dir)
    return cross_correlation(families.frame(), families.keys, INDICATORS)


@query
def family_granger_tests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run Granger causality tests for each family and indicator at lags 1 to 8."""
    return (
        read_aligned_families(spark, input_dir)
        .tests()
        .withColumn("stars", significance_stars("f_p"))
    )


@query
def family_granger_screen(spark: SparkSession, input_dir: str) -> DataFrame:
    """Screen each family's indicators with a lenient Granger F-test and return their best lags.

    Untestable lags are skipped individually. If no lag can be tested, ``best_p`` defaults to 1.
    """
    families = read_aligned_families(spark, input_dir)
    granger_results = materialize(families.tests())
    screened_predictors = screen_indicators(
        granger_results, families.keys, SCREENING_LAGS
    )
    return (
        select_best_lags(granger_results, families.keys, "f_p")
        .join(screened_predictors, families.keys)
        .withColumn("screened", array_contains("predictors", col("indicator")))
        .withColumn("best_p", coalesce("p_min", lit(1.0)))
        .select("familia", "indicator", "screened", "best_lag", "best_p")
    )


@query
def family_drivers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select up to six leading indicators and their best lags for each family.

    The drivers are also written to CSV and to a table with one ordered list per family.
    """
    outputs = OutputStore(spark, output_dir)
    families = read_aligned_families(spark, input_dir)
    drivers = materialize(families.drivers())
    driver_lists = build_driver_lists(families.members, drivers, families.keys)
    run_concurrently(
        spark,
        lambda: outputs.csv("selected_drivers", drivers),
        lambda: outputs.table("family_driver_lists", driver_lists),
    )
    return drivers


@query
def family_shifted_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each family's forecast regressors from its lagged drivers, extended by three months."""
    families = read_aligned_families(spark, input_dir)
    return families.regressors(families.drivers())


@query
def family_var_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score vector autoregression (VAR) lag orders for each family and its screened indicators."""
    families = read_aligned_families(spark, input_dir)
    return score_var_orders(families.frame(), families.keys, families.screened())


@query
def family_lag_selection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select ten lagged predictors per family by recursive feature elimination."""
    families = read_aligned_families(spark, input_dir)
    return select_lags(families.frame(), families.keys, families.screened())


def read_aligned_families(spark: SparkSession, input_dir: str) -> AlignedSales:
    """Read monthly family sales and align them with the indicators."""
    return read_aligned_sales(
        spark, input_dir, read_family_months(spark, input_dir, "left"), "familia"
    )


def predictor_lags(aligned_sales: AlignedSales) -> DataFrame:
    """Build lags 1 to 4 and 6 of sales and every indicator, starting from the fifth month."""
    predictors = ["qty", *INDICATORS]
    return build_lag_matrix(
        aligned_sales.frame(),
        aligned_sales.keys,
        predictors,
        (1, 2, 3, 4, 6),
        warm_up=4,
    )
