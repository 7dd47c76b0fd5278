"""Time series analysis of monthly product demand: autocorrelation, trend and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from demandloom.operators.autocorrelation import (
    autocorrelation,
    autocorrelation_patterns,
    ljung_box,
    partial_autocorrelation,
)
from demandloom.operators.frames import to_local_relation
from demandloom.operators.ordering import get_top_n
from demandloom.operators.seasonality import decompose, describe_pattern
from demandloom.plans import query
from demandloom.plans.products.sales import (
    PRODUCT_KEYS,
    fill_global_span,
    fill_product_span,
    read_product_months,
    materialize_product_months,
)


@query
def top_product_acf_patterns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten best-selling products with their autocorrelation patterns."""
    monthly_sales = materialize_product_months(spark, input_dir)
    return with_autocorrelation_patterns(get_best_sellers(monthly_sales), monthly_sales)


@query
def product_acf(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each product's autocorrelation for up to 20 monthly lags, with confidence bands."""
    return autocorrelation(
        fill_product_span(read_product_months(spark, input_dir)), PRODUCT_KEYS
    )


@query
def product_pacf(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the partial autocorrelation function (PACF) for each product."""
    return partial_autocorrelation(
        fill_product_span(read_product_months(spark, input_dir)), PRODUCT_KEYS
    )


@query
def product_ljung_box(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run a Ljung-Box test on each product for autocorrelation at lags of up to one year."""
    results = ljung_box(
        fill_product_span(read_product_months(spark, input_dir)), PRODUCT_KEYS
    )
    return results.withColumn(
        "autocorrelated", coalesce(col("p_value") < 0.05, lit(False))
    )


@query
def product_stl(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each product's demand into trend, seasonality and remainder using robust STL."""
    return decompose(
        fill_global_span(materialize_product_months(spark, input_dir)), PRODUCT_KEYS
    )


@query
def temporal_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each product's level, dispersion, yearly autocorrelation and seasonal strength."""
    return describe_pattern(
        fill_global_span(materialize_product_months(spark, input_dir)), PRODUCT_KEYS
    )


def get_best_sellers(monthly_sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products ranked by ``total_qty``, with a broadcast hint."""
    totals = monthly_sales.groupBy("codigo").agg(F.sum("qty").alias("total_qty"))
    ranked = get_top_n(totals, [-col("total_qty"), "codigo"], n)
    return broadcast(
        to_local_relation(ranked.select("codigo", "rank_no", "total_qty"), n)
    )


def with_autocorrelation_patterns(
    products: DataFrame, monthly_sales: DataFrame
) -> DataFrame:
    """Add the autocorrelation pattern to each of the given products."""
    series = fill_product_span(monthly_sales.join(products, "codigo", "semi"))
    return products.join(autocorrelation_patterns(series, PRODUCT_KEYS), "codigo")
