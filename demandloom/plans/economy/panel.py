"""Sales joined to published indicators by month, and their unlagged correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from demandloom.operators.correlation import (
    monthly_correlation_matrix,
    target_correlations,
)
from demandloom.operators.series import repartition_by_series
from demandloom.plans import job, query
from demandloom.plans.economy.indicators import INDICATORS, read_monthly_indicators
from demandloom.plans.products.sales import (
    PRODUCT_KEYS,
    PRODUCT_MONTH_KEYS,
    product_month_sales,
    read_product_months,
)
from demandloom.session import run_concurrently
from demandloom.sources.outputs import OutputStore


@job
def macro_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    indicator_table: str | None = None,
) -> DataFrame:
    """Build and write the product-month panel with all indicators, used by the monthly forecast.

    Pass ``indicator_table`` to read stored monthly indicators instead of parsing the input lines.
    """
    panel, _ = write_panel(
        spark, input_dir, OutputStore(spark, output_dir), indicator_table
    )
    return panel


@query
def macro_month_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return company-wide monthly sales joined to all indicators."""
    totals = month_totals(read_product_months(spark, input_dir))
    return build_total_panel(totals, read_monthly_indicators(spark, input_dir))


@query
def indicator_correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlation matrices for total monthly sales and indicators."""
    return monthly_correlation_matrix(
        macro_month_totals(spark, input_dir), ["venda", *INDICATORS]
    )


@query
def product_indicator_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank indicators by correlation with each product's sales and flag strong correlations."""
    # Repartition by product before joining the indicators to shuffle 3 columns instead of 23.
    monthly_sales = repartition_by_series(
        read_product_months(spark, input_dir), PRODUCT_KEYS
    )
    panel = product_panel(monthly_sales, read_monthly_indicators(spark, input_dir))
    return target_correlations(panel, PRODUCT_KEYS, "venda", INDICATORS)


def write_panel(
    spark: SparkSession,
    input_dir: str,
    outputs: OutputStore,
    indicator_table: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write the panel and return it with the indicators used to build it."""
    monthly_sales, indicators = run_concurrently(
        spark,
        lambda: product_month_sales(spark, input_dir, outputs.folder),
        lambda: read_monthly_indicators(spark, input_dir, indicator_table),
    )
    return (
        outputs.table("macro_panel", product_panel(monthly_sales, indicators)),
        indicators,
    )


def product_panel(monthly_sales: DataFrame, indicators: DataFrame) -> DataFrame:
    """Left join product sales to the indicators by month, renaming ``qty`` to ``venda``."""
    joined = monthly_sales.join(broadcast(indicators), "periodo", "left")
    return joined.select(*PRODUCT_MONTH_KEYS, col("qty").alias("venda"), *INDICATORS)


def month_totals(monthly_sales: DataFrame) -> DataFrame:
    """Sum ``qty`` across all products for each month with sales."""
    return monthly_sales.groupBy("periodo").agg(F.sum("qty").alias("qty"))


def build_total_panel(totals: DataFrame, indicators: DataFrame) -> DataFrame:
    """Left join sales totals to the indicators by month, renaming ``qty`` to ``venda``."""
    joined = totals.join(broadcast(indicators), "periodo", "left")
    return joined.select("periodo", col("qty").alias("venda"), *INDICATORS)
