"""Aggregate bookings into the monthly sales used by all product series, and profile them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    lit,
    month,
    when,
    year,
)

from demandloom.functions.dates import is_valid_month, is_valid_year, month_from_parts
from demandloom.functions.numbers import total
from demandloom.functions.reshape import pivot_aggregates
from demandloom.operators.distributions import density, histogram
from demandloom.operators.ordering import get_top_n
from demandloom.operators.profiles import calendar_profile
from demandloom.operators.series import fill_missing_months, get_month_span
from demandloom.plans import query
from demandloom.sources.outputs import OutputStore
from demandloom.sources.storage import materialize
from demandloom.sources.tables import read_table

PRODUCT_KEYS = ["codigo"]
PRODUCT_MONTH_KEYS = ["codigo", "periodo"]
PRODUCT_MONTH_SCHEMA = (
    "codigo bigint, periodo date, n_rows bigint, net_qty double, qty double"
)
BIN_WIDTH = 500


@query
def product_month_sales(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate bookings and returns into a net quantity per product and month.

    Bookings with a missing product or an invalid month are excluded and reported.
    """
    bookings = read_table(spark, input_dir, "product_sales")
    # Aggregate before filtering so that one scan produces both the result and the rejection report.
    net_sales = materialize(aggregate_net_sales(bookings, ["codigo", "ano", "mes"]))
    has_invalid_month = month_from_parts("ano", "mes").isNull()
    reject_reason = when(col("codigo").isNull(), "no_product").when(
        has_invalid_month, "bad_month"
    )
    rejected = (
        net_sales.withColumn("problem", reject_reason)
        .dropna(subset="problem")
        .drop("qty")
    )
    OutputStore(spark, output_dir).report("rejected_bookings", rejected)
    return filter_valid_bookings(net_sales).select(
        *PRODUCT_MONTH_KEYS, "n_rows", "net_qty", "qty"
    )


@query
def largest_net_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the five product-months with the lowest sales net of returns."""
    return get_lowest_sales_months(read_product_months(spark, input_dir))


@query
def dense_product_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Zero-fill each product over the sales date range, flagging original rows as ``observed``."""
    monthly_sales = materialize_product_months(spark, input_dir)
    defaults = {"qty": 0.0, "observed": False}
    return fill_missing_months(
        monthly_sales.withColumn("observed", lit(True)),
        PRODUCT_KEYS,
        defaults,
        get_month_span(monthly_sales),
    )


@query
def family_calendar_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each product family's monthly sales by calendar month and by year."""
    return calendar_profile(
        read_family_months(spark, input_dir), ["familia"], "periodo", "qty"
    )


@query
def family_year_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot sales into the layout planners use: a row per family and year, a column per month."""
    monthly_sales = read_family_months(spark, input_dir).withColumn(
        "mes", month("periodo")
    )
    columns = pivot_aggregates(
        "mes", "qty", {f"month_{n:02}": n for n in range(1, 13)}, total
    )
    by_year = monthly_sales.groupBy("familia", year("periodo").alias("ano"))
    return by_year.agg(*columns, total("qty").alias("total_qty"))


@query
def quantity_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count product-months in quantity bins of width 500, overall and per family."""
    monthly_sales = read_family_months(spark, input_dir, how="left")
    return compute_quantity_histograms(monthly_sales, "familia", "family")


@query
def quantity_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the density of monthly product quantities for each family."""
    monthly_sales = read_family_months(spark, input_dir).select("familia", "qty")
    return density(materialize(monthly_sales), ["familia"], "qty")


def filter_valid_bookings(bookings: DataFrame) -> DataFrame:
    """Keep bookings with a product and a valid month, and add the month as ``periodo``."""
    valid = bookings.filter(
        col("codigo").isNotNull() & is_valid_year("ano") & is_valid_month("mes")
    )
    return valid.withColumn("periodo", month_from_parts("ano", "mes"))


def aggregate_product_months(bookings: DataFrame) -> DataFrame:
    """Aggregate valid bookings by product and month. ``qty`` is the absolute ``net_qty``."""
    return aggregate_net_sales(filter_valid_bookings(bookings), PRODUCT_MONTH_KEYS)


def read_product_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly product sales without materializing them, for plans that read them once."""
    return aggregate_product_months(read_table(spark, input_dir, "product_sales"))


def materialize_product_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Materialize ``qty`` per product and month so that the bookings are scanned only once."""
    return materialize(
        read_product_months(spark, input_dir).select(*PRODUCT_MONTH_KEYS, "qty")
    )


def read_family_months(
    spark: SparkSession, input_dir: str, how: str = "inner"
) -> DataFrame:
    """Return monthly product sales with ``familia``. A left join keeps products with no family."""
    families = read_table(spark, input_dir, "product_families").dropna()
    return read_product_months(spark, input_dir).join(families, "codigo", how)


def fill_product_span(monthly_sales: DataFrame) -> DataFrame:
    """Zero-fill ``qty`` for missing months between each product's first and last month."""
    return fill_missing_months(
        monthly_sales.select(*PRODUCT_MONTH_KEYS, "qty"), PRODUCT_KEYS, {"qty": 0.0}
    )


def fill_global_span(materialized_sales: DataFrame) -> DataFrame:
    """Zero-fill each product's ``qty`` for missing months in the date range of all products."""
    monthly_sales = materialized_sales.select(*PRODUCT_MONTH_KEYS, "qty")
    return fill_missing_months(
        monthly_sales, PRODUCT_KEYS, {"qty": 0.0}, get_month_span(monthly_sales)
    )


def get_lowest_sales_months(monthly_sales: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` product-months with the lowest ``net_qty``, with their ranks."""
    lowest = get_top_n(
        monthly_sales.select(*PRODUCT_MONTH_KEYS, "net_qty"),
        ["net_qty", "periodo", "codigo"],
        n,
    )
    return lowest.select(*PRODUCT_MONTH_KEYS, "rank_no", "net_qty")


def compute_quantity_histograms(
    monthly_sales: DataFrame, group_col: str, scope: str
) -> DataFrame:
    """Compute ``qty`` histograms per group (under ``scope``) and overall ('all', empty group)."""
    scopes = create_map(lit("all"), lit(""), lit(scope), col(group_col).cast("string"))
    scoped = monthly_sales.select(
        explode(scopes).alias("scope", group_col), "qty"
    ).dropna()
    return histogram(scoped, ["scope", group_col], "qty", BIN_WIDTH)


def aggregate_net_sales(bookings: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the booking count, signed ``net_qty`` and its absolute value ``qty`` per key."""
    sums = bookings.groupBy(keys).agg(
        count("*").alias("n_rows"), total("venda").alias("net_qty")
    )
    return sums.withColumn("qty", F.abs("net_qty"))
