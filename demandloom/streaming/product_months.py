"""Incrementally update the product-month table from a stream of sales and late returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandloom.plans.products.sales import (
    PRODUCT_MONTH_KEYS,
    PRODUCT_MONTH_SCHEMA,
    aggregate_product_months,
)
from demandloom.sources.keyed_table import KeyedTable
from demandloom.sources.outputs import OutputStore
from demandloom.streaming.arrivals import FileStreamSource


def stream_product_month_sales(
    spark: SparkSession, arrivals: FileStreamSource, output_dir: str | None = None
) -> DataFrame:
    """Upsert net sales from the stream into the product-month table, and return that table.

    The signed sums are kept in Spark's state store, so a late return can offset a much older sale.
    """
    outputs = OutputStore(spark, output_dir)
    table = product_month_table(outputs)
    monthly_sales = aggregate_product_months(arrivals.read(spark, "product_sales"))
    arrivals.run(monthly_sales, table.upsert, outputs, "current_months")
    return table.read()


def product_month_table(outputs: OutputStore) -> KeyedTable:
    """Return the keyed table that the stream upserts into."""
    location = outputs.location("current_months")
    return KeyedTable(outputs.spark, location, PRODUCT_MONTH_SCHEMA, PRODUCT_MONTH_KEYS)
