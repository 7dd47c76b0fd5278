"""Ingest and incrementally merge bookings from sales workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from demandloom.operators.frames import repartition_by_size
from demandloom.operators.joins import lookup_join
from demandloom.plans import job
from demandloom.plans.products.sales import (
    PRODUCT_MONTH_KEYS,
    PRODUCT_MONTH_SCHEMA,
    aggregate_net_sales,
    filter_valid_bookings,
)
from demandloom.sources.keyed_table import KeyedTable, stored_versions, version_location
from demandloom.sources.outputs import OutputStore, write_table
from demandloom.sources.storage import materialize
from demandloom.sources.tables import SCHEMAS, read_table
from demandloom.sources.workbooks import (
    get_file_statuses,
    get_sheet_rows,
    unpack_workbooks,
)

_BOOKINGS_SCHEMA = SCHEMAS["product_sales"]
_DELIVERY_SCHEMA = f"file_name string, row_no int, {_BOOKINGS_SCHEMA}, problem string"


@job
def sales_workbook_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load sales workbooks into one typed table and report unreadable files with a reason."""
    outputs = OutputStore(spark, output_dir)
    files = read_table(spark, input_dir, "sales_workbooks")
    unpacked = materialize(unpack_workbooks(files, _BOOKINGS_SCHEMA))
    outputs.report("rejected_workbooks", get_file_statuses(unpacked).dropna())
    return outputs.table("workbook_bookings", get_sheet_rows(unpacked))


@job
def panel_merge_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each new workbook into the stored product-month table exactly once.

    The first run initializes the table from ``product_sales``. Later runs with the same output
    directory upsert only the product-months affected by new files.
    """
    outputs = OutputStore(spark, output_dir)
    table = get_merged_table(outputs)
    if not table.versions():
        initial = _aggregate_bookings(read_table(spark, input_dir, "product_sales"))
        table.upsert(initial.withColumn("change_kind", lit("unchanged")), version=0)
    return merge_workbooks(read_table(spark, input_dir, "sales_workbooks"), outputs)


def get_merged_table(outputs: OutputStore) -> KeyedTable:
    """Return the target product-month table for workbook merges."""
    schema = f"{PRODUCT_MONTH_SCHEMA}, change_kind string"
    return KeyedTable(
        outputs.spark, outputs.location("merged_months"), schema, PRODUCT_MONTH_KEYS
    )


def merge_workbooks(files: DataFrame, outputs: OutputStore) -> DataFrame:
    """Merge files that have not been merged yet and return the updated table.

    Each batch's file names and bookings are written together as the next version of a write-ahead
    log. All unapplied versions are then upserted, so the next run recovers an interrupted merge.
    A rejected file can be resubmitted under the same name.
    """
    spark = outputs.spark
    table = get_merged_table(outputs)
    log_dir = outputs.location("deliveries")

    def read_batches(*versions: int) -> DataFrame:
        paths = [version_location(log_dir, version) for version in versions]
        return spark.read.schema(_DELIVERY_SCHEMA).parquet(*paths)

    logged_versions = stored_versions(spark, log_dir)
    ingested_files = get_file_statuses(read_batches(*logged_versions)).filter(
        col("problem").isNull()
    )
    new_files = (
        lookup_join(files, ingested_files, ["file_name"], "anti")
        if logged_versions
        else files
    )
    next_location = version_location(log_dir, max(logged_versions, default=0) + 1)
    batch = write_table(unpack_workbooks(new_files, _BOOKINGS_SCHEMA), next_location)
    outputs.report("rejected_workbooks", get_file_statuses(batch).dropna())

    last_applied_version = max(table.versions(), default=0)
    for version in [
        v for v in stored_versions(spark, log_dir) if v > last_applied_version
    ]:
        incoming = materialize(
            _aggregate_bookings(get_sheet_rows(read_batches(version)))
        )
        existing = table.read(
            before=version, matching=incoming.select(*PRODUCT_MONTH_KEYS)
        )
        table.upsert(_merge_totals(materialize(existing), incoming), version)
    return table.read()


def _aggregate_bookings(bookings: DataFrame) -> DataFrame:
    return aggregate_net_sales(
        repartition_by_size(filter_valid_bookings(bookings), PRODUCT_MONTH_KEYS),
        PRODUCT_MONTH_KEYS,
    )


def _merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    key_exists = count_if(col("change_kind") != "inserted") > 0
    return (
        repartition_by_size(
            existing.unionByName(incoming, allowMissingColumns=True), PRODUCT_MONTH_KEYS
        )
        .groupBy(*PRODUCT_MONTH_KEYS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("net_qty").alias("net_qty"),
            F.abs(F.sum("net_qty")).alias("qty"),
            when(key_exists, "updated").otherwise("inserted").alias("change_kind"),
        )
    )
