"""Three-month forecasts with lagged economic drivers for product families and pattern clusters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, count, lit, when, year

from demandloom.functions.dates import (
    MAX_MONTHS,
    is_valid_year,
    month_floor,
    month_diff,
)
from demandloom.functions.numbers import finite, total, has_variation
from demandloom.functions.reshape import pivot_aggregates
from demandloom.operators.allocation import SHARE_LOOKBACK_MONTHS, allocate_forecasts
from demandloom.operators.frames import create_literal_df, to_local_relation
from demandloom.operators.granger import build_driver_lists
from demandloom.operators.profiles import get_numeric_columns
from demandloom.operators.sarimax import sarimax_forecast
from demandloom.operators.series import MonthSpan, fill_missing_months, get_month_span
from demandloom.plans import job
from demandloom.plans.economy.aligned import align_with_indicators
from demandloom.plans.economy.families import read_aligned_families
from demandloom.plans.economy.indicators import INDICATORS
from demandloom.plans.economy.panel import write_panel
from demandloom.plans.products.forecasts import HORIZON_MONTHS, report_fit_issues
from demandloom.plans.products.sales import PRODUCT_MONTH_KEYS
from demandloom.plans.products.segments import (
    N_CLUSTERS,
    cluster_by_pattern,
    export_clusters,
)
from demandloom.session import run_concurrently
from demandloom.sources.outputs import OutputStore
from demandloom.sources.storage import materialize

_CLUSTER_KEYS = ["cluster_id"]
_DRIVERS_SCHEMA = (
    "cluster_id int, indicator string, rank_no int, best_lag int, p_min double"
)


@job
def family_sarimax_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each family three months ahead using SARIMAX with its lagged drivers."""
    outputs = OutputStore(spark, output_dir)
    families = read_aligned_families(spark, input_dir)
    forecast = outputs.table("family_forecasts", families.forecast(families.drivers()))
    report_fit_issues(forecast, "familia", "families", outputs)
    return forecast.drop("step", "converged")


@job
def cluster_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    panel_table: str | None = None,
) -> DataFrame:
    """Run the monthly pipeline: cluster products, select drivers, forecast, allocate to products.

    Clusters, drivers and the cluster- and product-level forecasts are also exported as CSV. If
    ``panel_table`` is given, it is the only input read (see ``forecast_panel``). Otherwise,
    ``macro_panel`` is built first.
    """
    if panel_table:
        return forecast_panel(spark, panel_table, output_dir).drop(
            "candidates", "n_months"
        )
    outputs = OutputStore(spark, output_dir)
    panel, monthly_indicators = write_panel(spark, input_dir, outputs)
    product_months = panel.select(*PRODUCT_MONTH_KEYS, col("venda").alias("qty"))
    result = _forecast_products(
        product_months, monthly_indicators, dict(zip(INDICATORS, INDICATORS)), outputs
    )
    return result.drop("candidates", "n_months")


def forecast_panel(
    spark: SparkSession, panel_table: str, output_dir: str | None = None
) -> DataFrame:
    """Run the monthly forecast on a custom Parquet table of ``codigo``, ``periodo`` and ``venda``.

    Every other numeric column is a candidate driver, aggregated to the monthly mean of its finite
    values. The result includes the ``candidates`` and ``n_months``, the number of months in which
    all candidates have a value after gap filling. Rows with a null product code or an invalid
    month are dropped.
    """
    panel = spark.read.parquet(str(panel_table))
    candidates = sorted(get_numeric_columns(panel, without=("codigo", "venda")))
    # Aliases preserve the candidates' sort order and avoid special characters and name collisions.
    alias_to_name = {f"x{index:06}": name for index, name in enumerate(candidates)}
    candidate_columns = [
        _quoted_column(name).cast("double").alias(alias)
        for alias, name in alias_to_name.items()
    ]
    cleaned_panel = panel.select(
        "codigo", month_floor("periodo").alias("periodo"), "venda", *candidate_columns
    )
    cleaned_panel = cleaned_panel.filter(
        col("codigo").isNotNull() & is_valid_year(year("periodo"))
    )
    monthly_means = cleaned_panel.groupBy("periodo").agg(
        count("*"), *map(_monthly_mean, alias_to_name)
    )
    product_months, monthly_indicators = run_concurrently(
        spark,
        lambda: materialize(
            cleaned_panel.groupBy(*PRODUCT_MONTH_KEYS).agg(total("venda").alias("qty"))
        ),
        lambda: to_local_relation(monthly_means, MAX_MONTHS),
    )
    return _forecast_products(
        product_months,
        monthly_indicators,
        alias_to_name,
        OutputStore(spark, output_dir),
    )


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _monthly_mean(name: str) -> Column:
    """Average the finite values, avoiding floating-point error when they are all equal."""
    values = finite(name)
    return when(has_variation(values), avg(values)).otherwise(F.min(values)).alias(name)


def _forecast_products(
    product_months: DataFrame,
    monthly_indicators: DataFrame,
    alias_to_name: Mapping[str, str],
    outputs: OutputStore,
) -> DataFrame:
    """Forecast by cluster, allocate the forecasts to products and write the outputs.

    ``alias_to_name`` maps the candidate columns in ``monthly_indicators`` to their output names.
    """
    clusters = cluster_by_pattern(product_months)
    cluster_ids = clusters.select("codigo", "cluster_id")
    monthly_sales = product_months.join(cluster_ids, "codigo").groupBy(
        "cluster_id", "periodo"
    )
    monthly_sales = to_local_relation(
        monthly_sales.agg(F.sum("qty").alias("qty")), N_CLUSTERS * MAX_MONTHS
    )
    span = get_month_span(monthly_sales)
    drivers, forecast = _forecast_clusters(
        monthly_sales, span, monthly_indicators, alias_to_name
    )

    recent_sales = product_months.filter(
        col("periodo") > add_months(span.end, -SHARE_LOOKBACK_MONTHS)
    )
    member_sales = cluster_ids.join(recent_sales, "codigo", "left")
    result = outputs.table(
        "cluster_forecast",
        allocate_forecasts(
            forecast, member_sales, "cluster_id", "codigo", span.end
        ).select(
            *PRODUCT_MONTH_KEYS,
            lit(sorted(alias_to_name.values()))
            .cast("array<string>")
            .alias("candidates"),
            "n_months",
            "cluster_id",
            "drivers",
            "share",
            col("y_pred").alias("cluster_qty"),
            col("member_qty").alias("product_qty"),
            "total_qty",
        ),
    )
    product_forecast = result.select(*PRODUCT_MONTH_KEYS, "product_qty").dropna()
    run_concurrently(
        outputs.spark,
        lambda: export_clusters(clusters, outputs),
        lambda: report_fit_issues(forecast, "cluster_id", "clusters", outputs),
        lambda: outputs.csv("cluster_drivers", drivers.coalesce(1)),
        lambda: outputs.csv(
            "forecast_by_cluster", _pivot_clusters(forecast), skip_empty=True
        ),
        lambda: outputs.csv("forecast_by_product", product_forecast, skip_empty=True),
    )
    return result


def _forecast_clusters(
    monthly_sales: DataFrame,
    span: MonthSpan,
    monthly_indicators: DataFrame,
    alias_to_name: Mapping[str, str],
) -> tuple[DataFrame, DataFrame]:
    """Return the selected drivers and the cluster forecasts joined to their driver lists.

    If no month has values for all candidates, forecast from the full sales history without drivers.
    """
    aligned_sales = (
        align_with_indicators(
            monthly_sales, "cluster_id", monthly_indicators, list(alias_to_name)
        )
        if alias_to_name
        else None
    )
    n_months = (
        aligned_sales.indicators.count()
        if aligned_sales
        else month_diff(span.start, span.end) + 1
    )
    if aligned_sales and n_months:
        drivers = to_local_relation(
            aligned_sales.drivers(), N_CLUSTERS * len(alias_to_name)
        )
        forecast = aligned_sales.forecast(drivers)
        drivers = drivers.replace(dict(alias_to_name), subset="indicator")
    else:
        drivers = create_literal_df(monthly_sales.sparkSession, [], _DRIVERS_SCHEMA)
        series = fill_missing_months(monthly_sales, _CLUSTER_KEYS, {"qty": 0.0}, span)
        forecast = sarimax_forecast(series, _CLUSTER_KEYS, HORIZON_MONTHS)
    driver_lists = build_driver_lists(
        monthly_sales.select(*_CLUSTER_KEYS).distinct(), drivers, _CLUSTER_KEYS
    )
    forecast = forecast.join(driver_lists, _CLUSTER_KEYS).withColumn(
        "n_months", lit(n_months)
    )
    return drivers, to_local_relation(forecast, N_CLUSTERS * HORIZON_MONTHS)


def _pivot_clusters(forecast: DataFrame) -> DataFrame:
    """Pivot the forecast to one row per month, with a column per cluster and a total."""
    cluster_ids = sorted({row.cluster_id for row in forecast.collect()})
    columns = pivot_aggregates(
        "cluster_id",
        "y_pred",
        {f"cluster_{cluster_id}": cluster_id for cluster_id in cluster_ids},
        F.sum,
    )
    pivoted = forecast.groupBy("periodo").agg(
        *columns, F.sum("y_pred").alias("total_qty")
    )
    return pivoted.orderBy("periodo").limit(HORIZON_MONTHS)
