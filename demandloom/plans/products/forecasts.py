"""Three-month product forecasts from sales history only: bottom-up or by top-down allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col

from demandloom.operators.allocation import allocate_forecasts
from demandloom.operators.baselines import seasonal_naive_forecasts
from demandloom.operators.frames import union_with_label
from demandloom.operators.sarimax import sarimax_forecast
from demandloom.operators.scoring import compute_forecast_errors
from demandloom.operators.seasonality import MIN_POSITIVE_MONTHS
from demandloom.operators.series import (
    filter_eligible_series,
    fill_missing_months,
    get_month_span,
)
from demandloom.plans import job, query
from demandloom.plans.products.sales import (
    PRODUCT_KEYS,
    PRODUCT_MONTH_KEYS,
    fill_global_span,
    read_family_months,
    materialize_product_months,
)
from demandloom.session import run_concurrently
from demandloom.sources.outputs import OutputStore
from demandloom.sources.storage import materialize

HORIZON_MONTHS = 3


@job
def product_sarima_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a SARIMA model to each product and forecast the next three months.

    Products that cannot be fitted get a seasonal naive forecast with status 'fallback' and are
    reported. Fits that do not converge are also reported.
    """
    outputs = OutputStore(spark, output_dir)
    series = fill_global_span(materialize_product_months(spark, input_dir))
    forecast = sarimax_forecast(series, PRODUCT_KEYS, HORIZON_MONTHS).drop("n_drivers")
    stored = outputs.table(
        "product_forecasts", forecast.replace("no_drivers", "fitted", "status")
    )
    report_fit_issues(stored, "codigo", "products", outputs)
    return stored.drop("converged")


@query
def product_forecast_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest SARIMA against a seasonal naive baseline, holding out the last three months.

    Products with fewer than six months of positive sales in the training period are excluded.
    """
    monthly_sales = materialize_product_months(spark, input_dir)
    span = get_month_span(monthly_sales)
    panel = fill_missing_months(monthly_sales, PRODUCT_KEYS, {"qty": 0.0}, span)
    origin = add_months(span.end, -HORIZON_MONTHS)
    history = panel.filter(col("periodo") <= origin)
    training = filter_eligible_series(
        history, PRODUCT_KEYS, col("qty") > 0, MIN_POSITIVE_MONTHS
    )
    forecasts = {
        "sarima": sarimax_forecast(training, PRODUCT_KEYS, HORIZON_MONTHS),
        "last_year": seasonal_naive_forecasts(
            training, PRODUCT_KEYS, origin, HORIZON_MONTHS
        ),
    }
    with_actuals = union_with_label(forecasts, "model").join(panel, PRODUCT_MONTH_KEYS)
    errors = compute_forecast_errors(
        with_actuals, ["model", "periodo"], PRODUCT_KEYS, actual="qty"
    )
    return errors.select("model", "periodo", col("n_series").alias("n_products"), "mae")


@job
def top_down_allocation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate each family's seasonal naive forecast to its products by recent sales share.

    Families with no sales in the last six months have no shares and produce no rows, but are
    still included in ``total_qty``.
    """
    monthly_sales = read_family_months(spark, input_dir, how="left")
    monthly_sales = materialize(
        monthly_sales.select(*PRODUCT_MONTH_KEYS, "familia", "qty")
    )
    last_month = get_month_span(monthly_sales).end
    family_sales = monthly_sales.dropna()
    forecast = materialize(
        seasonal_naive_forecasts(family_sales, ["familia"], last_month, HORIZON_MONTHS)
    )
    allocated = (
        allocate_forecasts(forecast, family_sales, "familia", "codigo", last_month)
        .withColumnsRenamed({"y_pred": "family_qty", "member_qty": "product_qty"})
        .select(
            *PRODUCT_MONTH_KEYS,
            "familia",
            "share",
            "family_qty",
            "product_qty",
            "total_qty",
        )
        .filter(col("product_qty").isNotNull())
    )
    outputs = OutputStore(spark, output_dir)
    stored = outputs.table("allocation", allocated)
    outputs.csv("allocated_products", stored, skip_empty=True)
    return stored


def report_fit_issues(
    forecast: DataFrame, key: str, report_suffix: str, outputs: OutputStore
) -> None:
    """Report the series that only repeat last year, and those whose fit has not converged."""
    series = forecast.filter(col("step") == 1)
    unfitted = series.filter(col("status") == "fallback").select(key)
    unconverged = series.filter(~col("converged")).select(key)
    run_concurrently(
        outputs.spark,
        lambda: outputs.report(f"unfitted_{report_suffix}", unfitted),
        lambda: outputs.report(f"unconverged_{report_suffix}", unconverged),
    )
