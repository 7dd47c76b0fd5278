"""Sales series restricted to months with complete indicator data, used as input to lag tests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from demandloom.operators.granger import (
    granger_tests,
    screen_indicators,
    select_drivers,
)
from demandloom.operators.lag_models import build_lagged_regressors
from demandloom.operators.sarimax import sarimax_forecast
from demandloom.operators.series import MonthSpan, fill_missing_months, get_month_span
from demandloom.plans.economy.indicators import (
    INDICATORS,
    get_complete_indicators,
    read_monthly_indicators,
)
from demandloom.plans.products.forecasts import HORIZON_MONTHS
from demandloom.session import run_concurrently
from demandloom.sources.storage import materialize

SCREENING_LAGS = 4
TESTED_LAGS = 8


@dataclass(frozen=True)
class AlignedSales:
    """Gap-filled ``series`` for each key in ``members``, and ``indicators`` for the same months."""

    keys: list[str]
    members: DataFrame
    series: DataFrame
    indicators: DataFrame

    def frame(self) -> DataFrame:
        """Join the series to the indicators by month, adding one column per indicator."""
        joined = self.series.join(broadcast(self.indicators), "periodo")
        return joined.select(*self.keys, "periodo", "qty", *self.indicators.columns[1:])

    def tests(self, max_lag: int = TESTED_LAGS) -> DataFrame:
        """Run the Granger F and chi-squared tests for each series, indicator and lag."""
        return granger_tests(self.series, self.keys, self.indicators, max_lag)

    def screened(self) -> DataFrame:
        """Return each series' ``predictors``: the indicators that pass a lenient Granger screen."""
        return screen_indicators(self.tests(SCREENING_LAGS), self.keys, SCREENING_LAGS)

    def drivers(self) -> DataFrame:
        """Select the leading indicators and their best lags for each series."""
        return select_drivers(self.series, self.keys, self.indicators)

    def regressors(self, drivers: DataFrame) -> DataFrame:
        """Build lagged regressors from the drivers, extended over the forecast horizon."""
        return build_lagged_regressors(
            drivers, self.keys, self.indicators, HORIZON_MONTHS
        )

    def forecast(self, drivers: DataFrame) -> DataFrame:
        """Forecast each series three months ahead using SARIMAX with its drivers as regressors."""
        return sarimax_forecast(
            self.series, self.keys, HORIZON_MONTHS, self.regressors(drivers)
        )


def align_with_indicators(
    monthly_sales: DataFrame,
    key: str,
    monthly_indicators: DataFrame,
    indicator_names: Sequence[str] = INDICATORS,
) -> AlignedSales:
    """Align materialized monthly sales (one row per key and month) with the given indicators.

    Rows with a null key are excluded from the series but still count toward the sales date range.
    """
    indicators = get_complete_indicators(
        monthly_indicators, get_month_span(monthly_sales), indicator_names
    )
    months = [row.periodo for row in indicators.select("periodo").collect()]
    span = MonthSpan(min(months, default=None), max(months, default=None))
    valid_sales = monthly_sales.select(key, "periodo", "qty").filter(
        col(key).isNotNull()
    )
    series = fill_missing_months(valid_sales, [key], {"qty": 0.0}, span)
    return AlignedSales([key], valid_sales.select(key).distinct(), series, indicators)


def read_aligned_sales(
    spark: SparkSession, input_dir: str, product_months: DataFrame, key: str
) -> AlignedSales:
    """Sum monthly product sales by ``key`` and align them with the indicators in ``input_dir``."""
    monthly_sales, monthly_indicators = run_concurrently(
        spark,
        lambda: materialize(
            product_months.groupBy(key, "periodo").agg(F.sum("qty").alias("qty"))
        ),
        lambda: read_monthly_indicators(spark, input_dir),
    )
    return align_with_indicators(monthly_sales, key, monthly_indicators)
