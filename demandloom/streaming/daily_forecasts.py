"""Maintain a moving-average forecast for each series as daily demand arrives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, desc

from demandloom.operators.baselines import (
    MOVING_AVERAGE_WINDOW,
    classify_history_length,
    moving_average,
)
from demandloom.operators.ordering import get_top_n_per_group
from demandloom.plans.daily.demand import (
    HORIZON_DAYS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    filter_valid_demand,
)
from demandloom.sources.keyed_table import KeyedTable
from demandloom.sources.outputs import OutputStore
from demandloom.sources.storage import materialize
from demandloom.streaming.arrivals import FileStreamSource

_LATEST_DAYS_SCHEMA = "unique_id string, rank_no int, ds date, y double, n_days bigint"
_FORECASTS_SCHEMA = (
    "unique_id string, step int, ds date, y_pred double, n_days bigint, segment string"
)


def stream_moving_average_forecast(
    spark: SparkSession, arrivals: FileStreamSource, output_dir: str | None = None
) -> DataFrame:
    """Maintain each series' seven-day forecast and history-length segment, and return the table.

    Daily sums are kept in Spark's state store, so late rows are added to the correct day. Only the
    series affected by a batch are reforecast, and their full history is never reread.
    """
    outputs = OutputStore(spark, output_dir)
    # In a stream, current_timestamp() is the batch timestamp and is stable across replays.
    # A day is therefore new if all its rows have the same arrival timestamp.
    daily_sums = (
        filter_valid_demand(arrivals.read(spark, "daily_demand"))
        .withColumn("_arrived", current_timestamp())
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            F.sum("y").alias("y"),
            (F.min("_arrived") == F.max("_arrived")).alias("is_new"),
        )
    )
    location = outputs.location("latest_days")
    forecasts = forecast_table(outputs)
    latest_days_table = KeyedTable(
        spark,
        location,
        _LATEST_DAYS_SCHEMA,
        [*SERIES_KEYS, "rank_no"],
        bucket_by=SERIES_KEYS,
    )
    arrivals.run(
        daily_sums,
        partial(_update_forecasts, latest_days_table, forecasts),
        outputs,
        "current_forecasts",
    )
    return forecasts.read()


def forecast_table(outputs: OutputStore) -> KeyedTable:
    """Return the forecast table maintained by the stream. Rows are upserted by series and step."""
    location = outputs.location("current_forecasts")
    return KeyedTable(
        outputs.spark, location, _FORECASTS_SCHEMA, [*SERIES_KEYS, "step"]
    )


def _update_forecasts(
    table: KeyedTable, forecasts: KeyedTable, changed_days: DataFrame, batch: int
) -> None:
    """Merge updated daily sums into each series' latest days and day count, then reforecast."""
    changes = materialize(changed_days)
    existing_days = table.read(
        before=batch, matching=changes.select(*SERIES_KEYS).distinct()
    )

    previous_counts = existing_days.filter(col("rank_no") == 1).select(
        *SERIES_KEYS, "n_days"
    )
    increments = changes.select(*SERIES_KEYS, col("is_new").cast("long"))
    day_counts = (
        previous_counts.union(increments)
        .groupBy(*SERIES_KEYS)
        .agg(F.sum("n_days").alias("n_days"))
    )

    def get_latest_days(df: DataFrame) -> DataFrame:
        return get_top_n_per_group(
            df.select(*SERIES_DAY_KEYS, "y"),
            SERIES_KEYS,
            [desc("ds")],
            MOVING_AVERAGE_WINDOW,
        )

    latest_changes = get_latest_days(changes)
    unchanged_days = existing_days.join(latest_changes, SERIES_DAY_KEYS, "anti").select(
        latest_changes.columns
    )
    latest_days = table.upsert(
        get_latest_days(unchanged_days.union(latest_changes)).join(
            day_counts, SERIES_KEYS
        ),
        batch,
    )
    forecast_df = moving_average(latest_days, [*SERIES_KEYS, "n_days"], HORIZON_DAYS)
    forecasts.upsert(
        forecast_df.withColumn("segment", classify_history_length("n_days")), batch
    )
