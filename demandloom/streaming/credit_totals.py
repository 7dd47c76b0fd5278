"""Maintain credit totals per town and month as newer API responses supersede older ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from demandloom.plans.regional.credit import (
    CREDIT_COLUMNS,
    TOWN_MONTH_KEYS,
    aggregate_credit,
    materialize_pages,
    unreadable,
)
from demandloom.session import run_concurrently
from demandloom.sources.keyed_table import KeyedTable, version_location
from demandloom.sources.outputs import OutputStore
from demandloom.sources.storage import materialize
from demandloom.streaming.arrivals import FileStreamSource

_TOTALS_SCHEMA = "cod_ibge string, periodo date, n_records bigint, vl_custeio double, area_custeio double"
_MEASURES = ("n_records", *CREDIT_COLUMNS)
_EMPTY_CONDITION = "n_records = 0"


def stream_monthly_credit(
    spark: SparkSession, arrivals: FileStreamSource, output_dir: str | None = None
) -> DataFrame:
    """Update credit totals per town and month as responses arrive, and return the table.

    For each URL, the response with the highest ID retracts the records of all others, even if it is
    itself unreadable. Unreadable responses are reported.
    """
    outputs = OutputStore(spark, output_dir)
    responses = arrivals.read(spark, "credit_pages")
    arrivals.run(
        responses, _CreditTotalsState(outputs).apply, outputs, "current_credit"
    )
    return get_credit_table(outputs).read()


def get_credit_table(outputs: OutputStore) -> KeyedTable:
    """Return the credit totals table maintained by the stream."""
    return KeyedTable(
        outputs.spark,
        outputs.location("current_credit"),
        _TOTALS_SCHEMA,
        TOWN_MONTH_KEYS,
    )


class _CreditTotalsState:
    """State tables for the latest response per URL, per-response subtotals and overall totals.

    Subtotals are stored twice so that a batch can look them up by response and by town-month.
    """

    def __init__(self, outputs: OutputStore):
        def get_subtotals_table(name: str, bucket_by: list[str]) -> KeyedTable:
            schema_and_keys = f"response_id bigint, {_TOTALS_SCHEMA}", [
                "response_id",
                *TOWN_MONTH_KEYS,
            ]
            return KeyedTable(
                outputs.spark,
                outputs.location(name),
                *schema_and_keys,
                bucket_by=bucket_by,
            )

        responses_path = outputs.location("current_answers")
        self.outputs = outputs
        self.totals = get_credit_table(outputs)
        self.counting = KeyedTable(
            outputs.spark, responses_path, "url string, response_id long", ["url"]
        )
        self.by_answer = get_subtotals_table("credit_by_answer", ["response_id"])
        self.by_month = get_subtotals_table("credit_by_town_month", TOWN_MONTH_KEYS)

    def apply(self, responses: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of responses into the state, reading only the affected rows.

        Totals are recomputed from subtotals rather than adjusted by subtraction, to avoid drift.
        Only table versions from before this batch are read, so replaying it is idempotent.
        """
        spark = self.outputs.spark
        parsed = materialize_pages(responses)
        incoming_ids = parsed.groupBy("url").agg(
            F.max("response_id").alias("response_id")
        )
        previous_ids = self.counting.read(batch_id, matching=parsed).toDF(
            "url", "_earlier"
        )
        is_newer = col("_earlier").isNull() | (col("response_id") > col("_earlier"))
        updated_ids = materialize(
            incoming_ids.join(previous_ids, "url", "left").filter(is_newer)
        )

        pages = parsed.join(updated_ids.select("response_id"), "response_id", "semi")
        retractions = self.by_answer.read(
            batch_id, updated_ids.select("_earlier").toDF("response_id")
        )
        retractions = retractions.withColumns({name: lit(0) for name in _MEASURES})
        changes = materialize(
            aggregate_credit(pages, also_by=["response_id"]).unionByName(retractions)
        )

        existing_subtotals = self.by_month.read(batch_id, matching=changes)
        subtotals = existing_subtotals.join(
            changes, self.by_month.keys, "anti"
        ).unionByName(changes)
        totals = subtotals.groupBy(*TOWN_MONTH_KEYS).agg(
            *[F.sum(name).alias(name) for name in _MEASURES]
        )
        report_path = version_location("unreadable_answers", batch_id)
        run_concurrently(
            spark,
            lambda: self.counting.upsert(updated_ids, batch_id),
            lambda: self.by_answer.upsert(
                changes, batch_id, delete_where=_EMPTY_CONDITION
            ),
            lambda: self.by_month.upsert(
                changes, batch_id, delete_where=_EMPTY_CONDITION
            ),
            lambda: self.totals.upsert(totals, batch_id, delete_where=_EMPTY_CONDITION),
            lambda: self.outputs.report(report_path, unreadable(pages)),
        )
