"""Streaming enrichment of branch sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from demandloom.operators.frames import create_literal_df
from demandloom.operators.joins import can_broadcast, lookup_join
from demandloom.plans.regional import credit
from demandloom.plans.regional.credit import CREDIT_COLUMNS, TOWN_MONTH_KEYS
from demandloom.plans.regional.enrichment import (
    EnrichmentLookups,
    credit_lookup,
    build_price_lookup,
    build_town_lookup,
)
from demandloom.plans.regional.towns import resolve_spellings, get_town_codes
from demandloom.session import run_concurrently
from demandloom.sources import paged_feed
from demandloom.sources.keyed_table import KeyedTable, stored_versions, version_location
from demandloom.sources.outputs import OutputStore, write_table
from demandloom.sources.storage import materialize, restore_archived_output
from demandloom.sources.tables import SCHEMAS, read_table
from demandloom.streaming.arrivals import FileStreamSource

_TOWN_KEY = ["cod_ibge"]


def stream_regional_enrichment(
    spark: SparkSession,
    arrivals: FileStreamSource,
    input_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Enrich streaming sales with town, credit and price data, and return the Parquet sink table.

    ``input_dir`` contains the town aliases, gazetteer, credit responses and prices. As in the batch
    job, a town's credit pages are included only once it has a sale. These pages may contain records
    for other towns, in which case the stored sales of those towns are backfilled.
    """
    outputs = OutputStore(spark, output_dir)
    table = _EnrichedSales(input_dir, outputs)
    arrivals.run(
        arrivals.read(spark, "branch_sales"), table.append, outputs, "arrived_sales"
    )
    return table.read().drop("version")


class _EnrichedSales:
    """Sink that enriches each micro-batch of sales and writes it to a Parquet table.

    The towns with sales are not known in advance, so the lookups cover every town alias.
    Credit from a town's own pages applies to all of its sales and is added to the lookups once.
    Only *foreign* credit, found on another town's pages, depends on which towns have sales so far.
    """

    def __init__(self, input_dir: str, outputs: OutputStore):
        spark = self.spark = outputs.spark
        self.folder = outputs.location("arrived_sales")
        selling_towns_path = outputs.location("selling_towns")
        self.selling = KeyedTable(
            spark, selling_towns_path, "cod_ibge string", _TOWN_KEY
        )
        spellings = (
            read_table(spark, input_dir, "town_aliases").select("xmun").distinct()
        )
        self.towns, self.prices, responses = run_concurrently(
            spark,
            lambda: build_town_lookup(resolve_spellings(spark, input_dir, spellings)),
            lambda: build_price_lookup(spark, input_dir),
            lambda: credit.read_responses(spark, input_dir),
        )
        page_chains = credit.build_town_page_chains(
            get_town_codes(self.towns), responses.links
        )
        pages = paged_feed.kept_pages(page_chains, "cod_ibge").withColumnRenamed(
            "cod_ibge", "_source"
        )
        page_credit = credit.aggregate_credit(responses.pages, also_by=["response_id"])
        credit_with_source = page_credit.join(pages, "response_id")
        credit_with_source = materialize(
            credit_with_source.select("_source", *TOWN_MONTH_KEYS, *CREDIT_COLUMNS)
        )
        is_same_town = col("_source") == col("cod_ibge")
        same_town_credit = _build_monthly_credit_lookup(
            credit_with_source.filter(is_same_town)
        )
        self.foreign, self.lookups = run_concurrently(
            spark,
            lambda: materialize(credit_with_source.filter(~is_same_town)),
            lambda: EnrichmentLookups(
                self.towns, self.prices, same_town_credit
            ).combined(),
        )
        empty_lookups = EnrichmentLookups(
            *[df.limit(0) for df in (self.towns, self.prices, same_town_credit)]
        )
        self.nothing = empty_lookups.enrich(
            create_literal_df(spark, [], SCHEMAS["branch_sales"])
        )

    def read(self) -> DataFrame:
        """Return the stored sales, with each row's batch ID in ``version``."""
        empty_df = self.nothing.withColumn("version", lit(0).cast("long"))
        if not stored_versions(self.spark, self.folder):
            return empty_df
        return self.spark.read.schema(empty_df.schema).parquet(self.folder)

    def append(self, sales: DataFrame, batch_id: int) -> None:
        """Enrich and write a micro-batch. Idempotent, as state comes only from earlier batches."""
        for missing_version in set(range(batch_id)) - set(
            stored_versions(self.spark, self.folder)
        ):
            restore_archived_output(
                self.spark, version_location(self.folder, missing_version)
            )
        matched_towns = self.towns.join(sales.select("xmun").distinct(), "xmun")
        batch_towns = materialize(get_town_codes(matched_towns))
        seen_towns = self.selling.read(before=batch_id)
        new_towns = self.selling.upsert(
            batch_towns.join(seen_towns, _TOWN_KEY, "anti"), batch_id
        )
        foreign_credit = materialize(
            self._foreign_credit_from(seen_towns.union(new_towns))
        )
        if foreign_credit.isEmpty():
            enriched = self.lookups.enrich(sales)
        else:
            updated_credit = _build_monthly_credit_lookup(
                self.lookups.credit.join(foreign_credit, TOWN_MONTH_KEYS, "semi").union(
                    foreign_credit
                )
            )
            late_credit = self._foreign_credit_from(new_towns).join(
                seen_towns, _TOWN_KEY, "semi"
            )
            changed_credit = materialize(
                updated_credit.join(late_credit, TOWN_MONTH_KEYS, "semi")
            )
            if not changed_credit.isEmpty():
                self._correct(changed_credit, batch_id)
            enriched = self._enrich_amended(sales, batch_towns, updated_credit)
        write_table(enriched, version_location(self.folder, batch_id))

    def _foreign_credit_from(self, source_towns: DataFrame) -> DataFrame:
        foreign_credit = self.foreign.join(
            source_towns.toDF("_source"), "_source", "semi"
        )
        return foreign_credit.select(*TOWN_MONTH_KEYS, *CREDIT_COLUMNS)

    def _enrich_amended(
        self, sales: DataFrame, batch_towns: DataFrame, updated_credit: DataFrame
    ) -> DataFrame:
        """Enrich sales using the updated credit totals.

        If the updates are too large to broadcast, rebuild the lookups to shuffle sales only once.
        """
        if can_broadcast(updated_credit):
            return _replace_credit(self.lookups.enrich(sales), updated_credit)
        monthly_credit = self.lookups.credit.join(
            updated_credit, TOWN_MONTH_KEYS, "anti"
        ).union(updated_credit)
        batch_credit = credit_lookup(
            monthly_credit.join(batch_towns, _TOWN_KEY, "semi")
        )
        return EnrichmentLookups(self.towns, self.prices, batch_credit).enrich(sales)

    def _correct(self, changed_credit: DataFrame, batch_id: int) -> None:
        """Rewrite earlier batches that contain a town-month whose credit has changed."""
        previous_sales = self.read().filter(col("version") < batch_id)
        affected_sales = lookup_join(
            previous_sales, changed_credit, TOWN_MONTH_KEYS, "semi"
        )
        for (version,) in affected_sales.select("version").distinct().collect():
            location = version_location(self.folder, version)
            stored_sales = self.spark.read.schema(self.nothing.schema).parquet(location)
            write_table(_replace_credit(stored_sales, changed_credit), location)


def _build_monthly_credit_lookup(records: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in CREDIT_COLUMNS]
    return credit_lookup(records.groupBy(TOWN_MONTH_KEYS).agg(*sum_exprs))


def _replace_credit(enriched: DataFrame, monthly_credit: DataFrame) -> DataFrame:
    """Overwrite the credit columns for the town-months in ``monthly_credit``."""
    updates = monthly_credit.withColumnsRenamed(
        {name: f"_{name}" for name in CREDIT_COLUMNS}
    )
    updated_sales = lookup_join(
        enriched, updates, TOWN_MONTH_KEYS, hashed=True
    ).withColumns({name: coalesce(f"_{name}", name) for name in CREDIT_COLUMNS})
    return updated_sales.select(enriched.columns)
