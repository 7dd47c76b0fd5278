"""Enrich branch sales with the official town, town-level farm credit and state-level crop prices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    struct,
    when,
)

from demandloom.functions.dates import format_date
from demandloom.functions.numbers import total
from demandloom.operators.joins import (
    FACT_COUNT_COLUMN,
    can_broadcast,
    join_monthly_lookup,
    lookup_join,
    assert_unique_keys,
    join_with_packed_strings,
)
from demandloom.plans import job, query
from demandloom.plans.regional import credit
from demandloom.plans.regional.credit import CREDIT_COLUMNS, TOWN_MONTH_KEYS
from demandloom.plans.regional.credit_store import CreditStore
from demandloom.plans.regional.crops import CROPS, PRICE_COLUMNS, state_month_prices
from demandloom.plans.regional.sales import with_month
from demandloom.plans.regional.towns import (
    OFFICIAL_COLUMNS,
    resolve_spellings,
    resolve_towns,
    get_town_codes,
)
from demandloom.session import run_concurrently
from demandloom.sources.outputs import OutputStore
from demandloom.sources.storage import materialize
from demandloom.sources.tables import read_table

COVARIATES = (*CREDIT_COLUMNS, *PRICE_COLUMNS)
_TOWN_COLUMNS = ("nome_correto", *OFFICIAL_COLUMNS)
_STATE_MONTH_KEYS = ["uf_oficial", "periodo"]
_ARRAY_COLUMNS = {name: f"_all_{name}" for name in ("periodo", *CREDIT_COLUMNS)}


@dataclass(frozen=True)
class EnrichmentLookups:
    """Materialized lookup tables for enrichment, each validated to have unique join keys."""

    towns: DataFrame
    prices: DataFrame
    credit: DataFrame
    towns_with_credit: DataFrame | None = None

    def combined(self) -> EnrichmentLookups:
        """Return the lookups prepared for reuse across multiple sales tables.

        If the credit table is too large to broadcast, it is denormalized into the town lookup as
        monthly arrays, whose length is bounded by the date range. A single join on the town
        spelling then adds both town and credit columns.
        """
        if self.towns_with_credit is not None or can_broadcast(self.credit):
            return self
        monthly_records = collect_list(struct(*_ARRAY_COLUMNS))
        credit_by_town = self.credit.groupBy("cod_ibge").agg(
            *[
                monthly_records[name].alias(array_name)
                for name, array_name in _ARRAY_COLUMNS.items()
            ]
        )
        towns = lookup_join(
            self.towns.select("xmun", *_TOWN_COLUMNS), credit_by_town, ["cod_ibge"]
        )
        return replace(self, towns_with_credit=materialize(towns))

    def attach(self, df: DataFrame) -> DataFrame:
        """Join town, price and credit columns onto a DataFrame with ``xmun`` and ``periodo``."""
        if (towns := self.combined().towns_with_credit) is None:
            joined = _with_town_and_prices(df, self.towns, self.prices)
            return joined.join(
                broadcast(self.credit.drop("n_records")), TOWN_MONTH_KEYS, "left"
            )
        join_towns = partial(lookup_join, lookup=towns, keys=["xmun"], hashed=True)
        month_index = (
            array_position(_ARRAY_COLUMNS["periodo"], col("periodo")).cast("int") - 1
        )
        joined = join_with_packed_strings(df, ["xmun"], join_towns).withColumns(
            {name: get(_ARRAY_COLUMNS[name], month_index) for name in CREDIT_COLUMNS}
        )
        return lookup_join(
            joined.drop(*_ARRAY_COLUMNS.values()), self.prices, _STATE_MONTH_KEYS
        )

    def enrich(self, sales: DataFrame) -> DataFrame:
        """Convert raw sales to the enriched table's schema without dropping or duplicating rows.

        The sales are shuffled at most once. To ensure this when even the prices are too large to
        broadcast, the lookups are first joined for the (spelling, month) pairs in the sales.
        """
        dated_sales = with_month(sales)
        if can_broadcast(self.prices):
            enriched = self.attach(dated_sales)
        else:
            key_counts = materialize(
                dated_sales.groupBy("xmun", "periodo").agg(
                    count("*").alias(FACT_COUNT_COLUMN)
                )
            )
            enriched = join_monthly_lookup(dated_sales, self.attach(key_counts), "xmun")
        month_columns = ["periodo", format_date("periodo").alias("data_texto")]
        return enriched.select(
            *sales.columns, *_TOWN_COLUMNS, *month_columns, *COVARIATES
        )


@job
def regional_enrichment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    credit_store: str | None = None,
) -> DataFrame:
    """Enrich every sale with town, farm credit and crop prices, and write the table.

    Credit is read from the recorded API responses in the input, or from the ``credit_store``
    folder populated by ``fetch_credit``. Unresolved town names and towns without credit are
    reported.
    """
    outputs = OutputStore(spark, output_dir)
    store = CreditStore(spark, credit_store) if credit_store else None
    towns, prices, responses = run_concurrently(
        spark,
        lambda: build_town_lookup(resolve_towns(spark, input_dir)),
        lambda: build_price_lookup(spark, input_dir),
        lambda: None if store else credit.read_responses(spark, input_dir),
    )
    if store:
        monthly_credit, outcomes = store.credit(get_town_codes(towns)), store.outcomes(
            get_town_codes(towns)
        )
    else:
        page_chains = credit.build_town_page_chains(
            get_town_codes(towns), responses.links
        )
        monthly_credit, outcomes = credit.aggregate_fetched_credit(
            responses.pages, page_chains
        ), credit.outcomes(page_chains)
    lookups = EnrichmentLookups(towns, prices, credit_lookup(monthly_credit))
    unresolved = towns.filter(col("status") != "matched").drop(*OFFICIAL_COLUMNS)
    sales = read_table(spark, input_dir, "branch_sales")
    enriched, _, _ = run_concurrently(
        spark,
        lambda: outputs.table("enriched_sales", lookups.enrich(sales)),
        lambda: outputs.report("unresolved_towns", unresolved),
        lambda: outputs.report(
            "towns_without_credit", credit.towns_without_credit(outcomes)
        ),
    )
    return enriched


@query
def enrichment_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the sales matched to a town, farm credit and each crop price, by month."""
    return compute_enrichment_coverage(
        aggregate_and_enrich_sales(
            spark, input_dir, read_table(spark, input_dir, "branch_sales")
        )
    )


def aggregate_and_enrich_sales(
    spark: SparkSession,
    input_dir: str,
    sales: DataFrame,
    keys: Sequence[str] = (),
    with_credit: bool = True,
) -> DataFrame:
    """Aggregate sales with a valid month by ``keys``, town spelling and month, then enrich them.

    All sales in a group share the same town, credit and prices, so summaries need only one scan of
    the sales and no row-level join. ``n_sales`` is each group's row count and ``qcom`` its total
    quantity.
    """
    aggregated = (
        with_month(sales)
        .groupBy(*keys, "xmun", "periodo")
        .agg(count("*").alias("n_sales"), total("qcom").alias("qcom"))
    )

    def build_totals_and_towns() -> tuple[DataFrame, DataFrame]:
        totals = materialize(aggregated)
        towns = build_town_lookup(
            resolve_spellings(spark, input_dir, totals.select("xmun").distinct())
        )
        return totals.filter(col("periodo").isNotNull()), towns

    (totals, towns), prices, responses = run_concurrently(
        spark,
        build_totals_and_towns,
        lambda: build_price_lookup(spark, input_dir),
        lambda: credit.read_responses(spark, input_dir) if with_credit else None,
    )
    if not with_credit:
        return _with_town_and_prices(totals, towns, prices)
    page_chains = credit.build_town_page_chains(get_town_codes(towns), responses.links)
    monthly_credit = credit_lookup(
        credit.aggregate_fetched_credit(responses.pages, page_chains)
    )
    return EnrichmentLookups(towns, prices, monthly_credit).attach(totals)


def compute_enrichment_coverage(enriched_totals: DataFrame) -> DataFrame:
    """Roll up enriched totals to monthly counts of all sales and of town, credit and price matches."""

    def count_matched_sales(column: str) -> Column:
        return F.sum(when(col(column).isNotNull(), col("n_sales")).otherwise(0))

    return enriched_totals.groupBy("periodo").agg(
        F.sum("n_sales").alias("n_rows"),
        count_matched_sales("cod_ibge").alias("n_with_town"),
        count_distinct("cod_ibge").alias("n_towns"),
        count_matched_sales("vl_custeio").alias("n_with_credit"),
        *[
            count_matched_sales(price).alias(f"n_with_{crop}")
            for crop, price in zip(CROPS, PRICE_COLUMNS)
        ],
    )


def build_town_lookup(resolved: DataFrame) -> DataFrame:
    """Validate that the resolved town spellings are unique, and materialize them."""
    return materialize(assert_unique_keys(resolved, ["xmun"]))


def build_price_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Materialize the crop price lookup, validating one row per state and month."""
    prices = state_month_prices(spark, input_dir).withColumnRenamed("uf", "uf_oficial")
    return materialize(assert_unique_keys(prices, _STATE_MONTH_KEYS))


def credit_lookup(monthly: DataFrame) -> DataFrame:
    """Materialize the credit lookup, validating one row per town and month."""
    return materialize(assert_unique_keys(monthly, TOWN_MONTH_KEYS))


def _with_town_and_prices(
    df: DataFrame, towns: DataFrame, prices: DataFrame
) -> DataFrame:
    joined = lookup_join(
        df, towns.select("xmun", *_TOWN_COLUMNS), ["xmun"], hashed=True
    )
    return lookup_join(joined, prices, _STATE_MONTH_KEYS)
