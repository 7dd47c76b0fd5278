"""Fetch farm credit from a paginated API and aggregate it by town and month."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, replace

from demandloom.functions.dates import month_from_parts
from demandloom.functions.numbers import total
from demandloom.plans import query
from demandloom.plans.regional.towns import resolve_towns, get_town_codes
from demandloom.session import run_concurrently
from demandloom.sources import paged_feed
from demandloom.sources.outputs import OutputStore
from demandloom.sources.paged_feed import FetchSettings, Transport
from demandloom.sources.storage import materialize
from demandloom.sources.tables import read_table

# Spark config key and default value for the URL template of a town's first page.
FIRST_PAGE_URL_CONFIG_KEY = "spark.demandloom.credit.firstPage"
DEFAULT_FIRST_PAGE_URL = "https://credit.example/custeio?town={code}"

# Credit record schema. The API returns these field names without underscores.
RECORD_FIELDS = {
    "municipio": "string",
    "nome_produto": "string",
    "mes_emissao": "int",
    "ano_emissao": "int",
    "cd_programa": "string",
    "cd_sub_programa": "string",
    "cd_fonte_recurso": "string",
    "cd_tipo_seguro": "string",
    "cd_estado": "string",
    "vl_custeio": "double",
    "cd_produto": "string",
    "cod_cad_mu": "string",
    "atividade": "string",
    "cd_modalidade": "string",
    "cod_ibge": "string",
    "area_custeio": "double",
}
TOWN_MONTH_KEYS = ["cod_ibge", "periodo"]
CREDIT_COLUMNS = ("vl_custeio", "area_custeio")
_AGGREGATION_FIELDS = ("cod_ibge", "ano_emissao", "mes_emissao", *CREDIT_COLUMNS)


class ParsedResponses(NamedTuple):
    """All parsed ``pages`` and the ``links`` used to follow pagination."""

    pages: DataFrame
    links: DataFrame


@query
def credit_fetch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    live: FetchSettings | None = None,
    transport: Transport = paged_feed.http_transport,
) -> DataFrame:
    """Fetch all farm credit pages for each town with sales, skipping towns whose fetch fails.

    By default, replays the responses recorded in ``credit_pages`` with no network calls or delays.
    With ``live`` settings, calls the API and writes its responses with the same schema.
    Successful pages are stored unparsed, and towns with empty or failed fetches are reported.
    """
    outputs = OutputStore(spark, output_dir)
    towns = materialize(get_town_codes(resolve_towns(spark, input_dir)))
    if live:
        fetched = paged_feed.fetch_pages(
            with_first_page_url(towns), "cod_ibge", live, transport
        )
        response_log = outputs.table("credit_pages.parquet", fetched)
    else:
        response_log = read_table(spark, input_dir, "credit_pages")
    chains = build_town_page_chains(
        towns, paged_feed.materialize_page_links(paged_feed.parse_pages(response_log))
    )
    run_concurrently(
        spark,
        lambda: outputs.table(
            "kept_pages",
            paged_feed.filter_successful_responses(response_log, chains, "cod_ibge"),
        ),
        lambda: outputs.report(
            "towns_without_credit", towns_without_credit(outcomes(chains))
        ),
    )
    return outcomes(chains)


@query
def credit_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the latest response for each URL into typed records and report unreadable pages."""
    pages = materialize_pages(
        read_table(spark, input_dir, "credit_pages"), list(RECORD_FIELDS)
    )
    latest = paged_feed.get_latest_responses(pages)
    OutputStore(spark, output_dir).report("unreadable_pages", unreadable(latest))
    return paged_feed.explode_page_records(latest)


@query
def monthly_credit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the fetched farm credit and financed area by town and month."""
    towns, responses = run_concurrently(
        spark,
        lambda: materialize(get_town_codes(resolve_towns(spark, input_dir))),
        lambda: read_responses(spark, input_dir),
    )
    return aggregate_fetched_credit(
        responses.pages, build_town_page_chains(towns, responses.links)
    )


def materialize_pages(
    response_log: DataFrame, columns: Sequence[str] = _AGGREGATION_FIELDS
) -> DataFrame:
    """Parse the requested record fields from each response once and materialize the result."""
    fields = {name: RECORD_FIELDS[name] for name in columns}
    return materialize(paged_feed.parse_pages(response_log, fields))


def read_responses(spark: SparkSession, input_dir: str) -> ParsedResponses:
    """Read and parse the recorded API responses in the input directory."""
    pages = materialize_pages(read_table(spark, input_dir, "credit_pages"))
    return ParsedResponses(pages, paged_feed.materialize_page_links(pages))


def build_town_page_chains(towns: DataFrame, links: DataFrame) -> DataFrame:
    """Follow pagination links from each town's first page and return the pages reached."""
    return paged_feed.follow_links(with_first_page_url(towns), links, "cod_ibge")


def outcomes(chains: DataFrame) -> DataFrame:
    """Summarize each town's fetch ``status`` and its retained pages and records."""
    return paged_feed.summarize_chains(chains, "cod_ibge")


def towns_without_credit(town_outcomes: DataFrame) -> DataFrame:
    """Return the towns whose fetch status is 'empty' or 'failed'."""
    return town_outcomes.filter(col("status") != "ok").select("cod_ibge", "status")


def unreadable(pages: DataFrame) -> DataFrame:
    """Return error responses and responses whose body is not a complete JSON object."""
    return pages.filter(~col("readable")).select("response_id", "url", "http_status")


def aggregate_fetched_credit(pages: DataFrame, chains: DataFrame) -> DataFrame:
    """Compute monthly credit totals, excluding the pages of towns whose fetch failed."""
    return aggregate_credit(
        paged_feed.filter_successful_responses(pages, chains, "cod_ibge")
    )


def aggregate_credit(pages: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Count and sum the records in parsed pages, grouped by each record's town and issue month."""
    return (
        paged_feed.explode_page_records(pages)
        .withColumn("periodo", month_from_parts("ano_emissao", "mes_emissao"))
        .dropna(subset=TOWN_MONTH_KEYS)
        .groupBy(*also_by, *TOWN_MONTH_KEYS)
        .agg(
            count("*").alias("n_records"), *[total(c).alias(c) for c in CREDIT_COLUMNS]
        )
    )


def with_first_page_url(towns: DataFrame) -> DataFrame:
    """Add the ``url`` of each town's first page."""
    url_template = towns.sparkSession.conf.get(
        FIRST_PAGE_URL_CONFIG_KEY, DEFAULT_FIRST_PAGE_URL
    )
    return towns.withColumn(
        "url", replace(lit(url_template), lit("{code}"), "cod_ibge")
    )
