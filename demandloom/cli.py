"""CLI for running queries, jobs and streams, ingesting files and fetching credit data."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from demandloom.plans import get_entry_points
from demandloom.plans.economy.forecasts import forecast_panel
from demandloom.plans.economy.indicators import ingest_indicator_files
from demandloom.plans.regional.credit_store import fetch_credit, live_service
from demandloom.plans.regional.price_files import ingest_price_files
from demandloom.session import build_session
from demandloom.sources.landing import FORMATS, land
from demandloom.sources.outputs import OutputStore
from demandloom.sources.paged_feed import FetchSettings
from demandloom.sources.tables import SCHEMAS
from demandloom.streaming.arrivals import FileStreamSource
from demandloom.streaming.credit_totals import stream_monthly_credit
from demandloom.streaming.daily_forecasts import stream_moving_average_forecast
from demandloom.streaming.enriched_sales import stream_regional_enrichment
from demandloom.streaming.product_months import stream_product_month_sales

DEFAULT_QUERY = "top_product_acf_patterns"
STREAMS = {
    "product_month_sales": stream_product_month_sales,
    "regional_enrichment": stream_regional_enrichment,
    "monthly_credit": stream_monthly_credit,
    "moving_average_forecast": stream_moving_average_forecast,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, entry_point in get_entry_points().items():
            print(f"{name:32} {inspect.getdoc(entry_point.run).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("demandloom").setLevel(logging.INFO)
    arguments.action(SparkSession.getActiveSession() or build_session(), arguments)


def _run_query_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    entry_point = get_entry_points()[arguments.name]
    parameters = inspect.signature(entry_point.run).parameters
    options = dict(option.partition("=")[::2] for option in arguments.option)
    if unknown_options := sorted(set(options) - set(parameters)):
        raise SystemExit(f"{arguments.name} has no option {', '.join(unknown_options)}")
    if "output_dir" in parameters:
        options["output_dir"] = arguments.output
    result = entry_point.run(spark, arguments.input, **options)
    if not entry_point.stores_result:
        OutputStore(spark, arguments.output).table(arguments.name, result)


def _run_stream_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    run_stream = STREAMS[arguments.name]
    dir_kwargs = {"output_dir": arguments.output}
    if "input_dir" in inspect.signature(run_stream).parameters:
        if not arguments.input:
            raise SystemExit(
                f"The stream {arguments.name} needs --input for its lookup tables"
            )
        dir_kwargs["input_dir"] = arguments.input
    source = FileStreamSource(
        arguments.arrivals, arguments.files_per_batch, arguments.every
    )
    run_stream(spark, source, **dir_kwargs)


def _run_land_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    dirs = arguments.files, arguments.input
    land(spark, arguments.table, *dirs, arguments.format, not arguments.single_line)


def _run_prices_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    ingest_price_files(spark, arguments.files, arguments.output)


def _run_indicators_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    ingest_indicator_files(spark, arguments.files, arguments.output)


def _forecast(spark: SparkSession, arguments: argparse.Namespace) -> None:
    forecast_panel(spark, arguments.panel, arguments.output)


def _run_fetch_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = FetchSettings(
        *[getattr(arguments, field.name) for field in fields(FetchSettings)]
    )
    fetch_credit(spark, arguments.input, arguments.output, live_service(settings))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="demandloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, summary: str, **required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for option, help_text in required_options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        return subparser

    tables_help = "folder of the input tables"
    results_help = "folder for results and reports"
    add_command("list", None, "show all queries and jobs")

    run_parser = add_command(
        "run",
        _run_query_command,
        "run a query or job",
        input=tables_help,
        output=results_help,
    )
    run_parser.add_argument(
        "name",
        nargs="?",
        default=DEFAULT_QUERY,
        choices=get_entry_points(),
        metavar="NAME",
    )
    run_parser.add_argument(
        "--option", action="append", default=[], metavar="PARAMETER=TEXT"
    )

    arrivals_help = "folder that Parquet files arrive in"
    stream_parser = add_command(
        "stream",
        _run_stream_command,
        "keep a table current",
        arrivals=arrivals_help,
        output=results_help,
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("--input", help=tables_help)
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every e.g. '10 minutes'"
    )

    files_help = "folder of the delivered files"
    land_parser = add_command(
        "land",
        _run_land_command,
        "store files as an input table",
        files=files_help,
        input=tables_help,
    )
    land_parser.add_argument("table", choices=SCHEMAS)
    land_parser.add_argument("--format", choices=FORMATS, default=FORMATS[0])
    single_line_help = "no CSV text holds a line break, so tasks may share a file"
    land_parser.add_argument(
        "--single-line", action="store_true", help=single_line_help
    )

    add_command(
        "prices",
        _run_prices_command,
        "combine the crops' price files",
        files=files_help,
        output=tables_help,
    )
    add_command(
        "indicators",
        _run_indicators_command,
        "read indicator files",
        files=files_help,
        output=tables_help,
    )
    panel_help = "Parquet table of codigo, periodo, venda and your own indicators"
    add_command(
        "forecast",
        _forecast,
        "forecast from a stored panel",
        panel=panel_help,
        output=results_help,
    )

    store_help = "folder that keeps the fetched pages from run to run"
    fetch_parser = add_command(
        "fetch",
        _run_fetch_command,
        "ask the live credit service",
        input=tables_help,
        output=store_help,
    )
    for field in fields(FetchSettings):
        option = f"--{field.name.replace('_', '-')}"
        fetch_parser.add_argument(
            option, type=type(field.default), default=field.default
        )
    return parser
