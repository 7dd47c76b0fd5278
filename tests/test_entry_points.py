"""Tests for the CLI, the two reports, and requirements shared by all entry points."""

from __future__ import annotations

import pandas as pd
import pytest

from demandloom.cli import main
from demandloom.plans import get_entry_points
from demandloom.sources.paged_feed import FetchSettings
from tests.support import write_rows


def test_list_describes_every_entry_point(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(get_entry_points())


def test_default_query_writes_ten_rows_from_raw_sales(spark, small_dir, tmp_path):
    main(["run", "--input", small_dir, "--output", str(tmp_path)])
    assert len(pd.read_parquet(tmp_path / "top_product_acf_patterns")) == 10


def test_ingested_files_can_be_queried(spark, tmp_path):
    source_dir = tmp_path / "files"
    data_dir = str(tmp_path)
    source_dir.mkdir()
    (source_dir / "a.csv").write_text(
        "ano;mes;codigo;venda\n2020;1;7;5\n2020;1;7;-8\n2020;x;7;1\n"
    )
    main(["land", "product_sales", "--files", str(source_dir), "--input", data_dir])
    main(["run", "product_month_sales", "--input", data_dir, "--output", data_dir])
    assert pd.read_parquet(tmp_path / "product_month_sales").qty.tolist() == [3]
    assert len(pd.read_parquet(tmp_path / "reports" / "rejected_bookings")) == 1


def test_unknown_option_fails_fast(spark):
    with pytest.raises(SystemExit, match="no option panel"):
        main(
            [
                "run",
                "cluster_forecast",
                "--input",
                "in",
                "--output",
                "out",
                "--option",
                "panel=x",
            ]
        )


def test_fetch_command_forwards_settings(spark, monkeypatch):
    calls = []
    monkeypatch.setattr("demandloom.cli.live_service", lambda settings: settings)
    monkeypatch.setattr(
        "demandloom.cli.fetch_credit", lambda *args: calls.append(args[1:])
    )
    main(
        [
            "fetch",
            "--input",
            "in",
            "--output",
            "out",
            "--page-pause",
            "1.5",
            "--connections",
            "2",
        ]
    )
    assert calls == [("in", "out", FetchSettings(page_pause=1.5, connections=2))]


@pytest.mark.parametrize(
    ("command", "option", "job"),
    [
        ("prices", "--files", "ingest_price_files"),
        ("indicators", "--files", "ingest_indicator_files"),
        ("forecast", "--panel", "forecast_panel"),
    ],
)
def test_command_forwards_input_and_output_paths(
    spark, monkeypatch, command, option, job
):
    calls = []
    monkeypatch.setattr(f"demandloom.cli.{job}", lambda *args: calls.append(args[1:]))
    main([command, option, "in", "--output", "out"])
    assert calls == [("in", "out")]


def test_streaming_job_runs_from_cli(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_rows(tmp_path / "inbox" / "a.parquet", "product_sales", [(2020, 1, 7, -2.0)])
    path_args = ["--arrivals", f"{tmp_path}/inbox", "--output", str(tmp_path)]
    main(["stream", "product_month_sales", *path_args])
    assert pd.read_parquet(tmp_path / "current_months" / "changes").qty.tolist() == [2]
    with pytest.raises(SystemExit, match="--input"):
        main(["stream", "regional_enrichment", *path_args])


# Maps each report's tables to the equivalent standalone query and a filter for their shared rows.
PRODUCT_ROWS = "source == 'product_sales'"
BRANCH_ROWS = "source == 'branch_sales'"
EQUIVALENT_QUERIES = {
    "product_sales_report": {
        "products/best_seller_patterns": ("top_product_acf_patterns", None),
        "products/largest_net_returns": ("largest_net_returns", None),
        "clusters/members": ("product_volume_clusters", None),
        "economy/correlations": ("indicator_correlation_matrix", None),
        "economy/product_panel": ("macro_panel", None),
        "economy/month_totals": ("macro_month_totals", None),
        "economy/driver_discovery": ("driver_discovery", None),
        "economy/strong_leaders": ("strong_indicator_drivers", None),
    },
}
