"""Tests for output tables, checkpoint storage, CSV I/O and indicator file ingestion."""

from __future__ import annotations

import math
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from demandloom.operators.frames import create_literal_df
from demandloom.plans.economy.indicators import indicator_load
from demandloom.plans.economy.panel import macro_panel
from demandloom.plans.regional.crops import main_crops
from demandloom.plans.regional.sales import read_sales_export
from demandloom.sources.delimited import write_csv
from demandloom.sources.landing import land
from demandloom.sources.outputs import OutputStore
from demandloom.sources.storage import ensure_checkpoint_folder, materialize
from demandloom.sources.tables import SCHEMAS
from tests.support import month, collect_sorted_rows

HEADER = "ano;mes;xmun;cod;xprod;codfil;xfantemit;tipo;qcom"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_table_is_replaced_only_on_success_and_previous_version_is_archived(
    spark, tmp_path
):
    outputs = OutputStore(spark, tmp_path)
    outputs.table("numbers", spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        outputs.table("numbers", spark.range(9).filter(raise_error("stopped").isNull()))
    assert spark.read.parquet(outputs.location("numbers")).count() == 2

    assert outputs.table("numbers", spark.range(5)).count() == 5
    (archived_path,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(archived_path)).count() == 2


def test_empty_export_is_skipped_and_leaves_no_stale_output(spark, tmp_path):
    outputs = OutputStore(spark, tmp_path)
    outputs.csv("forecast", spark.range(2), skip_empty=True)
    assert (tmp_path / "forecast").exists()
    outputs.csv("forecast", spark.range(0), skip_empty=True)
    assert not (tmp_path / "forecast").exists()


def test_macro_panel_is_idempotent_and_reports_rejected_bookings(
    spark, awkward_dir, tmp_path
):
    first_run = collect_sorted_rows(macro_panel(spark, awkward_dir, tmp_path))
    macro_panel(spark, awkward_dir, tmp_path)
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/macro_panel")) == first_run
    )
    rejected = spark.read.parquet(f"{tmp_path}/reports/rejected_bookings")
    assert collect_sorted_rows(rejected.groupBy("problem").sum("n_rows")) == [
        ("bad_month", 6),
        ("no_product", 1),
    ]


def test_csv_is_split_across_tasks_when_multi_line_is_disabled(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "8k")
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text(
        f"{HEADER}\n" + "2020;1;a;01;x;1;L;A;2.5\n" * 2000
    )
    landed = land(spark, "branch_sales", tmp_path / "files", tmp_path, multi_line=False)
    assert landed.count() == 2000 and len(landed.inputFiles()) > 3


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = ["007", " a ", " ", 'x;"y"', '"', '""', "\\", '\\"', "a\nb", "a\r\nb", "\r"]
    texts += [
        "ÇÃO \U0001f33d",
        "\ufeffx",
        "x" * 70_000,
        "NaN",
        "\ttab\t",
        "'",
        "\n",
        "#x",
        "null",
    ]
    rows = [(2020, 2, *[text] * 6, 0.1 * i) for i, text in enumerate(texts)] * 2
    invalid_rows = [
        (None,) * 9,
        (2020, 13, *["x"] * 6, 1e-300),
        (2020, 2, *[""] * 6, -1.0),
    ]
    invalid_rows += [
        (2020, 2, *["x"] * 6, quantity) for quantity in (math.nan, -math.inf)
    ]
    write_csv(
        create_literal_df(spark, rows + invalid_rows, SCHEMAS["branch_sales"]),
        tmp_path / "export",
        ";",
    )

    expected = [(*row, month(1), None) for row in rows] + [
        (*invalid_rows[0], None, "bad_month"),
        (*invalid_rows[1], None, "bad_month"),
        (2020, 2, *[None] * 6, -1.0, month(1), "no_product"),
        *[(2020, 2, *["x"] * 6, None, month(1), "no_quantity")] * 2,
    ]
    actual = collect_sorted_rows(read_sales_export(spark, tmp_path / "export"))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_csv_reader_accepts_bom_and_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\r\n2020;1;Itá;01;x;1;L;A;2.5\r\n", "utf-8-sig"
    )
    sales = read_sales_export(spark, tmp_path)
    assert collect_sorted_rows(sales, "ano", "xmun", "qcom") == [(2020, "Itá", 2.5)]
    (tmp_path / "b.csv").write_text(
        HEADER.replace("ano;mes", "mes;ano") + "\n1;2020;;;;;;;\n"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="header|b.csv"):
        read_sales_export(spark, tmp_path).collect()


def test_indicator_files_are_parsed_with_per_file_headers(spark, tmp_path):
    source_dir = tmp_path / "files"
    source_dir.mkdir()
    lines = [
        "Data; Crédito ;renda",
        "1/1/2020;-2,45;912.345;7",
        "2020-01-31;9",
        "",
        "Fonte;x",
    ]
    (source_dir / "a (%)+.csv").write_text("\r\n".join(lines) + "\r\n", "utf-8-sig")
    (source_dir / "b.csv").write_text("data;juros\n01/02/2020;n/d\n01/03/2020; 3 ")
    land(spark, "indicator_lines", source_dir, tmp_path)

    assert collect_sorted_rows(indicator_load(spark, tmp_path, tmp_path)) == [
        ("credito", month(0), 9),
        ("juros", month(2), 3),
        ("renda", month(0), 912345),
    ]
    rejected = spark.read.parquet(f"{tmp_path}/reports/rejected_lines")
    assert collect_sorted_rows(rejected, "source_file", "line_no") == [
        ("a (%)+.csv", 4),
        ("a (%)+.csv", 5),
    ]
    duplicates = spark.read.parquet(f"{tmp_path}/reports/repeated_months")
    assert collect_sorted_rows(duplicates, "indicator", "n_given") == [("credito", 2)]


def test_main_crops_exports_harvests_for_towns_with_sales(spark, awkward_dir, tmp_path):
    main_crops(spark, awkward_dir, tmp_path)
    harvests = spark.read.csv(f"{tmp_path}/harvests", sep=";", header=True)
    counts_by_town = dict(harvests.groupBy("municipio").count().collect())
    assert counts_by_town == {"São João": 6, "Itá": 3, "Açu": 2, "Laço": 1}


def test_large_csv_export_is_split_by_max_records_per_file(spark, tmp_path):
    write_csv(spark.range(250_000, numPartitions=1), tmp_path / "export")
    file_lines = [
        path.read_text().splitlines() for path in (tmp_path / "export").glob("*.csv")
    ]
    assert sorted(len(lines) - 1 for lines in file_lines) == [50_000, 100_000, 100_000]
    assert {lines[0] for lines in file_lines} == {"id"}
