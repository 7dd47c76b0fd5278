"""Tests that streaming results match batch results despite out-of-order data and batch replays."""

from __future__ import annotations

import os
import random
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest

from demandloom.plans.definitions import build_sql_definition
from demandloom.plans.regional.enrichment import regional_enrichment
from demandloom.session import run_concurrently
from demandloom.sources.outputs import OutputStore
from demandloom.sources.storage import exists, materialize
from demandloom.streaming import enriched_sales
from demandloom.streaming.arrivals import FileStreamSource
from demandloom.streaming.credit_totals import stream_monthly_credit
from demandloom.streaming.daily_forecasts import stream_moving_average_forecast
from demandloom.streaming.enriched_sales import stream_regional_enrichment
from demandloom.streaming.product_months import stream_product_month_sales
from tests.awkward_inputs import (
    make_edge_case_tables,
    make_credit_response,
    make_credit_record,
)
from tests.support import (
    assert_same_frame,
    assert_same_table,
    run_sql_definition,
    to_sorted_pandas,
    month,
    collect_sorted_rows,
    run_sql,
    write_inputs,
    write_rows,
)


@pytest.fixture
def inbox(spark, tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def run_with_a_stop(inbox, tmp_path, monkeypatch):
    """Return a runner that streams a table's rows in random order over three micro-batches.

    The query fails once after the second batch is written but before it is committed, then restarts.
    """
    original_run = FileStreamSource.run

    def run_until_failure(self, stream_df, write_batch, *args):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped before the batch was acknowledged")

        original_run(self, stream_df, write_then_fail, *args)

    def run_with_restart(table_name: str, run_stream):
        rows = make_edge_case_tables()[table_name]
        source = FileStreamSource(inbox, files_per_batch=1)
        random.Random(5).shuffle(rows)
        for part in range(2):
            write_rows(inbox / f"{part}.parquet", table_name, rows[part::3])
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="acknowledged"
        ):
            patch.setattr(FileStreamSource, "run", run_until_failure)
            run_stream(source, tmp_path / "out")
        write_rows(inbox / "2.parquet", table_name, rows[2::3])
        return run_stream(source, tmp_path / "out")

    return run_with_restart


def test_product_months(spark, awkward_dir, run_with_a_stop):
    result = run_with_a_stop(
        "product_sales", partial(stream_product_month_sales, spark)
    )
    assert_same_table(
        result.toArrow(),
        run_sql(awkward_dir, build_sql_definition("product_month_sales")),
    )


def test_enriched_sales(spark, awkward_dir, run_with_a_stop):
    def run_stream(source, output_dir):
        return stream_regional_enrichment(spark, source, awkward_dir, output_dir)

    result = run_with_a_stop("branch_sales", run_stream)
    assert_same_table(
        result.toArrow(),
        run_sql(awkward_dir, build_sql_definition("regional_enrichment")),
    )


@pytest.mark.parametrize(("n_foreign", "n_lookups"), [(0, 1), (1, 2), (40, 3)])
def test_batches_reuse_credit_lookup_for_records_matching_page_town(
    spark, inbox, tmp_path, configure, monkeypatch, n_foreign, n_lookups
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    pages = {
        "1": [make_credit_record("1", i, 100) for i in range(1, 41)],
        "2": [
            make_credit_record("2", 0, 5),
            *[make_credit_record("1", i, 900) for i in range(n_foreign)],
        ],
    }
    sales = [
        (2020, mes, town, *"abcde", 1.0)
        for town in ("um", "um", "dois")
        for mes in (1, 2)
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        branch_sales=sales,
        town_aliases=[("um", "Um"), ("dois", "Dois")],
        gazetteer=[("1", "Um", "XA"), ("2", "Dois", "XA")],
        credit_pages=[
            make_credit_response(int(code), code, "", {"value": records})
            for code, records in pages.items()
        ],
    )
    for part, rows in enumerate((sales[:2], sales[2:])):
        write_rows(inbox / f"{part}.parquet", "branch_sales", rows)
        os.utime(inbox / f"{part}.parquet", (part + 1, part + 1))
    lookup_spy = Mock(wraps=enriched_sales.credit_lookup)
    monkeypatch.setattr(enriched_sales, "credit_lookup", lookup_spy)
    result = stream_regional_enrichment(
        spark, FileStreamSource(inbox, files_per_batch=1), input_dir
    )
    assert_same_table(
        result.toArrow(),
        run_sql(input_dir, build_sql_definition("regional_enrichment")),
    )
    assert lookup_spy.call_count == n_lookups


def test_uses_rocksdb_state_store_and_preserves_session_conf(spark, inbox, tmp_path):
    write_rows(inbox / "a.parquet", "product_sales", [(2020, 1, 7, 2.0)])
    original_conf = spark.conf.getAll
    stream_product_month_sales(spark, FileStreamSource(inbox), tmp_path)
    offset_log = tmp_path / "_progress" / "current_months" / "offsets" / "0"
    assert (
        "RocksDBStateStoreProvider" in offset_log.read_text()
        and spark.conf.getAll == original_conf
    )


def test_batch_cleans_up_only_its_own_temp_tables(spark, inbox, tmp_path):
    write_rows(inbox / "a.parquet", "product_sales", [(2020, 1, 7, 2.0)])
    existing_df = materialize(spark.range(1))
    temp_files = []
    source = FileStreamSource(inbox)

    def write_batch(batch_df, _):
        temp_files.extend(
            *run_concurrently(spark, lambda: materialize(batch_df).inputFiles())
        )

    source.run(
        source.read(spark, "product_sales"),
        write_batch,
        OutputStore(spark, tmp_path),
        "trial",
    )
    assert (
        temp_files
        and not any(exists(spark, path) for path in temp_files)
        and existing_df.count() == 1
    )


def test_daily_forecasts(spark, awkward_dir, run_with_a_stop):
    result = run_with_a_stop(
        "daily_demand", partial(stream_moving_average_forecast, spark)
    )
    expected = run_sql_definition(awkward_dir, "moving_average_forecast").merge(
        run_sql_definition(awkward_dir, "history_segments")
    )
    assert_same_frame(to_sorted_pandas(result), expected[result.columns])


def test_credit_totals(spark, awkward_dir, run_with_a_stop):
    result = run_with_a_stop("credit_pages", partial(stream_monthly_credit, spark))
    records = run_sql_definition(awkward_dir, "credit_records").query(
        "mes_emissao >= 1"
    )
    expected = records.groupby(
        ["cod_ibge", "ano_emissao", "mes_emissao"], as_index=False
    ).agg(
        n_records=("record_no", "size"),
        vl_custeio=("vl_custeio", "sum"),
        area_custeio=("area_custeio", "sum"),
    )
    actual = result.selectExpr(
        "*", "year(periodo) as ano_emissao", "month(periodo) as mes_emissao"
    )
    assert_same_frame(to_sorted_pandas(actual), expected)


def test_latest_response_supersedes_older_ones_regardless_of_arrival_order(
    spark, inbox, tmp_path
):
    def make_response(
        response_id: int, page: str, month_offset: int, amount: float, status: int = 200
    ) -> tuple:
        body = {"value": [make_credit_record("1", month_offset, amount)]}
        return make_credit_response(response_id, "1", page, body, status)

    def ingest(name: str, *responses: tuple) -> list[tuple]:
        write_rows(inbox / f"{name}.parquet", "credit_pages", responses)
        result = stream_monthly_credit(spark, FileStreamSource(inbox), tmp_path / "out")
        return collect_sorted_rows(result, "periodo", "n_records", "vl_custeio")

    initial = ingest(
        "first",
        make_response(1, "a", 0, 1e17),
        make_response(5, "b", 0, 0.1),
        make_response(3, "c", 1, 7),
    )
    assert initial == [(month(0), 2, 1e17), (month(1), 1, 7)]
    updated = ingest(
        "later",
        make_response(6, "a", 2, 2),
        make_response(4, "b", 0, 9),
        make_response(7, "c", 1, 7, 503),
    )
    assert updated == [(month(0), 1, 0.1), (month(2), 1, 2)]
    unreadable = spark.read.parquet(f"{tmp_path}/out/reports/unreadable_answers")
    assert collect_sorted_rows(unreadable, "response_id") == [(7,)]
