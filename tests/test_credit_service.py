"""Tests for credit service pagination and fetching. No test accesses the network."""

from __future__ import annotations

import json
import time
from types import SimpleNamespace

import pytest
import requests

from demandloom.operators.frames import create_literal_df
from demandloom.plans.definitions import build_sql_definition
from demandloom.plans.regional.credit import credit_fetch, credit_records
from demandloom.plans.regional.enrichment import regional_enrichment
from demandloom.sources import paged_feed
from demandloom.sources.paged_feed import FetchSettings
from demandloom.sources.storage import materialize
from tests.awkward_inputs import make_edge_case_tables, make_credit_response
from tests.support import assert_same_table, collect_sorted_rows, run_sql, write_inputs

NO_DELAY_SETTINGS = FetchSettings(page_pause=0, key_pause=0)
TOWNS_WITHOUT_CREDIT = [
    ("0000005", "failed"),
    ("0000006", "failed"),
    ("0000007", "empty"),
    ("0000008", "failed"),
    ("0000009", "failed"),
]


def test_pagination_handles_long_shared_and_cyclic_chains(spark):
    def make_chain(name: str, length: int, last_link: str | None) -> list[tuple]:
        next_urls = [*[f"{name}{i}" for i in range(1, length)], last_link]
        return [
            (f"{name}{i}", True, next_url, 1) for i, next_url in enumerate(next_urls)
        ]

    rows = [
        *make_chain("long", 400, None),
        *make_chain("joins", 3, "long390"),
        *make_chain("circle", 30, "circle4"),
        *make_chain("self", 1, "self0"),
        *make_chain("cut", 20, "nowhere"),
    ]
    links = create_literal_df(
        spark, rows, "url string, readable boolean, next_url string, n_records int"
    )
    names = ["long", "joins", "circle", "self", "cut", "unasked"]
    start_urls = create_literal_df(
        spark, [(name, f"{name}0") for name in names], "key string, url string"
    )
    pages = paged_feed.follow_links(start_urls, materialize(links), "key")
    assert collect_sorted_rows(paged_feed.summarize_chains(pages, "key")) == [
        ("circle", "failed", 0, 0),
        ("cut", "failed", 0, 0),
        ("joins", "ok", 13, 13),
        ("long", "ok", 400, 400),
        ("self", "failed", 0, 0),
        ("unasked", "failed", 0, 0),
    ]
    ordered_pages = collect_sorted_rows(pages.filter("key = 'long'"), "page_no", "url")
    assert ordered_pages == [(i, f"long{i}") for i in range(400)]


def test_fetch_is_idempotent_and_reports_towns_without_credit(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        outcomes = credit_fetch(spark, awkward_dir, tmp_path).collect()
    urls = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/kept_pages"), "url")
    assert len(urls) == len(set(urls)) == sum(row.n_pages for row in outcomes) == 13
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/reports/towns_without_credit")
        )
        == TOWNS_WITHOUT_CREDIT
    )


def test_live_fetch_matches_recorded_responses(spark, awkward_dir, tmp_path):
    responses = {
        row[2]: row[4:] for row in sorted(make_edge_case_tables()["credit_pages"])
    }

    def fake_transport(url, _):
        if url not in responses:
            raise TimeoutError(url)
        return responses[url]

    outcomes = credit_fetch(
        spark, awkward_dir, tmp_path, live=NO_DELAY_SETTINGS, transport=fake_transport
    )
    assert_same_table(
        outcomes.toArrow(), run_sql(awkward_dir, build_sql_definition("credit_fetch"))
    )
    requested_urls = [
        row.url
        for row in spark.read.parquet(f"{tmp_path}/credit_pages.parquet").collect()
    ]
    assert len(requested_urls) == len(set(requested_urls))
    assert not any("0000010" in url or "orphan" in url for url in requested_urls)


def test_live_fetch_throttles_between_pages_and_keys(spark):
    def fake_transport(url, _):
        next_url = None if url.endswith("2") else f"{url}2"
        return 200, json.dumps({"at": time.monotonic(), "odata.nextLink": next_url})

    start_urls = create_literal_df(
        spark, [("a", "a"), ("b", "b")], "key string, url string"
    )
    responses = paged_feed.fetch_pages(
        start_urls, "key", FetchSettings(connections=1), fake_transport
    )
    first, second, third, _ = sorted(
        json.loads(row.body)["at"] for row in responses.collect()
    )
    assert second - first >= 0.2 and third - second >= 0.4


def test_http_transport_passes_connect_and_read_timeouts(monkeypatch):
    def fake_get(url, timeout):
        return SimpleNamespace(status_code=200, text=f"{url} {timeout}")

    monkeypatch.setattr(requests, "get", fake_get)
    assert paged_feed.http_transport("u", FetchSettings()) == (200, "u (10.0, 120.0)")


def test_enrichment_reports_unmatched_towns(spark, awkward_dir, tmp_path):
    regional_enrichment(spark, awkward_dir, tmp_path)
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/reports/towns_without_credit")
        )
        == TOWNS_WITHOUT_CREDIT
    )
    unresolved = spark.read.parquet(f"{tmp_path}/reports/unresolved_towns")
    assert dict(collect_sorted_rows(unresolved, "xmun", "status")) == {
        "BELA VISTA": "ambiguous",
        "DUAS": "conflict",
        "FORA": "unlisted",
        "NENHURES": "unknown",
        "NULA": "unlisted",
        "sao joao ": "unlisted",
    }


def test_records_are_parsed_by_normalized_field_name_and_json_type(spark, tmp_path):
    # Synthetic response bodies, most of them deliberately malformed.
    record = '{"codIbge":"1","VlCusteio":5}'
    bodies = [
        '{"value":[{"CodIbge":"1","vlCusteio":5,"ano_emissao":2020}]}',
        '{"value":[{"COD_IBGE":"01","VlCusteio":"5","AnoEmissao":2020.5},{"VlCusteio":1e-3}]}',
        json.dumps({"value": f"[{record}]"}),
        f'{{"value":[{json.dumps(record)},7,[{record}],{record}]}}',
        '{"value":[{"VlCusteio":true,"x":1,"x":2,"codIbge":"\\u00e3","AnoEmissao":1e10}]}',
        f'{{"value":[{record}]}}] junk',
        f'{{"value":[{record}]}},{{"end":0}}] junk',
        f'{{"value":[{json.dumps(record)},{{"x":1,"x":2,"codIbge":"a\\"b"}},null,{record}]}}',
    ]
    responses = [
        make_credit_response(n, "1", str(n), body) for n, body in enumerate(bodies)
    ]
    actual = credit_records(
        spark, write_inputs(tmp_path, credit_pages=responses), tmp_path
    )
    assert collect_sorted_rows(
        actual, "response_id", "record_no", "cod_ibge", "vl_custeio", "ano_emissao"
    ) == [
        (0, 1, "1", 5, 2020),
        (1, 1, "01", None, None),
        (1, 2, None, 0.001, None),
        *[(3, n, None, None, None) for n in (1, 2, 3)],
        (3, 4, "1", 5, None),
        (4, 1, "ã", None, None),
        (7, 1, None, None, None),
        (7, 2, 'a"b', None, None),
        (7, 3, None, None, None),
        (7, 4, "1", 5, None),
    ]
    unreadable = spark.read.parquet(f"{tmp_path}/reports/unreadable_pages")
    assert collect_sorted_rows(unreadable, "response_id") == [(5,), (6,)]
