"""Tests that compare URL rule matching with a brute-force scan of all rules."""

from __future__ import annotations

import random

import pytest

from demandloom.llm.queries import URL_RULES, url_verdicts
from demandloom.llm.urls import apply_url_rules, create_rule_table
from demandloom.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import PAGES_SCHEMA, read_input_rows
from tests.support import collect_sorted_rows

RESULT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "http://example.com?/en/",
    "HTTP://WWW.Example.COM/en/x#/es/",
    "http://a.www.example.com/en/",
    "http://awww.example.com/en/",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://.example..net/es/",
    "http://ÉCOLE.net/fr/é\nx?u=http://example.com/en/",
    "http://" + "a." * 5000 + "net/es/" + "b/" * 5000,
]


def assert_verdicts(spark, urls, rules, **options):
    pages_df = create_literal_df(
        spark, [(n, url, None) for n, url in enumerate(urls)], PAGES_SCHEMA
    )
    actual = collect_sorted_rows(
        apply_url_rules(pages_df, create_rule_table(spark, rules), **options),
        *RESULT_COLUMNS,
    )
    assert actual == [
        (n, *brute_force.url_verdict(url, rules)) for n, url in enumerate(urls)
    ]


def test_verdicts_match_reference_for_sample_pages(spark, medium_dir):
    pages = read_input_rows(medium_dir, "pages")
    expected = [
        (row["page_id"], *brute_force.url_verdict(row["url"], URL_RULES))
        for row in pages
    ]
    assert collect_sorted_rows(url_verdicts(spark, medium_dir)) == sorted(expected)


def test_handles_edge_case_and_duplicate_urls(spark):
    assert_verdicts(spark, EDGE_CASE_URLS * 2, URL_RULES)


def test_empty_rule_set_allows_all_urls(spark):
    assert_verdicts(spark, EDGE_CASE_URLS, [])


def test_handles_hash_prefix_collisions_between_rules(spark, as_if_large):
    rng = random.Random(1)

    def generate_host(max_labels: int) -> str:
        return ".".join(rng.choices(["a", "bb", "ccc"], k=rng.randint(1, max_labels)))

    def generate_path(max_length: int) -> str:
        return ("/" + "".join(rng.choices("xy/", k=max_length)))[
            : rng.randint(0, max_length)
        ]

    rules = [
        (rng.choice(["allow", "block"]), generate_host(3), generate_path(6))
        for _ in range(900)
    ]
    urls = [f"https://{generate_host(5)}{generate_path(9)}" for _ in range(400)] + [
        "https://a.bb/x"
    ] * 200
    assert_verdicts(spark, urls, rules, prefix_bytes=1)


@pytest.mark.parametrize(
    "rule", [("deny", "a.com", "/"), ("block", None, "/"), (None, "a", "/")]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(Exception, match="Invalid URL rule"):
        apply_url_rules(
            create_literal_df(spark, [], PAGES_SCHEMA), create_rule_table(spark, [rule])
        )
