"""Tests for enriching sales from lookup tables that are too large to broadcast."""

from __future__ import annotations

from itertools import product

from demandloom.operators.frames import create_literal_df
from demandloom.operators.joins import join_with_packed_strings
from demandloom.plans.regional.crops import PRICE_COLUMNS
from demandloom.plans.regional.enrichment import EnrichmentLookups
from demandloom.sources.storage import materialize
from demandloom.sources.tables import SCHEMAS
from tests.support import month, get_physical_plan, collect_sorted_rows


def test_large_credit_lookup_joins_without_sorting_sales(spark, configure):
    towns = [
        (f"town {n}", "name", str(n % 40) if n else None, "Name", "XA")
        for n in range(60)
    ]
    credit = [
        (str(n), month(offset), 1, n + offset / 8, None if offset == 2 else 1.0)
        for n in range(30)
        for offset in range(0, 12, 2)
    ]
    price_ddl = ", ".join(f"{name} double" for name in PRICE_COLUMNS)
    official_town_ddl = "cod_ibge string, nome_oficial string, uf_oficial string"
    credit_ddl = "n_records long, vl_custeio double, area_custeio double"
    tables = [
        (towns, f"xmun string, nome_correto string, {official_town_ddl}"),
        (
            [("XA", month(2), 1.0, 2.0, 3.0, 4.0, 5.0)],
            f"uf_oficial string, periodo date, {price_ddl}",
        ),
        (credit, f"cod_ibge string, periodo date, {credit_ddl}"),
    ]
    lookups = EnrichmentLookups(
        *[materialize(create_literal_df(spark, *table)) for table in tables]
    )
    town_names = [None, *["town 1"] * 40, *[f"town {n}" for n in range(70)]]
    rows = [
        (2020, mes, xmun, *"abcde", 1.0)
        for xmun in town_names
        for mes in (1, 2, 3, 13, None)
    ]
    sales = create_literal_df(spark, rows, SCHEMAS["branch_sales"])
    expected = collect_sorted_rows(lookups.enrich(sales))

    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    enriched = lookups.enrich(sales)
    assert "Sort" not in get_physical_plan(enriched)
    assert collect_sorted_rows(enriched) == expected and len(expected) == len(rows)


def test_packed_strings_round_trip_through_shuffle(spark):
    # Synthetic values covering nulls, empty strings and strings that contain the delimiter.
    strings = [None, "", " ", "ação", "\x1f", "a\x1fb"]
    rows = [
        (f"{n:03}", *values, 1.5) for n, values in enumerate(product(strings, repeat=3))
    ]
    facts = create_literal_df(
        spark, rows, "key string, a string, b string, c string, y double"
    )

    def shuffle(packed):
        assert not {"a", "b", "c"} & set(packed.columns)
        return packed.repartition(3, "key")

    assert (
        collect_sorted_rows(join_with_packed_strings(facts, ["key"], shuffle)) == rows
    )
