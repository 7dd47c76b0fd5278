"""Small synthetic input tables with skewed keys and a wide range of invalid rows."""

from __future__ import annotations

import datetime
import json
import math

import numpy as np

from demandloom.plans.economy.indicators import INDICATORS
from tests.support import day, month

NULL_AND_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
INVALID_MONTHS = ((2021, 13), (2021, 0), (2021, None), (None, 4), (1899, 12), (2101, 1))
N_MONTHS = 66
TOWNS = {
    "0000001": ("São João", "XA"),
    "0000002": ("Itá", "XA"),
    "0000003": ("Bela Vista", "XA"),
    "0000004": ("Bela Vista", "XB"),
    "0000005": ("Açu", "XB"),
    "0000006": ("Laço", "XB"),
    "0000007": ("Vazia", "XC"),
    "0000008": ("Muda", "XA"),
    "0000009": ("Cortada", "XA"),
    "0000010": ("Sem Vendas", "XA"),
}
ALIASES = [
    ("SAO JOAO", " sao joao "),
    ("SAO JOAO", "São João"),
    ("SAO JOAO", "São João"),
    ("s. joão", "Sa\u0303o Joa\u0303o"),
    ("ITA", "ITÁ"),
    ("ITA", None),
    ("BELA VISTA", "Bela Vista"),
    ("DUAS", "Itá"),
    ("DUAS", "Açu"),
    ("NENHURES", "Nenhures"),
    ("NULA", None),
    ("", "Açu"),
    (None, "Açu"),
    *[(name.upper(), name) for name in ("Açu", "Laço", "Vazia", "Muda", "Cortada")],
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every input table except the workbooks."""
    rng = np.random.default_rng(7)
    return {
        "product_sales": _make_product_sales(rng),
        "product_families": [
            *[(code, "Fogões" if code < 7 else "pias") for code in range(1, 11)],
            *[(20, "Rara"), (21, "Parada"), (22, ""), (23, None), (99, "Sem vendas")],
        ],
        "indicator_lines": indicator_lines(rng),
        "branch_sales": _make_branch_sales(rng),
        "town_aliases": ALIASES,
        "gazetteer": [(code, *town) for code, town in TOWNS.items()],
        "credit_pages": _make_credit_pages(rng),
        "crop_output": _make_crop_output(),
        "crop_prices": _make_crop_prices(rng),
        "daily_demand": _make_daily_demand(rng),
    }


def indicator_lines(rng) -> list[tuple]:
    """Generate lines for five four-indicator files, with all date formats, gaps and revisions."""
    rows = []
    for file_idx in range(5):
        names = [name.upper() for name in INDICATORS[4 * file_idx : 4 * file_idx + 4]]
        lines = [
            "\ufeffData; " + " ;".join(names).replace("CREDITO", "CRÉDITO") + ";;outro"
        ]
        for offset in range(-3 if file_idx else 2, N_MONTHS + 2 - file_idx):
            date = month(offset)
            date_strings = [
                f"{date:%d/%m/%Y}",
                f" 9/{date.month}/{date.year}",
                f"{date:%Y-%m}-28",
            ]
            cells = [f"{x:,.2f}" for x in rng.normal(3, 2, 6) * 10.0**file_idx]
            cells = [cell.translate(str.maketrans(",.", ".,")) for cell in cells]
            if offset % 9 in (4, 5):
                cells[offset // 9 % 4] = ["", "n/d", "-", "1,2,3"][offset % 4]
            lines.append(";".join([date_strings[offset % 3], *cells]))
        lines += [
            "",
            "Fonte;Instituto",
            "31/02/2021;1;1;1;1",
            "01/03/21;1",
            "15/06/2021;7,5",
        ]
        rows += [
            (f"file{file_idx}.csv", line_no, text)
            for line_no, text in enumerate(lines, 1)
        ]
    return rows


def make_credit_response(
    response_id: int, town: str, page: str, body, status: int | None = 200
) -> tuple:
    """Build a credit response row, serializing the body as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    timestamp = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)
    return response_id, town, make_credit_url(town, page), timestamp, status, text


def make_credit_url(town: str, page: str = "") -> str:
    """Build the credit API URL for a town and page."""
    return f"https://credit.example/custeio?town={town}{page and '&page='}{page}"


def make_credit_record(town: str, month_offset: int, amount, area=1.5) -> dict:
    """Build a single credit API record."""
    date_fields = {
        "AnoEmissao": month(month_offset).year,
        "MesEmissao": month(month_offset).month,
    }
    return {
        "codIbge": town,
        **date_fields,
        "VlCusteio": amount,
        "AreaCusteio": area,
        "cdPrograma": "007",
    }


def _make_product_sales(rng) -> list[tuple]:
    def make_sale(month_offset: int, code: int | None, quantity) -> tuple:
        return month(month_offset).year, month(month_offset).month, code, quantity

    rows = []
    for code in range(1, 13):
        for offset in range(code % 3, N_MONTHS - code % 4):
            level = 60 * code * (2 + math.sin(offset * math.pi / 6 + code))
            if offset != 30 and rng.random() > code / 40:
                rows.append(
                    make_sale(offset, code, float(round(rng.normal(level, 20 * code))))
                )
    rows += [make_sale(40, 1, 1.25)] * 400
    rows += [make_sale(offset, 20, 4.0) for offset in (3, 17, 64)]
    rows += [make_sale(offset, 21, 0.1) for offset in range(31, 57)]
    rows += [make_sale(65, 22, 5.0), make_sale(65, 22, -8.0), make_sale(0, 23, -0.0)]
    rows += [
        make_sale(offset, 2**60 + 1, float(offset % 2)) for offset in range(31, 47)
    ]
    rows += [make_sale(9, -5, quantity) for quantity in NULL_AND_NON_FINITE_VALUES]
    return [
        *rows,
        make_sale(5, None, 9.0),
        *[(*year_month, 2, 7.0) for year_month in INVALID_MONTHS],
    ]


def _make_branch_sales(rng) -> list[tuple]:
    def pick(*options):
        return options[rng.integers(len(options))]

    spellings = [name for name, _ in ALIASES] + ["sao joao ", "FORA"]
    descriptions = [
        "Suco de SOJA",
        'FEIJÃO; "1kg"\n\\',
        "trigo",
        "suco",
        "adubo",
        "",
        None,
    ]
    rows = []
    for _ in range(2500):
        date = month(int(rng.integers(N_MONTHS)))
        branch = pick("01", "01", "02", "1", "", None)
        product = pick("007", "007", "007", "7", "Ａ", "\U0001f33d", "a", "B", "", None)
        quantity = round(rng.normal(20 + 2 * date.month, 15) * pick(1, 1, 1, 9) * 4) / 4
        dimensions = (
            pick(*spellings),
            product,
            pick(*descriptions),
            branch,
            pick("Loja", "Sede", None),
        )
        rows.append(
            (
                date.year,
                date.month,
                *dimensions,
                pick("A", "A", "Ç", "a", None),
                quantity,
            )
        )
    hot_key = ("SAO JOAO", "007", "soja", "01", "Loja", "A")
    rows += [(2021, 2, *hot_key, 1.0)] * 1200
    rows += [(*year_month, *hot_key, 3.0) for year_month in INVALID_MONTHS]
    rows += [
        (2020, 2, "ITA", "nada", "milho", "03", "Nova", "A", x)
        for x in NULL_AND_NON_FINITE_VALUES
    ]
    rows += [
        (2022, month_no, "ITA", "fixo", "x", "04", "Fixa", "F", 0.5)
        for month_no in range(1, 10)
    ]
    return rows + [
        (2023, 1, None, "0", None, code, "Zero", "Z", x) for code, x in _SIGNED_ZEROS
    ]


_SIGNED_ZEROS = (("05", 0.0), ("06", -0.0))


def _make_credit_pages(rng) -> list[tuple]:
    def make_page(
        town: str,
        months,
        next_page: str | None = None,
        link_key: str = "@odata.nextLink",
    ) -> dict:
        amounts = rng.integers(1, 4000, (len(months), 2)) / 4
        records = [
            make_credit_record(town, offset, *pair)
            for offset, pair in zip(months, amounts)
        ]
        return {
            "value": records,
            **(
                {}
                if next_page is None
                else {link_key: make_credit_url(town, next_page)}
            ),
        }

    town_a, town_b = "0000001", "0000002"
    edge_case_records = [
        make_credit_record(town_b, 3, "12.5", None),
        make_credit_record(town_b, 50, None, None),
        make_credit_record(town_a, 3, 10),
        {
            **make_credit_record(town_b, 3, 1.0),
            "MesEmissao": 0,
            "nomeProduto": 'FEIJÃO "x"',
        },
        {
            **make_credit_record(town_b, 3, 1.0),
            "AnoEmissao": "2020",
            "extra": {"a": [1]},
        },
        {},
        None,
    ]
    # Some of these response bodies are intentionally malformed.
    responses = [
        (town_a, "", "<html>busy</html>", 200),
        (town_a, "", make_page(town_a, [0, 1], "1"), 200),
        *[
            (town_a, f"{n}", make_page(town_a, [2 * n, 2 * n + 1], f"{n + 1}"), 200)
            for n in range(1, 9)
        ],
        (town_a, "9", make_page(town_a, range(20, 60)), 200),
        (town_a, "orphan", make_page(town_a, [1]), 200),
        (
            town_b,
            "",
            make_page(town_b, range(40), "b", "odata.nextLink")
            | {"@odata.nextLink": ""},
            200,
        ),
        (town_b, "b", make_page(town_b, [7]), 200),
        (town_b, "b", {"value": edge_case_records, "@odata.nextLink": None}, 200),
        ("0000005", "", make_page("0000005", [4]), 200),
        ("0000005", "", make_page("0000005", [4]), 503),
        ("0000006", "", make_page("0000006", [4], "b"), 200),
        ("0000006", "b", make_page("0000006", [5], ""), 200),
        ("0000007", "", {"value": {"no": "array"}}, 200),
        ("0000009", "", make_page("0000009", [4], "b"), 200),
        ("0000009", "b", json.dumps(make_page("0000009", [5]))[:-1], 200),
        ("0000010", "", make_page("0000010", [4]), 200),
        ("0000010", "a", json.dumps(make_page("0000010", [5])) + " and more", 200),
        ("0000010", "b", [make_page("0000010", [6])], 200),
        ("0000010", "c", None, None),
    ]
    return [
        make_credit_response(response_id, *response)
        for response_id, response in enumerate(responses)
    ][::-1]


def _make_crop_output() -> list[tuple]:
    sheet_a_rows = [
        (None, " ", "0000001", 5, 50.0),
        ("São João", "Soja", "0000001", 5, 70.0),
        ("", None, "0000001", 5, 50.0),
        (None, "Milho", "0000001", 5, 30.0),
        ("  ", "", "0000001", None, 99.0),
        (None, "Trigo ", "0000001", 5, 5.0),
        (None, "Aveia", "0000001", 5, 5.0),
        (None, "Soja", "0000001", 5, math.nan),
        ("Itá", None, "0000002", 5, 60.0),
        (None, "Milho", "0000002", 5, 40.0),
        (None, "Uva", "0000002", 5, -20.0),
        (None, "Fumo", None, 5, 80.0),
        ("Açu", "Soja", "0000005", 5, 59.9),
        (None, "Milho", "0000005", 5, 30.1),
        ("Sem Vendas", "Soja", "0000010", 5, 100.0),
    ]
    sheet_b_rows = [
        (None, None, "0000006", 5, 95.0),
        ("Laço", "Soja", "0000006", 5, 95.0),
    ]
    return [
        (sheet, 30_000 * i + 2, town, crop, code, 2022, tonnes, share)
        for sheet, rows in (("a.xlsx", sheet_a_rows), ("b.xlsx", sheet_b_rows))
        for i, (town, crop, code, tonnes, share) in enumerate(rows)
    ]


def _make_crop_prices(rng) -> list[tuple]:
    rows = [
        (
            crop,
            f"{month(offset):%Y-%m-%d}" if offset % 2 else f"{month(offset):%d/%m/%Y} ",
            state,
            price / 4,
        )
        for crop in ("soja", "feijao", "trigo", "trigo", "laranja")
        for state in ("XA", "XB")
        for offset, price in enumerate(rng.integers(200, 600, N_MONTHS))
        if offset % 11 and (crop != "laranja" or offset < 3)
    ]
    rows += [
        ("soja", text, "XA", 1.0)
        for text in (None, "", "31/02/2021", "2021-2-1", "1/2/21")
    ]
    rows += [("soja", "5/2/2021", "XA", price) for price in NULL_AND_NON_FINITE_VALUES]
    edge_case_keys = [("Soja", "XA"), ("cafe", "XC"), ("soja", "xa"), ("soja", None)]
    return rows + [(crop, "5/2/2021", state, 1.0) for crop, state in edge_case_keys]


def _make_daily_demand(rng) -> list[tuple]:
    rows = [
        (f"s{length}", day(offset), float(rng.poisson(length * (1 + (offset % 7 > 4)))))
        for length in (1, 2, 7, 8, 11, 12, 29, 30, 70)
        for offset in range(length)
    ]
    rows += [("gaps", day(3 * i), i - 4.0) for i in range(15)]
    rows += [("", day(40 * i), 0.0) for i in range(9)]
    rows += [("s70", day(59), 0.25)] * 200
    rows += [("s11", day(20), y) for y in NULL_AND_NON_FINITE_VALUES]
    return [*rows, (None, day(0), 1.0), ("s7", None, 1.0)]
