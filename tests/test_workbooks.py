"""Tests for ingesting workbooks and price files and merging each file exactly once."""

from __future__ import annotations

import io
import zipfile
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from demandloom.plans.economy.indicators import indicator_load, ingest_indicator_files
from demandloom.plans.economy.panel import macro_panel
from demandloom.plans.products.deliveries import (
    panel_merge_workbooks,
    sales_workbook_ingest,
)
from demandloom.plans.regional.crops import state_month_prices
from demandloom.plans.regional.price_files import ingest_price_files
from demandloom.sources.landing import land
from demandloom.sources.tables import get_table_path
from tests.support import (
    assert_same_frame,
    to_sorted_pandas,
    month,
    collect_sorted_rows,
    write_inputs,
)

HEADER = ["ano", "mes", "codigo", "venda"]
MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Style 1 is a built-in date format, 2 a custom one, and 3 a number followed by the word "days".
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="[$-416]mmm/yy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs>'
    '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def make_workbook(
    rows: dict[int, list],
    ending: str = "</sheetData></worksheet>",
    from_1904: bool = False,
) -> bytes:
    """Build an xlsx file with its first tab in sheet2.xml. Bytes cells are raw XML after ``<c``."""
    shared_strings = []
    sheet_xml = f"<worksheet {MAIN_XMLNS}><sheetData>"
    for row_no, values in rows.items():
        sheet_xml += f'<row r="{row_no}">'
        for column, value in zip("ABCDEFGH", values):
            if isinstance(value, str):
                shared_strings.append(
                    f"<si><r><t>{value[:1]}</t></r><r><t>{value[1:]}</t></r></si>"
                )
                value = f't="s"><v>{len(shared_strings) - 1}</v>'.encode()
            if value is not None:
                content = (
                    value.decode() if isinstance(value, bytes) else f"><v>{value}</v>"
                )
                sheet_xml += f'<c r="{column}{row_no}" {content}</c>'
        sheet_xml += "</row>"
    tabs_xml = '<sheet name="Vendas" sheetId="2" r:id="b"/><sheet name="Notas" sheetId="1" r:id="a"/>'
    parts = {
        "xl/workbook.xml": (
            f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{int(from_1904)}"/>'
            f"<sheets>{tabs_xml}</sheets></workbook>"
        ),
        "xl/styles.xml": f"<styleSheet {MAIN_XMLNS}>{STYLES_XML}</styleSheet>",
        "xl/_rels/workbook.xml.rels": (
            '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>'
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": sheet_xml + ending,
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return content.getvalue()


def make_workbook_from_rows(*rows: list, **options) -> bytes:
    return make_workbook(dict(enumerate(rows, 1)), **options)


def make_bookings_workbook(*rows: list) -> bytes:
    return make_workbook_from_rows(HEADER, *rows)


def make_styled_cell(number: float, style: int = 1) -> bytes:
    return f's="{style}"><v>{number}</v>'.encode()


def write_input_files(directory: Path, files: dict[str, bytes]) -> Path:
    directory.mkdir()
    for name, content in files.items():
        (directory / name).write_bytes(content)
    return directory


def test_columns_are_matched_by_header_and_cast_strictly(spark, tmp_path):
    sheet = {
        1: [
            " VENDA ",
            "nota",
            "codigo",
            b't="inlineStr"><is><t>Mes</t></is>',
            "ano",
            "ano",
        ],
        2: [-2.5, "x", 2**60 + 1, "07", 2021.0, 1999],
        5: [" 3.25 ", None, "1E3", 13, 2.5],
        6: [None, "only a note", " ", b">"],
        7: [b"><v>1.5E-3</v>", None, b"><v>1E+3</v>", b't="b"><v>1</v>', 2**31],
        9: [
            "n/d",
            None,
            "TOTAL",
            b't="e"><v>#N/A</v>',
            b't="str"><f>A1</f><v>2020</v>',
        ],
    }
    # All files but the first two are deliberately corrupt or incomplete.
    files = {
        "good.xlsx": make_workbook(sheet),
        "header_only.xlsx": make_bookings_workbook(),
        "cut.xlsx": make_workbook(sheet)[:300],
        "empty.xlsx": b"",
        "broken_end.xlsx": make_workbook(sheet, ending="<row"),
        "late_header.xlsx": make_workbook({2: HEADER, 3: [2020, 1, 1, 1]}),
        "no_month.xlsx": make_workbook(
            {1: ["ano", "codigo", "venda"], 2: [2020, 1, 1]}
        ),
    }
    input_dir = write_inputs(tmp_path, sales_workbooks=files.items())
    result_df = sales_workbook_ingest(spark, input_dir, tmp_path)
    assert collect_sorted_rows(result_df) == [
        ("good.xlsx", 2, 2021, 7, 2**60 + 1, -2.5),
        ("good.xlsx", 5, None, 13, None, 3.25),
        ("good.xlsx", 7, None, None, 1000, 0.0015),
        ("good.xlsx", 9, 2020, None, None, None),
    ]
    rejection_reasons = dict(
        spark.read.parquet(f"{tmp_path}/reports/rejected_workbooks").collect()
    )
    assert set(rejection_reasons) == set(list(files)[2:])
    assert rejection_reasons["no_month.xlsx"] == "missing columns: mes"
    assert rejection_reasons["cut.xlsx"].startswith("unreadable")


def test_workbook_directory_is_ingested_as_input_table(spark, tmp_path):
    header = [
        "municipio",
        "produto",
        "codigo",
        "ano",
        "quant_produzida_t",
        "percentual_utilizado",
    ]
    content = make_workbook(
        {1: header, 2: ["Itá", "Soja", "007", 2021, 5, 1.5], 3: [None] * 3 + [2022]}
    )
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "safra 1.xlsx").write_bytes(content)
    assert collect_sorted_rows(
        land(spark, "crop_output", tmp_path / "files", tmp_path, "xlsx")
    ) == [
        ("safra 1.xlsx", 2, "Itá", "Soja", "007", 2021, 5, 1.5),
        ("safra 1.xlsx", 3, None, None, None, 2022, None, None),
    ]
    raw_df = land(spark, "sales_workbooks", tmp_path / "files", tmp_path)
    assert collect_sorted_rows(raw_df) == [("safra 1.xlsx", content)]


def test_parses_1900_and_1904_date_systems_and_reports_invalid_cells(spark, tmp_path):
    header = ["unique_id", "ds", "y"]
    date_cells = [
        make_styled_cell(44927),
        44927.75,
        "01/01/2023",
        b't="d"><v>2023-01-01T00:00:00Z</v>',
    ]
    invalid_rows = [
        ["leap", make_styled_cell(60), 1],
        ["text", "44927", "n/d"],
        ["far", 1e9, 1],
    ]
    files = {
        "a.xlsx": make_workbook_from_rows(
            header, *[["good", cell, 1] for cell in date_cells], *invalid_rows
        ),
        "b.xlsx": make_workbook_from_rows(
            header, ["good", make_styled_cell(43465), 1], from_1904=True
        ),
    }
    landed_df = land(
        spark,
        "daily_demand",
        write_input_files(tmp_path / "files", files),
        tmp_path,
        "xlsx",
    )
    expected = [
        ("far", None),
        *[("good", date(2023, 1, 1))] * 5,
        ("leap", None),
        ("text", None),
    ]
    assert collect_sorted_rows(landed_df, "unique_id", "ds") == expected
    invalid_cells_df = spark.read.parquet(
        f"{tmp_path}/reports/unusable_daily_demand_cells"
    )
    assert collect_sorted_rows(invalid_cells_df, "row_no", "column_name") == [
        (6, "ds"),
        (7, "ds"),
        (7, "y"),
        (8, "ds"),
    ]


def test_workbook_prices_with_serial_dates_are_averaged_by_month(spark, tmp_path):
    quotes = [
        ["trigo", make_styled_cell(44927, 2), "XA", make_styled_cell(10, 3)],
        ["trigo", 44957, "XA", 20],
    ]
    files = {
        "a.xlsx": make_workbook_from_rows(
            ["cultura", "data_cotacao", "uf", "preco"], *quotes
        )
    }
    land(
        spark,
        "crop_prices",
        write_input_files(tmp_path / "files", files),
        tmp_path,
        "xlsx",
    )
    prices_df = state_month_prices(spark, tmp_path)
    assert collect_sorted_rows(prices_df, "periodo", "preco_trigo") == [
        (date(2023, 1, 1), 15)
    ]


def test_indicator_workbooks_and_csv_files_are_combined_into_panel(spark, tmp_path):
    january = date(2023, 1, 1)
    sheet = [
        ["Data", "Inadimplência", None, "geral_ipca"],
        [make_styled_cell(43465), 2.45, 9, "1.5"],
    ]
    sheet += [["31/01/2023", "n/d; x", None, make_styled_cell(-3, 3)], ["Fonte", 1]]
    # c.xlsx is deliberately truncated.
    files = {
        "b.xlsx": make_workbook_from_rows(*sheet, from_1904=True),
        "c.xlsx": make_workbook_from_rows(*sheet)[:99],
    }
    files["a.csv"] = b"data;inadimplencia\n2023-01-15;7,5\n"
    result_df = ingest_indicator_files(
        spark, write_input_files(tmp_path / "files", files), tmp_path / "out"
    )
    assert collect_sorted_rows(result_df.drop("periodo")) == [
        ("a.csv", 2, 2, "inadimplencia", date(2023, 1, 15), 7.5, False),
        ("b", 2, 2, "inadimplencia", january, 2.45, True),
        ("b", 3, 4, "geral_ipca", date(2023, 1, 31), -3, True),
    ]
    expected = [("geral_ipca", january, -3), ("inadimplencia", january, 2.45)]
    assert collect_sorted_rows(indicator_load(spark, tmp_path / "out")) == expected

    def read_report(name: str):
        return spark.read.parquet(f"{tmp_path}/out/reports/{name}")

    assert collect_sorted_rows(
        read_report("rejected_indicator_workbooks"), "file_name"
    ) == [("c.xlsx",)]
    assert collect_sorted_rows(
        read_report("unusable_indicator_cells"), "row_no", "column_no"
    ) == [(2, 4), (3, 2)]
    input_dir = write_inputs(tmp_path, product_sales=[(2023, 1, 7, 1.0)])
    panel_df = macro_panel(
        spark, input_dir, indicator_table=f"{tmp_path}/out/indicators"
    )
    assert collect_sorted_rows(panel_df, "inadimplencia", "geral_ipca") == [(2.45, -3)]


def test_price_files_are_read_with_crop_specific_format_and_schema(
    spark, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "America/Sao_Paulo")
    quote_date = date(2023, 1, 1)
    output_dir = tmp_path / "out"

    def make_parquet(timezone: str | None) -> bytes:
        midnight = pd.Series([pd.Timestamp(quote_date, tz=timezone)]).dt.as_unit("us")
        return pd.DataFrame(
            {"data": midnight, "uf": "XA", "preco_medio": 4.0}
        ).to_parquet()

    files = {
        "feijao.csv": b"\xef\xbb\xbfdata;uf;preco_feijao\n01/01/2023;XA;1.234,5\n;;\n",
        "feijao [2].csv": b"uf;preco_feijao;data\nXA;n/d;2023-01-01\n;2.5;31/02/2023\n",
        "trigo.xlsx": make_workbook_from_rows(
            ["data", "uf", "preco_trigo"], [make_styled_cell(44927), " ", 3], [44927]
        ),
        "soja.parquet": make_parquet(None),
        "milho.parquet": make_parquet("UTC"),
    }
    # These files are deliberately corrupt or have an unexpected name or schema.
    invalid_files = {
        "soja2.parquet": b"cut",
        "trigo2.xlsx": b"cut",
        "laranja.csv": b"a;b\n",
        "cafe.csv": b"",
    }
    quotes_df = ingest_price_files(
        spark, write_input_files(tmp_path / "first", files | invalid_files), output_dir
    )
    assert collect_sorted_rows(quotes_df) == [
        ("feijao", None, None, 2.5, "bad_date"),
        ("feijao", quote_date, "XA", None, "no_price"),
        ("feijao", quote_date, "XA", 1234.5, None),
        ("milho", quote_date, "XA", 4, None),
        ("soja", quote_date, "XA", 4, None),
        ("trigo", quote_date, None, None, "no_state"),
        ("trigo", quote_date, " ", 3, None),
    ]
    assert set(
        pd.read_parquet(output_dir / "reports" / "rejected_price_files").file_name
    ) == set(invalid_files)
    invalid_cells_pdf = pd.read_parquet(output_dir / "reports" / "unusable_price_cells")
    assert sorted(invalid_cells_pdf.cell_text) == ["31/02/2023", "n/d"]

    second_batch = {
        "feijao.csv": b"data;uf;preco_feijao\n2/1/2023;XA;7\n",
        "soja.parquet": b"cut",
    }
    ingest_price_files(
        spark, write_input_files(tmp_path / "second", second_batch), output_dir
    )
    prices_df = state_month_prices(spark, output_dir).where("uf = 'XA'")
    assert collect_sorted_rows(
        prices_df, "preco_feijao", "preco_soja", "preco_milho"
    ) == [(7, 4, 4)]


def test_incremental_merge_matches_full_aggregation(spark, medium_dir):
    ingested_pdf = to_sorted_pandas(sales_workbook_ingest(spark, medium_dir))
    combined_pdf = pd.concat(
        [pd.read_parquet(get_table_path(medium_dir, "product_sales")), ingested_pdf]
    )
    valid_pdf = combined_pdf.query("1900 <= ano <= 2100 and 1 <= mes <= 12")
    expected_pdf = valid_pdf.groupby(["codigo", "ano", "mes"]).venda.agg(
        n_rows="size", net_qty="sum"
    )
    merged_df = panel_merge_workbooks(spark, medium_dir)
    actual_pdf = to_sorted_pandas(
        merged_df.selectExpr("*", "year(periodo) as ano", "month(periodo) as mes")
    )
    assert len(ingested_pdf) > 1000
    assert_same_frame(actual_pdf, expected_pdf.reset_index())
