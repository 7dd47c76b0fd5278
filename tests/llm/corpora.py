"""Small test corpora. All text, including PII, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from demandloom.operators.frames import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

_SYLLABLES = "ba ke mi lo su ran te vi no ga per di un al es tro que ñu ée sch".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  leading and\ttrailing \r\n\r\n",
    "no\u00a0break\u2003spaces\x1care\x85not separators",
    "ÉCOLE İstanbul ΟΔΟΣ ß ǅ e\u0301 \u1100\u1161",
    "漢字かな 한국어 😀😀 𝔘𝔫𝔦 \x00 \ufffd ▁x▁",
    "same line\nsame line\n\n \nsame line\r\n \nsame line",
    "a " * 40,
    "x" * 3000,
    "# * $ % & | < > ### <s></s>",
]


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate multiline text from random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 17 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    rows_with_defaults = [
        (*row, "en", "web")[:4] if len(row) == 2 else row for row in rows
    ]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in rows_with_defaults
    ]
    return create_literal_df(spark, rows_with_length, DOCUMENTS_SCHEMA)


def make_indexed_documents(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ID."""
    return documents(spark, list(enumerate(texts)))


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case and long texts, nulls in each column, and duplicate IDs and rows."""
    rows = [(n, text, "en", "web") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(100 + n, generate_text(n), "en", f"site{n % 3}") for n in range(12)]
    rows += [
        (200, generate_text(50, 30_000), "de", "books"),
        (-(2**63), generate_text(51), None, "web"),
    ]
    rows += [
        (None, generate_text(52), "en", None),
        (None, None, None, None),
        (100, generate_text(53), "en", ""),
    ]
    return rows + [rows[-1], rows[-1], rows[0]]


def read_input_rows(input_dir: str, table: str = "documents") -> list[dict]:
    """Read a generated test table as a list of dicts."""
    return pq.read_table(Path(input_dir, f"{table}.parquet")).to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
