"""Test every operator and stage with empty tables, edge-case rows and column name collisions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import concat, create_map, lit

from corpus_pipeline import STAGES
from demandloom.llm.extraction import extract_main_text
from demandloom.llm.fingerprints import edit_distance_groups, fingerprint_documents
from demandloom.llm.language_model import fit_language_model, score_documents
from demandloom.llm.mixing import cyclic_weights, plan_mix
from demandloom.llm.pieces import encode_pieces
from demandloom.llm.pii.redaction import find_personal_data
from demandloom.llm.quality import judge_quality
from demandloom.llm.queries import TOKENIZER_FILE, PIECE_MODEL_FILE, URL_RULES
from demandloom.llm.simhash import near_duplicate_groups
from demandloom.llm.token_counts import count_tokens
from demandloom.llm.urls import apply_url_rules, create_rule_table
from demandloom.session import run_concurrently
from tests.llm.corpora import make_edge_case_rows, documents
from tests.support import get_physical_plan

OPERATORS = {
    "quality": judge_quality,
    "fingerprints": fingerprint_documents,
    "edit_groups": edit_distance_groups,
    "scores": lambda docs: score_documents(docs, fit_language_model(docs)),
    "token_counts": lambda docs: count_tokens(docs, TOKENIZER_FILE),
    "pieces": lambda docs: encode_pieces(docs, PIECE_MODEL_FILE),
    "mix": lambda docs: plan_mix(docs, cyclic_weights(docs, (3, 1, 2))),
    "main_text": extract_main_text,
    "simhash": near_duplicate_groups,
    "urls": lambda docs: apply_url_rules(
        docs, create_rule_table(docs.sparkSession, URL_RULES)
    ),
    "pii": find_personal_data,
}
INTERMEDIATE_COLUMNS = (
    "row row_no key root block word cohort pool address found n _salt a.b".split()
)
RESULT_COLUMNS = (
    "KEPT n_words fingerprint score n_tokens piece_ids size Host spans class_id".split()
)


def make_documents_with_extra_columns(spark, rows):
    extra_columns = {
        name: lit(f"own {name}") for name in INTERMEDIATE_COLUMNS + RESULT_COLUMNS
    }
    url = concat(lit("http://"), "source", lit(".net/es/"), "doc_id")
    extra_columns["meta"] = create_map(lit(1), "lang")
    page_columns = {"url": url, "html": concat(lit("<p>"), "text")}
    return documents(spark, rows).coalesce(2).withColumns(extra_columns | page_columns)


def run_on_full_and_empty(spark, transform):
    """Apply ``transform`` to the edge-case table and return the output rows.

    Also check that an empty input produces no rows and the same schema.
    """

    def run(rows):
        result = transform(make_documents_with_extra_columns(spark, rows))
        return result.dtypes, result.collect(), get_physical_plan(result)

    full_result, empty_result = run_concurrently(
        spark, lambda: run(make_edge_case_rows()), lambda: run([])
    )
    assert empty_result[:2] == (full_result[0], [])
    assert len({name.lower() for name, _ in full_result[0]}) == len(full_result[0])
    assert not any(
        node in full_result[2]
        for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
    assert all(
        row[name] == f"own {name}"
        for row in full_result[1]
        for name in INTERMEDIATE_COLUMNS
    )
    return full_result[1]


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_input_rows_and_columns(spark, name):
    rows = run_on_full_and_empty(spark, OPERATORS[name])
    expected = Counter(
        (doc_id, lang, source) for doc_id, _, lang, source in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.meta[1], row.source) for row in rows) == expected


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_preserves_extra_columns(spark, name):
    rows = run_on_full_and_empty(
        spark, lambda docs: dict(STAGES)[name](spark, docs, "")
    )
    assert rows
    if name != STAGES[-1][0]:
        assert (
            list(rows[0].asDict())
            == make_documents_with_extra_columns(spark, []).columns
        )
        assert all(
            row[column] == f"own {column}" for row in rows for column in RESULT_COLUMNS
        )
