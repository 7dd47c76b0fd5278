"""End-to-end pipeline tests that check each stage's effect on the decoded output."""

from __future__ import annotations

import re
from collections import Counter

import pytest

import corpus_pipeline
from demandloom.llm.pieces import decode_pieces
from demandloom.llm.queries import PIECE_MODEL_FILE
from tests.llm.corpora import documents, make_indexed_documents, generate_text
from tests.support import capture_executed_plans


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = {n: generate_text(n, 100) for n in range(60)}
    # Synthetic test data: low-quality texts, duplicates and an email address.
    low_quality = {
        100: None,
        101: "too short",
        102: generate_text(102).upper(),
        103: "buy it now " * 30,
    }
    duplicates = {200: clean[1], 201: clean[2].replace(" ", "  ").replace("ba", "Ba")}
    with_pii = {300: f"{generate_text(300, 97)} mail jo@example.org now"}
    docs_df = documents(
        spark,
        list((clean | low_quality | duplicates | with_pii).items()) + [(3, clean[3])],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    rows = decode_pieces(
        corpus_pipeline.run(spark, str(tmp_path)), PIECE_MODEL_FILE
    ).collect()

    expected = clean | {300: with_pii[300].replace("jo@example.org", "[EMAIL]")}
    assert {row.doc_id: row.decoded for row in rows} == expected
    assert all(row.lossless and row.n_chars == len(row.decoded) for row in rows)
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}
    assert abs(len(rows) - 1.5 * len(expected)) < 1


@pytest.mark.parametrize("stage", ["simhash_near_dedup", "source_mixing"])
def test_stage_shuffles_text_only_once(spark, configure, tmp_path, stage):
    configure("spark.sql.adaptive.enabled", "false")
    make_indexed_documents(
        spark, [generate_text(n % 5) for n in range(9)]
    ).write.parquet(f"{tmp_path}/docs")
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, spark.read.parquet(f"{tmp_path}/docs"), ""
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    (plan,) = capture_executed_plans(spark, result_df.collect)
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[.*(?:row|first)#", plan)) == 1
