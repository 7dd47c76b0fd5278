"""Preprocess raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Results
are written as Parquet to the shared checkpoint directory and read back, so executor loss retries a
task without recomputing earlier stages. All stages except the last preserve the input columns,
and empty input produces empty output.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from demandloom.llm.mixing import cyclic_weights, mix_sources
from demandloom.llm.pieces import encode_pieces
from demandloom.llm.pii.redaction import redact_personal_data
from demandloom.llm.quality import filter_quality
from demandloom.llm.queries import PIECE_MODEL_FILE, SOURCE_WEIGHTS, read_documents
from demandloom.llm.simhash import drop_near_duplicates
from demandloom.session import build_session
from demandloom.sources.outputs import OutputStore
from demandloom.sources.storage import short_lived_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out texts that are null, short, repetitive, or outliers for their language and source."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per cluster (nulls last)."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0-2 times to match source weights cycling through 3, 1, 2 (nulls last)."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with sampled subword ids (none for null text). Duplicates get the same ids."""
    return encode_pieces(
        docs, PIECE_MODEL_FILE, keep=[name for name in docs.columns if name != "text"]
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the input directory."""
    docs = read_documents(spark, sf_dir)
    output_store = OutputStore(spark)
    for name, stage in STAGES:
        with short_lived_scratch(spark):
            docs = output_store.table(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the result to the ``training_mix`` table."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder with the table documents")
    parser.add_argument("output", help="folder for the result")
    arguments = parser.parse_args()
    spark = build_session()
    OutputStore(spark, arguments.output).table(
        "training_mix", run(spark, arguments.input)
    )


if __name__ == "__main__":
    main()
