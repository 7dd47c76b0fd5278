"""Queries that run the operators with production settings on the tables in an input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, sha2, size

from demandloom.llm.extraction import extract_main_text
from demandloom.llm.fingerprints import edit_distance_groups
from demandloom.llm.language_model import fit_language_model, score_documents
from demandloom.llm.mixing import cyclic_weights, plan_mix
from demandloom.llm.pieces import encode_pieces
from demandloom.llm.pii.patterns import PATTERN_KINDS
from demandloom.llm.pii.redaction import find_personal_data, format_spans
from demandloom.llm.quality import judge_quality
from demandloom.llm.simhash import near_duplicate_groups
from demandloom.llm.token_counts import count_tokens
from demandloom.llm.urls import apply_url_rules, create_rule_table
from demandloom.operators.frames import ensure_parallelism
from demandloom.sources.tables import get_table_path

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_LIMIT = 2048
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (3, 1, 2)
FOLDS, HELD_OUT_FOLD = 7, 2
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return ensure_parallelism(
        spark.read.parquet(get_table_path(input_dir, "documents"))
    )


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``pages`` table: ``page_id``, ``url`` and ``html``."""
    return ensure_parallelism(spark.read.parquet(get_table_path(input_dir, "pages")))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's counts and quality check results for its language and source."""
    quality_df = judge_quality(read_documents(spark, input_dir), keep=["doc_id"])
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "outliers")


def edit_distance_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents whose verified edit distance is at most 10% of their length."""
    return edit_distance_groups(read_documents(spark, input_dir), keep=["doc_id"])


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a language model trained on six of seven folds.

    Documents with a null ID belong to no fold: they are scored but excluded from training.
    """
    docs = read_documents(spark, input_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    model = fit_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model, keep=["doc_id"]).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the 2,048-token context limit."""
    counts_df = count_tokens(
        read_documents(spark, input_dir), TOKENIZER_FILE, keep=["doc_id"]
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def sampled_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation per document and verify it by round-trip decoding."""
    return encode_pieces(
        read_documents(spark, input_dir), PIECE_MODEL_FILE, keep=["doc_id"]
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's word allocation in a mix with source weights cycling 3, 1, 2."""
    docs = read_documents(spark, input_dir)
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), keep=["doc_id"])


def main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(read_pages(spark, input_dir), keep=["page_id", "url"])


def simhash_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate group."""
    return near_duplicate_groups(read_documents(spark, input_dir), keep=["doc_id"])


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    return apply_url_rules(
        read_pages(spark, input_dir),
        create_rule_table(spark, URL_RULES),
        keep=["page_id"],
    )


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the pattern-matched spans."""

    def count_matches(kind: str) -> Column:
        matches = F.filter("pattern_spans", lambda span: span.kind == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    return find_personal_data(read_documents(spark, input_dir), keep=["doc_id"]).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(format_spans(col("pattern_spans")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
