"""Tests that compare token counts with the Hugging Face ``tokenizers`` library."""

from __future__ import annotations

import random
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from demandloom.llm.queries import TOKENIZER_FILE, token_counts
from demandloom.llm.token_counts import CHUNK_SIZE, count_tokens, run_transducer
from demandloom.llm.transducer import Transducer
from demandloom.llm.vocabularies import read_vocabulary_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_input_rows,
    make_indexed_documents,
    generate_text,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"'''stremvldST  \n.!-1²éİ漢😀",
    "the",
    "ing",
    "'re",
    "'ll",
    "aaaa",
    "....",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_buffer(read_vocabulary_file(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def machine():
    return Transducer(read_vocabulary_file(TOKENIZER_FILE).decode())


def reference_token_counts(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding.ids) for encoding in encodings]


def assert_counts(spark, tokenizer, texts, **options):
    actual_df = count_tokens(
        make_indexed_documents(spark, texts), TOKENIZER_FILE, keep=["doc_id"], **options
    )
    byte_lengths = [len((text or "").encode()) for text in texts]
    assert collect_sorted_rows(actual_df) == list(
        zip(range(len(texts)), byte_lengths, reference_token_counts(tokenizer, texts))
    )


def test_counts_match_reference_for_sample_corpus(spark, medium_dir, library):
    docs = read_input_rows(medium_dir)
    counts = reference_token_counts(library, [doc["text"] for doc in docs])
    expected = [
        (d["doc_id"], len(d["text"].encode()), n, n > 2048)
        for d, n in zip(docs, counts)
    ]
    assert collect_sorted_rows(token_counts(spark, medium_dir)) == sorted(expected)


def test_counts_match_reference_for_edge_cases_and_special_tokens(spark, library):
    special_token_texts = [
        "<|endoftext|>",
        "a<|startoftext|><|endoftext|>'s",
        "<|ENDOFTEXT|> <|endoftext|",
    ]
    special_token_texts += ["!<|endoftext|>\u0338", "<|end<|endoftext|>oftext|>"]
    assert_counts(
        spark,
        library,
        EDGE_CASE_TEXTS * 2 + special_token_texts + [generate_text(1, 100_000)],
    )


def test_counts_match_reference_for_assigned_code_points_between_letters(
    spark, library
):
    skipped_categories = ("Cs", "Co", "Cn")
    chars = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in skipped_categories
    ]
    texts = [
        "".join(f"a{c}b " for c in chars[i : i + 50]) for i in range(0, len(chars), 50)
    ]
    assert_counts(spark, library, texts)


def test_state_cache_eviction_does_not_change_counts(spark, library, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    assert_counts(
        spark, library, [generate_text(n) for n in range(40)], max_transitions=0
    )


def test_counts_match_reference_across_chunk_boundaries(machine, library):
    rng = random.Random(5)
    texts = [
        unit * n
        for unit in ("a", "ha", "-", "'", "'l", "abc")
        for n in (CHUNK_SIZE, 1001, 20_003)
    ]
    texts += ["b" + "a" * 5000, "".join(rng.choices("etaoinshr", k=20_000))]
    texts += ["x" * (CHUNK_SIZE - offset) + " we're" for offset in range(8)]
    assert run_transducer(machine, pa.array(texts)).tolist() == reference_token_counts(
        library, texts
    )


def test_counts_match_reference_for_concatenated_vocabulary_entries(machine, library):
    rng = random.Random(2)
    entries = sorted(
        t.removesuffix("</w>") for t in library.get_vocab(False) if t.isascii()
    )
    texts = ["".join(rng.choices(entries, k=rng.randint(1, 4))) for _ in range(5000)]
    assert run_transducer(machine, pa.array(texts)).tolist() == reference_token_counts(
        library, texts
    )


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=90).map("".join), min_size=1)
)
def test_counts_match_reference_for_mixed_contractions_symbols_and_words(
    machine, library, texts
):
    assert run_transducer(machine, pa.array(texts)).tolist() == reference_token_counts(
        library, texts
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(make_indexed_documents(spark, []), "byte_bpe_50k.json")
