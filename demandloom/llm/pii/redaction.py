"""Detect and redact PII spans in documents."""

from __future__ import annotations

import functools
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    transform,
    xxhash64,
)

from demandloom.llm import batches
from demandloom.llm.pii import crf
from demandloom.llm.pii.crf import Span, SpanModel
from demandloom.llm.pii.examples import PII_KINDS, generate_examples
from demandloom.llm.pii.patterns import PATTERN_KINDS, pattern_spans
from demandloom.llm.rows import (
    KeepColumns,
    column,
    pack_columns,
    text_of,
    unpack_columns,
)

DEFAULT_NUM_EXAMPLES = 10_000
_SLICE_BYTES = batches.MEGABYTE // 4
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


@functools.cache
def default_span_model() -> SpanModel:
    """Return the default model, trained on ``DEFAULT_NUM_EXAMPLES`` synthetic examples.

    The first call takes a few seconds to train the model, which is then cached.
    """
    return crf.train(
        generate_examples(DEFAULT_NUM_EXAMPLES, seed=42), PII_KINDS, epochs=1
    )


def fit_span_model(
    labelled_df: DataFrame, max_examples: int = 20_000, epochs: int = 3
) -> SpanModel:
    """Train a span model on short passages with ``text`` and ``spans`` columns.

    ``spans`` must have the schema returned by ``find_personal_data``. At most ``max_examples`` rows
    are used, sampled by hash. Rows with null text are skipped.
    """
    passages_df = labelled_df.select("text", "spans").filter(col("text").isNotNull())
    sampled_rows = (
        passages_df.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    )
    examples = [
        (text, [tuple(span) for span in spans or []]) for text, spans in sampled_rows
    ]
    kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
    return crf.train(examples, kinds, epochs)


def find_personal_data(
    docs: DataFrame,
    model: SpanModel | None = None,
    *,
    text: str = "text",
    keep: KeepColumns = None,
) -> DataFrame:
    """Detect PII and add ``pattern_spans`` and ``spans`` columns, as arrays of (kind, start, end).

    ``pattern_spans`` holds the regex matches. ``spans`` holds all of those, plus any model
    predictions that are not contained in a regex match.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start, then by kind in
    ``PATTERN_KINDS`` order. A null text has no spans.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        tuple(model or default_span_model())
    )

    def detect_batch(texts: pa.Array) -> pa.Array:
        regex_spans_by_row = [[]] * len(texts)
        spans_by_row = [[]] * len(texts)
        for row_idx, _, regex_spans, spans in _detect_spans(
            texts, SpanModel(*model_broadcast.value)
        ):
            regex_spans_by_row[row_idx], spans_by_row[row_idx] = regex_spans, spans
        return batches.to_struct_array(
            pattern_spans=pa.array(regex_spans_by_row, pa.list_(_SPAN_TYPE)),
            spans=pa.array(spans_by_row, pa.list_(_SPAN_TYPE)),
        )

    spans_type = "array<struct<kind: string, start: int, end: int>>"
    result_schema = f"pattern_spans {spans_type}, spans {spans_type}"
    detect_udf = batches.sliced_udf(detect_batch, result_schema, _SLICE_BYTES)
    detected_df = pack_columns(docs, keep, found=detect_udf(text_of(text)))
    return unpack_columns(
        detected_df.select("row", "found.*"), "pattern_spans", "spans"
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel | None = None, *, text: str = "text"
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one mask, which uses the first span's kind. Texts with no
    spans, null texts and all other columns are left unchanged.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        tuple(model or default_span_model())
    )

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for row_idx, original, _, spans in _detect_spans(
            texts, SpanModel(*model_broadcast.value)
        ):
            redacted_texts[row_idx] = _mask_spans(original, spans) if spans else None
        return pa.array(redacted_texts, pa.string())

    redacted_col = batches.sliced_udf(redact_batch, "string", _SLICE_BYTES)(
        text_of(text)
    )
    return docs.withColumn(text, coalesce(redacted_col, column(text)))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def _detect_spans(texts: pa.Array, model: SpanModel):
    """Yield (row index, text, regex spans, all spans) for each row."""
    text_list = texts.to_pylist()
    precedence = {kind: rank for rank, kind in enumerate(PATTERN_KINDS)}

    def sort_key(span: Span) -> tuple[int, int, int]:
        return span[1], precedence.get(span[0], len(precedence)), span[2]

    for row_idx, (text, predicted_spans) in enumerate(
        zip(text_list, crf.decode(text_list, model))
    ):
        regex_spans = sorted(pattern_spans(text), key=sort_key)
        starts = [start for _, start, _ in regex_spans]
        running_max_end = [0, *accumulate((end for _, _, end in regex_spans), max)]
        extra_spans = [
            span
            for span in predicted_spans
            if running_max_end[bisect_right(starts, span[1])] < span[2]
        ]
        yield row_idx, text, regex_spans, sorted(
            regex_spans + extra_spans, key=sort_key
        )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join(parts) + text[position:]
