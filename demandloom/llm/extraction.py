"""Extract the main text of web pages by diffing each against the page with the nearest URL.

Pages with adjacent URLs on a host share a template, so lines that appear in both in the same order
are treated as boilerplate and removed.

Two cases cannot be resolved by diffing and rely on the markup instead. Rotating ads and reader
comments differ between pages but are not article content. Conversely, a paragraph inside an
``<article>`` element is kept even if the neighbouring article quotes it.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_list,
    explode,
    inline,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from demandloom.llm import batches
from demandloom.llm.html_lines import (
    ARTICLE,
    FURNITURE,
    MAIN,
    PROSE,
    extract_text_lines,
)
from demandloom.llm.rows import KeepColumns, pack_columns, text_of, unpack_columns
from demandloom.llm.urls import url_host, url_path, url_query
from demandloom.operators.joins import lookup_join
from demandloom.operators.ordering import rank_rows
from demandloom.sources.storage import materialize

# Treat a neighbour as a duplicate if diffing against it leaves less than this fraction of a page.
MIN_UNIQUE_CONTENT_RATIO = 0.1
_PARSED_PAGE_SCHEMA = (
    "outline array<int>, places array<int>, deletable array<boolean>, lines binary"
)


def extract_main_text(
    pages: DataFrame, *, url: str = "url", html: str = "html", keep: KeepColumns = None
) -> DataFrame:
    """Add ``text``, ``n_chars`` and ``n_template_lines`` (lines shared with a reference page).

    The text is the article's blocks joined by blank lines, and is empty for a null or empty page.
    URLs on a host are sorted by path, then query. The reference page is the neighbour sharing more
    leading path segments, with ties going to the earlier one. If it is a duplicate, the other
    neighbour is used. Rows with the same URL have the same neighbours. Pages with no host or no
    reference page are cleaned using markup only.

    Only line hashes are shuffled to neighbours. Pages are parsed twice rather than persisted.
    """
    hash_lines_udf = batches.sliced_udf(_outlines, "array<int>")
    parse_udf = batches.sliced_udf(_parse, _PARSED_PAGE_SCHEMA)
    remove_template_udf = batches.sliced_udf(
        _difference, "text string, n_template_lines long"
    )
    url_col = text_of(url)
    url_parts = [
        url_host(url_col).alias("host"),
        url_path(url_col).alias("path"),
        url_query(url_col).alias("q"),
    ]
    url_key = xxhash64(*url_parts)

    pages_with_host = pages.filter(url_host(url_col) != "")
    line_hashes = pages_with_host.select(
        url_key.alias("address"), hash_lines_udf(text_of(html)).alias("outline")
    )
    line_hashes = line_hashes.groupBy("address").agg(F.max("outline").alias("outline"))
    with_hashes = _pair_neighbouring_urls(
        pages_with_host.select(*url_parts).distinct()
    ).join(line_hashes.hint("merge"), "address")
    grouped_by_url = with_hashes.select(inline("askers"), "outline").groupBy("address")
    sorted_hashes = sort_array(
        collect_list(struct("distance", "side", "outline"))
    ).outline
    neighbour_hashes = grouped_by_url.agg(sorted_hashes.alias("partners"))

    parsed = pack_columns(pages, keep, address=url_key, page=parse_udf(text_of(html)))
    join_keys = pages.select(url_key.alias("address"))
    joined = lookup_join(parsed, neighbour_hashes, ["address"], count_on=join_keys)
    cleaned = joined.select(
        "row", remove_template_udf("page", "partners").alias("it")
    ).select("row", "it.*")
    with_length = cleaned.withColumn("n_chars", length("text").cast("long"))
    return unpack_columns(with_length, "text", "n_chars", "n_template_lines")


def find_common_lines(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence, using linear space."""
    shared = set(left) & set(right)
    shared_indices = [i for i, line in enumerate(left) if line in shared]
    aligned = _hirschberg_align(
        [left[i] for i in shared_indices], [line for line in right if line in shared]
    )
    return [shared_indices[i] for i in aligned]


def _hirschberg_align(left: list[int], right: list[int]) -> list[int]:
    """Recursively halve ``left`` and split ``right`` to maximize matches (Hirschberg, 1975)."""
    if left == right:
        return list(range(len(left)))
    if len(left) < 2 or not right:
        return [0] if left and left[0] in right else []
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[mid:][::-1], right[::-1])
    split = int(np.argmax(forward + backward[::-1]))
    suffix_indices = _hirschberg_align(left[mid:], right[split:])
    return _hirschberg_align(left[:mid], right[:split]) + [
        mid + i for i in suffix_indices
    ]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the longest common subsequence length of ``left`` and each prefix of ``right``."""
    right_array = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        np.maximum(lengths[1:], lengths[:-1] + (right_array == line), out=lengths[1:])
        np.maximum.accumulate(lengths, out=lengths)
    return lengths


def _pair_neighbouring_urls(urls: DataFrame) -> DataFrame:
    """Return each ``address`` with its same-host neighbours and their distances in ``askers``.

    Neighbours are found from a global ranking, so no task has to hold all URLs of a host.
    """
    ranked = rank_rows(materialize(urls), ["host", "path", "q"])
    url_struct = struct(
        xxhash64("host", "path", "q").alias("address"), "host", "path"
    ).alias("here")
    exploded = ranked.select(
        "rank_no", url_struct, explode(lit([-1, 0, 1])).alias("side")
    )
    with_neighbours = exploded.groupBy(col("rank_no") + col("side")).agg(
        F.max(when(col("side") == 0, col("here"))).alias("own"),
        collect_list(when(col("side") != 0, struct("side", "here"))).alias("others"),
    )

    def build_neighbour_struct(neighbour: Column) -> Column:
        distance = (-_common_prefix_length(neighbour.here.path, col("own.path"))).alias(
            "distance"
        )
        return struct(
            neighbour.here.address.alias("address"),
            distance,
            neighbour.side.alias("side"),
        )

    same_host = F.filter(
        "others", lambda neighbour: neighbour.here.host == col("own.host")
    )
    return with_neighbours.select(
        "own.address", transform(same_host, build_neighbour_struct).alias("askers")
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    matches = zip_with(
        F.split(left, "/"), F.split(right, "/"), lambda a, b: a.eqNullSafe(b)
    )
    return array_position(array_append(matches, False), False) - 1


def _hash_lines(lines: list[tuple[str, int]]) -> list[int]:
    return [xxhash.xxh32_intdigest(line.encode()) - 2**31 for line, _ in lines]


def _outlines(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_hash_lines(extract_text_lines(html)) for html in pages.to_pylist()],
        pa.list_(pa.int32()),
    )


def _parse(pages: pa.Array) -> pa.Array:
    """Hash all lines of each page and compress its candidate content lines for transfer."""
    line_hashes = []
    content_indices = []
    deletable = []
    compressed_texts = []
    for html in pages.to_pylist():
        lines = extract_text_lines(html)
        candidates = _select_content_lines(lines)
        line_hashes.append(_hash_lines(lines))
        content_indices.append(candidates)
        deletable.append([not lines[i][1] & PROSE for i in candidates])
        compressed_texts.append(
            zlib.compress("\n".join(lines[i][0] for i in candidates).encode(), 1)
        )
    return batches.to_struct_array(
        outline=pa.array(line_hashes, pa.list_(pa.int32())),
        places=pa.array(content_indices, pa.list_(pa.int32())),
        deletable=pa.array(deletable, pa.list_(pa.bool_())),
        lines=pa.array(compressed_texts, pa.binary()),
    )


def _select_content_lines(lines: list[tuple[str, int]]) -> list[int]:
    """Return non-boilerplate line indices, limited to the article or main region if long enough."""
    candidates = [i for i, (_, flags) in enumerate(lines) if not flags & FURNITURE]
    min_chars = MIN_UNIQUE_CONTENT_RATIO * sum(len(lines[i][0]) for i in candidates)
    for region in (ARTICLE, MAIN):
        region_indices = [i for i in candidates if lines[i][1] & region]
        if sum(len(lines[i][0]) for i in region_indices) > min_chars:
            return region_indices
    return candidates


def _difference(pages: pa.Array, partner_lists: pa.Array) -> pa.Array:
    texts, n_shared = [], []
    for page, neighbours in zip(pages.to_pylist(), partner_lists.to_pylist()):
        lines = dict(
            zip(page["places"], zlib.decompress(page["lines"]).decode().split("\n"))
        )
        min_chars = MIN_UNIQUE_CONTENT_RATIO * sum(map(len, lines.values()))
        template_indices = set()
        for neighbour in neighbours or []:
            common = set(find_common_lines(page["outline"], neighbour))
            if (
                sum(len(line) for i, line in lines.items() if i not in common)
                >= min_chars
            ):
                template_indices = common
                break
        deleted = {
            i for i, is_deletable in zip(lines, page["deletable"]) if is_deletable
        } & template_indices
        texts.append("\n\n".join(line for i, line in lines.items() if i not in deleted))
        n_shared.append(len(template_indices))
    return batches.to_struct_array(
        text=pa.array(texts, pa.string()),
        n_template_lines=pa.array(n_shared, pa.int64()),
    )
