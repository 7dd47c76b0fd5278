"""Fetch a paginated JSON API into a response log, resolve its page links and parse its records.

The *response log* has one row per response, with ``response_id``, ``url``, ``http_status`` and
``body``. If a URL has several responses, the one with the highest ID is used. A page is a JSON
object with its records in the ``value`` array and, unless it is the last, a link to the next page.
"""

from __future__ import annotations

import datetime
import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    from_json,
    get,
    lit,
    lower,
    map_keys,
    map_values,
    posexplode,
    replace,
    size,
    spark_partition_id,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
    xxhash64,
    zip_with,
)

from demandloom.functions.text import non_empty
from demandloom.operators.frames import ensure_parallelism
from demandloom.operators.joins import can_broadcast, lookup_join
from demandloom.sources.storage import materialize

# Field names for the next-page link, in order of precedence.
NEXT_LINK_FIELDS = ("@odata.nextLink", "odata.nextLink")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAX_CONNECTIONS = 1024
# The first traversal pass covers _FIRST_REACH pages, which is enough for most chains. Each later
# pass multiplies the covered length by _LATER_GROWTH.
_FIRST_REACH, _LATER_GROWTH = 12, 4


@dataclass(frozen=True)
class FetchSettings:
    """Throttling, timeout and concurrency settings for API requests. Times are in seconds."""

    page_pause: float = 0.2
    key_pause: float = 0.4
    connect_timeout: float = 10.0
    read_timeout: float = 120.0
    connections: int = 4

    def __post_init__(self):
        if not 1 <= self.connections <= _MAX_CONNECTIONS:
            raise ValueError(
                f"Between 1 and {_MAX_CONNECTIONS} connections are possible"
            )


Transport = Callable[[str, FetchSettings], tuple[int, str]]


def http_transport(url: str, settings: FetchSettings) -> tuple[int, str]:
    """Request a URL and return the status code and body. A failed request raises ``OSError``."""
    import requests

    response = requests.get(
        url, timeout=(settings.connect_timeout, settings.read_timeout)
    )
    return response.status_code, response.text


def fetch_pages(
    start_urls: DataFrame,
    key_col: str,
    settings: FetchSettings = FetchSettings(),
    transport: Transport = http_transport,
) -> DataFrame:
    """Fetch every page reachable from each key's ``url`` and return the response log.

    Every action on the result resends the requests, so write it out first. A failed request is
    logged as a response with a null status and stops pagination only for its own key.
    """

    def iter_responses(url: str | None):
        visited_urls = set()
        while url and url not in visited_urls:
            visited_urls.add(url)
            try:
                status, body = transport(url, settings)
            except OSError:
                status, body = None, None
            yield url, datetime.datetime.now(datetime.UTC), status, body
            url = _parse_next_link(body) if status == 200 else None
            time.sleep(settings.page_pause if url else settings.key_pause)

    def fetch_partition(batches):
        for batch in batches:
            for key_value, url in batch.itertuples(index=False):
                for response in iter_responses(url):
                    yield pd.DataFrame([(key_value, *response)])

    schema = f"{key_col} string, url string, fetched_at timestamp, http_status int, body string"
    requests_df = (
        start_urls.select(key_col, "url")
        .distinct()
        .repartition(settings.connections, key_col)
    )
    # IDs increase with fetch time, so responses from a later run supersede earlier ones.
    response_id = unix_micros("fetched_at") * _MAX_CONNECTIONS + spark_partition_id()
    return requests_df.mapInPandas(fetch_partition, schema).select(
        response_id.alias("response_id"), "*"
    )


def parse_pages(
    responses: DataFrame, record_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each body into ``readable``, ``next_url``, ``n_records`` and typed ``records``.

    Materialize the result: it is much smaller than the raw JSON, and doing so avoids reparsing or
    shuffling the bodies. ``record_fields`` maps field names to string, int or double; if omitted,
    records are only counted. Name matching ignores case and underscores. A field of the wrong type
    becomes null without affecting other fields, and a non-object element yields all nulls.
    """
    link_fields_ddl = ", ".join(f"`{name}`: string" for name in NEXT_LINK_FIELDS)
    # The parser ignores trailing content after a complete value. To detect it, wrap the body in an
    # array that must end with a sentinel the body cannot predict.
    sentinel = xxhash64("body")
    wrapped = concat(lit("["), "body", lit(',{"end":'), sentinel, lit("}]"))
    schema = f"array<struct<value: array<variant>, end: long, {link_fields_ddl}>>"
    parsed = from_json(
        when(col("http_status") == 200, wrapped), schema, _STRICT_JSON_OPTIONS
    )
    is_well_formed = (size("_parsed") == 2) & (get("_parsed", 1)["end"] == sentinel)
    page = col("_page")
    object_type = "map<string, variant>"
    cast_elements = page["value"].try_cast(f"array<{object_type}>")
    # Variants reject duplicate keys, so fall back to parsing such a page's elements individually.
    fallback_elements = transform(
        _extract_json_objects(when(page.isNotNull(), col("body"))),
        lambda element: from_json(element, object_type, _STRICT_JSON_OPTIONS),
    )
    columns = {
        "readable": page.isNotNull(),
        "next_url": coalesce(*[non_empty(page[name]) for name in NEXT_LINK_FIELDS]),
        "n_records": coalesce(array_size("_elements"), lit(0)),
    }
    if record_fields:
        columns["records"] = _parse_records(col("_elements"), record_fields)
    return (
        ensure_parallelism(responses)
        .withColumn("_parsed", parsed)
        .withColumn("_page", when(is_well_formed, get("_parsed", 0)))
        .withColumn("_elements", coalesce(cast_elements, fallback_elements))
        .withColumns(columns)
        .select("response_id", "url", "http_status", *columns)
    )


def get_latest_responses(pages: DataFrame) -> DataFrame:
    """Return the latest response per URL. Only IDs are aggregated, however many a URL has."""
    latest_ids = (
        pages.groupBy("url").agg(F.max("response_id").alias("response_id")).drop("url")
    )
    return pages.join(latest_ids, "response_id", "semi")


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per record, with a 1-based ``record_no``."""
    exploded = pages.select("response_id", posexplode("records"))
    return exploded.select("response_id", (col("pos") + 1).alias("record_no"), "col.*")


def materialize_page_links(pages: DataFrame) -> DataFrame:
    """Materialize a narrow link table with one row per URL, taken from its latest response."""
    response = struct("response_id", "readable", "next_url", "n_records")
    latest = pages.groupBy("url").agg(F.max(response).alias("answer"))
    return materialize(latest.select("url", "answer.*"))


def follow_links(start_urls: DataFrame, links: DataFrame, key_col: str) -> DataFrame:
    """Return each page reachable from a key's ``url``, with 0-based ``page_no`` and ``links`` row.

    Uses pointer jumping: each pass extends all known pages by jumps of the current stride, then
    composes the jumps into longer ones. A chain of n pages takes O(log n) passes, and its pages are
    distributed across all tasks. ``links`` is the result of ``materialize_page_links``.
    """
    if not can_broadcast(links):
        # Force a sort-merge join: URLs compress so well that file size would trigger a broadcast.
        links = links.hint("merge")
    jumps = links.where(col("next_url").isNotNull()).select("url", "next_url")
    active_chains = start_urls.select(
        key_col, "url", lit(0).cast("long").alias("page_no")
    )
    finished_chains = []
    stride = 1
    growth_factor = _FIRST_REACH
    while True:
        extended = _extend_chains(active_chains, jumps, key_col, stride, growth_factor)
        chains = materialize(extended.join(links, "url", "left"))
        stride = stride * growth_factor
        # A chain that terminated or hit a cycle has no new page at the farthest position.
        active_keys = chains.where(col("page_no") == stride - 1).select(key_col)
        if active_keys.isEmpty():
            return reduce(DataFrame.unionByName, finished_chains, chains)
        finished_chains.append(lookup_join(chains, active_keys, [key_col], "anti"))
        active_chains = lookup_join(
            chains.select(extended.columns), active_keys, [key_col], "semi"
        )
        jumps = materialize(_compose_jumps(jumps, growth_factor))
        growth_factor = _LATER_GROWTH


def summarize_chains(chains: DataFrame, key_col: str) -> DataFrame:
    """Return each key's ``status`` ('ok', 'empty' or 'failed') and its page and record counts.

    A chain succeeds only if it reaches a readable page with no next link. Otherwise counts are 0.
    """
    has_last_page = count_if(_is_last_page()) > 0

    def zero_if_failed(count: Column) -> Column:
        return when(has_last_page, count).otherwise(0)

    status = (
        when(~has_last_page, "failed")
        .when(F.sum("n_records") > 0, "ok")
        .otherwise("empty")
    )
    return chains.groupBy(key_col).agg(
        status.alias("status"),
        zero_if_failed(F.count("*")).alias("n_pages"),
        zero_if_failed(F.sum("n_records")).alias("n_records"),
    )


def filter_successful_responses(
    responses: DataFrame, chains: DataFrame, key_col: str
) -> DataFrame:
    """Return the raw or parsed responses that belong to a successful chain, once each."""
    return responses.join(
        kept_pages(chains, key_col).select("response_id"), "response_id", "semi"
    )


def kept_pages(chains: DataFrame, key_col: str) -> DataFrame:
    """Return the key and ``response_id`` of every page in a successful chain."""
    successful_keys = chains.where(_is_last_page()).select(key_col)
    return lookup_join(chains, successful_keys, [key_col], "semi").select(
        key_col, "response_id"
    )


def _extract_json_objects(body: Column) -> Column:
    """Return the JSON text of each object in the ``value`` array, with null for other elements.

    Parsed as text, a string element loses its quotes and could be mistaken for an object. Adding a
    space after every quote keeps the JSON valid while ensuring that no string starts with a brace.
    """
    texts = from_json(body, "value array<string>")["value"]
    padded = from_json(replace(body, lit('"'), lit('" ')), "` value` array<string>")
    return zip_with(
        texts,
        padded[" value"],
        lambda text, padded_text: when(padded_text.startswith("{"), text),
    )


def _parse_records(elements: Column, fields: Mapping[str, str]) -> Column:
    def normalize_field_names(json_object: Column) -> Column:
        names = transform(
            map_keys(json_object), lambda name: replace(lower(name), lit("_"))
        )
        return struct(names.alias("names"), map_values(json_object).alias("values"))

    def extract_field(record: Column, name: str, data_type: str) -> Column:
        position = array_position(record["names"], name.lower().replace("_", "")).cast(
            "int"
        )
        value = get(record["values"], position - 1)
        # Serializing to JSON preserves quotes, so a quoted number fails the numeric cast.
        return (
            (value if data_type == "string" else to_json(value))
            .try_cast(data_type)
            .alias(name)
        )

    normalized = transform(elements, normalize_field_names)
    return transform(
        normalized,
        lambda record: struct(*[extract_field(record, *f) for f in fields.items()]),
    )


def _is_last_page() -> Column:
    return col("readable") & col("next_url").isNull()


def _extend_chains(
    pages: DataFrame, jumps: DataFrame, key_col: str, stride: int, growth_factor: int
) -> DataFrame:
    """Add pages up to ``growth_factor - 1`` jumps ahead, keeping each page's lowest ``page_no``."""
    hop_cols = [f"_url{hop}" for hop in range(growth_factor)]
    paths = pages.withColumnRenamed("url", hop_cols[0])
    for src_col, dst_col in pairwise(hop_cols):
        paths = paths.join(jumps.toDF(src_col, dst_col), src_col, "left")
        # Carry the last URL forward so finished chains don't cause skew on a null join key.
        paths = paths.withColumn(dst_col, coalesce(dst_col, src_col))
    exploded = paths.select(
        key_col, "page_no", posexplode(array(*hop_cols)).alias("_hops", "url")
    )
    page_no = col("page_no") + col("_hops").cast("long") * stride
    return exploded.groupBy(key_col, "url").agg(F.min(page_no).alias("page_no"))


def _compose_jumps(jumps: DataFrame, num_hops: int) -> DataFrame:
    """Compose ``num_hops`` consecutive jumps into one, dropping pages too near a chain's end."""
    composed = jumps
    next_hop = jumps.toDF("_via", "next_url")
    for _ in range(num_hops - 1):
        composed = (
            composed.toDF("url", "_via")
            .join(next_hop, "_via")
            .select("url", "next_url")
        )
    return composed


def _parse_next_link(body: str | None) -> str | None:
    try:
        page = json.loads(body or "")
    except ValueError:
        return None
    links = (
        [page.get(name) for name in NEXT_LINK_FIELDS] if isinstance(page, dict) else []
    )
    return next((link for link in links if link and isinstance(link, str)), None)
