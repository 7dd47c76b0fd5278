"""Allow and block rules for URLs, matched by hash prefixes as in the Safe Browsing protocol.

Each URL is expanded into lookup expressions, each a host suffix followed by a path prefix. An
equi-join on the first four bytes of an expression's SHA-256 finds the candidate rules, and
comparing the full digest filters out prefix collisions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    assert_true,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    translate,
    unhex,
    when,
)

from demandloom.llm.rows import KeepColumns, pack_columns, text_of, unpack_columns
from demandloom.operators.frames import create_literal_df
from demandloom.operators.joins import lookup_join, salted_join
from demandloom.sources.storage import materialize

MAX_RULE_LENGTH = 2048
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. Returns an empty string if the URL has no ``://``.
    """
    return _lower_ascii(regexp_extract(url, _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path: everything after the host, up to ``?`` or ``#``."""
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def url_query(url: Column) -> Column:
    """Extract the query string: everything after the path, up to ``#``."""
    return regexp_extract(url, _URL_PARTS_PATTERN, 3)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    return create_literal_df(spark, rules, "verdict string, host string, path string")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    prefix_bytes: int = 4,
    url: str = "url",
    keep: KeepColumns = None,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule`` and the ``verdict``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``, and may be of any size. A
    rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    rule takes precedence, with ties broken by the longer host, then by block over allow. A null
    path matches every path. A rule with no host, an unknown verdict or more than
    ``MAX_RULE_LENGTH`` characters fails the job.

    A URL that is null, lacks ``://`` or matches no rule gets a null rule and the ``default``
    verdict.
    """
    rules = materialize(_validate_rules(rules))
    parsed_pages = pack_columns(
        pages, keep, host=url_host(text_of(url)), path=url_path(text_of(url))
    )
    expressions = _generate_lookup_expressions(
        parsed_pages.select("host", "path").distinct(), rules
    )

    precedence = [
        length("expression").alias("length"),
        length("host").alias("host_length"),
    ]
    rule_struct = struct(*precedence, "verdict", "expression", "digest")
    colliding_rules = collect_set(rule_struct).alias("colliding")
    rules_by_prefix = (
        _with_hash_prefix(rules, prefix_bytes).groupBy("prefix").agg(colliding_rules)
    )
    candidates = lookup_join(
        _with_hash_prefix(expressions, prefix_bytes),
        rules_by_prefix,
        ["prefix"],
        "inner",
    )
    digest_match = array_max(
        F.filter("colliding", lambda rule: rule.digest == col("digest"))
    )
    best_matches = candidates.groupBy("host", "path").agg(
        F.max(digest_match).alias("winner")
    )
    verdicts = best_matches.select(
        "host", "path", "winner.expression", "winner.verdict"
    )
    return unpack_columns(
        salted_join(parsed_pages, verdicts, ["host", "path"]),
        "host",
        "path",
        rule=col("expression"),
        verdict=coalesce("verdict", lit(default)),
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(text_of("host"))
    path = text_of("path")
    is_within_limit = length(concat(host, path)) <= MAX_RULE_LENGTH
    is_valid = col("verdict").isin("allow", "block") & (host != "") & is_within_limit
    error_message = concat(
        lit("Invalid URL rule "), to_json(struct("verdict", "host", "path"))
    )
    validated_rules = rules.filter(assert_true(is_valid, error_message).isNull())
    expression = concat(host, path).alias("expression")
    return validated_rules.select(
        "verdict", host.alias("host"), path.alias("path"), expression
    )


def _generate_lookup_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each URL into one row per lookup ``expression`` that could match a rule.

    Only the host label counts and path lengths that occur in ``rules`` are used. Their number is
    bounded by ``MAX_RULE_LENGTH``, which keeps the fan-out small regardless of URL length. Most
    rule paths end with a slash, so a path prefix must too, unless a rule path of the same length
    has no trailing slash.
    """
    labels = split("host", r"\.")
    path = col("path")
    rule_sizes = rules.agg(
        collect_set(size(labels)),
        collect_set(length(path)),
        collect_set(when(~path.endswith("/"), length(path))),
    ).first()
    label_counts, path_lengths, non_slash_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )

    def is_candidate_length(n: Column) -> Column:
        ends_with_slash = substring(path, n, 1) == "/"
        return (n <= length(path)) & (
            ends_with_slash | array_contains(non_slash_lengths, n)
        )

    suffixes = transform(
        F.filter(label_counts, lambda n: n <= size("labels")),
        lambda n: array_join(F.slice("labels", -n, n), "."),
    )
    prefixes = transform(
        F.filter(path_lengths, is_candidate_length), lambda n: left(path, n)
    )
    url_parts = urls.withColumns({"labels": labels, "prefixes": prefixes})
    url_parts = url_parts.withColumn("suffix", explode(suffixes))
    expressions = transform("prefixes", lambda prefix: concat("suffix", prefix))
    return url_parts.select("host", "path", explode(expressions).alias("expression"))


def _with_hash_prefix(df: DataFrame, prefix_bytes: int) -> DataFrame:
    hashed = df.withColumn("digest", unhex(sha2("expression", 256)))
    return hashed.withColumn("prefix", substring("digest", 1, prefix_bytes))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
