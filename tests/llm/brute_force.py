"""Unoptimized pure-Python reference implementations of the operators."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from itertools import combinations

import xxhash

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").translate(_ASCII_LOWERCASE_MAP))


def quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def simhash(text, shingle_size=3):
    words = split_lowercase_words(text)
    shingles = (
        [
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def smallest_reachable(nodes, has_edge):
    """Map each node to the smallest node in its connected component, as defined by ``has_edge``."""
    labels = {node: node for node in nodes}
    for left, right in combinations(labels, 2):
        if labels[left] != labels[right] and has_edge(left, right):
            low, high = sorted([labels[left], labels[right]])
            labels.update(
                {node: low for node, label in labels.items() if label == high}
            )
    return labels


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def common_subsequence_length(left, right):
    row = [0] * (len(right) + 1)
    for a in left:
        prev_row, row = row, [0]
        for j, b in enumerate(right, 1):
            row.append(max(prev_row[j], row[-1], prev_row[j - 1] + (a == b)))
    return row[-1]


def unigram_scores(training_texts, texts):
    """Score texts with an add-one smoothed unigram model.

    Return (token count, in-vocabulary token count, log10 probability) for each text, along with
    the total number of training tokens.
    """
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    total = counts.total()
    scores = []
    for text in texts:
        frequencies = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = sum(
            math.log10((c + 1) / (total + len(counts) + 1)) for c in frequencies
        )
        scores.append((len(frequencies), sum(c > 0 for c in frequencies), score))
    return scores, total


def mix_targets(sizes, weights, budget_factor=1.5, max_epochs=2.0):
    targets, remaining_sources = {}, set(sizes)
    while remaining_sources:
        budget = budget_factor * sum(sizes.values()) - sum(targets.values())
        budget_per_weight = budget / sum(weights[s] for s in remaining_sources)
        allocations = {s: budget_per_weight * weights[s] for s in remaining_sources}
        capped = {
            s: max_epochs * sizes[s]
            for s in remaining_sources
            if allocations[s] > max_epochs * sizes[s]
        }
        targets |= capped or allocations
        remaining_sources -= set(targets)
    return targets


def url_verdict(url, rules):
    """Return the URL's host, path, most specific matching rule and verdict."""
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (match[1].translate(_ASCII_LOWERCASE_MAP), match[2]) if match else ("", "")
    )
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def find_pii_spans(text):
    def extract_digits(candidate):
        return [int(char) for char in candidate if char.isdigit()]

    def is_luhn_valid(candidate):
        digits = extract_digits(candidate)[::-1]
        return (
            sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits)) % 10
            == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19 and is_luhn_valid(m),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    ]
    spans = [
        (match.start(), priority, pii_type, match.end())
        for priority, (pii_type, pattern, is_valid) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(pii_type, start, end) for start, _, pii_type, end in sorted(spans)]
