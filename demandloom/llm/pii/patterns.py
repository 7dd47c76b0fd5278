"""Regex-based detection of fixed-format PII.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped
without trying a shorter match. All searches run in linear time, even on long runs of letters or
digits.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for every valid match, with offsets in code points."""
    min_start = 0
    for match in _EMAIL_DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        min_start = match.start() + 1
        if match[1] and start < match.start():
            min_start = match.end()
            yield "email", start, min_start
    for match in _IP_RE.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield "ip", *match.span()
    for match in _CARD_RE.finditer(text):
        if (
            12 <= len(digits := _extract_digits(match[0])) <= 19
            and luhn_remainder(digits) == 0
        ):
            yield "card", *match.span()
    for match in _PHONE_RE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))
