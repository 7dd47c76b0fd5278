"""String expressions for name normalization, keyword categorization and labels."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    translate,
    trim,
    when,
)

from demandloom.functions import ColumnOrName, as_column

# Maps accented lowercase Latin, Greek and Cyrillic letters to their base letters.
_BASE_LETTERS = {
    letter: base
    for block in (range(0x00C0, 0x0530), range(0x1E00, 0x2000))
    for letter in map(chr, block)
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def fold_name(text: ColumnOrName) -> Column:
    """Normalize a name for matching: trim, lowercase, and strip precomposed and combining accents."""
    normalized = translate(
        lower(trim(text)), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return regexp_replace(normalized, r"\p{Mn}", "")


def non_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace empty or space-only strings with null, leaving other values unchanged."""
    return when(trim(text) != "", as_column(text))


def keyword_category(text: ColumnOrName, rules: Mapping[str, Sequence[str]]) -> Column:
    """Return the first category in ``rules`` with a keyword contained in the lowercased text."""
    lowercased = lower(text)
    return coalesce(
        *[
            when(lowercased.contains(keyword), category)
            for category, keywords in rules.items()
            for keyword in keywords
        ]
    )


def lag_label(variable: ColumnOrName, lag: ColumnOrName) -> Column:
    """Build the label for a lagged variable, such as ``geral_ipca_lag2``."""
    return concat(variable, lit("_lag"), as_column(lag).cast("string"))


def significance_stars(p_value: ColumnOrName) -> Column:
    """Return ``***``, ``**`` or ``*`` for p-values below 0.01, 0.05 or 0.1, else an empty string."""
    p_value = as_column(p_value)
    stars = (
        when(p_value < 0.01, "***").when(p_value < 0.05, "**").when(p_value < 0.1, "*")
    )
    return stars.otherwise("")
