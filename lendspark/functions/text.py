"""Canonical category text.

Raw category fields arrive with case and white-space variants (" Male",
"self employed", "AUTO").  A value that equals a listed spelling after
trimming, ignoring case and treating hyphen and space alike takes the listed
spelling; any other text is only trimmed.  NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Strip leading and trailing white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def match_key(c) -> Column:
    """Comparison key: trimmed, lower case, hyphens read as spaces."""
    return F.lower(F.regexp_replace(trimmed(c), "-", " "))


def _key_of(value: str) -> str:
    return value.strip().lower().replace("-", " ")


def canonical(c, values: list[str]) -> Column:
    """Listed spelling of ``c`` when it matches one of ``values``, else the trimmed text."""
    pairs = []
    for v in values:
        pairs += [F.lit(_key_of(v)), F.lit(v)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, match_key(c)), trimmed(c))


def matches(c, value: str) -> Column:
    """True when ``c`` equals ``value`` canonically (NULL when ``c`` is NULL)."""
    return match_key(c) == F.lit(_key_of(value))
