"""Expressions that turn harvested anchor targets into page names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def form_url_decode(c: Column) -> Column:
    """Decode form-URL encoding in UTF-8 ('+' is a space, %XX are bytes).

    Falls back to the text unchanged when some '%' is not followed by two hex
    digits, the case where the decoder raises.
    """
    return F.when(c.rlike("%(?![0-9A-Fa-f]{2})"), c).otherwise(F.coalesce(F.try_url_decode(c), c))


def article_name(href: Column, suffix: str = ".html") -> Column:
    """The page name an href points to, or null when it is not an article link.

    After decoding, the text must start with '.', end with ``suffix``
    (case-sensitive) and contain a '/'; the name is the part after the last '/'
    and before the suffix, and must be non-empty with no '~'.
    """
    decoded = form_url_decode(href)
    stem_with_suffix = F.substring_index(decoded, "/", -1)
    stem = F.substring(stem_with_suffix, F.lit(1),
                       F.length(stem_with_suffix) - F.lit(len(suffix)))
    ok = (
        decoded.startswith(".")
        & decoded.endswith(suffix)
        & decoded.contains("/")
        & (F.length(stem_with_suffix) > F.lit(len(suffix)))
        & ~stem.contains("~")
    )
    return F.when(ok, stem)
