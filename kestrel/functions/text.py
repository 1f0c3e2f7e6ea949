"""Token expressions.

A token is a maximal run of characters other than space, tab, line feed,
carriage return and form feed. Vertical tab and no-break space are ordinary
characters, so they stay inside tokens; case, punctuation and Unicode are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, tab, line feed, carriage return, form feed.
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"


def tokens(col: str | Column) -> Column:
    """Array of the tokens of a string column, in order; empty for blank text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(TOKEN_PATTERN), 0)
