"""Text clean-up used when names are compared loosely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end: ASCII white space, Unicode separators and the
# other characters Python's str.strip removes.
_EDGE_SPACE = r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$"


def strip_ws(c) -> Column:
    """Text without leading and trailing white space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")


def folded(c) -> Column:
    """Trimmed and lower-cased text; NULL when empty."""
    v = F.lower(strip_ws(c))
    return F.when(v != "", v)


def trimmed_or_null(c) -> Column:
    """Trimmed text with case kept; NULL when empty."""
    v = strip_ws(c)
    return F.when(v != "", v)
