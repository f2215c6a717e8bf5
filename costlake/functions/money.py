"""Money sums that do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums run in fixed-point so that partitioning and retries never change the
# total; the result is returned as DOUBLE. Amounts of this size and more, NaN
# and infinity don't fit and are summed apart, as DOUBLE.
_EXACT = "decimal(38,18)"
_LARGE = 1e12


def money_sum(c) -> Column:
    """Sum of a DOUBLE money column, NULLs ignored, NULL when all are NULL."""
    col = F.col(c) if isinstance(c, str) else c
    large = F.abs(col.cast("double")) >= _LARGE
    exact = F.sum(F.when(~large, col.try_cast(_EXACT))).cast("double")
    rest = F.sum(F.when(large, col.cast("double")))
    return F.coalesce(exact + rest, exact, rest)
