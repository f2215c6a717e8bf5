"""Z-order keys: order-preserving column buckets with interleaved bits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_bounds(df: DataFrame, columns: Sequence[str], bits: int, sample_rows: int = 20_000) -> dict[str, list]:
    """For each text column up to 2**bits - 1 values that cut a sample of its rows into equal shares."""
    rows = df.select(*columns).orderBy(F.xxhash64(*columns, *df.columns[:1])).limit(sample_rows).collect()
    bounds = {}
    for c in columns:
        values = sorted(r[c] for r in rows if r[c] is not None)
        cuts = {values[len(values) * k >> bits] for k in range(1, 1 << bits)} if values else set()
        bounds[c] = sorted(cuts)
    return bounds


def bucket_of(column: str, bounds: list) -> Column:
    """How many ``bounds`` a value reaches; NULL comes before all."""
    if not bounds:
        return F.lit(0)
    reached = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col(column)))
    return F.when(F.col(column).isNull(), 0).otherwise(reached)


def interleave_bits(cols: Sequence[Column], bits: int) -> Column:
    """Morton code: bit i of column j goes to bit i * len(cols) + j."""
    k = len(cols)
    terms = []
    for i in range(bits):
        for j, c in enumerate(cols):
            bit = F.shiftright(F.coalesce(c, F.lit(0)).cast("long"), i).bitwiseAND(F.lit(1))
            terms.append(F.shiftleft(bit, i * k + j))
    out = terms[0]
    for t in terms[1:]:
        out = out.bitwiseOR(t)
    return out
