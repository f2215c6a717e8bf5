"""Upsert by key and union of batches whose columns drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from costlake.operators.dedup import null_safe_on


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is absent from ``source``, plus all source rows.

    Matched rows are replaced whole, new rows inserted, other rows kept; nothing
    is deleted. Keys compare NULL-safe, so a rerun with NULL keys is idempotent.
    ``source`` should already hold one row per key.
    """
    kept = target.join(source, null_safe_on(target, source, keys), "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def union_evolving(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Bag union aligned by column name; a column one side lacks is NULL there."""
    return older.unionByName(newer, allowMissingColumns=True)
