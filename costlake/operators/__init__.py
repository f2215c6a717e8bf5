"""Relational building blocks: keep-last dedup, null-safe merge, z-order, hierarchy walk."""

from costlake.operators.dedup import keep_last, null_safe_on
from costlake.operators.merge import merge_upsert, union_evolving

__all__ = ["keep_last", "null_safe_on", "merge_upsert", "union_evolving"]
