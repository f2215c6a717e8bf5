"""Scope strings: display names, file-safe names and operator-typed scope lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlake.functions.text import strip_ws


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scope_name(scope) -> Column:
    """Short display name of a scope path, by the naming rule of the cost tables.

    Split at '/'. If a segment is exactly 'subscriptions' and another segment
    follows the first such one: 'subscription-' plus the first 8 characters of
    that next segment. Else, the same with 'managementGroups' giving 'mg-' plus
    the next segment. Else the last segment, or the first 20 characters of the
    whole string when the last segment is empty. Case-sensitive.
    """
    s = _col(scope)
    parts = F.split(s, "/", -1)
    n = F.size(parts)
    sub_at = F.array_position(parts, F.lit("subscriptions")).cast("int")
    mg_at = F.array_position(parts, F.lit("managementGroups")).cast("int")
    last = F.element_at(parts, -1)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when((sub_at > 0) & (sub_at < n),
              F.concat(F.lit("subscription-"), F.substring(F.get(parts, sub_at), 1, 8)))
        .when((mg_at > 0) & (mg_at < n), F.concat(F.lit("mg-"), F.get(parts, mg_at)))
        .when(last != "", last)
        .otherwise(F.substring(s, 1, 20))
    )


def safe_file_name(name) -> Column:
    """A scope name with every '/' and '\\' replaced by '_', for file names."""
    return F.translate(_col(name), "/\\", "__")


def scope_list(text) -> Column:
    """Distinct scopes of a comma-separated list, trimmed of white space of any kind, blanks dropped."""
    items = F.transform(F.split(_col(text), ",", -1), strip_ws)
    return F.array_distinct(F.filter(items, lambda x: x != ""))
