"""The Tags column: JSON text of key/value pairs, often messy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlake.functions.text import folded, strip_ws

TAG_MAP = "map<string,string>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_map(tags) -> Column:
    """Tags as a map when the text is a JSON object, else NULL."""
    return _whole(tags, f"array<{TAG_MAP}>")


def _whole(text, kind: str) -> Column:
    """The one JSON value that ``text`` consists of, or NULL: inside brackets, anything after it is an error
    or a second element."""
    found = F.from_json(F.concat(F.lit("["), _col(text), F.lit("]")), kind, {"allowSingleQuotes": "false"})
    return F.when(F.size(found) == 1, F.get(found, 0))


def tag_state(tags) -> Column:
    """null, empty, invalid (not JSON), not_object, empty_object or ok."""
    t = _col(tags)
    m = tag_map(t)
    is_json = _whole(t, "array<string>").isNotNull() | (strip_ws(t) == "null")
    return (F.when(t.isNull(), "null")
            .when(strip_ws(t) == "", "empty")
            .when(m.isNotNull() & (F.size(m) == 0), "empty_object")
            .when(m.isNotNull(), "ok")
            .when(is_json, "not_object")
            .otherwise("invalid"))


def tag_value(tags, key: str) -> Column:
    """Value of the first key folding to ``key`` (trim, lower), trimmed and lower-cased."""
    entries = F.map_entries(tag_map(tags))
    hits = F.filter(entries, lambda e: F.lower(strip_ws(e["key"])) == key)
    return folded(F.get(hits, 0)["value"])


def has_usable_tag(tags) -> Column:
    """TRUE when some key carries a string that is non-empty after trimming; numbers and other values don't count."""
    entries = F.map_entries(_whole(tags, "array<map<string,variant>>"))

    def usable(entry: Column) -> Column:
        is_text = F.schema_of_variant(entry["value"]) == "STRING"
        return is_text & (strip_ws(F.try_variant_get(entry["value"], "$", "string")) != "")

    return F.coalesce(F.exists(entries, usable), F.lit(False))
