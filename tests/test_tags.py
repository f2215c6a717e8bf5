"""Tag reports against a plain-Python reading of the same Tags texts."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from costlake.functions.tags import has_usable_tag
from costlake.reports import monthly, quality
from costlake.reports.common import line_items

ALLOCATION_KEYS = ["project", "environment", "team"]


def _parse(text):
    """The Tags object as (key, value) pairs in text order, or a state name."""
    if text is None:
        return "null", None
    if text.strip() == "":
        return "empty", None
    try:
        pairs = json.loads(text, object_pairs_hook=lambda p: p)
    except ValueError:
        return "invalid", None
    if not isinstance(pairs, list) or (pairs and not all(isinstance(x, tuple) for x in pairs)):
        return "not_object", None
    return ("empty_object" if not pairs else "ok"), pairs


def _text(v):
    return v if isinstance(v, str) else (None if v is None else json.dumps(v))


def _value(pairs, key):
    for k, v in pairs or []:
        if k.strip().lower() == key:
            t = _text(v)
            t = t.strip().lower() if t is not None else None
            return t or None
    return None


@pytest.fixture(scope="module")
def rows(spark, sf001):
    cols = ["_source_scope", "month", "currency", "Tags", "CostInBillingCurrency"]
    return [r.asDict() for r in line_items(spark, sf001).select(*cols).collect()]


def test_malformed_tags_states(spark, sf001, rows):
    want = defaultdict(int)
    for r in rows:
        want[(r["_source_scope"], _parse(r["Tags"])[0])] += 1
    got = {(r["_source_scope"], r["state"]): r["rows"] for r in quality.malformed_tags(spark, sf001).collect()}
    assert got == dict(want)


def test_tag_cost_allocation(spark, sf001, rows):
    want = defaultdict(float)
    for r in rows:
        pairs = _parse(r["Tags"])[1]
        for key in ALLOCATION_KEYS:
            want[(r["_source_scope"], r["month"], r["currency"], key, _value(pairs, key))] += \
                r["CostInBillingCurrency"] or 0.0
    got = {tuple(x[:5]): x[5] for x in monthly.tag_cost_allocation(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_untagged_cost_share(spark, sf001, rows):
    want = defaultdict(float)
    for r in rows:
        pairs = _parse(r["Tags"])[1]
        usable = any(isinstance(v, str) and v.strip() for _, v in pairs or [])
        if not usable:
            want[(r["_source_scope"], r["month"], r["currency"])] += r["CostInBillingCurrency"] or 0.0
    got = {tuple(x[:3]): x["untagged_cost"] for x in monthly.untagged_cost_share(spark, sf001).collect()}
    assert all(abs(got[k] - want.get(k, 0.0)) < 1e-6 for k in got)


def test_tag_key_inventory(spark, sf001, rows):
    spellings, values = defaultdict(set), defaultdict(set)
    for r in rows:
        state, pairs = _parse(r["Tags"])
        for k, v in pairs or []:
            key = k.strip().lower()
            spellings[key].add(k)
            t = _text(v)
            t = t.strip().lower() if t is not None else None
            if t:
                values[key].add(t)
    got = {r["tag_key"]: r for r in quality.tag_key_inventory(spark, sf001).collect()}
    assert set(got) == set(spellings)
    for key, r in got.items():
        assert r["spellings"] == sorted(spellings[key])
        assert r["values"] == len(values[key])
        assert r["sample_value"] == (min(values[key]) if values[key] else None)


def test_only_strings_are_usable_tags(spark):
    texts = ['{"a": 5}', '{"a": "5"}', '{"a": " "}', '{"a": {"b": "c"}}', '{"a": null, "b": "x"}', '{"a": "x"} {}', "[]", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.u for r in rows.select("i", has_usable_tag("t").alias("u")).orderBy("i").collect()] == [
        False, True, False, False, True, False, False, False]
