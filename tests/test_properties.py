"""Properties on small generated inputs: merge laws and range against day loads."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from costlake.operators.dedup import keep_last
from costlake.operators.merge import merge_upsert

KEY = ["k1", "k2"]
ROW = "k1 string, k2 int, seq int, v double"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "B", None]), st.sampled_from([1, 2, None]), st.floats(-5, 5)),
    min_size=1, max_size=25)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(rows=rows_strategy, cuts=st.lists(st.integers(0, 25), max_size=3))
def test_merging_batches_in_order_equals_keep_last(spark, rows, cuts):
    data = [(k1, k2, i, v) for i, (k1, k2, v) in enumerate(rows)]
    bounds = sorted({0, len(data), *[min(c, len(data)) for c in cuts]})
    state = spark.createDataFrame([], ROW)
    for lo, hi in zip(bounds, bounds[1:]):
        batch = keep_last(spark.createDataFrame(data[lo:hi], ROW), KEY, ["seq"])
        state = merge_upsert(state, batch, KEY)
    want = keep_last(spark.createDataFrame(data, ROW), KEY, ["seq"])
    assert _bag(state) == _bag(want)
    again = merge_upsert(state, keep_last(spark.createDataFrame(data[bounds[-2]:], ROW), KEY, ["seq"]), KEY)
    assert _bag(again) == _bag(state)


PAGE_SCHEMA = ("page_id bigint, run_id bigint, scope string, start_date date, end_date date, page_no int, "
               "attempt int, fetched_at timestamp, http_status int, body string, error string")
RUN_SCHEMA = ("run_id bigint, started_at timestamp, finished_at timestamp, as_of date, mode string, "
              "target_date date, days int, start_date date, end_date date, scopes string, use_merge boolean, "
              "sink string, output_path string")
COLS = [{"name": "PreTaxCost"}, {"name": "UsageDate"}, {"name": "Currency"}]
