"""Column expressions on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from costlake.functions import scope_list, scope_name, usage_date_to_date
from costlake.functions.tags import has_usable_tag, tag_state, tag_value

SCOPE_NAMES = [
    ("subscriptions/12345678-1234-1234-1234-123456789012", "subscription-12345678"),
    ("subscriptions/12345678-1234-1234-1234-123456789012/resourceGroups/rg-a", "subscription-12345678"),
    ("/subscriptions/sub-1", "subscription-sub-1"),
    ("providers/Microsoft.Management/managementGroups/org-mg", "mg-org-mg"),
    ("providers/Microsoft.Management/managementGroups/my-subscriptions", "mg-my-subscriptions"),
    ("managementGroups/m/subscriptions/abcdefghij", "subscription-abcdefgh"),
    ("subscriptions", "subscriptions"),
    ("subscriptions/", "subscription-"),
    ("Subscriptions/ABCDEFGHIJ", "ABCDEFGHIJ"),
    ("providers/Microsoft.Billing/billingAccounts/42", "42"),
    ("providers/Microsoft.Billing/billingAccounts/42/", "providers/Microsoft."),
    ("managementGroups", "managementGroups"),
    ("", ""),
]


def test_scope_names_follow_the_rule(spark):
    df = spark.createDataFrame(SCOPE_NAMES + [(None, None)], "scope string, want string")
    got = {r["scope"]: r["got"] for r in df.select("scope", scope_name("scope").alias("got")).collect()}
    for scope, want in SCOPE_NAMES + [(None, None)]:
        assert got[scope] == want, scope


def test_scope_list_trims_spaces_and_tabs_and_drops_blanks(spark):
    df = spark.createDataFrame([("  a , b,\tc\t,, a ,/a, ",)], "s string")
    assert df.select(scope_list("s")).first()[0] == ["a", "b", "c", "/a"]


def test_usage_dates_must_be_real_eight_digit_days(spark):
    df = spark.createDataFrame([(20250230,), (2025013,), (20240229,), (None,), (-20240101,)], "u int")
    got = [r[0] for r in df.select(usage_date_to_date("u")).collect()]
    assert got == [None, None, dt.date(2024, 2, 29), None, None]


def test_tag_states_and_values(spark):
    # Tag texts made up for the test, covering each state.
    rows = [(None,), ("",), ("   ",), ("{bad",), ("[1, 2]",), ("{}",),
            ('{" Project ": "  Alpha ", "project": "beta", "team": ""}',), ("null",)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(tag_state("t").alias("s"), tag_value("t", "project").alias("p"),
                    tag_value("t", "team").alias("team"), has_usable_tag("t").alias("u")).collect()
    assert [r["s"] for r in out] == ["null", "empty", "empty", "invalid", "not_object", "empty_object",
                                     "ok", "not_object"]
    assert out[6]["p"] == "alpha" and out[6]["team"] is None and out[6]["u"] is True
    assert [r["u"] for r in out[:6]] == [False] * 6


def test_money_sum_ignores_nulls(spark):
    from costlake.functions import money_sum
    df = spark.createDataFrame([(1.1,), (None,), (2.2,)], "c double")
    assert abs(df.agg(money_sum("c")).first()[0] - 3.3) < 1e-12
    assert df.where(F.col("c").isNull()).agg(money_sum("c")).first()[0] is None
