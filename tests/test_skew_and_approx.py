"""Hot-visitor salting gives the same journeys; approximate jobs stay within their bounds."""

import json
import math

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from touchcredit.jobs import analytics
from touchcredit.operators import skew
from touchcredit.operators.approximate import approx_distinct
from touchcredit.operators.journeys import JourneyInputs, build_customer_journeys, equal_credit
from touchcredit.plans.staging import CurrentTables
from touchcredit.sources.raw import RawTables


@pytest.fixture(scope="module")
def current(spark, sf01):
    return CurrentTables.lazy(RawTables.read(spark, sf01))


def test_salted_join_equals_plain_join(spark, current):
    forced = skew.SkewPolicy(rows_per_salt=50, max_salts=16)
    hot = skew.find_hot_keys(current.sessions.where(F.col("event_ts").isNotNull()), "user_id", forced)
    assert "00000000-0000-0000-0000-000000000000" in hot.salts and len(hot.salts) > 1
    plain = build_customer_journeys(current.sessions, current.conversions, policy=skew.SkewPolicy(enabled=False))
    salted = build_customer_journeys(current.sessions, current.conversions, policy=forced)
    assert_same_rows(salted, plain.toPandas(), ["conversion_id", "session_id"])
    inputs = JourneyInputs.prepare(current.sessions, current.conversions, policy=forced)
    assert "_salt" in inputs.sessions.columns
    total = equal_credit(inputs).agg(F.sum("ihc")).first()[0]
    assert total == pytest.approx(inputs.summary(False).count())


def test_distinct_counts_under_a_hundred_are_exact(spark):
    users = spark.range(99 * 60_000).select((F.col("id") % 60_000).alias("channel"), F.col("id").cast("string").alias("user"))
    counts = users.groupBy("channel").agg(approx_distinct("user").alias("users"))
    assert counts.where("users <> 99").count() == 0


def _exact_distinct(df, keys, col):
    return {tuple(r[k] for k in keys): r["n"] for r in
            df.groupBy(*keys).agg(F.count_distinct(col).alias("n")).collect()}


def test_approx_users_within_bounds(spark, sf01, current):
    got = {(r["channel_name"], r["date"]): r["users"]
           for r in analytics.approx_users_by_channel_day(spark, sf01).collect()}
    exact = _exact_distinct(current.sessions.where(F.col("user_id").isNotNull())
                            .withColumnRenamed("event_date", "date"), ["channel_name", "date"], "user_id")
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert (got[k] == n) if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_approx_journey_quantiles_within_rank_error(spark, sf01, current):
    sizes = sorted(r["n_sessions"] for r in
                   JourneyInputs.prepare(current.sessions, current.conversions).summary(False).collect())
    n = len(sizes)
    for row in analytics.approx_journey_length_quantiles(spark, sf01).collect():
        q, v = row["q"], row["sessions"]
        lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
        ranks = [i + 1 for i, s in enumerate(sizes) if s == v]
        assert ranks and any(lo <= r <= hi for r in ranks), (q, v)


def test_approx_revenue_quantiles_within_rank_error(spark, sf01, current):
    inputs = JourneyInputs.prepare(current.sessions, current.conversions)
    touches = (inputs.summary(True).join(inputs.conversions.select("conv_id", "revenue"), "conv_id")
               .where(F.col("revenue").isNotNull())
               .join(current.sessions.select(F.col("session_id").alias("flagged_session_id"), "channel_name"),
                     "flagged_session_id").collect())
    by_channel = {}
    for r in touches:
        by_channel.setdefault(r["channel_name"], []).append(r["revenue"])
    rows = analytics.approx_revenue_quantiles_by_channel(spark, sf01).collect()
    assert {(r["channel_name"], r["q"]) for r in rows} == {(c, q) for c in by_channel for q in (0.25, 0.5, 0.75)}
    for r in rows:
        values = sorted(by_channel[r["channel_name"]])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["revenue"]]
        exact = max(1, math.ceil(r["q"] * n))  # nearest-rank quantile, always acceptable
        assert ranks and any(r["q"] * n - 0.01 * n <= k <= r["q"] * n + 0.01 * n or k == exact
                             for k in ranks), r


def test_approx_converting_users_within_bounds(spark, sf01, current):
    inputs = JourneyInputs.prepare(current.sessions, current.conversions)
    converting = inputs.summary(False).select("conv_id").join(
        inputs.conversions.select("conv_id", "user_id", "conv_date"), "conv_id")
    exact = _exact_distinct(converting, ["conv_date"], "user_id")
    got = {(r["conv_date"],): r["users"] for r in analytics.approx_converting_users(spark, sf01).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert (got[k] == n) if n < 100 else abs(got[k] - n) <= 0.05 * n
