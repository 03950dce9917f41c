"""Channel credit from paths against written-out paths and one dense solution for each removed channel."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from touchcredit.operators.markov import markov_credit
from touchcredit.session import new_workspace

NOON = dt.datetime(2026, 3, 2, 12)


def paths(sessions, orders):
    """Every visitor's paths, written out: a start, channels as 1-tuples, and an order or a loss."""
    found = []
    for user in {s[0] for s in sessions} - {None}:
        own = sorted((ts, sid, (channel,)) for u, ts, sid, channel in sessions if u == user and ts is not None)
        journeys = [[c for ts, _, c in own if ts < bought] for u, bought, _ in orders if u == user and bought is not None]
        journeys = [j for j in journeys if j]
        found += [["start", *j, "order"] for j in journeys] or [["start", *(c for _, _, c in own), "loss"]] * bool(own)
    return found


def order_chance(steps, removed=None):
    states = sorted({s for s, _ in steps}, key=str)
    leaving = defaultdict(int)
    for (a, _), n in steps.items():
        leaving[a] += n
    a, b = np.eye(len(states)), np.zeros(len(states))
    for (source, target), n in steps.items():
        if target == "order":
            b[states.index(source)] += n / leaving[source]
        elif target not in ("loss", removed):
            a[states.index(source), states.index(target)] -= n / leaving[source]
    return np.linalg.solve(a, b)[states.index("start")]


def dense_credit(found):
    steps = Counter(step for p in found for step in zip(p, p[1:]))
    journeys = sum(p[-1] == "order" for p in found)
    if not journeys:
        return {}
    whole = order_chance(steps)
    effects = {c: 1 - order_chance(steps, c) / whole for p in found for c in p[1:-1]}
    return {c[0]: (e, e / sum(effects.values()) * journeys) for c, e in effects.items()}


@pytest.mark.parametrize("seed, shards", [(1, None), (2, 5), (3, 9), (4, 3)])
def test_matches_dense_solutions(spark, seed, shards):
    rnd = random.Random(seed)
    users = ["a", "a", "a", "a", "b", "c", "d", "e", None]  # one visitor spreads over several shards
    moment = lambda: rnd.choice([None, *[NOON + dt.timedelta(seconds=rnd.randrange(20))] * 12])
    sessions = [(rnd.choice(users), moment(), f"s{i:03d}", rnd.choice(["Search", "Mail", "Mail ", None, "Direct"])) for i in range(90)]
    orders = [(rnd.choice(users), moment(), f"c{i}") for i in range(12)]
    rows = markov_credit(spark.createDataFrame(sessions, "user_id string, event_ts timestamp, session_id string, channel_name string"),
                         spark.createDataFrame(orders, "user_id string, conv_ts timestamp, conv_id string"),
                         new_workspace(spark, "markov"), shards).collect()
    found = paths(sessions, orders)
    expected = dense_credit(found)
    assert {r["channel_name"] for r in rows} == expected.keys()
    for r in rows:
        assert (r["removal_effect"], r["credit"]) == pytest.approx(expected[r["channel_name"]], abs=1e-9)
    assert sum(r["credit"] for r in rows) == pytest.approx(sum(p[-1] == "order" for p in found))


def test_no_orders_no_rows(spark):
    sessions = spark.createDataFrame([("a", NOON, "s", "Mail")], "user_id string, event_ts timestamp, session_id string, channel_name string")
    orders = spark.createDataFrame([("a", NOON, "c")], "user_id string, conv_ts timestamp, conv_id string")  # at the session's own second
    assert markov_credit(sessions, orders, new_workspace(spark, "markov")).collect() == []
    assert markov_credit(sessions.limit(0), orders, new_workspace(spark, "markov")).collect() == []
