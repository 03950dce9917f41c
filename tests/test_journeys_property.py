"""Journeys, last-touch flags and equal credit against a brute-force Python computation."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchcredit.operators import skew
from touchcredit.operators.journeys import build_customer_journeys, compute_equal_attribution
from touchcredit.sources import schemas
from touchcredit.sources.current import current_conversions, current_sessions

USERS = ["u1", "u2", "u3", None]
TIMES = ["10:00:00", "10:00:01", "10:00:01.5", "11:00:00", "9:00:00", "junk", "12:00:00"]
LOADED = dt.datetime(2023, 9, 2)

sessions_st = st.lists(st.tuples(st.sampled_from(USERS), st.sampled_from(TIMES), st.sampled_from(["A", "B", None])),
                       min_size=0, max_size=12)
orders_st = st.lists(st.tuples(st.sampled_from(USERS), st.sampled_from(TIMES)), min_size=0, max_size=5)


def instant(t):
    import re
    if not re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?", t):
        return None
    return t[:8]


def brute_force(sessions, orders):
    rows = {}
    for ci, (cu, ct) in enumerate(orders):
        cts = instant(ct)
        if cu is None or cts is None:
            continue
        journey = [(instant(st_), f"s{si:02d}") for si, (su, st_, _) in enumerate(sessions)
                   if su == cu and instant(st_) is not None and instant(st_) < cts]
        if not journey:
            continue
        last = max(t for t, _ in journey)
        flagged = min(s for t, s in journey if t == last)
        for t, s in journey:
            rows[(f"c{ci}", s)] = (int(s == flagged), 1.0 / len(journey))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sessions=sessions_st, orders=orders_st, salted=st.booleans())
def test_journeys_match_brute_force(spark, sessions, orders, salted):
    s_rows = [(f"s{i:02d}", u, "2023-09-01", t, c, 0, 0, 0, LOADED) for i, (u, t, c) in enumerate(sessions)]
    c_rows = [(f"c{i}", u, "2023-09-01", t, 1.0, LOADED) for i, (u, t) in enumerate(orders)]
    s_df = current_sessions(spark.createDataFrame(s_rows, schemas.SESSION_SOURCES))
    c_df = current_conversions(spark.createDataFrame(c_rows, schemas.CONVERSIONS))
    policy = skew.SkewPolicy(rows_per_salt=1, max_salts=3) if salted else None
    got = {(r["conversion_id"], r["session_id"]): r["conversion"]
           for r in build_customer_journeys(s_df, c_df, policy=policy).collect()}
    credit = {(r["conversion_id"], r["session_id"]): r["ihc"]
              for r in compute_equal_attribution(s_df, c_df, policy=policy).collect()}
    expected = brute_force(sessions, orders)
    assert got == {k: v[0] for k, v in expected.items()}
    assert credit.keys() == expected.keys()
    assert all(abs(credit[k] - expected[k][1]) < 1e-12 for k in expected)
