"""The rules of journeys, credit, storage and the report, on small hand-made tables."""

import pytest

from tables import SHOP_COSTS, SHOP_ORDERS, SHOP_SESSIONS, cost, order, session, write_tables
from touchcredit.jobs import analytics


def by(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


@pytest.fixture
def shop(spark, tmp_path):
    return write_tables(spark, tmp_path, SHOP_SESSIONS, SHOP_ORDERS, SHOP_COSTS)


def test_channel_name_variants(spark, tmp_path):
    # Channel spellings below are made up for the test.
    names = ["Search Brand"] * 3 + ["search brand", "Search\u00a0Brand", "SEARCH BRAND "] + ["Email", "Email"] + [None]
    sessions = [session(f"s{i}", "u", "2023-09-01", "10:00:00", n) for i, n in enumerate(names)]
    folder = write_tables(spark, tmp_path, sessions)
    got = {r["channel_name"]: (r["canonical"], r["sessions"])
           for r in analytics.channel_name_variants(spark, folder).collect()}
    assert got == {"Search Brand": ("Search Brand", 3), "search brand": ("Search Brand", 1),
                   "Search\u00a0Brand": ("Search Brand", 1), "SEARCH BRAND ": ("Search Brand", 1)}


def test_sharp_s_folds_to_double_s(spark):
    from touchcredit.functions.names import fold_channel_name
    names = spark.createDataFrame([("STRA\u1e9eE",), ("Stra\u00dfe",), ("strasse",)], "name string")
    assert [r[0] for r in names.select(fold_channel_name("name")).distinct().collect()] == ["strasse"]


def test_quarantine_and_orphans(spark, tmp_path):
    sessions = [session("ok", "u", "2023-09-01", "10:00:00", "X"),
                session("bad", None, "2023-09-01", "25:00:00", None, holder=2)]
    orders = [order("c", "u", "2023-09-01", "12:00:00", None)]
    folder = write_tables(spark, tmp_path, sessions, orders, [cost("ghost", 1.0)],
                          credit=[("c", "ghost", 1.0), ("gone", "ok", 1.0)])
    reasons = sorted((r["record_id"], r["reason"]) for r in analytics.quarantine_bad_rows(spark, folder).collect())
    assert reasons == [("bad", "bad_flag"), ("bad", "bad_timestamp"), ("bad", "null_channel_name"),
                       ("bad", "null_user_id"), ("c", "null_revenue")]
    assert [r["session_id"] for r in analytics.orphan_cost_rows(spark, folder).collect()] == ["ghost"]
    missing = sorted((r["conv_id"], r["missing"]) for r in analytics.orphan_credit_rows(spark, folder).collect())
    assert missing == [("c", "session"), ("gone", "conversion")]
