"""Stores that last between calls: what a later call keeps, replaces and refuses."""

import datetime as dt
import json

import pytest

from tables import LOADED, SHOP_COSTS, SHOP_ORDERS, SHOP_SESSIONS, cost, order, session, write_tables
from touchcredit.jobs.kept import incremental_report_refresh, scored_report_on_kept_store
from touchcredit.plans import kept_store, refresh
from touchcredit.plans.kept_store import KeptStore

LATER = LOADED + dt.timedelta(days=1)
REPORT = ["channel_name", "date", "cost", "ihc", "ihc_revenue"]


def answer(run, *shares, status=200):
    value = [{"conversion_id": c, "session_id": s, "ihc": x} for c, s, x in shares]
    return (run, len(run), 0, LOADED, status, json.dumps({"statusCode": 200, "partialFailureErrors": [], "value": value}))


def rows(df):
    return {(r["channel_name"], r["date"]): tuple(round(r[c], 9) for c in REPORT[2:]) for r in df.select(REPORT).collect()}


def credit(spark, root):
    return sorted(map(tuple, KeptStore(spark, root).current().credit.collect()))


def test_scored_credit_replaces_equal_credit_once(spark, tmp_path):
    shares = [("tulips", "ana-mail", 0.9), ("tulips", "ana-prices", 0.1)]
    tables = write_tables(spark, tmp_path / "t", SHOP_SESSIONS, SHOP_ORDERS, SHOP_COSTS,
                          responses=[answer("good", *shares), answer("failed", ("spade", "ana-mail", 1.0), status=500)])
    root, reports = str(tmp_path / "store"), tmp_path / "reports"
    first = rows(scored_report_on_kept_store(spark, tables, root, str(reports)))
    stored = credit(spark, root)
    assert [r for r in stored if r[0] == "tulips"] == shares
    assert [r for r in stored if r[0] == "spade"] == [("spade", s, pytest.approx(1 / 3)) for s in ("ana-mail", "ana-prices", "ana-return")]
    assert rows(scored_report_on_kept_store(spark, tables, root, str(reports))) == first
    assert credit(spark, root) == stored
    assert sorted(p.name for p in reports.glob("*.csv")) == [f"channel_reporting-{n:06d}.csv" for n in (1, 2, 3)]


def test_rejected_credit_changes_neither_credit_nor_report(spark, tmp_path):
    tables = write_tables(spark, tmp_path / "t", SHOP_SESSIONS, SHOP_ORDERS, SHOP_COSTS, responses=[answer("half", ("tulips", "ana-mail", 0.5))])
    root = str(tmp_path / "store")
    report = rows(scored_report_on_kept_store(spark, tables, root))
    assert KeptStore(spark, root).current().number == 1
    assert report["Newsletter", "2026-04-11"][1] == pytest.approx(1 / 2 + 1 / 3)


def test_both_steps_of_a_new_store_share_the_current_tables(spark, tmp_path, monkeypatch):
    tables, seen, report = write_tables(spark, tmp_path / "t", SHOP_SESSIONS, SHOP_ORDERS, SHOP_COSTS), [], kept_store.channel_report
    monkeypatch.setattr(kept_store, "channel_report", lambda sessions, *rest: seen.append(sessions.inputFiles()) or report(sessions, *rest))
    scored_report_on_kept_store(spark, tables, str(tmp_path / "store"))
    assert len(seen) == 2 and seen[0] and seen[0] == seen[1]


def test_refresh_picks_the_credit_of_changed_days_once(spark, tmp_path, monkeypatch):
    late = [session("dan", "dan", "2026-04-12", "07:00:00", "Direct", loaded=LATER)]
    tables, plans, report = write_tables(spark, tmp_path / "t", SHOP_SESSIONS + late, SHOP_ORDERS, SHOP_COSTS), [], refresh.channel_report

    def watched(sessions, costs, credit, conversions):
        plans.append(credit._jdf.queryExecution().toString())
        return report(sessions, costs, credit, conversions)

    monkeypatch.setattr(refresh, "channel_report", watched)
    incremental_report_refresh(spark, tables, str(LOADED), str(tmp_path / "store"))
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)


def test_refresh_builds_its_reports_without_joins(spark, tmp_path, monkeypatch):
    late = [session("dan", "dan", "2026-04-12", "07:00:00", "Direct", loaded=LATER)]
    tables, plans, report = write_tables(spark, tmp_path / "t", SHOP_SESSIONS + late, SHOP_ORDERS, SHOP_COSTS), [], refresh.channel_report

    def watched(*tables):
        found = report(*tables)
        plans.append(found._jdf.queryExecution().toString())
        return found

    monkeypatch.setattr(refresh, "channel_report", watched)
    incremental_report_refresh(spark, tables, str(LOADED), str(tmp_path / "store"))
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
