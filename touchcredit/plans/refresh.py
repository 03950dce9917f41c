"""Brings a stored equal-split report up to date with newly loaded records.

A change is followed from record to order to channel-day:

1. One pass over the raw records gives each session, order and cost as it is
   and, where newer records replaced it, as it was at the last release.
2. A session that is new or changed affects the journeys of its visitor's later
   orders.  Their credit is computed anew.
3. The report rows of all channel-days touched by any of this are built anew.

All other credit and report rows are carried over as they are.  Stored credit
carries its channel, day and revenue, so no report has to look them up.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.operators.journeys import JourneyInputs, equal_credit
from touchcredit.operators.reporting import channel_report
from touchcredit.plans.kept_store import KeptStore
from touchcredit.plans.staging import stage
from touchcredit.session import new_workspace
from touchcredit.sources import schemas
from touchcredit.sources.current import timed_conversions, timed_sessions
from touchcredit.sources.raw import RawTables

MEASURES = ("cost", "ihc", "ihc_revenue")
TOLERANCE = 1e-9
SESSION = ["user_id", "event_ts", "channel_name", "event_date"]
ORDER = ["user_id", "conv_ts", "conv_date", "revenue"]


def _versions(records: DataFrame, key: str, columns: list[str], since) -> DataFrame:
    """The current record of each key, whether it is ``late`` (loaded after ``since``), and the ``old`` one that it replaced, if any."""
    rows = records.select(key, *columns, "loaded_at").repartition(key)  # both windows need the rows of a key together
    rows = rows.withColumn("_early", F.coalesce(F.col("loaded_at") <= since, F.lit(False)))
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("loaded_at")))
    rows = rows.withColumn("_rank", rank(key, "_early")).where("_rank = 1")
    rows = rows.withColumn("_old", F.max(F.when(F.col("_early"), F.struct(*columns))).over(Window.partitionBy(key)))
    late = F.col("loaded_at") > since
    return rows.withColumn("_rank", rank(key)).where("_rank = 1").select(key, *columns, late.alias("late"), F.when(late, F.col("_old")).alias("old"))


def _as_of_then(columns: list[str]):
    """The record that was current at the last release, from a row of ``_versions``; null if there was none."""
    return F.when(F.col("late"), F.col("old")).when(~F.col("late"), F.struct(*columns))


def _changed(versions: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys whose record changed, with structs ``old`` (null: no such row) and ``new``."""
    return (versions.where(F.col("late") & F.col(key).isNotNull()).select(key, "old", F.struct(*columns).alias("new"))
            .where(~F.col("old").eqNullSafe(F.col("new"))))


@dataclass
class Records:
    """Sessions with their costs, and orders: as they are, and as they were at the last release."""

    sessions: DataFrame
    conversions: DataFrame

    @classmethod
    def staged(cls, spark: SparkSession, raw: RawTables, root: str, since) -> "Records":
        def sessions() -> DataFrame:
            costs = _versions(raw.session_costs, "session_id", ["cost"], since)
            then = _as_of_then(["cost"])
            costs = costs.select("session_id", "cost", then["cost"].alias("old_cost"), (F.col("late") & ~then.eqNullSafe(F.struct("cost"))).alias("new_cost"))
            return _versions(timed_sessions(raw.session_sources), "session_id", SESSION, since).join(costs, "session_id", "left")

        return cls(stage(spark, root, "sessions", sessions),
                   stage(spark, root, "conversions", lambda: _versions(timed_conversions(raw.conversions), "conv_id", ORDER, since)))

    def before(self) -> tuple[DataFrame, DataFrame]:
        """Sessions with ``cost``, and orders, as of the last release."""
        sessions = self.sessions.select("session_id", _as_of_then(SESSION).alias("then"), F.col("old_cost").alias("cost"))
        conversions = self.conversions.select("conv_id", _as_of_then(ORDER).alias("then"))
        return (sessions.where("then IS NOT NULL").select("session_id", "then.*", "cost"),
                conversions.where("then IS NOT NULL").select("conv_id", "then.*"))

    def changed_orders(self) -> DataFrame:
        """``conv_id`` of changed orders and of orders with a session that came, left or changed before them."""
        sessions = _changed(self.sessions, "session_id", SESSION)
        visitors = (sessions.select("old.user_id", "old.event_ts").union(sessions.select("new.user_id", "new.event_ts")).dropna()
                    .groupBy("user_id").agg(F.min("event_ts").alias("_from")))
        later = self.conversions.join(visitors, "user_id").where("conv_ts > _from").select("conv_id")
        return later.union(_changed(self.conversions, "conv_id", ORDER).select("conv_id")).distinct()

    def channel_days(self, credit_rows: DataFrame) -> DataFrame:
        """``channel_name`` and ``date`` whose sessions, costs or credit changed: at most one row for each of the report's."""
        sessions = _changed(self.sessions, "session_id", SESSION)
        days = [credit_rows.select("channel_name", "date"), self.sessions.where("new_cost").select("channel_name", "event_date"),
                *(sessions.where(f"{side} IS NOT NULL").select(f"{side}.channel_name", f"{side}.event_date") for side in ("old", "new"))]
        return reduce(DataFrame.union, days).distinct()


def _placed_credit(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Equal credit with the channel and day of its session and the revenue of its order."""
    credit = equal_credit(JourneyInputs.prepare(sessions, conversions), "channel_name", F.col("event_date").alias("date"), "revenue")
    return credit.withColumnRenamed("conversion_id", "conv_id")


def _kept_credit(credit: DataFrame, records: Records) -> DataFrame:
    """Stored credit; stores of earlier versions lack the channel, day and revenue, which are then looked up."""
    if credit.where("date IS NULL").isEmpty():
        return credit
    sessions, conversions = records.before()
    return (credit.select(schemas.ATTRIBUTION.names).join(sessions.select("session_id", "channel_name", F.col("event_date").alias("date")), "session_id", "left")
            .join(conversions.select("conv_id", "revenue"), "conv_id", "left").select(credit.columns))


def start_report(records: Records, store: KeptStore, loaded_until) -> None:
    """Fills a new store with the equal-split credit and report of the records loaded up to ``loaded_until``."""
    sessions, conversions = records.before()
    store.release(_placed_credit(sessions, conversions), lambda credit: channel_report(sessions, None, credit, None), loaded_until)


def _same_day(a: DataFrame, b: DataFrame):
    return a["channel_name"].eqNullSafe(b["channel_name"]) & (a["date"] == b["date"])


def report_changes(old: DataFrame, new: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Report rows that were added, removed or changed by more than ``tolerance`` of the larger value."""
    old, new = (df.select("channel_name", "date", F.struct(*MEASURES).alias(name)) for df, name in ((old, "old"), (new, "new")))
    both = old.unionByName(new, allowMissingColumns=True).groupBy("channel_name", "date").agg(
        F.max("old").alias("old"), F.max("new").alias("new"))  # one row of each side at most
    apart = [F.abs(F.col(f"new.{m}") - F.col(f"old.{m}")) > tolerance * F.greatest(F.abs(f"new.{m}"), F.abs(f"old.{m}")) for m in MEASURES]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(apart[0] | apart[1] | apart[2], "changed")
    return (both.select("channel_name", "date", change.alias("change"), *[F.col(f"{side}.{m}").alias(f"{side}_{m}") for m in MEASURES for side in ("old", "new")])
            .where("change IS NOT NULL"))


def refresh_report(spark: SparkSession, raw: RawTables, store: KeptStore, since) -> DataFrame:
    """Releases credit and report with all records loaded since the last release; returns the changed report rows.

    A new store first gets the report as of ``since``.
    """
    last, run_dir = store.current(), new_workspace(spark, "refresh")
    records = Records.staged(spark, raw, run_dir, F.lit(last.loaded_until if last else since))
    if last is None:
        start_report(records, store, since)
        last = store.current()
    orders = stage(spark, run_dir, "orders", records.changed_orders)

    buyers = records.conversions.join(orders, "conv_id", "left_semi")
    visits = stage(spark, run_dir, "visits", lambda: records.sessions.select("session_id", *SESSION).join(
        buyers.select("user_id").distinct(), "user_id", "left_semi"))
    new_rows = stage(spark, run_dir, "new_credit", lambda: _placed_credit(visits, buyers))
    kept = _kept_credit(last.credit, records)
    credit = kept.join(orders, "conv_id", "left_anti").unionByName(new_rows)

    replaced = kept.join(orders, "conv_id", "left_semi").unionByName(new_rows)
    days = stage(spark, run_dir, "channel_days", lambda: records.channel_days(replaced))

    def patched(written: DataFrame) -> DataFrame:
        rows = channel_report(records.sessions, None, written, None)
        rows = rows.join(F.broadcast(days), _same_day(rows, days), "left_semi")
        return last.report.join(F.broadcast(days), _same_day(last.report, days), "left_anti").unionByName(rows)

    newest = [t.agg(F.max("loaded_at")).first()[0] for t in (raw.session_sources, raw.conversions, raw.session_costs)]
    release = store.release(credit, patched, max([last.loaded_until, *filter(None, newest)]))
    return report_changes(last.report, release.report)
