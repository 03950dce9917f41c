"""Customer journeys: every order paired with every earlier session of its visitor.

The pairing is an equi-join on ``user_id`` with the residual condition
"session instant strictly before the order instant", so it plans as a sort
merge join, never a nested loop.  Only rows that can take part are joined:
visitor present, instant parsable.  A repeat buyer's early sessions belong to
every later journey; there is no lookback limit.

Journey rows are quadratic per visitor and are never shuffled.  Per-journey
facts (size, first and last instant, last-touch session) come from a running
window over each visitor bucket's sessions and orders in time order, without
forming pairs, so jobs that need only those facts stay linear.  The facts are
attached to the orders (one row each) and the join then produces the journey
rows with them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.instants import parse_bound
from touchcredit.operators import skew
from touchcredit.sources.schemas import JOURNEY_COLUMNS

SESSION_FIELDS = ["session_id", "user_id", "event_date", "event_time", "event_ts", "channel_name",
                  "holder_engagement", "closer_engagement", "impression_interaction"]


def conversion_window(conversions: DataFrame, start=None, end=None) -> DataFrame:
    """Orders whose instant lies in ``[start, end)``; either bound may be None."""
    lo, hi = parse_bound(start), parse_bound(end)
    out = conversions
    if lo is not None:
        out = out.where(F.col("conv_ts") >= lo)
    if hi is not None:
        out = out.where(F.col("conv_ts") < hi)
    return out


def joinable_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())


def joinable_conversions(conversions: DataFrame) -> DataFrame:
    return conversions.where(F.col("user_id").isNotNull() & F.col("conv_ts").isNotNull())


@dataclass
class JourneyInputs:
    """Current sessions and orders ready to pair, with the hot-visitor split."""

    sessions: DataFrame      # current sessions that can join (salted)
    conversions: DataFrame   # current orders in the window that can join
    hot: skew.HotKeys

    @classmethod
    def prepare(cls, sessions: DataFrame, conversions: DataFrame, start=None, end=None,
                policy: skew.SkewPolicy | None = None) -> "JourneyInputs":
        s = joinable_sessions(sessions).select(*[c for c in SESSION_FIELDS if c in sessions.columns])
        c = joinable_conversions(conversion_window(conversions, start, end))
        hot = skew.find_hot_keys(s, "user_id", policy)
        return cls(skew.spread(s, hot, "session_id"), c, hot)

    def pairs(self, conversions: DataFrame | None = None) -> DataFrame:
        """(order, earlier session) rows; order columns first, then session columns."""
        c = skew.replicate(conversions if conversions is not None else self.conversions, self.hot)
        c = c.withColumnRenamed("user_id", "_conv_user")
        s = self.sessions
        cond = ((c["_conv_user"] == s["user_id"]) & (c[skew.SALT] == s[skew.SALT])
                & (s["event_ts"] < c["conv_ts"]))
        return c.join(s, cond, "inner").drop(skew.SALT, "_conv_user")

    def summary(self, last_touch: bool = True) -> DataFrame:
        """One row per order with a journey: size, first/last instant, flagged session.

        No pairs are formed.  Sessions and (copied) orders of one visitor
        bucket are sorted by instant, orders before sessions of the same
        instant, and a running window gives at every order the number of
        earlier sessions, their first and last instant and the last of them
        (latest instant, smallest ``session_id`` on ties).  A bucket holds at
        most one salt's share of a visitor, so every window partition is
        bounded; the buckets of an order are then combined by a small
        aggregate.  The work is linear in sessions plus orders, not in pairs.
        """
        no_id = F.lit(None).cast("string").alias("session_id")  # only the flag needs ids
        s = self.sessions.select(
            "user_id", skew.SALT, "event_ts", F.col("session_id") if last_touch else no_id,
            F.lit(1).alias("_is_session"), F.lit(None).cast("string").alias("conv_id"))
        c = skew.replicate(self.conversions, self.hot).select(
            "user_id", skew.SALT, F.col("conv_ts").alias("event_ts"), no_id,
            F.lit(0).alias("_is_session"), "conv_id")
        w = (Window.partitionBy("user_id", skew.SALT)
             .orderBy("event_ts", "_is_session", F.col("session_id").desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        session_ts = F.when(F.col("_is_session") == 1, F.col("event_ts"))
        running = s.unionByName(c).select(
            "conv_id", "_is_session",
            F.sum("_is_session").over(w).alias("_n"),
            F.min(session_ts).over(w).alias("_first"),
            F.max(session_ts).over(w).alias("_last"),
            F.last(F.when(F.col("_is_session") == 1, F.col("session_id")), ignorenulls=True).over(w).alias("_sid"))
        per_bucket = running.where((F.col("_is_session") == 0) & (F.col("_n") > 0))
        aggs = [
            F.sum("_n").cast("long").alias("n_sessions"),
            F.min("_first").alias("first_ts"),
            F.max("_last").alias("last_ts"),
        ]
        if last_touch:
            # Latest instant wins across buckets; among equal instants the smallest session_id.
            aggs.append(F.min(F.struct((-F.unix_micros("_last")).alias("k"), F.col("_sid").alias("sid")))["sid"]
                        .alias("flagged_session_id"))
        return per_bucket.groupBy("conv_id").agg(*aggs)

    def enriched_pairs(self, last_touch: bool = True, conv_columns: list[str] | None = None) -> DataFrame:
        """Journey rows carrying their journey's size (and flagged session)."""
        keep = ["conv_id", "user_id", "conv_ts", "conv_date", "revenue"] + (conv_columns or [])
        conv = self.conversions.select(*dict.fromkeys(keep)).join(self.summary(last_touch), "conv_id")
        return self.pairs(conv)


def journey_rows(enriched: DataFrame, keep_instant: bool = False) -> DataFrame:
    """Shape enriched pairs as the scorer's journey rows (column order fixed).

    ``keep_instant`` appends the session instant ``event_ts`` (for ordering).
    """
    out = enriched.select(
        F.col("conv_id").alias("conversion_id"),
        "session_id",
        F.concat(F.col("event_date"), F.lit(" "), F.col("event_time")).alias("timestamp"),
        F.col("channel_name").alias("channel_label"),
        F.col("holder_engagement").cast("long"),
        F.col("closer_engagement").cast("long"),
        (F.col("session_id") == F.col("flagged_session_id")).cast("long").alias("conversion"),
        F.col("impression_interaction").cast("long"),
        "event_ts",
    )
    return out.select(*JOURNEY_COLUMNS, *(["event_ts"] if keep_instant else []))


def build_customer_journeys(sessions: DataFrame, conversions: DataFrame, start=None, end=None,
                            policy: skew.SkewPolicy | None = None, ordered: bool = False) -> DataFrame:
    """Journey rows of the current sessions and orders, orders in ``[start, end)``.

    ``ordered`` sorts the rows by conversion id, session instant and session id
    (a range-partitioned global sort); leave it off unless a consumer needs
    that order, since row sets are compared by key.
    """
    inputs = JourneyInputs.prepare(sessions, conversions, start, end, policy)
    rows = journey_rows(inputs.enriched_pairs(last_touch=True), keep_instant=ordered)
    if ordered:
        rows = rows.orderBy("conversion_id", "event_ts", "session_id").drop("event_ts")
    return rows


def equal_credit(inputs: JourneyInputs, *more) -> DataFrame:
    """Each of a journey's n sessions gets ihc = 1/n (unrounded; flags play no part).

    ``more`` are further columns of the session or its order.
    """
    return inputs.enriched_pairs(last_touch=False).select(
        F.col("conv_id").alias("conversion_id"), "session_id",
        (F.lit(1.0) / F.col("n_sessions")).alias("ihc"), *more)


def compute_equal_attribution(sessions: DataFrame, conversions: DataFrame, start=None, end=None,
                              policy: skew.SkewPolicy | None = None) -> DataFrame:
    return equal_credit(JourneyInputs.prepare(sessions, conversions, start, end, policy))
