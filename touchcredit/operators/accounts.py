"""Accounts in which every visitor, order or copy counts exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.operators import skew
from touchcredit.operators.journeys import JourneyInputs, joinable_conversions, joinable_sessions


def _sum(column: str):
    return F.coalesce(F.sum(column), F.lit(0.0))


def acquisition_cohorts(sessions: DataFrame, conversions: DataFrame, costs: DataFrame) -> DataFrame:
    """What visitors cost and brought in, by the channel and UTC month of their first session.

    Costs are summed for each visitor before orders are joined, so neither
    multiplies the other.
    """
    spent = (sessions.where("user_id IS NOT NULL").join(costs.select("session_id", "cost"), "session_id", "left")
             .groupBy("user_id").agg(_sum("cost").alias("cost"),
                                     F.min(F.when(F.col("event_ts").isNotNull(), F.struct("event_ts", "session_id", "channel_name"))).alias("won"))
             .where("won IS NOT NULL"))
    firsts = spent.select("user_id", "won.event_ts")
    bought = (joinable_conversions(conversions).join(firsts, "user_id").where("conv_ts > event_ts")
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), _sum("revenue").alias("revenue")))
    return spent.join(bought, "user_id", "left").groupBy("won.channel_name", F.date_format("won.event_ts", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("visitors"), F.count("orders").alias("buyers"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        _sum("revenue").alias("revenue"), _sum("cost").alias("cost"))


def revenue_reconciliation(sessions: DataFrame, conversions: DataFrame, stored: DataFrame, policy: skew.SkewPolicy | None = None) -> DataFrame:
    """All order revenue by order date and by why the report credits it or not.

    Each order has one status, the first that applies: ``credited`` in full;
    ``no_journey`` or ``not_scored`` when nothing is stored for it;
    ``lost_session`` when credit went to a session that is gone; ``wrong_sum``.
    ``credited_revenue`` adds up to the report's.
    """
    rows = stored.join(sessions.select("session_id", F.lit(True).alias("_known")), "session_id", "left")
    shares = rows.groupBy("conv_id").agg(F.sum(F.when(F.col("_known"), F.col("ihc")).otherwise(0.0)).alias("_share"), F.count_if(F.col("_known").isNull()).alias("_lost"))
    journeys = JourneyInputs.prepare(sessions, conversions, policy=policy).summary(last_touch=False).select("conv_id", F.lit(True).alias("_journey"))
    orders = conversions.select("conv_id", "conv_date", F.coalesce("revenue", F.lit(0.0)).alias("revenue")).join(shares, "conv_id", "left").join(journeys, "conv_id", "left")
    share = F.coalesce("_share", F.lit(0.0))
    status = (F.when(F.abs(share - 1) <= 1e-6, "credited")
               .when(F.col("_share").isNull(), F.when(F.col("_journey"), "not_scored").otherwise("no_journey"))
               .when(F.col("_lost") > 0, "lost_session").otherwise("wrong_sum"))
    return orders.groupBy("conv_date", status.alias("status")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"), F.sum(share * F.col("revenue")).alias("credited_revenue"))


def duplicate_sessions(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Sessions that share visitor, instant and channel with others under different ids, and which of them to keep."""
    same = Window.partitionBy("user_id", "event_ts", "channel_name")
    found = (joinable_sessions(sessions).select("session_id", F.min("session_id").over(same).alias("kept_session_id"), F.count(F.lit(1)).over(same).alias("copies"))
             .where("copies > 1"))
    return (found.join(costs.select("session_id", "cost"), "session_id", "left")
            .select("session_id", "kept_session_id", "copies", F.coalesce("cost", F.lit(0.0)).alias("cost")))
