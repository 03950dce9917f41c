"""Journey-level analyses: last touch, equal credit per session, gaps, paths, sizes.

All of them start from :class:`JourneyInputs` (current sessions and orders,
skew split prepared) and reuse its per-order summary, a partial aggregate of
the journey join, instead of shuffling journey rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.operators.journeys import JourneyInputs


def _sessions_by_id(sessions: DataFrame) -> DataFrame:
    return sessions.select("session_id", "channel_name", "event_date", "event_ts", "user_id")


def last_touch_report(inputs: JourneyInputs, sessions: DataFrame) -> DataFrame:
    """Channel-day report giving each order's whole credit to its flagged session."""
    summary = inputs.summary(last_touch=True)
    touches = (summary.join(inputs.conversions.select("conv_id", "revenue"), "conv_id")
                      .join(_sessions_by_id(sessions).withColumnRenamed("session_id", "flagged_session_id"),
                            "flagged_session_id"))
    return touches.groupBy("channel_name", F.col("event_date").alias("date")).agg(
        F.count(F.lit(1)).alias("conversions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def session_equal_credit(inputs: JourneyInputs) -> DataFrame:
    """Per session in any journey: journeys holding it, sum of 1/n and of revenue/n."""
    rows = inputs.enriched_pairs(last_touch=False)
    return rows.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.sum(F.lit(1.0) / F.col("n_sessions")).alias("ihc"),
        F.coalesce(F.sum(F.col("revenue") / F.col("n_sessions")), F.lit(0.0)).alias("ihc_revenue"))


def unattributed_conversions(conversions: DataFrame, sessions: DataFrame, inputs: JourneyInputs) -> DataFrame:
    """Current orders that get no journey, with the first cause that applies."""
    with_journey = inputs.summary(last_touch=False).select("conv_id")
    users = sessions.where(F.col("user_id").isNotNull()).select("user_id").distinct() \
                    .withColumn("_has_sessions", F.lit(True))
    missing = conversions.join(with_journey, "conv_id", "left_anti").join(users, "user_id", "left")
    reason = (F.when(F.col("user_id").isNull(), "no_user")
               .when(F.col("conv_ts").isNull(), "no_instant")
               .when(F.col("_has_sessions").isNull(), "no_sessions")
               .otherwise("no_earlier_session"))
    return missing.select("conv_id", "user_id", "revenue", reason.alias("reason"), "conv_date")


def unattributed_revenue_by_day(unattributed: DataFrame) -> DataFrame:
    return unattributed.groupBy("conv_date").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def uncredited_spend(sessions: DataFrame, costs: DataFrame, inputs: JourneyInputs) -> DataFrame:
    """Per channel and day: sessions in no journey and their current cost."""
    in_journeys = inputs.pairs().select("session_id").distinct()
    idle = sessions.join(in_journeys, "session_id", "left_anti").join(
        costs.select("session_id", "cost"), "session_id", "left")
    return idle.groupBy("channel_name", F.col("event_date").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.coalesce("cost", F.lit(0.0))).alias("cost"))


def journey_length_distribution(inputs: JourneyInputs) -> DataFrame:
    return (inputs.summary(last_touch=False)
            .groupBy(F.col("n_sessions").alias("sessions"))
            .agg(F.count(F.lit(1)).alias("journeys")))


def channel_path_frequencies(inputs: JourneyInputs) -> DataFrame:
    """Journeys and their revenue by ordered channel path (repeats kept, NULL kept).

    The path of a journey is its own output value, so it is assembled per
    order; the list is built by partial aggregation in the join tasks.
    """
    rows = inputs.pairs().select(
        "conv_id", "revenue",
        F.struct(F.unix_micros("event_ts").alias("t"), F.col("session_id").alias("s"),
                 F.col("channel_name").alias("c")).alias("touch"))
    paths = rows.groupBy("conv_id").agg(
        F.first("revenue").alias("revenue"),
        F.transform(F.sort_array(F.collect_list("touch")), lambda x: x["c"]).alias("path"))
    return paths.groupBy("path").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def time_to_conversion(inputs: JourneyInputs) -> DataFrame:
    summary = inputs.summary(last_touch=False).join(inputs.conversions.select("conv_id", "conv_ts"), "conv_id")
    return summary.select(
        F.col("conv_id").alias("conversion_id"),
        F.col("n_sessions").alias("sessions"),
        (F.unix_seconds("conv_ts") - F.unix_seconds("first_ts")).alias("seconds_from_first"),
        (F.unix_seconds("conv_ts") - F.unix_seconds("last_ts")).alias("seconds_from_last"))


def shared_sessions(inputs: JourneyInputs) -> DataFrame:
    """Sessions held by two or more journeys (a repeat buyer's early sessions)."""
    return (inputs.pairs().groupBy("session_id", "user_id")
            .agg(F.count(F.lit(1)).alias("journeys"))
            .where(F.col("journeys") >= 2)
            .select("session_id", "user_id", "journeys"))


def last_touch_ties(inputs: JourneyInputs) -> DataFrame:
    """Journeys whose latest second holds several sessions, with the flagged one."""
    rows = inputs.enriched_pairs(last_touch=False).where(F.col("event_ts") == F.col("last_ts"))
    return (rows.groupBy("conv_id").agg(F.count(F.lit(1)).alias("tied"),
                                       F.min("session_id").alias("flagged_session_id"))
                .where(F.col("tied") >= 2)
                .select(F.col("conv_id").alias("conversion_id"), "tied", "flagged_session_id"))
