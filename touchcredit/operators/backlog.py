"""Which journeys need scoring: those whose stored credit is missing, outdated or invalid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.operators import skew
from touchcredit.operators.journeys import JourneyInputs


def journeys_to_score(inputs: JourneyInputs, stored: DataFrame, tolerance: float = 1e-6,
                      policy: skew.SkewPolicy | None = None) -> DataFrame:
    """``conversion_id``, ``reason`` and ``sessions`` of each journey that needs scoring.

    The stored sessions are a journey's own if each of them belongs to it and
    there are as many as it has.  So only stored rows are looked at, each with
    its order and its session, and no journey is paired out.  A stored pair of
    order and session never repeats.
    """
    sizes = inputs.summary(last_touch=False).select("conv_id", F.col("n_sessions").alias("sessions"))
    hot = skew.find_hot_keys(stored, "conv_id", policy)
    orders = inputs.conversions.select("conv_id", F.col("user_id").alias("_buyer"), "conv_ts")
    rows = (skew.spread(stored, hot, "session_id").join(skew.replicate(orders, hot), ["conv_id", skew.SALT]).drop(skew.SALT)
            .join(inputs.sessions.select("session_id", "user_id", "event_ts"), "session_id", "left"))
    own = (F.col("user_id") == F.col("_buyer")) & (F.col("event_ts") < F.col("conv_ts"))
    per_order = rows.groupBy("conv_id").agg(F.count(F.lit(1)).alias("_stored"), F.count_if(own).alias("_own"), F.sum("ihc").alias("_sum"))
    reason = (F.when(F.col("_stored").isNull(), "new")
               .when((F.col("_stored") != F.col("sessions")) | (F.col("_own") != F.col("sessions")), "changed")
               .when(F.abs(F.col("_sum") - 1) > tolerance, "invalid"))
    return (sizes.join(per_order, "conv_id", "left").select(F.col("conv_id").alias("conversion_id"), reason.alias("reason"), "sessions")
            .where("reason IS NOT NULL"))
