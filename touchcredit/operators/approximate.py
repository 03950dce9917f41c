"""Approximate reach and quantiles, computed with mergeable sketches.

Distinct visitors use Apache DataSketches theta sketches (``theta_sketch_agg``):
partial sketches merge across tasks, so no visitor list is ever shuffled.  A
sketch holds 64-bit hashes, and all of them up to several thousand visitors:
such counts are exact.  Quantiles use Spark's
Greenwald-Khanna ``percentile_approx`` with an accuracy of 10,000, a rank error
of at most 1/10,000 of the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.operators.journeys import JourneyInputs

SKETCH_LG_K = 13          # at most 128 KB per sketch, relative error about 1.1 %
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str) -> Column:
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(F.col(column), SKETCH_LG_K))
    return F.round(estimate.cast("double"), 0)


def approx_users_by_channel_day(sessions: DataFrame) -> DataFrame:
    visitors = sessions.where(F.col("user_id").isNotNull())
    return visitors.groupBy("channel_name", F.col("event_date").alias("date")).agg(
        approx_distinct("user_id").alias("users"))


def approx_journey_length_quantiles(inputs: JourneyInputs, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    qs = [float(q) for q in quantiles]
    out = inputs.summary(last_touch=False).agg(
        F.percentile_approx("n_sessions", qs, QUANTILE_ACCURACY).alias("v"))
    return out.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                            F.col("v").alias("sessions")))) \
              .select(F.col("q").cast("double"), F.col("sessions").cast("long"))


def approx_converting_users(inputs: JourneyInputs) -> DataFrame:
    converting = inputs.summary(last_touch=False).select("conv_id").join(
        inputs.conversions.select("conv_id", "user_id", "conv_date"), "conv_id")
    return converting.groupBy("conv_date").agg(approx_distinct("user_id").alias("users"))


def approx_revenue_quantiles_by_channel(inputs: JourneyInputs, sessions: DataFrame,
                                        quantiles=(0.25, 0.5, 0.75)) -> DataFrame:
    qs = [float(q) for q in quantiles]
    touches = (inputs.summary(last_touch=True)
               .join(inputs.conversions.select("conv_id", "revenue"), "conv_id")
               .where(F.col("revenue").isNotNull())
               .join(sessions.select(F.col("session_id").alias("flagged_session_id"), "channel_name"),
                     "flagged_session_id"))
    out = touches.groupBy("channel_name").agg(
        F.percentile_approx("revenue", qs, QUANTILE_ACCURACY).alias("v"))
    return out.select("channel_name", F.inline(F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("revenue")))) \
        .select("channel_name", F.col("q").cast("double"), F.col("revenue").cast("double"))
