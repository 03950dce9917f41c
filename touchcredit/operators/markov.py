"""Channel credit from visitors' paths: what would be lost if a channel were gone.

Every journey is a path from a start through its channels to an order; visitors
without a journey end in a loss.  The steps between channels form a Markov
chain with the two ends as absorbing states.

A visitor's journeys share their early sessions.  Each session is one step of
every later order's path, so steps are counted from neighbouring sessions and
weighted by the orders still to come: the work is linear in sessions and orders.

Visitors' events are dealt out in order of visitor and time, so a visitor of any
size spreads over several shards.  What a shard must know of the others (the
channel before it, the orders after it) concerns one visitor at each edge.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.operators.journeys import joinable_conversions, joinable_sessions
from touchcredit.plans.staging import stage

NO_EFFECT = 1e-12


def visitor_events(sessions: DataFrame, conversions: DataFrame, shards: int | None = None) -> DataFrame:
    """Sessions and orders of known visitors in shards by visitor and time.

    Orders come before sessions of the same instant, which they don't include.
    """
    s = joinable_sessions(sessions).select("user_id", F.col("event_ts").alias("ts"), F.lit(False).alias("is_order"),
                                           F.col("session_id").alias("id"), F.struct("channel_name").alias("channel"))
    c = joinable_conversions(conversions).select("user_id", F.col("conv_ts").alias("ts"), F.lit(True).alias("is_order"),
                                                 F.col("conv_id").alias("id"), F.lit(None).cast(s.schema["channel"].dataType).alias("channel"))
    order = ["user_id", "ts", F.desc("is_order"), "id"]
    events = s.unionByName(c)
    events = events.repartitionByRange(shards, *order) if shards else events.repartitionByRange(*order)
    return events.withColumn("shard", F.spark_partition_id())


def _from_other_shards(events: DataFrame) -> DataFrame:
    """For visitors in several shards: the channel before each of their shards, the orders after it, whether they have a journey."""
    edges = sorted(events.groupBy("shard").agg(F.min("user_id").alias("first"), F.max("user_id").alias("last")).collect())
    split = sorted({a["last"] for a, b in zip(edges, edges[1:]) if a["last"] == b["first"]})  # fewer than there are shards
    session = F.when(~F.col("is_order"), F.struct("ts", "id", "channel"))
    parts = (events.where(F.col("user_id").isin(split)).groupBy("user_id", "shard")
             .agg(F.count_if("is_order").alias("orders"), F.max(session).alias("latest"), F.min(session["ts"]).alias("first_session"),
                  F.max(F.when(F.col("is_order"), F.col("ts"))).alias("last_order")))
    whole = Window.partitionBy("user_id")
    by_time = whole.orderBy("shard")
    return parts.select("user_id", "shard",
                        F.last("latest", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))["channel"].alias("_before"),
                        F.sum("orders").over(by_time.rowsBetween(1, Window.unboundedFollowing)).alias("_after"),
                        (F.max("last_order").over(whole) > F.min("first_session").over(whole)).alias("_buys"))


def channel_steps(events: DataFrame) -> DataFrame:
    """How often paths step between states: ``source`` (null: start), ``target`` (null: order) and ``steps``.

    States are structs of the channel name, since a missing name is a channel too.
    """
    here = Window.partitionBy("user_id", "shard")
    by_time = here.orderBy("ts", F.desc("is_order"), "id")
    seen = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_order = F.col("is_order").cast("long")
    rows = events.select(
        "user_id", "shard", "is_order", "channel",
        F.last("channel", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        (F.sum(is_order).over(here) - F.sum(is_order).over(seen)).alias("after"),
        (F.max(F.when(F.col("is_order"), F.col("ts"))).over(here) > F.min(F.when(~F.col("is_order"), F.col("ts"))).over(here)).alias("buys"))
    rows = rows.join(F.broadcast(_from_other_shards(events)), ["user_id", "shard"], "left")
    orders_to_come = F.col("after") + F.coalesce("_after", F.lit(0))
    steps = F.when(F.col("is_order") | ~F.coalesce("_buys", "buys", F.lit(False)), 1).otherwise(orders_to_come)
    source = F.coalesce("before", "_before")
    return (rows.select(source.alias("source"), F.col("channel").alias("target"), steps.alias("steps"))
            .where("steps > 0 AND (source IS NOT NULL OR target IS NOT NULL)")
            .groupBy("source", "target").agg(F.sum("steps").alias("steps")))


def removal_effects(steps: list[tuple[int | None, int | None, int]], channels: int) -> tuple[np.ndarray, int]:
    """Share of orders lost without each channel, and the number of orders.

    A path that steps onto a channel goes on to an order with that channel's
    chance of one, whatever came before.  So the orders lost are the chance of
    ever reaching the channel times its chance of an order, and one inverse
    serves all channels.
    """
    moves, starts, orders = np.zeros((channels, channels)), np.zeros(channels), np.zeros(channels)
    for source, target, n in steps:
        if source is None:
            starts[target] = n
        elif target is None:
            orders[source] = n
        else:
            moves[source, target] = n
    visits = starts + moves.sum(0)  # each path enters a channel as often as it leaves it
    onward = np.linalg.inv(np.eye(channels) - moves / visits[:, None])
    wins = onward @ (orders / visits)
    start = starts / starts.sum()
    effects = (start @ onward) / np.diag(onward) * wins / (start @ wins)
    return np.where(effects < NO_EFFECT, 0.0, effects), int(orders.sum())


def markov_credit(sessions: DataFrame, conversions: DataFrame, run_dir: str, shards: int | None = None) -> DataFrame:
    """``channel_name``, ``removal_effect`` and ``credit``, which sums to the number of journeys.

    Channels that no path visits have no row; without a journey there are none.
    The step counts, one for each pair of channels, are solved on the driver.
    """
    spark = sessions.sparkSession
    events = stage(spark, run_dir, "visitor_events", lambda: visitor_events(sessions, conversions, shards))
    found = [(r["source"] and tuple(r["source"]), r["target"] and tuple(r["target"]), r["steps"])
             for r in channel_steps(events).collect()]
    channels = sorted({t for _, t, _ in found if t}, key=lambda c: (c[0] is None, c[0]))
    schema = "channel_name string, removal_effect double, credit double"
    if all(target for _, target, _ in found):
        return spark.createDataFrame([], schema)
    number = {c: i for i, c in enumerate(channels)} | {None: None}
    effects, journeys = removal_effects([(number[a], number[b], n) for a, b, n in found], len(channels))
    credit = effects / effects.sum() * journeys
    return spark.createDataFrame([(c[0], float(e), float(x)) for c, e, x in zip(channels, effects, credit)], schema)
