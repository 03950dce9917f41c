"""Current records: per key, the record with the latest ``loaded_at``.

Records are delivered more than once: exact repeats, and restatements that
arrive later under the same key.  Rows sharing key and ``loaded_at`` are
identical, so keeping one row of the latest load is exact.

``row_number() ... = 1`` is used on purpose: Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so repeats are dropped map-side and
only about one row per key and input task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.instants import strict_instant


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = "loaded_at") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def loaded_by(df: DataFrame, as_of) -> DataFrame:
    """Only records that had landed by ``as_of`` (a Column or None for all)."""
    return df if as_of is None else df.where(F.col("loaded_at") <= as_of)


def current_sessions(raw: DataFrame, as_of=None) -> DataFrame:
    """One row per session_id with its strict instant ``event_ts``."""
    return timed_sessions(latest_per_key(loaded_by(raw, as_of), ["session_id"]))


def timed_sessions(current: DataFrame) -> DataFrame:
    """Session records, already one per session_id, with their strict instant."""
    return current.select(
        "session_id", "user_id", "event_date", "event_time",
        strict_instant("event_date", "event_time").alias("event_ts"),
        "channel_name", "holder_engagement", "closer_engagement", "impression_interaction",
        "loaded_at",
    )


def current_conversions(raw: DataFrame, as_of=None) -> DataFrame:
    """One row per conv_id with its strict instant ``conv_ts``."""
    return timed_conversions(latest_per_key(loaded_by(raw, as_of), ["conv_id"]))


def timed_conversions(current: DataFrame) -> DataFrame:
    """Order records, already one per conv_id, with their strict instant."""
    return current.select(
        "conv_id", "user_id", "conv_date", "conv_time",
        strict_instant("conv_date", "conv_time").alias("conv_ts"),
        "revenue", "loaded_at",
    )


def current_costs(raw: DataFrame, as_of=None) -> DataFrame:
    """One row per session_id holding its latest cost (NULL kept)."""
    return latest_per_key(loaded_by(raw, as_of), ["session_id"]).select(
        "session_id", "cost", "loaded_at")
