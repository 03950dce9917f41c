"""Data quality: restatements, late loads, orphans, name variants, constraints, quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.instants import strict_instant
from touchcredit.functions.names import fold_channel_name
from touchcredit.sources.schemas import NOT_NULL, PRIMARY_KEYS

FLAGS = ["holder_engagement", "closer_engagement", "impression_interaction"]


def late_cost_restatements(raw_costs: DataFrame) -> DataFrame:
    """Sessions whose cost was delivered more than once with different values."""
    records = raw_costs.select("session_id", "cost", "loaded_at").distinct()
    per = records.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        (F.count_distinct("cost") + F.max(F.col("cost").isNull().cast("int"))).alias("_values"),
        F.min_by("cost", "loaded_at").alias("first_cost"),
        F.max_by("cost", "loaded_at").alias("current_cost"))
    return (per.where((F.col("deliveries") >= 2) & (F.col("_values") >= 2))
               .select("session_id", "first_cost", "current_cost", "deliveries"))


def late_arriving_sessions(raw_sessions: DataFrame, sessions: DataFrame, costs: DataFrame,
                           hours: int = 24) -> DataFrame:
    """Per channel and day: sessions first loaded more than ``hours`` after they happened."""
    first_load = raw_sessions.groupBy("session_id").agg(F.min("loaded_at").alias("first_loaded_at"))
    late = (sessions.where(F.col("event_ts").isNotNull())
            .join(first_load, "session_id")
            .where(F.col("first_loaded_at") > F.col("event_ts") + F.expr(f"INTERVAL {int(hours)} HOURS"))
            .join(costs.select("session_id", "cost"), "session_id", "left"))
    return late.groupBy("channel_name", F.col("event_date").alias("date")).agg(
        F.count(F.lit(1)).alias("late_sessions"),
        F.sum(F.coalesce("cost", F.lit(0.0))).alias("late_cost"))


def orphan_cost_rows(costs: DataFrame, sessions: DataFrame) -> DataFrame:
    return costs.join(sessions.select("session_id"), "session_id", "left_anti") \
                .select("session_id", "cost", "loaded_at")


def orphan_credit_rows(credit: DataFrame, sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Stored credit rows the report drops, with what is missing."""
    s = sessions.select("session_id", F.lit(True).alias("_s"))
    c = conversions.select("conv_id", F.lit(True).alias("_c"))
    rows = credit.join(s, "session_id", "left").join(c, "conv_id", "left")
    missing = (F.when(F.col("_s").isNull() & F.col("_c").isNull(), "both")
                .when(F.col("_s").isNull(), "session")
                .when(F.col("_c").isNull(), "conversion"))
    return rows.select("conv_id", "session_id", "ihc", missing.alias("missing")) \
               .where(F.col("missing").isNotNull())


def channel_name_variants(sessions: DataFrame) -> DataFrame:
    """Raw channel spellings that fold to the same name as another spelling.

    Sessions are first counted per raw spelling (a partial aggregate of a few
    rows per task), so the folding and ranking work on the small spelling list.
    """
    spellings = (sessions.where(F.col("channel_name").isNotNull())
                 .groupBy("channel_name").agg(F.count(F.lit(1)).alias("sessions"))
                 .withColumn("_folded", fold_channel_name("channel_name")))
    by_fold = Window.partitionBy("_folded")
    best = Window.partitionBy("_folded").orderBy(F.col("sessions").desc(), F.col("channel_name"))
    ranked = (spellings.withColumn("_spellings", F.count(F.lit(1)).over(by_fold))
              .withColumn("canonical", F.first("channel_name").over(
                  best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    return ranked.where(F.col("_spellings") >= 2).select("channel_name", "canonical", "sessions")


def top_users_by_sessions(sessions: DataFrame, conversions: DataFrame, k: int = 100) -> DataFrame:
    per_user = (sessions.where(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions")))
    top = per_user.orderBy(F.col("sessions").desc(), F.col("user_id")).limit(k)
    orders = (conversions.where(F.col("user_id").isNotNull())
              .join(top.select("user_id"), "user_id", "left_semi")
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("conversions")))
    w = Window.orderBy(F.col("sessions").desc(), F.col("user_id"))
    return (top.join(orders, "user_id", "left")
               .select(F.row_number().over(w).cast("long").alias("rank"), "user_id", "sessions",
                       F.coalesce("conversions", F.lit(0)).cast("long").alias("conversions")))


def quarantine_rules(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """One row per current record and rule it fails (source, record_id, reason, loaded_at)."""
    def rows(df, source, key, rules):
        parts = [df.where(cond).select(F.lit(source).alias("source"), F.col(key).alias("record_id"),
                                       F.lit(reason).alias("reason"), "loaded_at")
                 for reason, cond in rules]
        return reduce(DataFrame.unionByName, parts)

    bad_flag = reduce(lambda a, b: a | b,
                      [F.coalesce(~F.col(f).isin(0, 1), F.lit(True)) for f in FLAGS])
    s_rules = [("null_user_id", F.col("user_id").isNull()),
               ("bad_timestamp", strict_instant("event_date", "event_time").isNull()),
               ("null_channel_name", F.col("channel_name").isNull()),
               ("bad_flag", bad_flag)]
    c_rules = [("null_user_id", F.col("user_id").isNull()),
               ("bad_timestamp", strict_instant("conv_date", "conv_time").isNull()),
               ("null_revenue", F.col("revenue").isNull())]
    return rows(sessions, "session_sources", "session_id", s_rules).unionByName(
        rows(conversions, "conversions", "conv_id", c_rules))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key and not-null violations of raw tables (repeats included)."""
    parts = []
    for name, df in tables.items():
        key = PRIMARY_KEYS[name]
        dup = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                 .agg(F.count(F.lit(1)).alias("violations"))
                 .select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), "violations"))
        parts.append(dup)
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NOT_NULL[name]])
        stack = F.inline(F.array(*[F.struct(F.lit(f"not_null:{c}").alias("rule"),
                                            F.col(c).alias("violations")) for c in NOT_NULL[name]]))
        parts.append(nulls.select(stack).select(F.lit(name).alias("table_name"), "rule", "violations"))
    out = reduce(DataFrame.unionByName, parts)
    return out.where(F.col("violations") > 0).select("table_name", "rule", F.col("violations").cast("long"))
