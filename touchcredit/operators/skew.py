"""Salting for visitors that hold a large share of all sessions.

A journey pairs an order with every earlier session of the same visitor, so a
join on ``user_id`` sends all sessions of one visitor to one task.  One
placeholder visitor can hold a third of all sessions; its task would then
process a third of the data while the others idle, and every order of that
visitor multiplies the work.

A visitor is hot if its rows alone would fill more than an average partition.
One aggregation (``user_id`` -> rows) finds them, and fewer visitors than there
are partitions can pass that test: a bounded result whatever the data size.  Each hot visitor gets ``salts`` buckets.  Its
sessions are spread over the buckets by a hash of ``session_id`` (deterministic,
so a retried task rebuilds exactly the same rows after an executor loss), and
its orders are copied into every bucket.  Orders are few per visitor, so the
copies are cheap, and the join output of a hot visitor is split over ``salts``
tasks.  The hot-visitor table is broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALT = "_salt"
_SALTS = "_salts"


@dataclass(frozen=True)
class SkewPolicy:
    """How hot keys are found and split.

    ``rows_per_salt``: rows of one key per bucket, and what a key may have
    before it is split (``None``: total rows / shuffle partitions).
    ``max_salts`` caps the copies of the small side (``None``: as many as
    there are shuffle partitions).
    """

    rows_per_salt: int | None = None
    max_salts: int | None = None
    enabled: bool = True


@dataclass(frozen=True)
class HotKeys:
    key: str
    salts: dict = field(default_factory=dict)

    def frame(self, spark: SparkSession, key_type: T.DataType = T.StringType()) -> DataFrame:
        schema = T.StructType([T.StructField(self.key, key_type), T.StructField(_SALTS, T.IntegerType())])
        return spark.createDataFrame(list(self.salts.items()), schema)


def find_hot_keys(df: DataFrame, key: str, policy: SkewPolicy | None = None) -> HotKeys:
    """Keys of ``df`` that need more than one bucket, with their bucket count."""
    policy = policy or SkewPolicy()
    if not policy.enabled:
        return HotKeys(key)
    partitions = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    keyed = df.where(F.col(key).isNotNull())
    per_salt = policy.rows_per_salt or max(1, math.ceil(keyed.count() / partitions))
    hot = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > per_salt).collect()
    return HotKeys(key, {r[key]: min(policy.max_salts or partitions, math.ceil(r["n"] / per_salt)) for r in hot})


def spread(df: DataFrame, hot: HotKeys, by: str) -> DataFrame:
    """Big side: rows of a hot key get a bucket from a hash of column ``by``."""
    if not hot.salts:
        return df.withColumn(SALT, F.lit(0))
    spark = df.sparkSession
    table = F.broadcast(hot.frame(spark, df.schema[hot.key].dataType))
    return (df.join(table, hot.key, "left")
              .withColumn(SALT, F.when(F.col(_SALTS).isNull(), F.lit(0))
                          .otherwise(F.pmod(F.xxhash64(by), F.col(_SALTS)).cast("int")))
              .drop(_SALTS))


def replicate(df: DataFrame, hot: HotKeys) -> DataFrame:
    """Small side: rows of a hot key are copied once into every bucket."""
    if not hot.salts:
        return df.withColumn(SALT, F.lit(0))
    spark = df.sparkSession
    table = F.broadcast(hot.frame(spark, df.schema[hot.key].dataType))
    return (df.join(table, hot.key, "left")
              .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1)))
              .drop(_SALTS))
