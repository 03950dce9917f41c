"""Shuffles records that fit no single memory into shards of equal length.

Two passes do it.  The first scatters the records over buckets by a seeded hash
of their place in the input files, so copies of a record part as well as any
others.  The second loads one bucket at a time, shuffles it by Fisher and
Yates's method and writes it.  The buckets one after another are the shuffled
sequence, and each shard is a piece of it: lengths differ by one at most.

The order depends on the seed, the files' names and their rows, so a task that
runs again after a lost executor writes the same rows to the same places.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BYTES = 32 << 20
# Buckets for each shuffle partition at least: tasks then have about the same work.
BUCKETS_PER_TASK = 4


def _starts(bucket_rows: DataFrame, buckets: int) -> np.ndarray:
    """Place of each bucket's first record in the whole sequence, and the number of records."""
    rows = np.zeros(buckets + 1, np.int64)
    for r in bucket_rows.collect():
        rows[r["bucket"] + 1] = r["count"]
    return np.cumsum(rows)


def write_shards(records: DataFrame, path: str, size: Column, shards: int = 16, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Writes all ``records``, which must come straight from files, to ``path`` in a random order.

    The table at ``path`` has a folder for each ``shard`` from 0.  Its rows
    hold the columns of the input in ``record``, whatever their names, and
    ``slot``, the place in the shard from 0.  ``size`` gives a record's bytes;
    a bucket holds about ``bucket_bytes``.  The driver keeps one number for
    each bucket.  Without records nothing but an empty table is written.
    """
    file = records.metadataColumn("_metadata")
    total = records.agg(F.sum(size)).first()[0] or 0
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    buckets = max(BUCKETS_PER_TASK * tasks, math.ceil(total / bucket_bytes))
    address = F.xxhash64(F.lit(seed), file["file_name"], file["row_index"])
    bucket = F.pmod(address, F.lit(buckets)).cast("int").alias("bucket")
    starts = _starts(records.groupBy(bucket).count(), buckets)
    n = int(starts[-1])
    firsts = np.array([-(-s * n // shards) for s in range(shards)])

    def shuffle(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        number = key[0].as_py()
        order = np.argsort(rows["address"].to_numpy())
        np.random.default_rng([seed, number]).shuffle(order)  # Fisher and Yates's method
        place = starts[number] + np.arange(len(order))
        shard = np.searchsorted(firsts, place, side="right") - 1
        return pa.table({"record": rows["record"].take(order), "slot": place - firsts[shard], "shard": shard.astype(np.int32)})

    scattered = records.select(F.struct("*").alias("record"), address.alias("address"), bucket)
    schema = T.StructType([scattered.schema["record"], T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    shuffled = scattered.groupBy("bucket").applyInArrow(shuffle, schema)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def read_shards(like: DataFrame, path: str) -> DataFrame:
    """The shards at ``path`` as ``record``, ``slot`` and ``shard``; ``like`` has the columns of the records written."""
    schema = T.StructType([T.StructField("record", like.schema), T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    return like.sparkSession.read.schema(schema).parquet(path)
