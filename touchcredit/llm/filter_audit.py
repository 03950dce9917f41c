"""What filters do to a corpus in every order: shows which are redundant and which cost good texts.

A document's fate depends only on the set of filters it fails.  Documents are
therefore counted by that set, and all orders are worked out on these counts.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeats_earlier(documents: DataFrame, key: str, text_digest: str, into: str) -> DataFrame:
    """Adds ``into``: whether a row with a smaller ``key`` has the same text.

    Rows are matched by key and text, so many copies of a text don't meet in
    one task.  A row without a key repeats nothing.
    """
    first = documents.groupBy(text_digest).agg(F.min(key).alias(key)).withColumn("_first", F.lit(True))
    return (documents.join(first, [key, text_digest], "left")
            .withColumn(into, F.col(key).isNotNull() & F.col("_first").isNull()).drop("_first"))


def filter_orders(documents: DataFrame, part: Column, filters: dict[str, Column], good: Column, toxic: Column) -> DataFrame:
    """Counts for each part of the corpus, each order of the filters and each step of it.

    ``filters`` gives for each one-letter name the condition on which a
    document fails; null counts as passed.  ``removed`` and ``kept`` are what
    the step takes and leaves, ``redundant`` what it would take but an earlier
    one took, ``unique_fails`` what fails no other filter.  ``shapley`` is what
    the filter removes summed over all orders.
    """
    failed = F.concat(*[F.when(condition, name).otherwise("") for name, condition in filters.items()])
    sets = documents.groupBy(part.alias("part"), failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic"))
    orders = F.array(*[F.lit("".join(o)) for o in permutations(filters)])
    steps = (sets.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))))
    name = F.substr("filter_order", "step", F.lit(1))
    before = F.substr("filter_order", F.lit(1), F.col("step") - 1)
    fails = F.contains("failed", name)
    gone = F.call_function("translate", F.col("failed"), before, F.lit("")) != F.col("failed")
    share = F.lit(factorial(len(filters))) / F.length("failed")  # each failed filter comes first equally often
    total = lambda column, condition: F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total("n", ~fails & ~gone).alias("kept"), total("n", fails & ~gone).alias("removed"), total("n", fails & gone).alias("redundant"),
        total("n", F.col("failed") == name).alias("unique_fails"), total("good", fails & ~gone).alias("good_lost"),
        total("toxic", fails & ~gone).alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * share).otherwise(0)).cast("long").alias("shapley"))
