"""Connected components of links between documents, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.staging import Staging


def _hand_larger(links: DataFrame, staging: Staging) -> DataFrame:
    """Each node links its larger neighbours to the smallest node it knows, itself included."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = staging.keep(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
    return staging.keep(links.join(least, "a").select(F.col("m").alias("a"), "b").distinct(), "larger")


def _hand_smaller(links: DataFrame, staging: Staging) -> DataFrame:
    """Each node links its smaller neighbours and itself to the smallest of them."""
    least = staging.keep(links.groupBy("b").agg(F.min("a").alias("m")), "least")
    moved = links.join(least, "b").where("a <> m").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return staging.keep(moved.union(least.select(F.col("m").alias("a"), "b")).distinct(), "smaller")


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes; then every node is linked to
    the smallest of its component and to no other.  The number of rounds grows
    with the logarithm of the longest chain.
    """
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()
    links = staging.keep(links, "links")
    before, now = None, links.agg(state).first()[0]
    while now != before:
        links = _hand_smaller(_hand_larger(links, staging), staging)
        before, now = now, links.agg(state).first()[0]
    roots = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots)
