"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.llm.tables import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Each link (a, b) replaced by links of a and b to the least node that either end's ``a`` is linked with."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it can be reached from.

    Alternates two steps until nothing changes: every node passes its larger
    neighbours to its smallest one, then its smaller neighbours. Chains get
    shorter by half each time, so the number of rounds grows with the logarithm
    of the longest chain, and no task needs all links of a node.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()
        mark = state
        both = links.union(links.select("b", "a"))
        large = _to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _to_least(large)
        links = stored(
            small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", "m")).filter("a <> b").distinct(), "links"
        )
