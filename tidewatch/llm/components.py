"""Connected components of a graph of document ids, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import stored


def _contract(links: DataFrame, upward: bool) -> DataFrame:
    """One star step over links (a, b) with a > b.

    ``upward`` ties every larger neighbour of a node to the smallest node around
    it; otherwise a node and its smaller neighbours are tied to the smallest.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(turned) if upward else links
    hubs = around.groupBy("a").agg(F.min("b").alias("hub")).withColumn("hub", F.least("a", "hub"))
    tied = around.join(hubs, "a")
    larger = F.col("b") > F.col("a")
    ends = tied.where(larger).select("b", "hub") if upward else tied.select("b", "hub").union(hubs)
    return ends.toDF("a", "b").where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is its smallest node.

    Each round is written to the shared folder, so a lost executor costs one
    round at most. Every node ends tied to its smallest; rounds stop when a
    round changes nothing.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    links = stored(links.select(a.alias("a"), b.alias("b")).where("a > b").distinct(), "links")
    sign = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    before = None
    while (now := links.agg(sign).first()[0]) != before and now[0]:
        before = now
        links = stored(_contract(_contract(links, upward=True), upward=False), "links")
    return links.toDF("node", "component")
