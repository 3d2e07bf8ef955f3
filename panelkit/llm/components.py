"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); the component is one of its nodes.

    In each round every node joins its neighbour that a new random order puts first, and
    the links between joined nodes stay for the next round. Long chains shrink as fast as
    stars, and neighbours are only ever reduced to a minimum, so a node may have any number.
    """
    links = cut_lineage(links.where("a <> b").distinct())
    member = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    turn = 0
    while not links.isEmpty():
        turn += 1
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("rank"), F.col(c).alias("node"))
        both = links.unionAll(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(order("b")).alias("best")).select(
            F.col("a").alias("from"), F.least("best", order("a"))["node"].alias("to"))
        first = cut_lineage(first)
        member = cut_lineage(member.join(first, F.col("component") == F.col("from"), "left")
                             .select("node", F.coalesce("to", "component").alias("component")))
        links = cut_lineage(links.join(first.toDF("a", "a2"), "a").join(first.toDF("b", "b2"), "b")
                            .where("a2 <> b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct())
    return member
