"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import stored

PARTS = 16  # tasks that share the links of one node


def _links(pairs: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _each_part(nodes: DataFrame) -> DataFrame:
    return nodes.select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))


def _part(other_end: str) -> Column:
    return F.pmod(F.xxhash64(other_end), F.lit(PARTS)).cast("int").alias("part")


def _lift_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour instead of to it."""
    lowest = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
    moved = _each_part(lowest.join(links.select("b").distinct(), "b", "left_semi"))
    return _links(links.select("*", _part("a")).join(moved, ["b", "part"], "left").select("a", F.coalesce("low", "b").alias("b")))


def _lift_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of those."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    several = _each_part(lowest.where("n > 1").drop("n"))
    return _links(links.select("*", _part("b")).join(several, ["a", "part"]).select("b", "low")
                  .union(lowest.select("a", "low")).toDF("a", "b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``: its component is the
    smallest node it is linked to, directly or through others.

    Alternating the two steps above turns every component into a star around its smallest
    node in a few rounds.  Minima combine before they are shuffled, and the links of one node
    are dealt over several tasks by their other end, so a node may have very many links.
    Each round is written to the shared folder."""
    links = stored(_links(edges), "links")
    while True:
        # Every link leads to its component's smallest node once no target has a link itself
        # and no node has two.
        targets = links.select(F.col("b").alias("a")).distinct()
        linked = links.groupBy("a").count()
        unsettled = linked.join(targets, "a", "left_semi").union(linked.where("count > 1"))
        if unsettled.isEmpty():
            return links.toDF("node", "component").union(links.select("b", "b").distinct())
        links = stored(_lift_smaller(_lift_larger(links)), "links")
