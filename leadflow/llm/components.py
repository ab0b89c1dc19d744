"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.session import stored


def smaller_parent(parents: DataFrame, offers: DataFrame) -> DataFrame:
    """Each node's smallest parent so far, among its own and the offered ones."""
    return parents.select("node", "parent").unionByName(offers).groupBy("node").agg(F.min("parent").alias("parent"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); a component is named by its smallest node.

    Nodes point to a parent, at first themselves.  In each step both a node and its parent
    are offered the parents of the node's neighbours, and then every node points to its
    parent's parent, so the number of steps grows with the logarithm of the longest path.
    Each step's tables are written, so that Spark knows their size and splits frequent parents.
    """
    edges = edges.where("a <> b")
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "components")
    parents = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("parent")), "components")
    while True:
        of_b = parents.select(F.col("node").alias("b"), F.col("parent").alias("parent_b"))
        best = both.join(of_b, "b").groupBy("a").agg(F.min("parent_b").alias("offer"))
        offered = parents.join(best, F.col("node") == F.col("a")).where(F.col("offer") < F.col("parent"))
        offers = offered.select("node", F.col("offer").alias("parent")).union(offered.select("parent", "offer"))
        hooked = stored(smaller_parent(parents, offers), "components")
        above = hooked.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        following = stored(hooked.join(above, "parent").select("node", F.col("grandparent").alias("parent")), "components")
        changed = following.join(parents.withColumnRenamed("parent", "before"), "node").where("parent <> before")
        parents = following
        if changed.isEmpty():
            return parents.withColumnRenamed("parent", "component")
