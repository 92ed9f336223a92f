"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from supportlens import session


def connected(links: DataFrame) -> DataFrame:
    """(node, component) of every node in the links (a, b); a component is named by its least node.

    Each round gives every node the least name among its neighbours, then that
    name's own name, so rounds grow with the logarithm of a chain's length.
    """
    session.ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct().checkpoint()
    names = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    names = names.select("node", F.least("node", "least").alias("component")).checkpoint()
    while True:
        near = both.join(names, both["b"] == names["node"]).groupBy("a").agg(F.min("component").alias("near"))
        told = names.join(near, names["node"] == near["a"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        further = told.select(F.col("node").alias("new"), F.col("new").alias("next"))
        after = told.join(further, "new").select("node", "old", F.least("new", "next").alias("component")).checkpoint()
        if after.where("old != component").isEmpty():
            return after.select("node", "component")
        names = after.select("node", "component")
