"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestruct.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its
    smallest node.

    Each turn every node takes the smallest name among its neighbours, then the name that
    the owner of that name has, so the number of turns grows with the logarithm of the
    longest path.  Every turn is written before the next.
    """
    both = links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct()
    edges = stage(both.toDF("node", "other"), "edges")
    names = stage(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "components")
    while True:
        near = (edges.join(names.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near")))
        lower = names.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("low"))
        owner = names.toDF("low", "jump")
        new = stage(lower.join(owner, "low").select("node", "old", F.least("low", "jump").alias("component")),
                    "components")
        names = new.select("node", "component")
        if not new.filter("component <> old").head(1):
            return names
