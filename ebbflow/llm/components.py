"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; component is its smallest id.

    Each round merges every component into its neighbour of least random priority,
    so their number falls by a constant share whatever the shape of the graph, and
    only links between components that are still apart remain. Rounds end when no
    link remains. All tables stay on the cluster.
    """
    rank = lambda c: F.struct(F.xxhash64(c).alias("priority"), F.col(c).alias("id"))
    owner = stored(links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
                        .select("id", F.col("id").alias("component")), "components")
    open_links = links.where("a <> b").select("a", "b")
    while True:
        open_links = stored(open_links, "open-links")
        if open_links.isEmpty():
            break
        both = open_links.unionByName(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy("a").agg(F.min(rank("b")).alias("least"))
        step = stored(step.select(F.col("a").alias("old"),
                                  F.least(rank("a"), "least")["id"].alias("new")), "merges")
        jump = step.select(F.col("old").alias("new"), F.col("new").alias("next"))
        step = step.join(jump, "new").select("old", F.col("next").alias("new"))
        owner = stored(owner.join(step, owner.component == step.old, "left")
                            .select("id", F.coalesce("new", "component").alias("component")),
                       "components")
        to = lambda c: step.select(F.col("old").alias(c), F.col("new").alias(f"{c}_new"))
        open_links = (open_links.join(to("a"), "a").join(to("b"), "b").where("a_new <> b_new")
                      .select(F.least("a_new", "b_new").alias("a"), F.greatest("a_new", "b_new").alias("b"))
                      .distinct())
    least = owner.groupBy("component").agg(F.min("id").alias("least"))
    return owner.join(least, "component").select("id", F.col("least").alias("component"))
