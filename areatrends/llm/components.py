"""Connected components of a graph whose links are spread over the cluster.

The smallest neighbour of each node is written before it is joined to the links,
so that Spark can split the links of a node with very many of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatrends.llm.frames import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "components-least")
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = staged(down.groupBy("a").agg(F.min("b").alias("least")), "components-least")
    moved = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node.

    ``links`` has two columns of one ordered type; loops, repeats and either
    direction are fine.  Nodes without a link to another node are left out.
    Stars are contracted in alternation until nothing moves, which takes a
    number of turns logarithmic in the size of a component; the links stay on
    the executors and each turn's result is written to the shared folder.
    """
    links = links.toDF("a", "b").where("a <> b").distinct()
    seen = None
    while True:
        links = staged(_large_star(links), "components")
        links = staged(_small_star(links).distinct(), "components")
        state = links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == seen:
            members = links.toDF("node", "component")
            smallest = members.select(F.col("component").alias("node"), "component").distinct()
            return members.unionByName(smallest)
        seen = state
