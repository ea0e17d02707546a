"""Connected components of a link table, by alternating large and small stars.

Each round is a group minimum (combined before the shuffle) and a join, so a node
with very many links is never gathered in one place. Rounds are checkpointed to
the shared folder, which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One round over links (a, b) with a > b."""
    if large:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    both = links.join(lowest, "a")
    if large:
        moved = both.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = both.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            lowest.select("a", F.col("m").alias("b"))
        )
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of ``links(a, b)`` but the smallest of each component.

    ``component`` is the smallest node reachable. Nodes are of one orderable
    type. Nulls and links of a node to itself are ignored; a node that is
    missing from the result is its own component.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        links = _star(_star(links, True), False).checkpoint()
