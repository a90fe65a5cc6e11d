"""Connected components: which records belong together through chains of links.

Links are rewritten until every record points at the smallest record of its component. Each round lets every
record hand its smallest neighbour to its larger neighbours, then to its smaller ones. That
shortens chains by a constant factor a round, so the number of rounds grows with the logarithm of
the longest chain. A round is a partial minimum per record and an equi-join, so a record
with very many links is never gathered in one task.

Records that share a value (an SSN, or a name and birth date) need no pair list: each links to
the value's smallest record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Links (a, b) with a > b after each record passed on its smallest neighbour in one direction."""
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    smallest = seen.groupBy("a").agg(F.min("b").alias("_s")).withColumn("_s", F.least("a", "_s"))
    passed = seen.join(smallest, "a")
    passed = (passed.where("b > a").select(F.col("b").alias("a"), F.col("_s").alias("b")) if larger else
              passed.select(F.when(F.col("b") == F.col("_s"), F.col("a")).otherwise(F.col("b")).alias("a"),
                            F.col("_s").alias("b")))
    return passed.where("a > b").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node."""
    links = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        links = _towards_smallest(_towards_smallest(links, True), False).checkpoint()
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def connected_components(memberships: DataFrame, nodes: DataFrame, node: str = "node",
                         link: str = "link") -> DataFrame:
    """Label every node with the smallest node ID of its component.

    ``memberships`` has columns (node, link): nodes that share a link value belong together.
    ``nodes`` lists every node (a node without links is its own component). Returns (node, component).
    """
    members = memberships.select(F.col(node).alias("a"), F.col(link).alias("_l"))
    stars = members.join(members.groupBy("_l").agg(F.min("a").alias("b")), "_l").select("a", "b")
    labels = component_labels(stars).select(F.col("node").alias("_n"), "component")
    return (nodes.select(F.col(node).alias("_n")).distinct().join(labels, "_n", "left")
            .select(F.col("_n").alias(node), F.coalesce("component", "_n").alias("component")))
