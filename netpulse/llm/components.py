"""Connected components of an undirected graph by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.storage import stored, working_tables


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (long columns ``a``, ``b``) with its component's smallest id.

    Returns ``node``, ``component``. Links with a null end are ignored; a node that only links
    to itself is its own component. Each round joins nodes with the smallest id next to them,
    so no neighbour list is ever gathered in one place, whatever the degree of a node.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    with working_tables(links.sparkSession, "components") as store:
        edges = store(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct())
        seen = None
        while True:
            edges = store(_small_star(_large_star(edges)))
            mark = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
            if mark == seen:
                break
            seen = mark
        nodes = edges.select("node", F.col("near").alias("component"))
        roots = edges.select(F.col("near").alias("node"), F.col("near").alias("component"))
        return stored(nodes.union(roots).groupBy("node").agg(F.min("component").alias("component")), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest id among the node and its neighbours."""
    both = edges.union(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    return (
        both.join(least, "node").where("near > node OR near = node")
        .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("near").alias("least"))
    moved = edges.join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near"))
    return moved.union(least.select("node", F.col("least").alias("near"))).distinct()
