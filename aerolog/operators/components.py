"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.session import checkpoint_root


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """(node, near) with the smallest node seen from each ``node``, itself included.

    The minimum is combined before the shuffle, and the join back is a plain
    equi-join that Spark can split where one node has very many links.
    """
    least = pairs.groupBy("node").agg(F.min("near").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    return pairs.join(least, "node")


def smallest_reachable(links: DataFrame, a: str, b: str) -> DataFrame:
    """For every linked node, the smallest node it can reach: columns node, component.

    Alternates two rewrites that keep what is connected connected: every
    node's larger neighbours move to its smallest one, then its smaller ones
    do. The links end as stars around the smallest nodes after a number of
    rounds that grows with the logarithm of the longest path. Links with a
    null end are ignored; an empty table gives an empty result.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select("near", "node"))
        large = (_to_smallest(both).where("near > node")
                 .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct())
        small = _to_smallest(large)
        # Each smaller neighbour moves to the smallest one, and so does the node itself.
        edges = (small.select(F.explode(F.array("node", "near")).alias("node"), F.col("least").alias("near"))
                 .where("node != near").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("near").alias("component"))
        state = now
