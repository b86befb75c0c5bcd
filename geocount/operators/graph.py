"""Connected components of large graphs with DataFrames.

Every round rewires the edges twice: first each node hands its larger
neighbours to the smallest node it knows, then each node hands all smaller
neighbours and itself to the smallest of them.  Paths shorten by a constant
factor each time, so the number of rounds grows with the logarithm of the
longest path, and rounds go on until the edges no longer change.  A hub is
never expanded into pairs of its neighbours.  Each round is checkpointed to
the session's shared checkpoint folder, which bounds the lineage and lets a
lost executor be recovered from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.session import checkpoint_dir


def star_edges(edges: DataFrame) -> DataFrame:
    """``u, v`` rows that link each node ``u`` to ``v``, the smallest of its component.

    ``edges`` holds ``src, dst`` rows in any direction; loops, repeats and
    nulls are ignored.  The smallest nodes themselves have no row.
    """
    checkpoint_dir(edges.sparkSession)
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        handed = (
            both.join(lowest, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
            .distinct()
        )
        lowest = handed.groupBy("u").agg(F.min("v").alias("m"))
        links = (
            handed.join(lowest, "u").where(F.col("v") != F.col("m"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(lowest.withColumnRenamed("m", "v"))
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Components of an undirected graph: ``nodes(node)``, ``edges(src, dst)``.

    Returns ``node, component`` with the smallest node of each component;
    isolated nodes are their own component.
    """
    links = star_edges(edges)
    return (
        nodes.select("node").distinct()
        .join(links.withColumnsRenamed({"u": "node", "v": "_lowest"}), "node", "left")
        .select("node", F.coalesce("_lowest", "node").alias("component"))
    )


def bipartite_components(memberships: DataFrame, node: str, via: str) -> DataFrame:
    """Components of ``node`` values linked when they share a ``via`` value.

    ``memberships`` holds (node, via) rows; nodes without any via value must
    be added by the caller.  Every ``via`` value contributes one edge per
    member, to its smallest member.  Returns ``node, component`` where
    component is the smallest node of the component.
    """
    pairs = memberships.select(F.col(node).alias("node"), F.col(via).alias("via")).distinct()
    lowest = pairs.groupBy("via").agg(F.min("node").alias("dst"))
    edges = pairs.join(lowest, "via").select(F.col("node").alias("src"), "dst")
    return components(pairs, edges).withColumnRenamed("node", node)
