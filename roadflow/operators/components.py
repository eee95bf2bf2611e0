"""Connected components of a graph given as links, in a number of rounds that grows with the logarithm of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, functions as F

from roadflow.session import staged


def _measured(edges: DataFrame) -> tuple[DataFrame, dict]:
    """``edges`` in the shared folder, and their number and checksum, taken while they are written."""
    seen = Observation()
    hashed = F.xxhash64("node", "low").cast("decimal(38,0)")
    return staged(edges.observe(seen, F.count("*").alias("n"), F.sum(hashed).alias("checksum")), "components"), seen.get


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): component is the smallest node it can reach.

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest node it
    knows, until each component is a star around its smallest node. Rows with a null or equal ends say
    nothing; repeated links are harmless. Rounds are written to the shared folder, so no lineage grows.
    """
    ends = F.struct(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    edges, now = _measured(links.where("a <> b").select(ends.alias("e")).select("e.*").distinct())
    before = None
    while now != before:
        before = now
        both = edges.union(edges.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("to")).select("node", F.least("node", "to").alias("to"))
        hung = (both.join(lowest, "node").where("low > node")
                .select(F.col("low").alias("node"), F.col("to").alias("low")).distinct())
        lowest = hung.groupBy("node").agg(F.min("low").alias("to"))
        under = hung.join(lowest, "node").where("low <> to").select(F.col("low").alias("node"), F.col("to").alias("low"))
        edges, now = _measured(under.union(lowest).distinct())
    stars = edges.select("node", F.col("low").alias("component"))
    return stars.union(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
