"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.staging import staged


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them: the larger neighbours, or else the smaller and itself."""
    ties = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if larger:
        ties = ties.union(edges.select("low", "high"))
    least = ties.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    moved = ties.join(least, "node")
    if larger:
        moved = moved.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = (moved.select(F.col("other").alias("high"), F.col("least").alias("low"))
                 .union(least.select("node", "least")))
    return moved.where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes in ``links`` (two id columns) that have a link.

    Alternates two steps that tie nodes to ever smaller neighbours until nothing
    moves; the number of links never grows, and each pass is written to the shared folder.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = staged(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where("high > low").distinct(), "links")
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        state = found
        edges = staged(_stars(_stars(edges, larger=True), larger=False), "links")
