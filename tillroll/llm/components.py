"""Connected components of a graph of links, by alternating star steps.

Each step hangs the neighbours of a node on the smallest of them. The links
stay in Spark and shrink to one star per component; a node with very many
links is combined before the shuffle and only ever read as one row per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.select("node", "low").union(links.select(F.col("low"), F.col("node"))).toDF("node", "near")
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("low"))
    return both.where("near > node").join(least, "node").select(F.col("near").alias("node"), "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang the smaller neighbours of a node, and the node, on the smallest."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = links.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.union(least.select("node", F.col("least").alias("low"))).distinct()


def components(scratch: Scratch, links: DataFrame, name: str = "components") -> DataFrame:
    """Smallest reachable node of every linked node, as rows (node, low).

    `links` has two columns of one orderable type. Null ends and links of a
    node to itself are ignored. Nodes that are the smallest of their component
    have no row.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()
    state, seen, step = scratch.save(f"{name}-0", links), None, 0
    while True:
        mark = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
        if mark == seen or not mark[0]:
            return state
        step, seen = step + 1, mark
        state = scratch.save(f"{name}-{step}", _small_star(_large_star(state)))
        scratch.drop(f"{name}-{step - 1}")
