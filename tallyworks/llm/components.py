"""Connected components of a graph of links between numbered nodes.

Two kinds of star steps alternate until nothing changes: each node hands its neighbours on
to the smallest node among them.  Every step is a group-by and a join over the links that
remain, written to shared storage, so the number of jobs grows with the logarithm of the
longest chain and no task holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.plans.storage import Workspace



def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest of the node's neighbourhood."""
    both = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u and v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them; needs ``u > v``."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    others = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, tables: Workspace) -> DataFrame:
    """``u, v``: every linked node but the smallest of its component, and that smallest node.

    ``links`` has the columns ``u`` and ``v``, in any order and with repeats.
    """
    ordered = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    stars, state, step = tables.keep(ordered, "links"), None, 0
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return stars
        state = now
        stars = tables.keep(_small_star(_large_star(stars)), f"stars-{step}")
        step += 1
