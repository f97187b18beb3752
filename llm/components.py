"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.shared_tables import shared_folder


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), both long; root is the component's smallest node.

    Every round links each node's larger neighbours to its smallest one, then its smaller ones.
    The number of links does not grow, and about log(nodes) rounds make every component a star.
    Each round is checkpointed, so a lost executor does not repeat the rounds before it.
    """
    shared_folder(links.sparkSession)
    stars = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours of each node go to its smallest neighbour (or to the node itself).
        larger = (both.join(smallest, "a").where(F.col("b") > F.col("a"))
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # Smaller neighbours of each node, and the node, go to the smallest of them.
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        stars = (smaller.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
