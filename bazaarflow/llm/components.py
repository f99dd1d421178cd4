"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.sources.warehouse import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; a component shares one root.

    In each round every node points to the neighbour (or itself) whose hash is
    smallest, and links between nodes become links between what they point
    to.  The hash changes with the round, so chains shrink by a constant share
    on average and the number of rounds follows the logarithm of the longest
    chain.  Minima are pre-aggregated before each shuffle, and the stored
    tables let adaptive execution split the rows of a node with very many
    links.  NULL ends and links from a node to itself are ignored.
    """
    left = links.filter(F.col("a") != F.col("b")).select("a", "b").distinct()
    left = materialize(left)
    hops: list[DataFrame] = []
    while not left.isEmpty():
        seed = F.lit(len(hops))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(seed, c).alias("h"), F.col(c).alias("n"))
        hop = materialize(
            both.groupBy("a")
            .agg(F.min(rank("b")).alias("best"))
            .select(F.col("a").alias("node"), F.least(rank("a"), F.col("best"))["n"].alias("root"))
        )
        hops.append(hop)
        first = hop.select(F.col("node").alias("a"), F.col("root").alias("x"))
        second = hop.select(F.col("node").alias("b"), F.col("root").alias("y"))
        left = materialize(
            left.join(first, "a")
            .join(second, "b")
            .filter(F.col("x") != F.col("y"))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
    if not hops:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = hops[0]
    for hop in hops[1:]:
        onward = hop.select(F.col("node").alias("root"), F.col("root").alias("next"))
        found = found.join(onward, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root")
        )
    return found
