"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_lens.llm.common import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node next to it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.withColumnsRenamed({"high": "node", "low": "near"})
    # from files, so that the join may split the links of a node with very many
    least = staged(both.groupBy("node").agg(F.least("node", F.min("near")).alias("least")), "component-minima")
    return (
        both.join(least, "node")
        .where("near > node")
        .select(F.col("near").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every smaller neighbour of a node, and the node, to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    pairs = links.join(least, "high").select(
        F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))).alias("p")
    )
    return pairs.select("p.high", F.col("p.least").alias("low")).where("high > low").distinct()


def connected_components(links: DataFrame, purpose: str) -> DataFrame:
    """(node, component) for every node that has a link; component is its smallest node.

    ``links`` has two id columns ``a`` and ``b``.  Large-star and small-star steps
    alternate until every component is one star.  Only ids are shuffled, minima are
    combined before the shuffle, and each round starts from files in the shared folder,
    so a lost executor costs one round.  Links with a null end or to the node itself
    join nothing.
    """
    current = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        purpose,
    )
    mark = None
    while True:
        found = current.agg(F.count("*").alias("n"), F.sum(F.xxhash64("high", "low") % 1_000_003).alias("s")).first()
        if found.n == 0 or found == mark:
            break
        mark = found
        current = staged(_small_star(_large_star(current)), purpose)
    stars = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
