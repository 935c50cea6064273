"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import cut


def components(links: DataFrame) -> DataFrame:
    """Each linked node (column node) and the smallest node it is connected to (root).

    ``links`` has long columns a and b. Every round hangs the larger neighbours of
    a node on its smallest neighbour, then the smaller ones too; the links that
    remain form stars after a number of rounds that grows with the logarithm of
    the longest path. Rounds are checkpointed and combine before they shuffle.
    """
    links = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        links = _small_star(_large_star(links))
        links = cut(links)
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of it and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return (both.join(least, "a").where("b > a and b <> low")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    hung = links.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return least.select("a", F.col("low").alias("b")).unionByName(hung).distinct()
