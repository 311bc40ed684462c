"""Connected components of a graph given as a table of links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sinks.publish import written


def connected(links: DataFrame) -> DataFrame:
    """Every linked node with its ``label``, the least node of its component.

    ``links`` has columns a and b. Each round links a node's larger neighbours,
    then its smaller ones, to the least of its neighbourhood. The rounds grow with the
    logarithm of a component's length; every round is written, so a lost
    executor repeats one round at most. A component may have any size: neighbourhoods are
    reduced to their least node and never gathered.
    """
    edges = written(_down(links.select(F.col("a").alias("u"), F.col("b").alias("v"))), "components")
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = written(_small_star(_large_star(edges)), "components")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label"))


def _down(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
    return _down(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = edges.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return _down(moved.unionByName(least.select("u", F.col("least").alias("v"))))
