"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.broadcast import write_scratch


def to_smallest(edges: DataFrame) -> DataFrame:
    """Links every node's neighbours to the smallest of them or itself, and itself to that one."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return edges.join(least, "u")


def in_both_directions(links: DataFrame) -> DataFrame:
    return links.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))


def are_stars(links: DataFrame) -> bool:
    """Whether no node has more than one link to a smaller node, or one such link and another to a larger node."""
    ends = links.select(F.expr("inline(array(struct(u AS node, 1 AS up), struct(v AS node, 0 AS up)))"))
    ends = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.count("*").alias("n"))
    return ends.where("ups > 0 and n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for the links ``a``-``b`` of two different nodes.

    Alternates two steps until each component is a star around its smallest node:
    every node's larger neighbours are linked to its smallest neighbour, then its
    smaller ones are.  Both only need minimums by node, so a node with very many
    links is no special load.  The links are stored after each round.
    """
    ordered = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    links = write_scratch(ordered, "links")
    while not are_stars(links):
        large = to_smallest(in_both_directions(links)).select(F.greatest("u", "v").alias("u"), F.col("least").alias("v")).distinct()
        small = to_smallest(large)
        small = small.select(F.inline(F.array(F.struct(F.col("v").alias("u"), F.col("least").alias("v")), F.struct("u", F.col("least").alias("v")))))
        links = write_scratch(small.where("u <> v").distinct(), "links")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
