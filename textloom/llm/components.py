"""Connected components of a graph given as links between whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.session import settle


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Each link once, its smaller end second; loops are left out."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them.

    The large step moves the greater neighbours, the small step the smaller
    ones; either keeps the components as they are.  Only a minimum per node is
    grouped, so a node with very many links is no group of its own.
    """
    if large:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = links.join(least, "a")
    if large:
        return _towards_smaller(moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
    return _towards_smaller(moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .unionByName(least.select("a", F.col("least").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the component is
    the smallest node that can be reached.

    Alternating star steps end after a number of rounds that grows with the
    logarithm of the longest path.  Links with a null end are ignored.
    """
    links = settle(_towards_smaller(links.select("a", "b")))
    seen = None
    while True:
        links = settle(_star(_star(links, True), False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
