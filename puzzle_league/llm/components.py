"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puzzle_league.sources.storage import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that occurs in `links` (a, b): the smallest id reachable.

    Links are rewritten until every id points straight at its component's smallest id. Each
    round ties the neighbours of an id to the smallest of them, first the larger neighbours,
    then the smaller ones, so paths shrink by a constant factor a round. Minima aggregate
    before they are shuffled, and a hub's links meet its minimum in a join that adaptive
    execution can split. Null ids and links of an id to itself are ignored.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        near = _both_ways(links)
        lowest = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = near.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a != b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        links = materialize(smaller.select("a", F.col("low").alias("b")).union(
            smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))).where("a != b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("id"), "component").union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
