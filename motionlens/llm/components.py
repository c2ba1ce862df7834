"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlens.llm.shared import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b`` (longs).

    The component is its smallest node.  Rounds of two steps bend the edges until
    each node points at its component: every node first ties its larger
    neighbours, then its smaller ones, to the smallest it knows.  Each round
    moves one row per edge, minima are combined before the shuffle, and a node
    with very many edges only makes a skewed join, which adaptive execution
    splits.  Self-loops name single nodes; edges with a null end are ignored."""
    named = edges.where("a is not null and b is not null").select("a", "b")
    now = settle(named.where("a != b").distinct(), "components")
    loops = named.where("a = b").select(F.col("a").alias("node")).distinct()
    before = None
    while (state := _fingerprint(now)) != before:
        before = state
        now = settle(_tie_smaller(_tie_larger(now)), "components")
    found = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = now.select(F.col("b").alias("node")).union(loops).distinct()
    return found.union(
        roots.join(found, "node", "left_anti").select("node", F.col("node").alias("component")))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(
        F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _tie_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _tie_smaller(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    others = down.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(least.select("a", F.col("m").alias("b"))).distinct()
