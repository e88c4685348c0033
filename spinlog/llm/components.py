"""Connected components of a table of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.session import materialise


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(u, v))").alias("x")).first()
    return row["n"], row["x"]


def _to_least(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours, hung on the least node of its neighbourhood."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _to_least_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, hung on the least of those."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row per linked node but the least of its component: (node, component).

    ``component`` is the least node reachable. Links are turned into stars
    step by step (large-star and small-star); every step is cut from its
    lineage in the checkpoint folder. Links of a node to itself or to null
    are ignored; nodes without other links have no row.
    """
    a, b = F.col(left), F.col(right)
    edges = materialise(links.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    seen = _fingerprint(edges)
    while seen[0]:
        edges = materialise(_to_least_smaller(_to_least(edges)))
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
