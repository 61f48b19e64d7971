"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.llm.tables import saved


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b); component is its smallest node.

    Alternates two steps that shorten paths, each an aggregation and a join: every
    node hands its larger neighbours to the smallest node it knows, then its smaller
    ones.  The number of rounds grows with the logarithm of the longest path, and the
    number of edges never grows.  An empty graph has no components.
    """
    e = saved(spark, _down(edges), "edges")
    before = _identity(e)
    while before[0]:
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        e = _down(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = e.groupBy("a").agg(F.min("b").alias("low"))
        small = e.join(low, "a")
        e = _down(small.select("a", F.col("low").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b"))))
        e = saved(spark, e, "edges")
        after = _identity(e)
        if after == before:
            break
        before = after
    roots = e.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return e.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _identity(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
    return tuple(row)
