"""Connected components of a graph given as a table of edges."""

from pyspark.sql import DataFrame, functions as F

from stockcast.sources.storage import store_columns


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: columns ``id`` and ``component``.

    ``edges`` has the columns ``a`` and ``b``; direction, repeats and loops do
    not matter, and edges with a null end are ignored.  Each round hangs the
    larger neighbours of a node, then the smaller ones, below its smallest
    neighbour.  Components thus become stars around their smallest node in a
    number of rounds that grows with the logarithm of their size.  All steps
    are joins and grouped minima, so no component is gathered in one task.
    """
    edges = store_columns(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        edges = store_columns(_hang_smaller(_hang_larger(edges)), "components")
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.union(roots).toDF("id", "component")


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (both.where("b > a").join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()
