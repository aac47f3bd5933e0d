"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Rows are leaves, in order within their group.  Runs of eight nodes become one
node of the next level until a group has one node left; the groups' nodes are
joined the same way to the root.  Every node is labelled with the interval of
leaf ranks below it.  A node's parent is thus the node of the next level whose
interval holds its own, and its siblings are what else that interval holds.

Parents and children meet by the number of their interval, so no key has more
than eight rows on a side, however many rows a group has.  Siblings are
attached from the root down, once for each node instead of once for each leaf.
"""

import functools

from pyspark.sql import Column, DataFrame, functions as F

from stockcast.operators.ordering import global_running
from stockcast.sources.storage import materialize

FAN_OUT = 8
_SIBLINGS = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of strings put end to end."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                    for text in texts))


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(siblings, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def proof_digest(siblings: Column) -> Column:
    """Digest of all siblings, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(siblings, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def with_proofs(rows: DataFrame, by: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add to each row the root of its group, the root of all, and the siblings that prove it.

    ``by`` names the column of the groups, ``order`` that of the order within
    them, ``leaf`` the row's digest.  Nulls come first in both and strings are
    ordered by their UTF-8 bytes; rows of the same order follow each other by
    their digest, so repeated rows are leaves of their own.  Returns the columns
    ``row`` (a struct of all columns of ``rows``), ``subroot``, ``root`` and
    ``siblings``: for each level the digests to the left and to the right.
    An empty table gives an empty result.
    """
    leaves = materialize(rows.select(F.struct("*").alias("row"), F.col(by).alias("group"),
                                     F.col(order).alias("place"), F.col(leaf).alias("digest")))
    in_order = [F.col("group").asc_nulls_first(), F.col("place").asc_nulls_first(), F.col("digest")]
    numbered = materialize(global_running(leaves, in_order, F.lit(1), position_name="number").drop("_running", "place"))
    trees = numbered.groupBy("group").agg(F.min("number").alias("tree"), F.count("*").alias("n"))
    nodes = (numbered.alias("l").join(trees.alias("t"), F.col("l.group").eqNullSafe(F.col("t.group")))
             .select("row", "digest", "tree", "n", *_interval(F.col("number") - F.col("tree"))))
    levels = _levels(nodes)

    roots = _roots(levels).select("tree", F.col("digest").alias("subroot"))
    ranked = global_running(roots, [F.col("tree")], F.lit(1), position_name="number", count_name="n")
    top = _levels(ranked.select(F.struct("tree", "subroot").alias("row"), F.col("subroot").alias("digest"),
                                F.lit(0).cast("long").alias("tree"), "n", *_interval(F.col("number") - 1)))
    whole = _roots(top).select("tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                               F.array().cast(_SIBLINGS).alias("siblings"))
    subroots = _attached(top, whole).select("row.tree", "row.subroot", "root", "siblings")
    return _attached(levels, subroots).select("row", "subroot", "root", "siblings")


def _interval(rank: Column) -> list[Column]:
    return [rank.alias("low"), (rank + 1).alias("high")]


def _start(level: int) -> Column:
    """Where the interval begins that holds a node at ``level``."""
    return F.col("low") - F.pmod("low", F.lit(FAN_OUT ** level))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Nodes of all levels, leaves first; a tree ends with the level that has one node of it."""
    levels = [leaves]
    most = leaves.agg(F.max("n")).first()[0] or 0
    while FAN_OUT ** (len(levels) - 1) < most:
        level = len(levels)
        run = F.array_sort(F.collect_list(F.struct("low", "high", "digest")))
        nodes = (levels[-1].where(~_is_root(level - 1)).groupBy("tree", "n", _start(level).alias("start"))
                 .agg(run.alias("run"), F.max("high").alias("high")).withColumnRenamed("start", "low"))
        levels.append(materialize(nodes.withColumn("digest", F.sha2(F.array_join("run.digest", ""), 256))))
    return levels


def _is_root(level: int) -> Column:
    return F.col("n") <= FAN_OUT ** level


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree."""
    last = [nodes.where(_is_root(i)).select("tree", "digest") for i, nodes in enumerate(levels)]
    return functools.reduce(DataFrame.union, last)


def _attached(levels: list[DataFrame], trees: DataFrame) -> DataFrame:
    """Leaves with their siblings of all levels, given what is above the root of each tree."""
    placed = None
    for level in range(len(levels) - 1, -1, -1):
        nodes = levels[level]
        columns = [*nodes.columns, "subroot", "root", "siblings"]
        roots = nodes.where(_is_root(level)).join(trees, "tree").select(columns)
        placed = roots if placed is None else roots.union(_below(placed, nodes, level).select(columns))
    return placed


def _below(parents: DataFrame, nodes: DataFrame, level: int) -> DataFrame:
    """Nodes of a level under their parents, with the rest of the parent's interval as siblings."""
    parents = parents.select("tree", F.col("low").alias("start"), F.col("high").alias("end"), F.col("run").alias("all"),
                             "subroot", "root", F.col("siblings").alias("upper"))
    held = nodes.where(~_is_root(level)).withColumn("start", _start(level + 1)).join(parents, ["tree", "start"])
    left = F.filter("all", lambda node: node["high"] <= F.col("low"))
    right = F.filter("all", lambda node: node["low"] >= F.col("high"))
    siblings = F.struct(F.array_join(left["digest"], "").alias("left"), F.array_join(right["digest"], "").alias("right"))
    return held.where("high <= end").withColumn("siblings", F.concat(F.array(siblings), F.col("upper")))
