"""Trie of the beginnings that conversations share, with the tokens that sharing them saves.

1. Every turn gets a key of the conversation up to and including it, so turns
   with equal keys are one node.
2. Each node has an enter and an exit arc, and the arcs form an Euler tour of
   the trie: into a node, through its children, out again.
3. The tour is ranked as a linked list.  Arcs jump along it, twice as far each
   round, until they reach one of a fixed number of ruler arcs; the rulers
   alone are then ranked one after the other.
4. Sums along the tour are taken in stretches of fixed length.  What a node's
   subtree holds is the difference between the sums at its two arcs.

No step gathers a node's members, children or subtree in one task.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from stockcast.operators.ordering import global_running
from stockcast.sources.storage import materialize

RULERS = 4096
STRETCH = 1 << 14
IDS_PER_CHUNK = 10_000

_WORDS = r"[^\x20\x09-\x0D]+"
_END = -1


def _prefixes(turns: DataFrame) -> DataFrame:
    """A row for each turn with its depth, the keys of its prefix and of the one before, and its words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, role).alias("b"), F.regexp_count(text, F.lit(_WORDS)).cast("long").alias("words"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = hashed.select("conv_id", "words", F.row_number().over(in_order).alias("depth"), "a", "b")
    keyed = placed.withColumns({"a": F.xxhash64("depth", "a"), "b": F.xxhash64("depth", "b")})
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    so_far = by_depth.rowsBetween(Window.unboundedPreceding, 0)
    keys = keyed.select("conv_id", "depth", "words", "a", "b", F.bit_xor("a").over(so_far).alias("key_a"),
                        F.bit_xor("b").over(so_far).alias("key_b"), F.lead("depth").over(by_depth).isNull().alias("last"))
    return keys.select("conv_id", "depth", "words", "key_a", "key_b", "last",
                       F.col("key_a").bitwiseXOR(F.col("a")).alias("above_a"),
                       F.col("key_b").bitwiseXOR(F.col("b")).alias("above_b"))


def _nodes(prefixes: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct prefixes, numbered so that the children of a node follow each other, with links to their kin."""
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").selectExpr(
        "0 as depth", "0L as key_a", "0L as key_b", "conv_id", "n_convs", "0L as words", "0L as above_a", "0L as above_b")
    found = prefixes.groupBy("depth", "key_a", "key_b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.min("above_a").alias("above_a"), F.min("above_b").alias("above_b"))
    order = [F.col(c) for c in ("depth", "above_a", "above_b", "key_a", "key_b")]
    nodes = materialize(global_running(materialize(found.union(root)), order, F.lit(1), position_name="node").drop("_running"))

    children = materialize(nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), "above_a", "above_b").agg(
        F.min("node").alias("first_child"), F.max("node").alias("last_child"), F.count("*").alias("n_children"))
        .withColumnsRenamed({"above_a": "key_a", "above_b": "key_b"}))
    parents = children.join(nodes, ["depth", "key_a", "key_b"]).select(
        (F.col("depth") + 1).alias("depth"), F.col("key_a").alias("above_a"), F.col("key_b").alias("above_b"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("last_child").alias("last_sibling"))
    return materialize(
        nodes.join(children.drop("last_child"), ["depth", "key_a", "key_b"], "left")
        .join(parents, ["depth", "above_a", "above_b"], "left").drop("above_a", "above_b"))


def _tour(nodes: DataFrame) -> DataFrame:
    """Every arc with the one after it.  Node n is entered by arc 2n and left by arc 2n + 1."""
    enter = F.coalesce(2 * F.col("first_child"), 2 * F.col("node") + 1)
    leave = (F.when(F.col("node") < F.col("last_sibling"), 2 * F.col("node") + 2)
             .when(F.col("parent").isNotNull(), 2 * F.col("parent") + 1).otherwise(F.lit(_END)))
    return nodes.select(F.inline(F.array(
        F.struct((2 * F.col("node")).alias("arc"), enter.alias("next")),
        F.struct((2 * F.col("node") + 1).alias("arc"), leave.alias("next")))))


def ranked(links: DataFrame, rulers: int = RULERS) -> DataFrame:
    """Place of every element of a linked list: ``arc`` and ``position``, from 0.

    ``links`` holds each ``arc`` once with its ``next`` one, -1 after the last.
    About ``rulers`` of them, chosen by hash, are ranked on the driver.
    """
    total = links.count()

    def stops(arc: str) -> Column:
        return (F.col(arc) == _END) | (F.pmod(F.xxhash64(arc), F.lit(max(total, 1))) < rulers)

    state = materialize(links.select("arc", "next", F.lit(1).cast("long").alias("hops")))
    while not state.where(~stops("next")).isEmpty():
        far = state.where(~stops("arc")).select(
            F.col("arc").alias("next"), F.col("next").alias("next_but"), F.col("hops").alias("more"))
        jumped = state.where(~stops("next")).join(far, "next").select(
            "arc", F.col("next_but").alias("next"), F.col("hops") + F.col("more"))
        state = materialize(state.where(stops("next")).union(jumped))

    after = {r.arc: (r.next, r.hops) for r in state.where(stops("arc")).collect()}
    before = {following: arc for arc, (following, _) in after.items()}
    left, arc = {_END: 0}, _END
    while arc in before:
        left[before[arc]] = left[arc] + after[before[arc]][1]
        arc = before[arc]
    to_end = links.sparkSession.createDataFrame(list(left.items()), "next long, left long")
    return state.join(F.broadcast(to_end), "next").select("arc", (total - F.col("hops") - F.col("left")).alias("position"))


def _subtree_sums(nodes: DataFrame, positions: DataFrame) -> DataFrame:
    """Leaves and savings of each node's subtree: ``node``, ``n_leaves``, ``saved_tokens``."""
    own = nodes.select((2 * F.col("node")).alias("arc"), F.col("first_child").isNull().cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    arcs = materialize(positions.join(own, "arc", "left").na.fill(0, ["leaf", "saved"]).withColumn(
        "stretch", F.shiftright("position", STRETCH.bit_length() - 1)))
    # One row per stretch: its window is bounded by the length of the tour over that of a stretch.
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = arcs.groupBy("stretch").agg(F.sum("leaf").alias("leaves_here"), F.sum("saved").alias("saved_here")).select(
        "stretch", F.coalesce(F.sum("leaves_here").over(earlier), F.lit(0)).alias("leaves_before"),
        F.coalesce(F.sum("saved_here").over(earlier), F.lit(0)).alias("saved_before"))
    here = Window.partitionBy("stretch").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    running = arcs.select("stretch", F.shiftright("arc", 1).alias("node"), "leaf", "saved",
                          F.sum("leaf").over(here).alias("leaves"), F.sum("saved").over(here).alias("tokens")).join(sums, "stretch")
    leaves, tokens = F.col("leaves") + F.col("leaves_before"), F.col("tokens") + F.col("saved_before")
    return running.groupBy("node").agg(
        (F.max(leaves) - F.min(leaves) + F.max("leaf")).alias("n_leaves"),
        (F.max(tokens) - F.min(tokens) + F.max("saved")).alias("saved_tokens"))


def _end_digests(prefixes: DataFrame, ids: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids: ``depth``, ``key_a``, ``key_b``, ``ends_sha256``.

    Ids are joined in chunks of neighbouring ones, and a task reads the chunks of a node one after the other.
    """
    ends = ids.join(prefixes.where("last").select("conv_id", "depth", "key_a", "key_b"), "conv_id", "left").na.fill(0)
    chunk = F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk")
    node = ["depth", "key_a", "key_b"]
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    chunks = ends.groupBy(*node, chunk).agg(joined.alias("ids")).repartition(*node).sortWithinPartitions(*node, "chunk")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for *key, _, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key == current:
                    state.update(b"," + text.encode())
                    continue
                if current:
                    done.append((*current, state.hexdigest()))
                current, state = key, hashlib.sha256(text.encode())
            yield _digest_rows(done)
        if current:
            yield _digest_rows([(*current, state.hexdigest())])

    return chunks.select(*node, "chunk", "ids").mapInArrow(run, "depth int, key_a long, key_b long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    kinds = {"depth": pa.int32(), "key_a": pa.int64(), "key_b": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], list(kinds))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie of all conversations' beginnings, the empty one included.

    ``turns`` has the columns ``conv_id`` (a whole number), ``turn``, ``role`` and
    ``text``; ``conversations`` may list ids (``conv_id``) that have no turns.
    Turns are taken in the order of ``turn``, null first; equal ones follow each
    other by their content, so a repeated row is a turn of its own.  A null role
    or text counts as empty.  Rows without ``conv_id`` are left out, and other
    columns are not read.  Without conversations there are no nodes.

    Returns per node: ``conv_id`` (smallest one that begins with it), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (of its subtree),
    ``saved_tokens`` (words that conversations share with an earlier one, over
    its subtree) and ``ends_sha256`` (digest of the ids that end with it).
    """
    prefixes = materialize(_prefixes(turns))
    ids = prefixes.where("depth = 1").select("conv_id")
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        ids = materialize(ids.union(listed).distinct())
    nodes = _nodes(prefixes, ids)
    sums = _subtree_sums(nodes, ranked(_tour(nodes)))
    return (nodes.join(sums, "node").join(_end_digests(prefixes, ids), ["depth", "key_a", "key_b"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
