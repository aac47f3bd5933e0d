"""Near-duplicate texts by their word shingles.

1. Texts with equal shingle sets form a class, and its smallest id goes on
   for all of them.  Copies thus never meet each other again.
2. One-permutation hashing deals a set's hashes to bins and keeps the smallest
   of each; an empty bin borrows from a bin that a second hash picks, so that
   two sets agree in a bin with a probability that equals their similarity.
3. Bins are joined to bands.  Sets that share a band form a bucket.
4. Each bucket has one centre, and one order of all texts picks it everywhere.
   The first is by how many others a text meets: of a text and its edited
   copies, the text.  A text is linked with the centre that it shares the most
   buckets with, so there is one candidate for each text, however large its
   buckets are.  Pairs of neighbouring bands form smaller buckets, with centres
   of their own, for texts that are near each other but not near the centre of
   the larger bucket.
5. Candidate links are confirmed on the full sets, and linked texts form
   components.  Texts outside the largest component of a bucket then try a few
   members of it: the one whose shingles are the most usual, thus the least
   edited one, and some drawn at random.
6. What is still outside the largest component of a bucket is compared with
   all texts of such buckets by its rarest shingles.  Two sets that are alike
   enough share one of them, so no link between components is left out.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from stockcast.llm.components import connected_components
from stockcast.llm.word_arrays import Block, mix, ngram_keys, split_words, text_blocks
from stockcast.session import ship_package
from stockcast.sources.storage import materialize, store_columns

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BINS = 128
BAND_BINS = 4
RANDOM_CENTRES = 8
TRIES = 8
TEXTS_PER_PART = 1000

_EMPTY = np.uint64((1 << 64) - 1)


def shingle_sets(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of the distinct shingles of each text, sorted by both.

    A text of fewer than ``n`` words has all its words as one shingle.
    """
    words = split_words(block, lower=True)
    rows, keys = ngram_keys(words, n)
    counts = np.bincount(words.row, minlength=len(block.offsets) - 1)
    first = np.cumsum(counts) - counts
    for size in range(1, n):
        short = np.flatnonzero(counts == size)
        key = np.full(len(short), size, np.uint64)
        for i in range(size):
            key = mix(key * np.uint64(31) + words.key[first[short] + i])
        rows, keys = np.concatenate([rows, short]), np.concatenate([keys, key])
    order = np.argsort(keys)
    order = order[np.argsort(rows[order], kind="stable")]
    rows, keys = rows[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])
    return rows[new], keys[new]


def signatures(rows: np.ndarray, keys: np.ndarray, n_rows: int) -> np.ndarray:
    """The smallest hash of each bin, one line per text; lines of texts without shingles stay empty."""
    hashed = mix(keys ^ np.uint64(0x5851F42D4C957F2D))
    bins = (hashed % np.uint64(BINS)).astype(np.int64)
    lowest = np.full(n_rows * BINS, _EMPTY)
    np.minimum.at(lowest, rows * BINS + bins, hashed)
    lowest = lowest.reshape(n_rows, BINS)
    filled = lowest != _EMPTY
    out = lowest.copy()
    row, bin_ = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    attempt = 0
    while len(row):
        attempt += 1
        donor = (mix(bin_.astype(np.uint64) + np.uint64(BINS * attempt)) % np.uint64(BINS)).astype(np.int64)
        found = filled[row, donor]
        out[row[found], bin_[found]] = lowest[row[found], donor[found]]
        row, bin_ = row[~found], bin_[~found]
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """Keys of all bands, then of all pairs of neighbouring bands."""
    n_bands = BINS // BAND_BINS
    parts = signature.reshape(len(signature), n_bands, BAND_BINS)
    bands = np.broadcast_to(np.arange(n_bands, dtype=np.uint64), (len(signature), n_bands))
    for i in range(BAND_BINS):
        bands = mix(bands * np.uint64(31) + parts[:, :, i])
    return np.concatenate([bands, mix(bands * np.uint64(31) + np.roll(bands, -1, axis=1))], axis=1)


def _sketches(docs: DataFrame, n: int) -> DataFrame:
    """Per text: size of its set, a 128-bit digest of the set, band keys, and 16 bits of each bin."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                n_rows = block.rows.num_rows
                rows, keys = shingle_sets(block, n)
                digests = np.zeros((2, n_rows), np.uint64)
                for i in range(2):
                    np.add.at(digests[i], rows, mix(keys + np.uint64(i)))
                signature = signatures(rows, keys, n_rows)
                bands = band_keys(signature).view(np.int64)
                offsets = pa.array(np.arange(n_rows + 1) * bands.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("doc_id"), pa.array(np.bincount(rows, minlength=n_rows)),
                     *(pa.array(d.view(np.int64)) for d in digests),
                     pa.ListArray.from_arrays(offsets, pa.array(bands.ravel())),
                     pa.array([line.tobytes() for line in signature.astype(np.uint16)], pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "bins"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, set_a long, set_b long, bands array<long>, bins binary")


def _bucket_members(classes: DataFrame) -> DataFrame:
    """A row for each text and each of its buckets that holds other texts too."""
    # Dealt once, for the count and for the join with it.
    members = classes.select("doc_id", "n_shingles", F.explode("bands").alias("band")).repartition("band")
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    return store_columns(members.join(shared, "band"), "near_dedup")


def _centre_links(seekers: DataFrame, members: DataFrame, orders: list[Column], tries: int,
                  min_percent: float) -> DataFrame:
    """Candidate links (a, b) from texts to centres of their buckets, the last member in each order.

    A text gets the ``tries`` centres that it shares the most buckets with, of
    those that earlier links have not joined it to.
    """
    centres = members.groupBy("band").agg(F.array_distinct(F.array(*(
        F.max(F.struct(order.alias("order"), "doc_id", "n_shingles", "component")) for order in orders))).alias("centres"))
    met = (seekers.join(centres, "band").select("doc_id", "n_shingles", "component", F.explode("centres").alias("centre"))
           .where("component != centre.component")
           .where(100 * F.least("n_shingles", "centre.n_shingles") >= min_percent * F.greatest("n_shingles", "centre.n_shingles"))
           .groupBy(F.col("doc_id").alias("a"), F.col("centre.doc_id").alias("b"))
           .agg(F.count("*").alias("shared"), F.min(F.least("n_shingles", "centre.n_shingles")).alias("n")))
    closest = Window.partitionBy("a").orderBy(F.desc("shared"), "b")
    return met.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= tries).select("a", "b", "n")


def _likely(links: DataFrame, sketches: DataFrame, min_percent: float) -> DataFrame:
    """Links whose bins agree often enough; a link of the similarity asked for is five deviations away."""
    bins = sketches.select("doc_id", "bins")
    pairs = links.join(bins.toDF("a", "bins_a"), "a").join(bins.toDF("b", "bins_b"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, BINS)
                    for c in ("bins_a", "bins_b"))
            least = min_percent / 100
            spread = np.sqrt(least * (1 - least) / np.minimum(BINS, batch.column("n").to_numpy()))
            yield batch.filter(pa.array((a == b).mean(axis=1) >= least - 5 * spread)).select(["a", "b"])

    return pairs.mapInArrow(run, links.select("a", "b").schema)


def _link_classes(classes: DataFrame, docs: DataFrame, n: int, min_percent: float) -> DataFrame:
    """Components (id, component) of the texts that have links."""
    members = _bucket_members(classes)
    met = materialize(members.groupBy("doc_id").agg(F.sum("size").alias("met")))
    sketches = materialize(classes.join(met, "doc_id", "left_semi").select("doc_id", "bins"))
    texts = materialize(docs.select("doc_id", "text").join(met.hint("shuffle_hash"), "doc_id", "left_semi"))

    first = members.join(met, "doc_id").withColumn("component", F.col("doc_id"))
    links = _likely(_centre_links(first, first, [F.col("met")], 1, min_percent), sketches, min_percent)
    components = materialize(connected_components(_confirm(links, texts, n, min_percent)))

    mixed = _with_largest(_labelled(members, components))
    ordered = _ordered_shingles(texts.join(mixed.select("doc_id").distinct(), "doc_id", "left_semi"), n)
    usual = ordered.select("doc_id", F.aggregate("shingles.copies", F.lit(0).cast("long"), lambda a, b: a + b).alias("usual"))
    mixed = mixed.join(usual, "doc_id", "left").na.fill(0, ["usual"])
    orders = [F.col("usual") / F.col("n_shingles"), *(F.xxhash64("doc_id", F.lit(i)) / 1.0 for i in range(RANDOM_CENTRES))]
    links = _centre_links(mixed.where("component != largest"), mixed.where("component = largest"), orders, TRIES, min_percent)
    components = _extended(components, _confirm(_likely(links, sketches, min_percent), texts, n, min_percent))

    links = _rare_links(_with_largest(_labelled(members, components)), ordered, min_percent)
    return _extended(components, _confirm(_likely(links, sketches, min_percent), texts, n, min_percent))


def _labelled(members: DataFrame, components: DataFrame) -> DataFrame:
    """Bucket members with their component; a text without links is one of its own."""
    return (members.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))


def _with_largest(labelled: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, with the largest one of the bucket."""
    sizes = labelled.groupBy("band", "component").agg(F.count("*").alias("size"))
    mixed = (sizes.groupBy("band").agg(F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("n"))
             .where("n > 1").select("band", F.col("top.component").alias("largest")))
    return store_columns(labelled.join(mixed, "band"), "near_dedup")


def _extended(components: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links."""
    known = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
    return materialize(connected_components(known.union(links)))


def _ordered_shingles(texts: DataFrame, n: int) -> DataFrame:
    """Per text, the shingles that others have too, from common to rare: ``doc_id``, ``shingles`` (copies, key)."""
    keys = store_columns(_shingle_rows(texts, n), "near_dedup")
    shared = keys.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1")
    return materialize(keys.join(shared, "key").repartition("doc_id").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("copies", "key")), asc=False).alias("shingles")))


def _rare_links(mixed: DataFrame, ordered: DataFrame, min_percent: float) -> DataFrame:
    """All links (a, b) that are possible between components that share a bucket.

    Shingles are ordered from common to rare.  The rarest one that two sets
    share bounds what they have in common by its place in each.
    Texts of a common shingle are dealt to parts, so that no task gets them all.
    """
    open_texts = mixed.groupBy("doc_id", "n_shingles", "component").agg(
        F.max(F.col("component") != F.col("largest")).alias("outside"))
    least = F.ceil(min_percent * F.col("n_shingles") / 100).cast("int")
    places = F.transform("shingles", lambda x, i: F.struct((i + 1).alias("most"), x["key"].alias("key"), x["copies"].alias("copies")))
    rare = store_columns(
        ordered.join(open_texts, "doc_id").where(F.size("shingles") >= least)
        .select("doc_id", "n_shingles", "component", "outside", F.inline(F.slice(places, least, F.size("shingles"))))
        .withColumn("parts", F.ceil(F.col("copies") / TEXTS_PER_PART).cast("int")).drop("copies"), "near_dedup")
    left = (rare.where("outside").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("key", "part", F.col("doc_id").alias("a"), F.col("most").alias("most_a"),
                    F.col("n_shingles").alias("n_a"), F.col("component").alias("component_a")))
    right = rare.select("key", F.pmod(F.hash("doc_id"), "parts").alias("part"), F.col("doc_id").alias("b"),
                        F.col("most").alias("most_b"), F.col("n_shingles").alias("n_b"),
                        F.col("component").alias("component_b"), F.col("outside").alias("outside_b"))
    common = F.least("most_a", "most_b")
    possible = ((F.col("component_a") != F.col("component_b")) & (~F.col("outside_b") | (F.col("a") < F.col("b")))
                & (100 * common >= min_percent * (F.col("n_a") + F.col("n_b") - common)))
    return (left.join(right, ["key", "part"]).where(possible)
            .select("a", "b", F.least("n_a", "n_b").alias("n")).distinct())


def _shingle_rows(texts: DataFrame, n: int) -> DataFrame:
    """A row (doc_id, key) for each distinct shingle of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                rows, keys = shingle_sets(block, n)
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("doc_id").take(pa.array(rows)), pa.array(keys.view(np.int64))], ["doc_id", "key"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, key long")


def _confirm(links: DataFrame, texts: DataFrame, n: int, min_percent: float) -> DataFrame:
    """The links whose full sets have the similarity asked for."""
    pairs = (links.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
             .select("a", "b", "text_a", "text_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text_a"):
                rows, keys = shingle_sets(block, n)
                others = [(r + first, k) for first, part in _parts(block.rows, "text_b")
                          for r, k in [shingle_sets(part, n)]]
                rows_b, keys_b = (np.concatenate(x) for x in zip(*others, strict=True))
                all_rows, all_keys = np.concatenate([rows, rows_b]), np.concatenate([keys, keys_b])
                order = np.lexsort((all_keys, all_rows))
                same = ((all_rows[order][1:] == all_rows[order][:-1])
                        & (all_keys[order][1:] == all_keys[order][:-1]))
                n_rows = block.rows.num_rows
                common = np.bincount(all_rows[order][1:][same], minlength=n_rows)
                union = np.bincount(all_rows, minlength=n_rows) - common
                yield block.rows.filter(pa.array(100 * common >= min_percent * union)).select(["a", "b"])

    return pairs.mapInArrow(run, links.schema)


def _parts(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, Block]]:
    first = 0
    for block in text_blocks(batch, column):
        yield first, block
        first += block.rows.num_rows


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    min_percent: float = MIN_PERCENT) -> DataFrame:
    """Group texts whose shingle sets have a similarity of ``min_percent`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    its set), ``component_id`` (smallest ``doc_id`` that links lead to) and
    ``kept`` (true for that document).  Rows of the same ``doc_id`` must have the
    same text; each gets that document's result.  Rows without one are kept.
    Letters A-Z count as a-z.  A null, empty or blank text has no shingles, is
    linked with nothing and is kept.  Other columns of ``docs`` are not read.
    """
    ship_package(docs.sparkSession)
    sketches = store_columns(_sketches(docs, shingle_words), "near_dedup")
    same = ["n_shingles", "set_a", "set_b"]
    filled = sketches.where("n_shingles > 0")
    firsts = filled.groupBy(same).agg(F.min("doc_id").alias("class_id"))
    classes = filled.join(firsts.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    components = _link_classes(classes, docs, shingle_words, min_percent)
    grouped = (firsts.join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
               .select(*same, F.coalesce("component", "class_id").alias("component_id")))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", *same).join(grouped, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         min_percent: float = MIN_PERCENT) -> DataFrame:
    """The rows of ``docs``, with all their columns, but for one document of each group only.

    Of a document that is there several times, one row stays.  Rows without
    ``doc_id`` stay, and so do null, empty and blank texts.
    """
    found = materialize(near_duplicates(docs, shingle_words, min_percent).select("doc_id", "kept"))
    rest = docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti")
    repeated = found.where("doc_id is not null and kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        once = rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        rest = rest.join(repeated, "doc_id", "left_anti").unionByName(once)
    return rest.select(docs.columns)
