"""Removal of byte strings that occur earlier in a corpus.

The suffixes of all texts are grouped by their first ``length`` bytes, which
are the intervals of a suffix array with that much in common.  In each
interval, all suffixes but the first repeat an earlier string.

Sorting every suffix would move each byte a hundred times, so most intervals
are settled together:

1. Each string of ``length`` bytes is filed under its anchor, the piece of it
   with the lowest hash.  Successive strings mostly share an anchor and form a
   run.  Equal strings have equal anchors, so an anchor that occurs once rules
   out its whole run.
2. Runs with equal bytes repeat each other string by string.
3. Only the first run of each kind, where its anchor also has runs of another
   kind, goes on.  Its strings are filed again under longer anchors, which
   fewer other strings share, and at last under all their bytes.

Only the bytes of those strings are cut out of the texts and stored for the
next step, so that it need not shuffle whole texts beside its runs.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stockcast.llm.word_arrays import Block, range_keys, text_blocks
from stockcast.session import ship_package
from stockcast.sources.storage import free_shuffles, scratch_columns, store_columns

LENGTH = 100
ANCHOR_SHARES = (0.16, 0.5, 1)
_PLACE_BITS = np.uint64(30)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` successive ones."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:])


def anchored_runs(block: Block, length: int, anchor_bytes: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with a common anchor: row, first start, number of strings, anchor key, key of all bytes."""
    data, offsets = block.data, block.offsets
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    place = np.arange(len(data) - anchor_bytes + 1)
    pieces = range_keys(data, place, [place + anchor_bytes])[0]
    ordered = (pieces >> _PLACE_BITS << _PLACE_BITS) | place.astype(np.uint64)
    anchor = (_sliding_minimum(ordered, length - anchor_bytes + 1)
              & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= offsets[row + 1]
    begins = inside.copy()
    begins[1:] &= (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]
    start = np.flatnonzero(begins)
    total = np.concatenate([[0], np.cumsum(inside)])
    n = np.diff(total[np.append(start, len(anchor))])
    return row[start], start, n, pieces[anchor[start]], range_keys(data, start, [start + n + length - 1])[0]


def _marked(block: Block) -> np.ndarray:
    """For each byte of a block: whether it lies in one of the ranges (start, n) of its row."""
    lists = block.rows.column("ranges")
    start, n = (lists.flatten().field(i).to_numpy() for i in range(2))
    start = start + np.repeat(block.offsets[:-1], lists.value_lengths().to_numpy())
    size = len(block.data) + 1
    return np.cumsum(np.bincount(start, minlength=size) - np.bincount(start + n, minlength=size))[:-1] > 0


def _pieces(texts: DataFrame, ranges: DataFrame, length: int) -> DataFrame:
    """The bytes of all strings that start in the ``ranges`` of a text, one row for each unbroken range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                marked = np.concatenate([[False], _marked(block), [False]])
                start, end = np.flatnonzero(marked[1:] != marked[:-1]).reshape(-1, 2).T
                row = np.searchsorted(block.offsets, start, "right") - 1
                size = end - start + length - 1
                ends = np.cumsum(size)
                place = np.arange(size.sum()) + np.repeat(start - ends + size, size)
                text = pa.Array.from_buffers(pa.large_binary(), len(size), [
                    None, pa.py_buffer(np.concatenate([[0], ends])), pa.py_buffer(block.data[place])])
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("doc_id").take(pa.array(row)), pa.array(start - block.offsets[row]),
                     text.cast(pa.binary())], ["doc_id", "start", "text"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return (texts.join(ranges, "doc_id").select("doc_id", "text", "ranges")
            .mapInArrow(run, f"doc_id {kind}, start long, text binary"))


def _runs(pieces: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Runs of all strings in pieces of texts, which begin at ``start``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                row, start, n, anchor, content = anchored_runs(block, length, anchor_bytes)
                begin = block.rows.column("start").to_numpy() - block.offsets[:-1]
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("doc_id").take(pa.array(row)), pa.array(start + begin[row]), pa.array(n),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    ["doc_id", "start", "n", "anchor", "content"])

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return pieces.mapInArrow(run, f"doc_id {kind}, start long, n long, anchor long, content long")


def _stored(rows: DataFrame) -> DataFrame:
    """Runs or ranges written as Parquet, with the shuffles behind them freed before the next ones begin."""
    stored = store_columns(rows, "repeat_removal")
    free_shuffles(rows.sparkSession)
    return stored


def _shared_runs(pieces: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Stored runs whose anchor occurs more than once."""
    runs = _runs(pieces, length, anchor_bytes)
    shared = runs.groupBy("anchor").count().where("count > 1")
    return _stored(runs.join(shared, "anchor", "left_semi"))


def later_copies(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges (``doc_id``, ``start``, ``end``) made of strings that also start earlier; they may overlap."""
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    ranges, found = None, None
    for share in ANCHOR_SHARES:
        anchor_bytes = max(1, int(share * length))
        if ranges is None:
            runs = _shared_runs(texts.withColumn("start", F.lit(0).cast("long")), length, anchor_bytes)
        else:
            with scratch_columns(_pieces(texts, _stored(ranges), length), "repeat_removal") as pieces:
                runs = _shared_runs(pieces, length, anchor_bytes)
        firsts = runs.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "n")).alias("first"))
        later = (runs.join(firsts, ["anchor", "content"])
                 .where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start")))
                 .select("doc_id", "start", (F.col("start") + F.col("n") + length - 1).alias("end")))
        found = later if found is None else found.union(later)
        varied = firsts.groupBy("anchor").count().where("count > 1")
        ranges = (firsts.join(varied, "anchor", "left_semi").groupBy("first.doc_id")
                  .agg(F.collect_list(F.struct("first.start", "first.n")).alias("ranges")))
    return found


def remove_repeats(docs: DataFrame, length: int = LENGTH, with_text: bool = False) -> DataFrame:
    """Take every byte out of the texts that lies in a string of ``length`` bytes which starts earlier too.

    Earlier means in a text of smaller ``doc_id``, or before it in the same
    text.  Strings are judged on the texts as they come and never reach over
    their ends.  Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept_sha256`` (digest of the rest), and
    the rest as binary ``kept`` if asked for.  Rows of the same ``doc_id`` must
    have the same text; they count as one document and are all cut alike.  Rows
    without ``doc_id`` stay whole and are no earlier copy of others.  A null text
    counts as empty.
    """
    ship_package(docs.sparkSession)
    ranges = _stored(later_copies(docs, length)).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    texts = docs.select("doc_id", "text")
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept"] * with_text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                out = []
                ranges = block.rows.column("ranges")
                ends = np.concatenate([[0], np.cumsum(ranges.value_lengths().fill_null(0).to_numpy())])
                start, end = (ranges.flatten().field(i).to_numpy() for i in range(2))
                for i in range(block.rows.num_rows):
                    data = block.data[block.offsets[i]:block.offsets[i + 1]]
                    mine = slice(ends[i], ends[i + 1])
                    change = (np.bincount(start[mine], minlength=len(data) + 1)
                              - np.bincount(end[mine], minlength=len(data) + 1))
                    gone = np.cumsum(change)[:-1] > 0
                    rest = data[~gone].tobytes()
                    spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + bool(gone[:1].any())
                    out.append((len(data), int(gone.sum()), int(spans), hashlib.sha256(rest).hexdigest(),
                                *[rest] * with_text))
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("doc_id"), *(pa.array(c) for c in zip(*out, strict=True))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return texts.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(run, result)
