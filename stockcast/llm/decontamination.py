"""Benchmark items that leaked into a corpus, also in changed wording.

1. Texts are cut into overlapping passages.  A passage goes on when enough of
   its TF-IDF mass lies in words that the benchmark has; others can't match.
2. A randomised singular value decomposition of the passages' TF-IDF matrix
   gives a latent space.  Every task multiplies its rows with a random matrix,
   and only sums as large as the benchmark's vocabulary leave it.
3. Passages and benchmark items that are close in the latent space are
   candidates.
4. The longest common subsequence of words decides: a long one is a leak, and
   a medium one is a leak if the end of the item, where answers stand, is
   there too.

Items of a few words are found as exact word sequences instead.  The benchmark
is searched in blocks of a fixed size, so tasks need no more memory for a
larger one.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stockcast.llm.word_arrays import Words, ngram_keys, split_words, text_blocks
from stockcast.session import ship_package
from stockcast.sources.storage import materialize, store_columns

PASSAGE_WORDS = 24
STEP_WORDS = 8
#: Items of fewer words are searched for word by word, since a few words in common mean little.
MIN_ITEM_WORDS = 8
#: Shorter wording also occurs by chance, so it alone doesn't make ``drop_leaks`` drop a document.
MIN_TELLING_WORDS = 5
BLOCK_PIECES = 2000
MIN_SHARED_MASS = 0.3
DIMENSIONS = 64
MIN_COSINE = 0.5
#: Share of an item's words, in order, that makes a leak by itself, or together with the answer.
SURE_SHARE = 0.8
LIKELY_SHARE = 0.65
ANSWER_WORDS = 5
MIN_ANSWER_SHARE = 0.6

_BUCKETS = 1 << 16


class Benchmark(NamedTuple):
    """Pieces of benchmark items: id of the item, and the keys of the words."""

    item_ids: pa.Array
    pieces: list[np.ndarray]
    vocabulary: np.ndarray


def benchmark_blocks(items: DataFrame, block_pieces: int = BLOCK_PIECES) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Item ids and word keys of the pieces of all items (``item_id``, ``text``), in blocks of at most ``block_pieces``.

    Items are cut into pieces of at most one passage.  Only one block is in
    memory at a time.
    """
    ids, pieces = [], []
    kind = items.select("item_id", "text").schema
    for rows in batched(items.select("item_id", "text").toLocalIterator(), block_pieces):
        batch = pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows]) for i in range(2)], kind.names)
        for block in text_blocks(batch):
            words = split_words(block, lower=True)
            ends = np.searchsorted(words.row, np.arange(block.rows.num_rows + 1))
            for item, a, b in zip(block.rows.column("item_id").to_pylist(), ends[:-1], ends[1:], strict=True):
                parts = np.array_split(words.key[a:b], -(-(b - a) // PASSAGE_WORDS)) if b > a else []
                ids += [item] * len(parts)
                pieces += parts
                while len(pieces) >= block_pieces:
                    yield ids[:block_pieces], pieces[:block_pieces]
                    ids, pieces = ids[block_pieces:], pieces[block_pieces:]
    if pieces:
        yield ids, pieces


def _inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Log of all texts over texts that have a word, by hashed word, from the whole corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_BUCKETS + 1, np.int64)
        for batch in batches:
            counts[-1] += batch.num_rows
            for block in text_blocks(batch):
                words = split_words(block, lower=True)
                buckets = (words.key % np.uint64(_BUCKETS)).astype(np.int64)
                counts += np.bincount(np.unique(words.row * _BUCKETS + buckets) % _BUCKETS, minlength=_BUCKETS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_BUCKETS + 1)), pa.array(counts)], ["bucket", "texts"])

    found = (docs.select("text").mapInArrow(run, "bucket long, texts long")
             .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas())
    texts = np.zeros(_BUCKETS + 1)
    texts[found["bucket"]] = found["texts"]
    return np.log((texts[-1] + 1) / (texts[:-1] + 1)) + 0.01


class _Weigher(NamedTuple):
    """TF-IDF weights of words, and their places in the benchmark's vocabulary (-1: not there)."""

    inverse: np.ndarray
    vocabulary: np.ndarray

    def __call__(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.vocabulary, keys), len(self.vocabulary) - 1)
        return (self.inverse[(keys % np.uint64(_BUCKETS)).astype(np.int64)],
                np.where(self.vocabulary[at] == keys, at, -1))


def _candidate_passages(docs: DataFrame, weigh: _Weigher) -> DataFrame:
    """Passages with enough mass in the benchmark's vocabulary, as word keys.

    ``words`` holds the passage and as many words as a step on either side of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weigh)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                words = split_words(block, lower=True)
                ends = np.searchsorted(words.row, np.arange(block.rows.num_rows + 1))
                sizes = np.diff(ends)
                steps = np.maximum(1, -(-(sizes - PASSAGE_WORDS) // STEP_WORDS) + 1) * (sizes >= LIKELY_SHARE * MIN_ITEM_WORDS)
                row = np.repeat(np.arange(len(sizes)), steps)
                start = ends[row] + STEP_WORDS * (np.arange(len(row)) - np.repeat(np.cumsum(steps) - steps, steps))
                end = np.minimum(start + PASSAGE_WORDS, ends[row + 1])
                weight, place = shared.value(words.key)
                mass = np.concatenate([[0], np.cumsum(weight ** 2)])
                known = np.concatenate([[0], np.cumsum(weight ** 2 * (place >= 0))])
                near = np.flatnonzero(known[end] - known[start] >= MIN_SHARED_MASS * (mass[end] - mass[start]))
                first = np.maximum(start[near] - STEP_WORDS, ends[row[near]])
                last = np.minimum(end[near] + STEP_WORDS, ends[row[near] + 1])
                packed = [words.key[a:b].tobytes() for a, b in zip(first, last, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("doc_id").take(pa.array(row[near])), pa.array(packed, pa.binary()),
                     pa.array(start[near] - first), pa.array(end[near] - first)], ["doc_id", "words", "from", "to"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, words binary, from long, to long")


def _rows(passages: list[np.ndarray], weigh: _Weigher, basis: np.ndarray) -> tuple[np.ndarray, ...]:
    """Products of the passages' TF-IDF rows with ``basis``; row, place and weight of their words."""
    row = np.repeat(np.arange(len(passages)), [len(p) for p in passages])
    weight, place = weigh(np.concatenate([np.zeros(0, np.uint64), *passages]))
    known = place >= 0
    row, weight, place = row[known], weight[known], place[known]
    product = np.zeros((len(passages), basis.shape[1]))
    new = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]])[:len(row)])
    if len(new):
        product[row[new]] = np.add.reduceat(basis[place] * weight[:, None], new)
    return product, row, place, weight


def _sketch(passages: list[np.ndarray], weigh: _Weigher, random: np.ndarray) -> np.ndarray:
    """The passages' matrix, transposed, times its product with ``random``."""
    product, row, place, weight = _rows(passages, weigh, random)
    out = np.zeros_like(random)
    order = np.argsort(place)
    used, starts = np.unique(place[order], return_index=True)
    if len(used):
        out[used] = np.add.reduceat((product[row] * weight[:, None])[order], starts)
    return out


def latent_space(passages: DataFrame, benchmark: Benchmark, weigh: _Weigher, dimensions: int) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix of all passages and benchmark pieces.

    One column per dimension, one line per word of the benchmark.
    """
    n = len(benchmark.vocabulary)
    random = np.linalg.qr(np.random.default_rng(7).standard_normal((n, min(dimensions, n))))[0]
    shared = passages.sparkSession.sparkContext.broadcast((weigh, random))
    columns = [f"s{i}" for i in range(random.shape[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(shared.value[1])
        for batch in batches:
            total += _sketch(_unpacked(batch), *shared.value)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in total[used].T)], ["place", *columns])

    sums = (passages.mapInArrow(run, ", ".join(["place long", *(f"{c} double" for c in columns)]))
            .groupBy("place").agg(*(F.sum(c).alias(c) for c in columns)).toPandas())
    sketch = _sketch(benchmark.pieces, weigh, random)
    sketch[sums["place"].to_numpy(np.int64)] += sums[columns].to_numpy(float)
    core = random.T @ sketch
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    strong = values > values.max() * 1e-10
    return np.linalg.svd(sketch @ (vectors[:, strong] / np.sqrt(values[strong])), full_matrices=False)[0]


def _unpacked(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(w, np.uint64)[a:b] for w, a, b in zip(
        *(batch.column(c).to_pylist() for c in ("words", "from", "to")), strict=True)]


def common_words(masks: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``masks`` has the places of each word in the other text.

    Each bit of ``open_`` stands for a word of that text; adding carries a
    match to the next open place, so one addition does a line of the table.
    """
    full = (1 << size) - 1
    open_ = full
    for word in words:
        if mask := masks.get(word):
            match = open_ & mask
            open_ = ((open_ + match) | (open_ - match)) & full
    return size - open_.bit_count()


def _masks(words: list[int]) -> dict[int, int]:
    out = {}
    for i, word in enumerate(words):
        out[word] = out.get(word, 0) | 1 << i
    return out


def _exact_leaks(docs: DataFrame, item_ids: list, pieces: list[np.ndarray], id_type: pa.DataType, result: str) -> DataFrame:
    """Documents that hold one of these items word by word."""
    items = {}
    for item, piece in zip(item_ids, pieces, strict=True):
        items.setdefault(len(piece), {}).setdefault(_sequence_key(piece), set()).add(item)
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = {n: np.fromiter(keys, np.uint64) for n, keys in shared.value.items()}
        for batch in batches:
            for block in text_blocks(batch):
                words = split_words(block, lower=True)
                found = []
                for n, keys in wanted.items():
                    row, key = ngram_keys(words, n)
                    hit = np.isin(key, keys)
                    found += [(row, item, 1.0, n) for row, key in set(zip(row[hit].tolist(), key[hit].tolist(), strict=True))
                              for item in shared.value[n][key]]
                if found:
                    row, *columns = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [block.rows.column("doc_id").take(pa.array(row)), pa.array(columns[0], id_type), *map(pa.array, columns[1:])],
                        ["doc_id", "item_id", "share", "n_words"])

    return docs.select("doc_id", "text").mapInArrow(run, result)


def _sequence_key(keys: np.ndarray) -> int:
    n = len(keys)
    return int(ngram_keys(Words(keys, keys, np.zeros(n, np.int64), keys), n)[1][0])


def find_leaks(docs: DataFrame, items: DataFrame, dimensions: int = DIMENSIONS,
               block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id``, ``item_id``, ``share``, ``n_words``; one row per pair.

    ``share`` is the largest share of an item's words (or of a piece of it, if
    it is longer than a passage) that a passage has in the same order, and
    ``n_words`` the length of the longest such item or piece.  Items of fewer than 8 words
    must be there word by word; ``n_words`` tells which finds may be chance.
    Letters A-Z count as a-z.  Null, empty and unaffected texts have no row, and
    repeated rows of ``docs`` or ``items`` don't repeat the result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    result = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {items.schema['item_id'].dataType.simpleString()}, share double, n_words long")
    id_type = items.select("item_id").limit(0).toArrow().schema.field(0).type
    found, inverse = [], None
    for ids, pieces in benchmark_blocks(items, block_pieces):
        brief = [len(p) < MIN_ITEM_WORDS for p in pieces]
        few, many = ([(i, p) for i, p, b in zip(ids, pieces, brief, strict=True) if b == wanted] for wanted in (True, False))
        if few:
            found.append(_exact_leaks(docs, *zip(*few, strict=True), id_type, result))
        if many:
            inverse = _inverse_frequencies(docs) if inverse is None else inverse
            ids, pieces = map(list, zip(*many, strict=True))
            benchmark = Benchmark(pa.array(ids, id_type), pieces, np.unique(np.concatenate(pieces)))
            found.append(_reworded_leaks(docs, benchmark, inverse, dimensions, result))
    if not found:
        return spark.createDataFrame([], result)
    if len(found) > 1:
        found = [store_columns(part, "benchmark_leaks") for part in found]
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(
        F.max("share").alias("share"), F.max("n_words").alias("n_words"))


def _reworded_leaks(docs: DataFrame, benchmark: Benchmark, inverse: np.ndarray, dimensions: int, result: str) -> DataFrame:
    """Documents that hold most of the words of a piece, found through the latent space."""
    spark = docs.sparkSession
    weigh = _Weigher(inverse, benchmark.vocabulary)
    passages = materialize(_candidate_passages(docs, weigh))
    basis = latent_space(passages, benchmark, weigh, dimensions)
    shared = spark.sparkContext.broadcast((benchmark, weigh, basis))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark, weigh, basis = shared.value
        unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
        targets = unit(_rows(benchmark.pieces, weigh, basis)[0])
        pieces = [p.tolist() for p in benchmark.pieces]
        masks = [(_masks(p), _masks(p[-ANSWER_WORDS:])) for p in pieces]
        sizes = np.array([len(p) for p in pieces])
        counts = np.zeros((len(benchmark.vocabulary), len(pieces)), np.uint8)
        for j, piece in enumerate(benchmark.pieces):
            np.add.at(counts[:, j], weigh(piece)[1], 1)
        for batch in batches:
            found = []
            near = unit(_rows(_unpacked(batch), weigh, basis)[0]) @ targets.T >= MIN_COSINE
            words = batch.column("words").to_pylist()
            for i in np.flatnonzero(near.any(axis=1)):
                keys = np.frombuffer(words[i], np.uint64)
                place = np.unique(weigh(keys)[1])
                # A common subsequence can't be longer than the words that both have.
                both = counts[place[place >= 0]].sum(axis=0, dtype=np.int64)
                passage = None
                for j in np.flatnonzero(near[i] & (both >= LIKELY_SHARE * sizes)):
                    passage = passage or keys.tolist()
                    size, (whole, answer) = sizes[j], masks[j]
                    share = common_words(whole, int(size), passage) / float(size)
                    n_answer = min(int(size), ANSWER_WORDS)
                    if share >= SURE_SHARE or (share >= LIKELY_SHARE and common_words(
                            answer, n_answer, passage) >= MIN_ANSWER_SHARE * n_answer):
                        found.append((i, j, share, int(size)))
            if found:
                row, piece, *columns = map(pa.array, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(row), benchmark.item_ids.take(piece), *columns], ["doc_id", "item_id", "share", "n_words"])

    return passages.mapInArrow(run, result)


def drop_leaks(docs: DataFrame, items: DataFrame, min_words: int = MIN_TELLING_WORDS) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item of ``min_words`` words or more."""
    leaks = find_leaks(docs, items).where(F.col("n_words") >= min_words).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
