"""A corpus sample that resembles good text, by importance resampling.

Two bag-of-n-grams models are counted over hashed words and word pairs: one
over the texts known to be good, one over the whole corpus.  The log ratio of
a text's probabilities is its weight.  Adding Gumbel noise to the weights and
taking the largest sums draws a sample without replacement in proportion to
the weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stockcast.llm.word_arrays import Block, mix, ngram_keys, split_words, text_blocks
from stockcast.session import ship_package
from stockcast.sources.storage import materialize

BUCKETS = 1 << 16
#: Added to every count, so that unseen n-grams have a probability.
PRIOR = 1.0


def hashed_ngrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Row number and bucket of every word and word pair."""
    words = split_words(block, lower=True)
    rows, keys = ngram_keys(words, 2)
    return (np.concatenate([words.row, rows]),
            (np.concatenate([words.key, keys]) % np.uint64(BUCKETS)).astype(np.int64))


def _log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log of target over corpus probability for every bucket.

    Each task adds up its texts, so a row per bucket and task is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for block in text_blocks(batch):
                rows, buckets = hashed_ngrams(block)
                counts[1] += np.bincount(buckets, minlength=BUCKETS)
                is_good = block.rows.column("good").to_numpy(zero_copy_only=False)
                counts[0] += np.bincount(buckets[is_good[rows]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, counts)],
                                         ["bucket", "target", "corpus"])

    marked = (docs.select("doc_id", "text")
              .join(good.select("doc_id", F.lit(True).alias("good")).distinct().hint("shuffle_hash"),
                    "doc_id", "left")
              .select("text", F.coalesce("good", F.lit(False)).alias("good")))
    counts = (marked.mapInArrow(run, "bucket long, target long, corpus long")
              .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("corpus").alias("corpus")).toPandas())
    ratios = np.zeros(BUCKETS)
    if len(counts):
        target, corpus = (counts[c].to_numpy(float) + PRIOR for c in ("target", "corpus"))
        ratios[counts["bucket"]] = np.log(target / target.sum()) - np.log(corpus / corpus.sum())
    return ratios


def _weigh(docs: DataFrame, ratios: np.ndarray, seed: int) -> DataFrame:
    """Weight of every text, and its sum with noise as an integer that sorts the same way."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                rows, buckets = hashed_ngrams(block)
                weights = np.bincount(rows, shared.value[buckets], minlength=block.rows.num_rows)
                ids = block.rows.column("draw").to_numpy().view(np.uint64)
                uniform = ((mix(ids + np.uint64(seed)) >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)
                noisy = (weights - np.log(-np.log(uniform))).view(np.int64)
                order = np.where(noisy < 0, noisy ^ np.iinfo(np.int64).max, noisy)
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("doc_id"), pa.array(weights), pa.array(order)], ["doc_id", "weight", "rank_key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("doc_id").alias("draw"), "text").mapInArrow(
        run, f"doc_id {kind}, weight double, rank_key long")


def kth_largest(df: DataFrame, column: str, k: int) -> int:
    """The ``k``-th largest value of a long column, without sorting the rows.

    Four counts over 65,536 ranges narrow the value down 16 bits at a time, so
    the driver sees that many counts at most.
    """
    prefix = None
    for shift in (48, 32, 16, 0):
        part = F.shiftright(column, shift)
        rows = df if prefix is None else df.where(F.shiftright(column, shift + 16) == prefix)
        for value, n in sorted(rows.groupBy(part).count().collect(), reverse=True):
            if k <= n:
                prefix = value
                break
            k -= n
    return prefix


def resample(docs: DataFrame, good: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Draw ``share`` of the rows of ``docs`` that resemble the texts of ``good``.

    ``good`` lists the ``doc_id`` of texts known to be good.  Returns
    ``doc_id``, ``weight`` (log ratio) and ``kept``, one row per row of
    ``docs``; ties at the limit are all kept.  A null or empty text has weight
    0.  The same seed draws the same sample.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    weighed = materialize(_weigh(docs, _log_ratios(docs, good), seed))
    n_kept = round(share * weighed.count())
    kept = F.col("rank_key") >= kth_largest(weighed, "rank_key", n_kept) if n_kept else F.lit(False)
    return weighed.select("doc_id", "weight", kept.alias("kept"))


def good_share(labels: DataFrame) -> float:
    """Share of good texts among the labelled ones (``quality`` 0 or 1); 1 without labels."""
    return labels.agg(F.avg("quality")).first()[0] or 1.0
