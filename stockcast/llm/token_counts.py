"""Token counts of a corpus, with a cache of counts by content digest.

A stored table holds one count per tokenizer and text content.  A run joins
its texts to that table by digest, encodes only the distinct contents that are
missing, appends their counts, and reads the result from the table.  Copies
and texts of earlier runs are thus never encoded again.
"""

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from stockcast.llm.word_arrays import text_blocks
from stockcast.session import ship_package
from stockcast.sources.storage import materialize, path_exists

VOCABULARY = "word_bpe_49k.json"
MAX_TOKENS = 2048
CACHED_PIECES = 1 << 18

#: A run of white space of any length counts as one space for this tokenizer, and none at the ends.
_SPACES = r"[\x20\x09-\x0D]+"
_CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
_PIECES = re.compile(r"[^\x20\x09-\x0D]+")


def read_vocabulary(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as fh:
        return fh.read()


class PieceCounter:
    """Counts tokens of texts piece by piece, a piece being what white space separates.

    White space never joins a token with this kind of tokenizer, so the count
    of a text is the sum over its pieces, and frequent pieces are remembered.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._counts = {}

    def count(self, texts: list[str]) -> list[int]:
        split = [_PIECES.findall(t) for t in texts]
        if len(self._counts) > CACHED_PIECES:
            self._counts = {}
        if new := list(set().union(*split).difference(self._counts)):
            encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self._counts.update(zip(new, map(len, encoded), strict=True))
        return [sum(map(self._counts.__getitem__, pieces)) for pieces in split]


def _encode_misses(texts: DataFrame, vocabulary: str) -> DataFrame:
    """Counts of the rows of (digest, text)."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = PieceCounter(shared.value)
        for batch in batches:
            for block in text_blocks(batch):
                counts = counter.count(block.rows.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.mapInArrow(run, "digest binary, n_tokens long")


def token_counts(docs: DataFrame, cache_path: str, vocabulary_path: str | None = None,
                 max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Size of every text: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``; one row per row of ``docs``.

    ``cache_path`` is a folder on shared storage that belongs to this cache;
    it is made by the first run and only ever appended to.  Every row gets the
    counts of its own text, also where rows share a ``doc_id`` or have none.  A null
    or empty text has 0 bytes and 0 tokens.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = read_vocabulary(vocabulary_path)
    tokenizer = hashlib.sha256(vocabulary.encode()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.trim(F.regexp_replace(text, _SPACES, " ")), 256))
    texts = docs.select("doc_id", text.alias("text"), digest.alias("digest"))
    digests = materialize(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"))

    known = _stored(spark, cache_path, tokenizer)
    missing = (digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
               .join(known, "digest", "left_anti").withColumnRenamed("digest", "wanted"))
    # The digest takes part as well, since an id may be null or have several texts.
    found = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("wanted"))
    misses = texts.join(missing.hint("shuffle_hash"), found).select("digest", "text")
    (_encode_misses(misses, vocabulary)
     .select(F.lit(tokenizer).alias("tokenizer"), "digest", "n_tokens")
     .write.mode("append").parquet(cache_path))

    return (digests.join(_stored(spark, cache_path, tokenizer), "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit")))


def _stored(spark, cache_path: str, tokenizer: str) -> DataFrame:
    """Stored counts of one tokenizer; runs at the same time may have stored a content twice."""
    if not path_exists(spark, cache_path):
        return spark.createDataFrame([], "digest binary, n_tokens long")
    return (spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)
            .where(F.col("tokenizer") == tokenizer)
            .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
