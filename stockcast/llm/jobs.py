"""The text operators applied to the tables of a data folder."""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockcast.llm import (
    byte_bpe, decontamination, importance_resampling, line_dedup, near_dedup, quality_rules, repeat_removal,
    secret_scan, token_counts, toxicity,
)
from stockcast.sources.storage import work_root


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def repeats_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the strings of 100 bytes that start earlier in the corpus, as digests."""
    return repeat_removal.remove_repeats(_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and the share of it that they hold."""
    return decontamination.find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def line_deduplicated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier document or line has: ``doc_id``, ``text``."""
    return line_dedup.delete_repeated_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, repetition measures and the verdict of the quality rules for every document."""
    return quality_rules.quality_rules(_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are 80 % alike or more."""
    return near_dedup.near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=2)


def bpe_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token number and digests of ids and decoded text for every document."""
    return byte_bpe.encoding_digests(_table(spark, sf_dir, "documents"))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A draw of documents that resemble those labelled good, as many as the labels' share of good ones."""
    labels = _table(spark, sf_dir, "labels")
    return importance_resampling.resample(
        _table(spark, sf_dir, "documents"), labels.where("quality = 1"), importance_resampling.good_share(labels))


def secrets_by_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document, with those told apart that only one source has."""
    return secret_scan.secret_report(_table(spark, sf_dir, "documents"), owner="source", repository="doc_id")


def toxic_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of every document, learnt from the labelled ones."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    model = toxicity.fit(docs, labels.select("doc_id", F.col("toxic").alias("grade")))
    return toxicity.score_severity(docs, model)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document; counts are kept for later runs in the shared work folder."""
    cache = os.path.join(work_root(spark), "stockcast", "token_counts")
    return token_counts.token_counts(_table(spark, sf_dir, "documents"), cache)
