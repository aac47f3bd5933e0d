"""Sketches against the full sets of shingles."""

import random

import pytest
from pyspark.sql import functions as F

from stockcast.llm import fingerprints

SCHEMA = "doc_id long, text string, words string"


def words(n, seed):
    draw = random.Random(seed)
    return [str(draw.randrange(10_000)) for _ in range(n)]


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[max(0, i - 4):i + 1]) for i in range(len(w))}


@pytest.fixture(scope="module")
def sketched(spark):
    base = words(3000, 1)
    texts = [None, "", " \n", "One", "one two three", "one  TWO\tthree", " ".join(base), " ".join(base[:2000] + words(1000, 2)),
             " ".join(base[:1500]), " ".join(words(50, 3)), " ".join(words(50, 3))]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    return fingerprints.add_sketch(spark.createDataFrame([*rows, rows[9]], SCHEMA))


def test_estimates_are_near_the_values_of_the_full_sets(sketched):
    assert sketched.columns == ["doc_id", "text", "words", "sketch"] and sketched.count() == 12
    a, b = sketched.select("doc_id", "text", "sketch").alias("a"), sketched.select("doc_id", "text", "sketch").alias("b")
    pairs = a.join(b, F.col("a.doc_id") <= F.col("b.doc_id")).select(
        F.col("a.text").alias("x"), F.col("b.text").alias("y"),
        fingerprints.resemblance(F.col("a.sketch"), F.col("b.sketch")).alias("alike"),
        fingerprints.containment(F.col("b.sketch"), F.col("a.sketch")).alias("within"),
        fingerprints.distinct_shingles(F.col("a.sketch")).alias("n")).collect()
    for r in pairs:
        x, y = shingles(r.x), shingles(r.y)
        exact = len(x | y) < fingerprints.SKETCH_SIZE
        assert r.alike == pytest.approx(len(x & y) / len(x | y) if x | y else 1, abs=1e-9 if exact else 0.15)
        assert r.within == pytest.approx(len(x & y) / len(y) if y else 1, abs=1e-9 if exact else 0.25)
        assert r.n == pytest.approx(len(x), rel=1e-9 if len(x) < fingerprints.SKETCH_SIZE else 0.3)


def test_merged_sketches_equal_those_of_the_texts_together(spark, sketched):
    part = F.when(F.col("doc_id") > 2, F.col("doc_id") % 2)
    merged = {r.part: r.sketch for r in fingerprints.merge_sketches(sketched.withColumn("part", part), ["part"]).collect()}
    assert merged[None] == []
    for i in (0, 1):
        hashes = {h for r in sketched.where((F.col("doc_id") > 2) & (F.col("doc_id") % 2 == i)).collect() for h in r.sketch}
        assert merged[i] == sorted(hashes)[:fingerprints.SKETCH_SIZE]


def test_equal_texts_have_equal_fingerprints(sketched):
    got = {r.doc_id: r.print for r in sketched.select("doc_id", fingerprints.as_text(F.col("sketch")).alias("print")).collect()}
    assert got[0] == got[1] == got[2] == "" and got[4] == got[5] and got[9] == got[10]
    assert len({got[i] for i in (0, 3, 4, 6, 7, 8, 9)}) == 7
    assert fingerprints.add_sketch(sketched.drop("sketch").limit(0)).count() == 0
