"""Proofs of rows lead to one root, and only for the rows that were there."""

import hashlib

import pytest
from pyspark.sql import functions as F

from stockcast.llm import merkle_manifest

SCHEMA = "id long, part string, text string, root string"


def proven(rows):
    rows = rows.withColumn("leaf", merkle_manifest.row_digest(F.col("id"), F.col("part"), F.col("text")))
    found = merkle_manifest.with_proofs(rows, by="part", order="id")
    fold = merkle_manifest.folded
    changed = merkle_manifest.row_digest(F.col("row.id"), F.col("row.part"), F.lit("changed"))
    return found.select("row", "subroot", "root", "siblings", fold(F.col("row.leaf"), F.col("siblings")).alias("again"),
                        fold(changed, F.col("siblings")).alias("other")).collect()


@pytest.mark.parametrize("sizes", [(1,), (8,), (9, 1), (600, 65, 2, 1, 1, 1, 1, 1, 1, 1)])
def test_every_row_leads_to_the_root(spark, sizes):
    rows = [(i if i else None, f"p{p}" if p else None, "é" if i % 3 else None, "x") for p, n in enumerate(sizes) for i in range(n)]
    got = proven(spark.createDataFrame([*rows, rows[0]], SCHEMA))
    assert len(got) == len(rows) + 1 and len({r.root for r in got}) == 1 and len({r.subroot for r in got}) == len(sizes)
    assert all(r.again == r.root != r.other and r.row.root == "x" for r in got)


def test_digests_are_those_of_the_written_out_rows(spark):
    got = proven(spark.createDataFrame([(7, "p", "é")], "id long, part string, text string"))[0]
    assert got.root == got.subroot == hashlib.sha256("1:71:p2:é".encode()).hexdigest() and got.siblings == []
    assert proven(spark.createDataFrame([], SCHEMA)) == []
