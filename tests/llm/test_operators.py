"""Text operators against plain-Python versions, on small tables that hold odd rows."""

import collections
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stockcast.llm import (
    byte_bpe, decontamination, importance_resampling, line_dedup, near_dedup, quality_rules, repeat_removal,
    secret_scan, token_counts, toxicity, word_arrays,
)

SCHEMA = "doc_id long, text string, source string, n_words string"


def words(n, seed, letters="abcdefgh"):
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) for _ in range(draw.randrange(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, copied, edited and very long texts, with a column named like a result."""
    base = words(120, 1)
    edited = [*base[:60], "changed", *base[61:]]
    texts = [None, "", " \n\t ", "word", "A b\nA b", " ".join(base), " ".join(base), " ".join(edited),
             "\n".join(" ".join(words(30, s)) for s in (2, 3, 4)), "\n".join(" ".join(words(30, s)) for s in (9, 3, 4)),
             "é" * 150 + "\x00<|endoftext|> it's  x", "a" * 30_000, " ".join(words(20_000, 7))]
    return spark.createDataFrame([(i, t, f"s{i % 2}", "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def by_id(df):
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def test_repeats_are_removed_as_by_a_scan_over_all_strings(docs, texts):
    seen, got = set(), by_id(repeat_removal.remove_repeats(docs))
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        rest = bytes(b for b, g in zip(data, gone) if not g)
        assert (got[doc_id].n_removed, got[doc_id].kept_sha256) == (sum(gone), hashlib.sha256(rest).hexdigest())


def test_benchmark_items_are_found_whole_and_reworded(spark, docs):
    item = words(30, 50, "klmnop")
    reworded = [w if i % 6 else "other" for i, w in enumerate(item)]
    leaks = spark.createDataFrame([(100, " ".join([*words(60, 51), *item, *words(60, 52)]), "s", "x"),
                                   (101, " ".join([*words(60, 53), *reworded, *words(60, 54)]), "s", "x")], SCHEMA)
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "short")], "item_id long, text string")
    found = decontamination.find_leaks(docs.union(leaks), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100, 1), (101, 1)}
    assert decontamination.find_leaks(docs, items.where("item_id > 1")).count() == 0
    in_blocks = decontamination.find_leaks(docs.union(leaks), items, block_pieces=1).collect()
    assert {(r.doc_id, r.item_id) for r in in_blocks} == {(100, 1), (101, 1)}


def test_repeats_are_removed_with_short_missing_and_repeated_ids(spark):
    text = " ".join(words(40, 60))
    df = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (3, None)], "doc_id int, text string")
    got = repeat_removal.remove_repeats(df).collect()
    whole = len(text)
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got) == [
        (0, whole, 0), (1, whole, 0), (1, whole, 0), (2, whole, whole), (3, 0, 0)]
    items = spark.createDataFrame([(7, " ".join(words(40, 60)[:20])), (8, words(40, 60)[0])], "item_id int, text string")
    found = decontamination.find_leaks(df, items)
    assert dict(found.dtypes)["doc_id"] == dict(found.dtypes)["item_id"] == "int"
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, j) for i in (1, 2, None) for j in (7, 8)}


def test_short_benchmark_items_are_found_word_by_word(spark, docs):
    texts = ["a b Who wrote the Iliad? Homer c", "who wrote the iliad? homer", "who wrote the iliad? by homer", "x yes y yes", None]
    leaks = spark.createDataFrame([(100 + i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(1, "Who wrote the Iliad? Homer"), (2, "yes"), (3, "Yes "), (4, " "), (5, None)],
                                  "item_id long, text string")
    found = decontamination.find_leaks(docs.union(leaks), items).collect()
    assert {tuple(r) for r in found} == {(100, 1, 1.0, 5), (101, 1, 1.0, 5), (103, 2, 1.0, 1), (103, 3, 1.0, 1)}
    kept = decontamination.drop_leaks(leaks, items)
    assert sorted(r.doc_id for r in kept.collect()) == [102, 103, 104]


def test_later_copies_of_line_runs_are_deleted(docs, texts):
    got = by_id(line_dedup.delete_repeated_lines(docs))
    assert got[0].text is None and got[1].text == "" and got[5].text == texts[5] and got[6].text == ""
    assert got[9].text == texts[9].split("\n")[0]
    assert got[4].text == texts[4]  # short lines stay
    assert got[5].n_words == "x"


def test_deleted_lines_are_those_of_all_runs_that_occur_earlier(spark):
    draw = random.Random(5)
    lines = [" ".join(words(draw.choice((1, 2, 4, 12, 40)), s)) for s in range(12)] + ["", " ", "x"]
    passages = [[draw.choice(lines) for _ in range(draw.randrange(2, 30))] for _ in range(6)]
    texts = {}
    for doc_id in range(60):
        parts = [draw.choice(passages) if draw.random() < 0.4 else [draw.choice(lines)] for _ in range(6)]
        texts[doc_id] = [line for part in parts for line in part[draw.randrange(2):]]
    seen, expected = set(), {}
    for doc_id, text in texts.items():
        filled = [i for i, line in enumerate(text) if line.strip()]
        gone = set()
        for a in range(len(filled)):
            for b in range(a + 1, len(filled) + 1):
                run = tuple(text[i] for i in filled[a:b])
                if sum(map(len, run)) >= 100:
                    if run in seen:
                        gone |= set(range(filled[a], filled[b] if b < len(filled) else len(text)))
                    seen.add(run)
        expected[doc_id] = "\n".join(line for i, line in enumerate(text) if i not in gone)
    df = spark.createDataFrame([(i, "\n".join(t), "s", "x") for i, t in texts.items()], SCHEMA)
    got = by_id(line_dedup.delete_repeated_lines(df))
    assert {i: r.text for i, r in got.items()} == expected


def test_lines_of_texts_without_an_id_stay(spark):
    text = "\n".join(" ".join(words(30, s)) for s in (2, 3))
    df = spark.createDataFrame([(i, text, "s", "x") for i in (None, None, 4, 5)], SCHEMA)
    got = line_dedup.delete_repeated_lines(df).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, text), (0, text), (4, text), (5, "")]


def test_line_runs_count_by_all_their_characters(spark):
    short, long = [f"line {i} abcde" for i in range(9)], ["a" * 114, "b" * 114, "c" * 57]
    alone = [[f"{x}{i}", *short[3 * i:3 * i + 3], f"{x}-{i}"] for x in "xy" for i in range(3)]
    rows = [["p", *short, "q"], ["r", *short, "s"], [*long, "t"], ["u", *long], sum(alone, [])]
    df = spark.createDataFrame([(i, "\n".join(r), "s", "x") for i, r in enumerate(rows)], SCHEMA)
    got = by_id(line_dedup.delete_repeated_lines(df))
    assert [got[i].text for i in range(5)] == ["\n".join(r) for r in (rows[0], ["r", "s"], rows[2], ["u"], rows[4])]


def test_repeated_rows_of_a_document_count_once(spark):
    # A credential made up for the test.
    lines = [*(f"line {i} of a text that is there twice" for i in range(40)), "token: abcdef1", "secret: abcdef2"]
    df = spark.createDataFrame([(i, "\n".join(lines), "s", "x") for i in (1, 1, 2, 2)], SCHEMA)
    got = line_dedup.delete_repeated_lines(df).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, "\n".join(lines))] * 2 + [(2, "")] * 2
    once = by_id(secret_scan.secret_report(df.dropDuplicates(["doc_id"])))
    twice = secret_scan.secret_report(df).collect()
    assert len(twice) == 4 and all(r == once[r.doc_id] and r.n_assign == 2 for r in twice)


def test_quality_counts_and_verdicts(docs, texts):
    got = by_id(quality_rules.quality_rules(docs))
    for doc_id, text in texts.items():
        w = [x for x in text.replace("\n", " ").replace("\t", " ").split(" ") if x]
        grams = collections.Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {j for i in range(len(w) - 4) if grams[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
    assert got[4].n_dup_lines == 1 and not got[0].kept and got[5].kept and got[12].kept


def test_near_duplicates_equal_all_pairs(docs, texts):
    got = by_id(near_dedup.near_duplicates(docs, shingle_words=2))
    assert [got[i].component_id for i in range(8)] == [0, 1, 2, 3, 4, 5, 5, 5]
    assert got[0].n_shingles == 0 and got[0].kept and got[3].n_shingles == 1 and not got[7].kept
    kept = near_dedup.drop_near_duplicates(docs, shingle_words=2)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in got.values())


def test_repeated_and_unnamed_rows_among_near_duplicates(spark):
    text = " ".join(words(50, 1))
    df = spark.createDataFrame([(i, text, "s", "x") for i in (None, 3, 3, 7)] + [(8, "other", "s", "x")] * 2, SCHEMA)
    assert sorted((r.doc_id or 0) for r in near_dedup.drop_near_duplicates(df).collect()) == [0, 3, 8]


def test_edited_copies_of_an_absent_text_are_grouped_as_by_all_pairs(spark):
    n, draw, base = 300, np.random.default_rng(3), [f"w{i}" for i in range(200)]
    rows, whole = [], np.ones((n, 199), bool)
    for i in range(n):
        text = base.copy()
        for place in draw.choice(np.arange(1, 199), draw.integers(4, 12), replace=False):
            text[place] = f"e{i}x{place}"
            whole[i, place - 1:place + 1] = False
        rows.append((i, " ".join(text), "s", "x"))
    common = whole.astype(int) @ whole.T.astype(int)
    component = np.arange(n)
    alike = 100 * common >= 80 * (2 * 199 - common)
    while (lower := np.where(alike, component, n).min(axis=1)).tolist() != component.tolist():
        component = lower
    got = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=2))
    assert [got[i].component_id for i in range(n)] == component.tolist()


def test_encoding_equals_the_library_and_round_trips(docs, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    for doc_id, row in by_id(byte_bpe.encode_texts(docs)).items():
        assert row.ids == library.encode(texts[doc_id], add_special_tokens=False).ids and row.round_trip


def test_resampling_keeps_texts_like_the_good_ones(spark):
    rows = [(i, " ".join(words(80, i, "abc" if i % 4 else "xyz")), "s", "x") for i in range(400)]
    df = spark.createDataFrame([*rows, (1000, None, "s", "x")], SCHEMA)
    got = importance_resampling.resample(df, df.where("doc_id % 4 = 1").select("doc_id"), 0.5).collect()
    kept = [r.doc_id for r in got if r.kept]
    assert len(got) == 401 and len(kept) == 200
    assert sum(i % 4 == 0 for i in kept) < 10


def test_secrets_are_told_apart_by_owner(spark, docs):
    # Credentials made up for the test.
    rows = [(100, "é token: abcdef1 and", "s1", "x"), (101, 'password="hunter22"', "s1", "x"),
            (102, "password=hunter22 AKIA" + "A1" * 8, "s2", "x"), (103, "secret: ab", "s2", "x")]
    got = by_id(secret_scan.secret_report(docs.where("doc_id < 5").union(spark.createDataFrame(rows, SCHEMA))))
    assert got[100].spans == "assign:2:16" and got[100].n_live == 1
    assert got[101].n_assign == 1 and got[101].n_live == 0
    assert got[102].spans == "assign:0:17,access:18:38" and got[102].n_live == 1
    assert got[103].spans == got[0].spans == "" and got[0].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_severity_grades_are_learnt_in_order(spark):
    # Insults are stand-ins made up for the test.
    rows = [(i, " ".join(words(40, i) + ["zork"] * (i % 3 > 0) + ["blarg", "quux"] * (i % 3 > 1)), "s", "x")
            for i in range(900)]
    df = spark.createDataFrame([*rows, (1001, None, "s", "x")], SCHEMA)
    model = toxicity.fit(df, df.where("doc_id < 600").selectExpr("doc_id", "doc_id % 3 as grade"))
    got = by_id(toxicity.score_severity(df, model))
    held_out = [abs(got[i].severity - i % 3) < 0.5 for i in range(600, 900)]
    assert sum(held_out) > 285 and got[1001].severity == 0 and len(model.thresholds) == 2


def test_token_counts_equal_the_library_and_are_stored_once(spark, docs, texts, tmp_path):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    cache = str(tmp_path / "counts")
    for _ in range(2):
        got = by_id(token_counts.token_counts(docs, cache))
        for doc_id, text in texts.items():
            assert got[doc_id].n_tokens == len(library.encode(text, add_special_tokens=False).ids)
            assert got[doc_id].n_bytes == len(text.encode())
        assert spark.read.parquet(cache).count() == len({" ".join(t.split()) for t in texts.values()})


def test_token_counts_go_with_the_text_and_not_with_the_id(spark, tmp_path):
    rows = [(1, "one two three four five six", "s", "x"), (1, "one", "s", "x"), (1, "one", "s", "x"), (None, "one two", "s", "x")]
    for _ in range(2):
        got = token_counts.token_counts(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "counts")).collect()
        assert sorted((r.n_bytes, r.n_tokens) for r in got) == [(3, 1), (3, 1), (7, 2), (27, 6)]


def test_the_first_block_of_a_worker_may_hold_no_text():
    block = next(word_arrays.text_blocks(pa.RecordBatch.from_pydict({"text": pa.array([None, ""], pa.string())})))
    word_arrays._powers.clear()
    assert len(word_arrays.split_words(block).key) == 0


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none, items = docs.limit(0), spark.createDataFrame([(1, " ".join(words(20, 1)))], "item_id long, text string")
    for df in (repeat_removal.remove_repeats(none), decontamination.find_leaks(none, items),
               line_dedup.delete_repeated_lines(none), quality_rules.quality_rules(none),
               near_dedup.near_duplicates(none), byte_bpe.encode_texts(none), secret_scan.secret_report(none),
               importance_resampling.resample(none, none, 0.5), token_counts.token_counts(none, str(tmp_path / "c")),
               toxicity.score_severity(none, toxicity.fit(none, none.selectExpr("doc_id", "1 as grade")))):
        assert df.count() == 0
