"""The trie of shared beginnings on small conversations made up for the test."""

import random

from stockcast.llm import prefix_trie

SCHEMA = "conv_id int, turn int, role string, text string, depth string"


def test_counts_of_a_small_trie(spark):
    rows = [(1, 1, "user", "a b c", "x"), (1, 2, None, "d", "x"), (2, None, "user", "a b c", "x"), (2, 5, "", "d", "x"),
            (3, 1, "user", "a b c", "x"), (3, 2, "user", None, "x"), (None, 1, "user", "lost", "x")]
    listed = spark.createDataFrame([(3,), (9,), (None,)], "conv_id int")
    got = {(r.conv_id, r.depth): r for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), listed).collect()}
    columns = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    assert {k: tuple(r[c] for c in columns) for k, r in got.items()} == {
        (1, 0): (None, 4, 1, 2, 7), (1, 1): (1, 3, 2, 2, 7), (1, 2): (1, 2, 0, 1, 1), (3, 2): (1, 1, 0, 1, 0)}
    assert len({r.ends_sha256 for r in got.values()}) == 4


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_list_is_ranked_in_order_whatever_the_number_of_rulers(spark):
    order = list(range(3000))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, [*order[1:], -1], strict=True)), "arc long, next long")
    for rulers in (0, 20, 5000):
        assert [r.arc for r in prefix_trie.ranked(links, rulers).orderBy("position").collect()] == order
