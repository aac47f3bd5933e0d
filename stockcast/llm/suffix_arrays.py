"""Enhanced suffix arrays of symbol sequences, built inside a task."""

import numpy as np


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order, and the common prefix of each with the one before it.

    Prefix doubling: suffixes are ranked by their first symbol, then by 2, 4,
    8 ... symbols, and only those that still share a rank are sorted again.
    The ranks of all steps are kept, so the length of a common prefix follows
    from comparing ranks from the longest step down.
    """
    n = len(symbols)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(symbols, kind="stable")
    rank = np.full(n + 1, -1, np.int64)
    rank[order] = _group_heads(symbols[order][1:] != symbols[order][:-1])
    steps, width = [rank], 1
    while True:
        sorted_rank = rank[order]
        tied = np.zeros(n, bool)
        tied[1:] = sorted_rank[1:] == sorted_rank[:-1]
        tied[:-1] |= tied[1:]
        slots = np.flatnonzero(tied)
        if not len(slots):
            break
        suffixes = order[slots]
        pair = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + width, n)] + 1
        by_pair = np.argsort(pair, kind="stable")
        order[slots] = suffixes[by_pair]
        pair = pair[by_pair]
        rank = rank.copy()
        rank[order[slots]] = slots[_group_heads(pair[1:] != pair[:-1])]
        steps.append(rank)
        width *= 2
    return order, _common_prefixes(order, steps)


def _group_heads(changes: np.ndarray) -> np.ndarray:
    """For sorted values: the position at which each one's group of equals begins."""
    heads = np.concatenate([[0], np.flatnonzero(changes) + 1])
    return heads[np.concatenate([[0], np.cumsum(changes)])]


def _common_prefixes(order: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    n = len(order)
    common = np.zeros(n, np.int64)
    slots = np.flatnonzero(steps[0][order[1:]] == steps[0][order[:-1]]) + 1
    a, b = order[slots - 1].copy(), order[slots].copy()
    for k in range(len(steps) - 1, -1, -1):
        rank = steps[k]
        same = (rank[a] == rank[b]) & (rank[a] >= 0)
        common[slots[same]] += 1 << k
        a, b = np.minimum(a + same * (1 << k), n), np.minimum(b + same * (1 << k), n)
    return common


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest sequence from there that occurs elsewhere too.

    It is the depth of the deepest interval of common prefixes that holds the
    suffix, thus the larger of the common prefixes with its two neighbours.
    """
    order, common = suffix_array(symbols)
    longest = np.zeros(len(symbols), np.int64)
    longest[order] = np.maximum(common, np.concatenate([common[1:], [0]]))
    return longest
