"""Words of many texts at once, as NumPy arrays.

Tasks of the text operators receive Arrow batches.  ``text_blocks`` cuts them
into blocks of bounded size, and ``split_words`` finds all words of a block
with a few array operations instead of a Python loop over words.  A word is a
run of characters other than ASCII white space (0x20 and 0x09 to 0x0D).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {}


class Block(NamedTuple):
    """Rows of a batch with the UTF-8 bytes of their texts, end to end."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte range, row number and 64-bit key of every word, in text order."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    key: np.ndarray


def text_blocks(batch: pa.RecordBatch, column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a batch into blocks of about ``block_bytes``; a longer text is a block of its own."""
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, n)
        yield Block(batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def range_keys(data: np.ndarray, start: np.ndarray, ends: list[np.ndarray], lower: bool = False) -> list[np.ndarray]:
    """Keys of byte ranges, for several ends of the same starts.

    Equal ranges get equal keys wherever they lie.  With ``lower``, A-Z and
    a-z count as the same.
    """
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * up[:len(data)], out=total[1:])
    return [mix((total[end] - total[start]) * down[start]) for end in ends]


_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]


def find_words(block: Block, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row number of all words, given which bytes lie between words."""
    data, offsets = block.data, block.offsets
    inside = ~between[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][filled]
    begins[edge] = inside[edge]
    edge = offsets[1:][filled] - 1
    ends[edge] = inside[edge]
    start = np.flatnonzero(begins)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
    return start, np.flatnonzero(ends) + 1, row


def split_words(block: Block, lower: bool = False) -> Words:
    """All words of a block.  With ``lower``, A-Z and a-z share their keys."""
    start, end, row = find_words(block)
    return Words(start, end, row, range_keys(block.data, start, [end], lower)[0])


def ngram_keys(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and key of every run of ``n`` words that lies within one text."""
    size = max(0, len(words.key) - n + 1)
    key = np.zeros(size, np.uint64)
    for i in range(n):
        key = mix(key * np.uint64(_BASE) + words.key[i:i + size])
    whole = words.row[:size] == words.row[n - 1:n - 1 + size]
    return words.row[:size][whole], key[whole]


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the ranges between successive offsets, empty ranges included."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[offsets])
