"""Quality rules with a limit on repetition inside a text.

Counts of words, symbols and repeated lines come first.  Repetition is
measured with a suffix array over the words of each text: intervals of common
prefixes hold the maximal repeated word sequences, the union of their spans
gives the share of the text that is repeated, and their longest gives the
longest repeat.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockcast.llm.suffix_arrays import longest_repeats
from stockcast.llm.word_arrays import SPACES, Block, mix, per_row, split_words, text_blocks
from stockcast.session import ship_package

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_WINDOW_PERCENT = 20
MIN_REPEAT_WORDS = 8
MAX_REPEAT_PERCENT = 25
MAX_REPEAT_WORDS = 200

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, n_covered_chars long, longest_repeat long, kept boolean")

_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_ASCII_SPACE = " \t\n\v\f\r"


def _repeated_lines(text: str | None) -> int:
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if line.strip(_ASCII_SPACE):
            repeated += line in seen
            seen.add(line)
    return repeated


def _covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in one of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def measure_block(block: Block, min_repeat_words: int, max_repeat_percent: float,
                  max_repeat_words: int) -> dict[str, np.ndarray]:
    """The counts and verdicts of every text in a block."""
    words = split_words(block)
    n = len(words.key)
    at = np.searchsorted(words.start, block.offsets)
    points = (block.data & 0xC0) != 0x80
    in_word = points & ~SPACES[block.data]
    chars = np.diff(np.concatenate([[0], np.cumsum(in_word)])[np.stack([words.start, words.end])], axis=0)[0]
    # Words of different texts get different symbols, so that only repeats within a text count.
    repeats = longest_repeats(mix(words.key + mix(words.row.astype(np.uint64) + np.uint64(1))))
    windows = _covered(np.flatnonzero(repeats >= WINDOW_WORDS), WINDOW_WORDS, n)
    long = np.flatnonzero(repeats >= min_repeat_words)
    covered = _covered(long, repeats[long], n)
    longest = np.zeros(len(at) - 1, np.int64)
    np.maximum.at(longest, words.row[long], repeats[long])
    out = {
        "n_words": np.diff(at),
        "word_chars": per_row(chars, at),
        "n_symbols": per_row(_IS_SYMBOL[block.data], block.offsets),
        "n_dup_lines": np.array([_repeated_lines(t) for t in block.rows.column("text").to_pylist()], np.int64),
        "n_repeat_words": per_row(windows, at),
    }
    out["base_failed"] = ((out["n_words"] < MIN_WORDS)
                          | (100 * out["n_repeat_words"] > MAX_WINDOW_PERCENT * out["n_words"]))
    out["n_covered_chars"] = per_row(chars * covered, at)
    out["longest_repeat"] = longest
    out["kept"] = (~out["base_failed"] & (longest <= max_repeat_words)
                   & (100 * out["n_covered_chars"] <= max_repeat_percent * out["word_chars"]))
    return out


def quality_rules(docs: DataFrame, min_repeat_words: int = MIN_REPEAT_WORDS,
                  max_repeat_percent: float = MAX_REPEAT_PERCENT,
                  max_repeat_words: int = MAX_REPEAT_WORDS) -> DataFrame:
    """Measure every text and say whether it is kept; one row per row of ``docs``.

    A text fails the base rules with under 10 words, or when over 20 % of its
    words lie in 5-word windows that occur twice or more.  It is also dropped
    when repeated sequences of ``min_repeat_words`` words or more cover over
    ``max_repeat_percent`` of its characters, or when one of them has over
    ``max_repeat_words`` words.

    A null or empty text has 0 words and fails.  Repeated rows are measured
    each on their own, and other columns than ``doc_id`` and ``text`` are not
    read.
    """
    ship_package(docs.sparkSession)
    measures = [c.split()[0] for c in RESULT.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                out = measure_block(block, min_repeat_words, max_repeat_percent, max_repeat_words)
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("doc_id"), *(pa.array(out[c]) for c in measures)],
                    ["doc_id", *measures])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {RESULT}"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def drop_low_quality(docs: DataFrame, min_repeat_words: int = MIN_REPEAT_WORDS,
                     max_repeat_percent: float = MAX_REPEAT_PERCENT,
                     max_repeat_words: int = MAX_REPEAT_WORDS) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``quality_rules`` keeps."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                out = measure_block(block, min_repeat_words, max_repeat_percent, max_repeat_words)
                yield block.rows.filter(pa.array(out["kept"]))

    return docs.mapInArrow(run, docs.schema)
