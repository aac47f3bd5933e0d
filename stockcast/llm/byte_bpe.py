"""Byte-level BPE: texts to token ids and back.

Each word starts as its bytes.  One contiguous array holds the parts of many
words, another the merge rank of each part with the next.  A step finds the
lowest rank of every word, removes the boundary there, and looks up the ranks
of the two neighbouring pairs again, until no pair of a word has a rank.
"""

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stockcast.llm.word_arrays import text_blocks
from stockcast.session import ship_package

VOCABULARY = "byte_bpe_50k.json"
#: White space as the split pattern sees it: fewer characters than Python's own class.
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pieces that split alike in any context, so that their ids can be remembered.
PIECES = rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
#: How pieces are split into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_PIECES = 1 << 18
_NO_RANK = np.iinfo(np.int64).max


def read_vocabulary(path: str | None = None) -> str:
    """Text of a vocabulary file; by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as fh:
        return fh.read()


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if it prints, else one from 256 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printed))
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right, self._merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64).T
        if len(np.unique(self._merged)) < len(pairs):
            raise ValueError("two merges make the same token, so merges of one rank can't be done together")
        self._size = max(vocab.values()) + 1
        key = left * self._size + right
        self._ranks = np.argsort(key)
        self._keys = key[self._ranks]
        self._byte_ids = np.zeros(256, np.int64)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._texts = [b""] * (max(*vocab.values(), *special.values()) + 1)
        for token, i in vocab.items():
            self._texts[i] = bytes(letters[c] for c in token)
        for token, i in special.items():
            self._texts[i] = token.encode()
        for letter, byte in letters.items():
            self._byte_ids[byte] = vocab[letter]
        self._special = {token: np.int32(i).tobytes() for token, i in special.items()}
        self._split = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._pieces, self._words = re.compile(PIECES), regex.compile(WORDS)
        self._cache = {}

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self._size + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], _NO_RANK)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the number of ids of each word."""
        parts = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        ranks = np.full(len(parts), _NO_RANK)
        inner = np.flatnonzero(word[1:] == word[:-1])
        ranks[inner] = self._pair_ranks(parts[inner], parts[inner + 1])
        done = [(word[:0], parts[:0])]
        while len(parts):
            starts = _run_starts(word[1:] != word[:-1])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(parts)))
            over = lowest == _NO_RANK
            if over.any():
                done.append((word[over], parts[over]))
                parts, word, ranks, lowest = (x[~over] for x in (parts, word, ranks, lowest))
            if not len(parts):
                break
            at = np.flatnonzero(ranks == lowest)
            # Of pairs that overlap, as in a run of one letter, every other one from the left is merged.
            runs = _run_starts(np.diff(at) > 1)
            at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))) % 2 == 0]
            parts[at] = self._merged[ranks[at]]
            stay, stale = np.ones(len(parts), bool), np.zeros(len(parts), bool)
            stay[at + 1] = False
            parts, word, ranks = parts[stay], word[stay], ranks[stay]
            at -= np.arange(len(at))
            stale[at] = stale[at[at > 0] - 1] = True
            stale = np.flatnonzero(stale)
            ranks[stale] = _NO_RANK
            stale = stale[stale < len(parts) - 1]
            stale = stale[word[stale] == word[stale + 1]]
            ranks[stale] = self._pair_ranks(parts[stale], parts[stale + 1])
        word, parts = (np.concatenate(x) for x in zip(*done, strict=True))
        return parts[np.argsort(word, kind="stable")].astype(np.int32), np.bincount(word, minlength=len(words))

    def _remember(self, pieces: list[str]) -> None:
        """Add the ids of new pieces to the cache, as bytes."""
        split = [self._words.findall(p) for p in pieces]
        ids, sizes = self.merge_words([w.encode() for words in split for w in words])
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([len(words) for words in split])] * 4
        ids, start = ids.tobytes(), 0
        for piece, end in zip(pieces, ends.tolist(), strict=True):
            self._cache[piece] = ids[start:end]
            start = end

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text.  Strings of special tokens become those tokens."""
        split = []
        for text in texts:
            pieces, last = [], 0
            for special in self._split.finditer(text or ""):
                pieces += self._pieces.findall(text[last:special.start()])
                pieces.append(special[0])
                last = special.end()
            split.append(pieces + self._pieces.findall((text or "")[last:]))
        if len(self._cache) > CACHED_PIECES:
            self._cache = {}
        self._cache |= self._special
        if new := list(set().union(*split).difference(self._cache)):
            self._remember(new)
        return [np.frombuffer(b"".join(map(self._cache.__getitem__, pieces)), np.int32) for pieces in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self._texts.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _run_starts(breaks: np.ndarray) -> np.ndarray:
    """Where runs begin, given for each element but the first whether a new run begins there."""
    return np.concatenate([[0], np.flatnonzero(breaks) + 1])


_loaded = {}


def load(vocabulary: str) -> ByteBpe:
    """The encoder for a vocabulary text, made once per worker process."""
    key = hashlib.sha256(vocabulary.encode()).digest()
    if key not in _loaded:
        _loaded[key] = ByteBpe(vocabulary)
    return _loaded[key]


def encode_texts(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Token ids of every text, with what the ids decode to compared to the text.

    Returns ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip`` (whether the
    decoded ids equal the text), one row per row of ``docs``.  A null or empty
    text has no ids and round-trips as the empty text.
    """
    def columns(bpe, texts, ids):
        sizes = [len(i) for i in ids]
        flat = pa.array(np.concatenate(ids))
        return [pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), flat),
                pa.array([bpe.decode(i) == (t or "") for i, t in zip(ids, texts, strict=True)])]

    return _map_texts(docs, vocabulary_path, columns, "n_tokens long, ids array<int>, round_trip boolean")


def encoding_digests(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Per text: the number of tokens and SHA-256 digests of its ids and of the decoded ids.

    Comparing digests shows whether two tokenizers agree on a corpus without
    storing its ids.  The ids are hashed as decimal numbers joined by commas.
    A null or empty text counts as empty.
    """
    decimals = []

    def columns(bpe, texts, ids):
        if not decimals:
            decimals.extend(str(i) for i in range(len(bpe._texts)))
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        return [pa.array([len(i) for i in ids], pa.int64()),
                pa.array([sha(",".join(map(decimals.__getitem__, i.tolist()))) for i in ids], pa.string()),
                pa.array([sha(bpe.decode(i)) for i in ids], pa.string())]

    return _map_texts(docs, vocabulary_path, columns, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _map_texts(docs, vocabulary_path, columns, result):
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    names = ["doc_id", *(c.split()[0] for c in result.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(shared.value)
        for batch in batches:
            for block in text_blocks(batch):
                texts = block.rows.column("text").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("doc_id"), *columns(bpe, texts, bpe.encode(texts))], names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {result}"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
