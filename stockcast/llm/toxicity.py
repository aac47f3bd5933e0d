"""Severity of toxic texts by ordinal regression on sparse word features.

One weight per hashed word is shared by all grades, and ordered thresholds
separate them: P(grade > k) = sigmoid(weights . text - threshold k).  The sum
of these probabilities is the expected severity.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stockcast.llm.word_arrays import Block, find_words, range_keys, text_blocks
from stockcast.session import ship_package

FEATURES = 1 << 18
PREFIX_BYTES = (4, 5, 6, 7)
#: At most so many labelled texts are used to fit the model.
MAX_FIT_ROWS = 10_000
#: A feature counts when at least so many texts of a grade, and this share of them, have it.
MIN_TEXTS = 3
MIN_SHARE = 0.04
STEPS = 150
PENALTY = 3e-3

#: Words end at every ASCII character that is no letter or digit.
_BETWEEN = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


class SeverityModel(NamedTuple):
    """Weight of every feature, and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceed(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -30, 30)))


def word_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and features of the distinct words and word beginnings of each text, sorted by row.

    Beginnings tie inflected and compound forms to each other.
    """
    start, end, row = find_words(block, _BETWEEN)
    ends = [end, *(np.minimum(start + n, end) for n in PREFIX_BYTES)]
    keys = np.concatenate(range_keys(block.data, start, ends, lower=True))
    feature = (keys % np.uint64(FEATURES)).astype(np.int64)
    return np.divmod(np.unique(np.tile(row, len(ends)) * FEATURES + feature), FEATURES)


def _labelled_features(docs: DataFrame, grades: DataFrame, max_rows: int):
    """Features and grades of a fixed random choice of labelled texts, as arrays."""
    chosen = (grades.select("doc_id", F.col("grade").cast("int").alias("grade")).where("grade is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                rows, features = word_features(block)
                ends = np.searchsorted(rows, np.arange(block.rows.num_rows + 1))
                packed = [features[a:b].astype(np.int32).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("grade"), pa.array(packed, pa.binary())], ["grade", "features"])

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")
             .mapInArrow(run, "grade int, features binary").toArrow())
    features = [np.frombuffer(f, np.int32) for f in found.column("features").to_pylist()]
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    return rows, np.concatenate([np.zeros(0, np.int32), *features]), found.column("grade").to_numpy()


def fit(docs: DataFrame, grades: DataFrame, max_rows: int = MAX_FIT_ROWS) -> SeverityModel:
    """Fit the model to ``grades`` (``doc_id``, ``grade`` from 0 up) of some of the texts.

    Every grade from 1 to the highest gets a threshold.  Without labelled
    texts, or with a single grade, all texts get severity 0.
    """
    ship_package(docs.sparkSession)
    rows, features, grade = _labelled_features(docs, grades, max_rows)
    return fit_features(rows, features, grade)


def fit_features(rows: np.ndarray, features: np.ndarray, grade: np.ndarray) -> SeverityModel:
    """Fit the model to texts given as pairs of row number and feature."""
    weights = np.zeros(FEATURES)
    if len(grade) == 0 or grade.min() == grade.max():
        return SeverityModel(weights, np.array([30.0]))
    # Words of a few texts only would let the model learn these texts by heart.
    size = np.bincount(grade)
    texts = np.bincount(grade[rows] * FEATURES + features, minlength=len(size) * FEATURES).reshape(len(size), FEATURES)
    frequent = (texts >= np.maximum(MIN_TEXTS, MIN_SHARE * size)[:, None]).any(axis=0)[features]
    rows = rows[frequent]
    used, column = np.unique(features[frequent], return_inverse=True)
    above = grade[:, None] > np.arange(grade.max())
    # Grades count alike however rare they are.
    share_of_text = 1 / (size[grade] * np.count_nonzero(size))
    share = np.clip(share_of_text @ above, 1e-4, 1 - 1e-4)
    model = SeverityModel(np.zeros(len(used)), np.log(1 / share - 1))
    momentum = [np.zeros(len(used)), np.zeros(above.shape[1])]
    scale = [np.full(len(used), 1e-12), np.full(above.shape[1], 1e-12)]
    for step in range(1, STEPS + 1):
        score = np.bincount(rows, model.weights[column], minlength=len(grade))
        error = (model.exceed(score) - above) * share_of_text[:, None]
        by_text = error.sum(axis=1)
        slopes = [np.bincount(column, by_text[rows], minlength=len(used)) + PENALTY * model.weights, -error.sum(axis=0)]
        for i, (value, slope) in enumerate(zip(model, slopes, strict=True)):
            momentum[i] = 0.9 * momentum[i] + 0.1 * slope
            scale[i] = 0.99 * scale[i] + 0.01 * slope ** 2
            value -= 0.1 * momentum[i] / (1 - 0.9 ** step) / np.sqrt(scale[i] / (1 - 0.99 ** step))
        model.thresholds.sort()
    weights[used] = model.weights
    return SeverityModel(weights, model.thresholds)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Expected severity of every text: ``doc_id``, ``severity``, ``toxic``; one row per row of ``docs``.

    ``toxic`` says that a grade above 0 is likelier than not.  A null or empty
    text has no features and severity 0.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            for block in text_blocks(batch):
                rows, features = word_features(block)
                n_rows = block.rows.num_rows
                exceed = fitted.exceed(np.bincount(rows, fitted.weights[features], minlength=n_rows))
                exceed[np.bincount(rows, minlength=n_rows) == 0] = 0
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("doc_id"), pa.array(exceed.sum(axis=1)), pa.array(exceed[:, 0] > 0.5)],
                    ["doc_id", "severity", "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, severity double, toxic boolean")
