"""Grade documents with ordinal regression on hashed text.

A cumulative-link model has one weight per hashed feature, shared by all grades, and ordered thresholds between them:
``P(grade <= k) = sigmoid(threshold[k] - sum of the weights of the text's features)``. It is fitted on a bounded
sample of rated documents; every document is then scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import lists, sheltered
from .words import SPACED_FOLDED, blocks, mix, split_words

#: Rated documents that a model is fitted on, at most: those with the smallest hashes of their ids.
SAMPLE_DOCUMENTS = 6_000
FEATURE_BITS = 18
#: Bytes of text handled at a time; the features of a text take about forty times its size while they are made.
FEATURE_BLOCK_BYTES = 1 << 19


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray


def _features(batch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, and the bounds of each text.

    A text's features are its words, the beginnings and ends of its words, and how large a share of its words repeats the
    word before or holds other characters than letters, in tenths.
    """
    words = split_words(batch.column(column), SPACED_FOLDED)
    owner, counts, size = words.owner(), words.counts, words.ends - words.starts
    data = SPACED_FOLDED.folded[words.data]

    def keys(owners: np.ndarray, h: np.ndarray) -> np.ndarray:
        return np.unique(owners.astype(np.uint64) << np.uint64(FEATURE_BITS) | h >> np.uint64(64 - FEATURE_BITS))

    found = [keys(owner, words.hashes)]
    for seed, length, ends in ((1, 5, False), (2, 3, True)):
        h = np.full(len(size), seed, np.uint64)
        for k in range(length):
            at = words.ends - 1 - k if ends else words.starts + k
            h = h * np.uint64(257) + np.where(k < size, data[np.clip(at, 0, max(0, len(data) - 1))], 0).astype(np.uint64)
        found.append(keys(owner, mix(h)))
    repeated = np.zeros(len(size), bool)
    repeated[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    marks = np.append(0, np.cumsum(((data >= 0x21) & (data < 0x30) & (data != 0x2C) & (data != 0x2E)) | (data == 0x7C), dtype=np.int32))
    for k, flags in enumerate((repeated, marks[words.ends] > marks[words.starts])):
        share = np.bincount(owner, flags, len(counts)) * 10 // np.maximum(counts, 1)
        found.append(keys(np.arange(len(counts)), mix(share.astype(np.uint64) + np.uint64(100 * (k + 3)))))
    distinct = np.unique(np.concatenate(found))
    return (distinct & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), np.searchsorted(distinct >> np.uint64(FEATURE_BITS), np.arange(len(counts) + 1))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(features: np.ndarray, bounds: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = 150, rate: float = 0.3, sparsity: float = 3e-4) -> OrdinalModel:
    """Maximum likelihood with an L1 penalty, by proximal steps scaled per feature. Deterministic."""
    weights, owner = np.zeros(1 << FEATURE_BITS), np.repeat(np.arange(len(grades)), np.diff(bounds))
    shares = np.clip(np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] / max(1, len(grades)), 0.01, 0.99)
    thresholds = np.maximum.accumulate(np.log(shares / (1 - shares)) + 1e-3 * np.arange(n_grades - 1))
    squares, threshold_squares = np.full(len(weights), 1e-8), np.full(len(thresholds), 1e-8)
    for _ in range(steps if len(grades) else 0):
        score = np.bincount(owner, weights[features], len(grades))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        above, below = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        mass = np.maximum(above - below, 1e-9)
        pull = np.bincount(features, (above + below - 1)[owner], len(weights)) / len(grades)
        squares += pull**2
        step = rate / np.sqrt(squares)
        weights += step * pull
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparsity, 0)
        slope = np.bincount(grades, above * (1 - above) / mass, n_grades)[:-1] - np.bincount(grades, below * (1 - below) / mass, n_grades)[1:]
        slope /= len(grades)
        threshold_squares += slope**2
        thresholds = np.maximum.accumulate(thresholds + rate * slope / np.sqrt(threshold_squares))
    return OrdinalModel(weights.astype(np.float32), thresholds)


def fit(docs: DataFrame, grades: DataFrame, n_grades: int, sample: int = SAMPLE_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text") -> OrdinalModel | None:
    """Fit on at most ``sample`` rated documents. ``grades`` has ``id_col`` and ``grade`` (0 is worst); rows without either are left out.

    Without a single rated document there is nothing to learn from, and no model.
    """
    rated = grades.select(F.col(id_col).alias("id"), F.col("grade").cast("int").alias("grade")).where("id is not null and grade is not null")
    rated = rated.orderBy(F.xxhash64("id"), "id", "grade").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(rated), "id")

    def run(batches):
        for batch in blocks(batches, "text", FEATURE_BLOCK_BYTES):
            yield pa.record_batch([batch.column("id").cast(pa.int64()), batch.column("grade"), lists(*_features(batch, "text"))], ["id", "grade", "features"])

    rows = texts.mapInArrow(run, "id long, grade int, features array<int>").toArrow().combine_chunks().sort_by([("id", "ascending"), ("grade", "ascending")])
    if not len(rows):
        return None
    features = rows.column("features").combine_chunks()
    sizes = features.value_lengths().to_numpy(zero_copy_only=False)
    return fit_ordinal(np.asarray(features.flatten()), np.append(0, np.cumsum(sizes)).astype(np.int64), rows.column("grade").to_numpy(), n_grades)


def grade(docs: DataFrame, model: OrdinalModel | None, text_col: str = "text") -> DataFrame:
    """Add a column ``quality`` to every document: the expected grade and the probability of the top grade.

    Every row is kept. A null or empty text has only the features of a text without words and gets their grade. An
    existing column ``quality`` is replaced. Without a model, both values are null.
    """
    return sheltered(docs, [text_col], "quality", lambda texts: _grade(texts, model, text_col))


def _grade(base: DataFrame, model: OrdinalModel | None, text_col: str) -> DataFrame:
    ungraded = base.withColumn("quality", F.struct(*(F.lit(None).cast("double").alias(c) for c in ("expected_grade", "p_top"))))
    if model is None:
        return ungraded
    schema, shared = ungraded.schema, base.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        weights, thresholds = shared.value.weights, shared.value.thresholds
        for batch in blocks(batches, text_col, FEATURE_BLOCK_BYTES):
            features, bounds = _features(batch, text_col)
            sums = np.append(0.0, np.cumsum(weights[features], dtype=np.float64))
            tails = _sigmoid((sums[bounds[1:]] - sums[bounds[:-1]])[:, None] - thresholds[None, :])
            yield batch.append_column("quality", pa.StructArray.from_arrays([pa.array(tails.sum(1)), pa.array(np.ascontiguousarray(tails[:, -1]))], ["expected_grade", "p_top"]))

    return base.mapInArrow(run, schema)


def usability_grades(labels: DataFrame) -> DataFrame:
    """Grades from two flags: 0 for toxic text, 1 for poor text, 2 for good text. Rows that miss a flag have no grade."""
    return labels.select("doc_id", F.expr("case when toxic = 1 then 0 when toxic = 0 then 1 + quality end").alias("grade"))
