"""Quality grades of texts by ordinal regression on hashed words.

All grades share one set of weights, over hashed words and hashed word shapes;
ordered thresholds between the grades turn a text's score into the chance of
each grade (a cumulative-link model with the logistic link).  The expected
grade ranks texts; the chance of reaching a grade selects them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_texts
from .words import EXACT, Words, mix, split_words

#: Weights for words and for shapes, and labelled texts of each grade that a model is fitted on, at most.
WORDS, SHAPES, SAMPLE = 1 << 14, 1 << 12, 2000


def _kinds() -> np.ndarray:
    """Kind of each byte: mark, digit, capital, small letter, beyond ASCII."""
    kind = np.zeros(256, np.int64)
    kind[48:58], kind[65:91], kind[97:123], kind[128:] = 1, 2, 3, 4
    return kind


_KIND = _kinds()


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two feature numbers for each word: its hash, and its first, second and last kind of byte, length and whether it repeats."""
    start, end, data = words.start, words.end, words.data
    kind = _KIND[data] if len(data) else _KIND[:0]
    repeats = np.zeros(len(start), bool)
    repeats[1:] = words.hash[1:] == words.hash[:-1]
    length = np.minimum(end - start, 15)
    shape = (((kind[start] * 5 + kind[np.minimum(start + 1, end - 1)]) * 5 + kind[end - 1]) * 16 + length) * 2 + repeats
    return (words.hash % np.uint64(WORDS)).astype(np.int64), WORDS + (mix(shape.astype(np.uint64)) % np.uint64(SHAPES)).astype(np.int64)


def _scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """Mean weight of the features of each row; 0 for rows without words."""
    named, shaped = _features(words)
    total = np.concatenate([[0.0], np.cumsum(weights[named] + weights[shaped])])
    count = np.diff(words.first)
    return (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(count, 1)


def _sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


def train(texts: pa.Array, grades: np.ndarray, levels: int, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights, and thresholds in ascending order, that make the grades most likely."""
    rows, columns, parts = [], [], []
    for words in split_words(texts, EXACT):
        row = np.repeat(np.arange(len(words)) + words.row, np.diff(words.first))
        for feature in _features(words):
            pair, count = np.unique(row * (WORDS + SHAPES) + feature, return_counts=True)
            rows.append(pair // (WORDS + SHAPES))
            columns.append(pair % (WORDS + SHAPES))
            parts.append(count)
    row, column, part = np.concatenate(rows), np.concatenate(columns), np.concatenate(parts).astype(np.float64)
    part /= np.maximum(np.bincount(row, part, len(grades)) / 2, 1)[row]
    weights, gaps = np.zeros(WORDS + SHAPES), np.concatenate([[-(levels - 2) / 2], np.zeros(levels - 2)])
    mean, square = [np.zeros_like(weights), np.zeros_like(gaps)], [np.zeros_like(weights), np.zeros_like(gaps)]
    balance = 1 / np.bincount(grades, minlength=levels).clip(1)[grades] / len(np.unique(grades))
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        score = np.bincount(row, weights[column] * part, len(grades))
        below = _sigmoid(np.concatenate([[-np.inf], thresholds, [np.inf]])[None, :] - score[:, None])
        slope = below * (1 - below)
        each = np.arange(len(grades))
        chance = np.maximum(below[each, grades + 1] - below[each, grades], 1e-9)
        upper, lower = balance * slope[each, grades + 1] / chance, balance * slope[each, grades] / chance
        at = np.bincount(grades + 1, -upper, levels + 1)[1:-1] + np.bincount(grades, lower, levels + 1)[1:levels]
        tail = np.cumsum(at[::-1])[::-1]
        slopes = [np.bincount(column, ((upper - lower)[row]) * part, WORDS + SHAPES) + 1e-6 * weights,
                  np.concatenate([tail[:1], tail[1:] * np.exp(gaps[1:])])]
        for i, x in enumerate((weights, gaps)):
            mean[i] += 0.1 * (slopes[i] - mean[i])
            square[i] += 0.01 * (slopes[i] ** 2 - square[i])
            x -= 0.1 * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-8)
    return weights, np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))


def fit(docs: DataFrame, ratings: DataFrame, levels: int, sample: int = SAMPLE) -> bytes:
    """Fit on at most ``sample`` documents of each grade in ``ratings`` (``doc_id, grade`` from 0 to ``levels - 1``).

    The sample is the same in every run.  Documents without a grade are left out.
    """
    known = ratings.where("grade is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("grade").cast("int").alias("grade"))
    chosen = known.where("grade = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    for grade in range(1, levels):
        chosen = chosen.union(known.where(F.col("grade") == grade).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toArrow()
    if not len(rows):
        return pickle.dumps((np.zeros(WORDS + SHAPES), np.arange(levels - 1) - (levels - 2) / 2))
    column = pa.concat_arrays(rows.column("text").cast(pa.large_string()).chunks)
    return pickle.dumps(train(column, rows.column("grade").to_numpy().astype(np.int64), levels))


def graded(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, expected_grade, reaches`` for every document; ``reaches[g - 1]`` is the chance of grade ``g`` or higher.

    ``docs`` has ``doc_id`` (not null) and ``text``.  Texts without words, null included, have no sign of
    quality and get expected grade 0 and no chance of a higher one.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = pickle.loads(known.value)
        for batch in batches:
            for words in split_words(batch.column("text"), EXACT):
                reach = _sigmoid(_scores(words, weights)[:, None] - thresholds[None, :]) * (np.diff(words.first) > 0)[:, None]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(words.row, len(words)), pa.array(reach.sum(axis=1)), pa.array(list(reach), pa.list_(pa.float64()))],
                    ["doc_id", "expected_grade", "reaches"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(docs, run, "doc_id long, expected_grade double, reaches array<double>")
