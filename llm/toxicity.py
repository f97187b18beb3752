"""Toxicity scores by logistic regression, learned with FTRL-proximal.

A document's features are the hashes of its words, of their stems (the first bytes of a word, so
that other endings of a learned word count too), of word pairs and of skip-grams (pairs with one
or two words between), each counted once. FTRL-proximal gives every coordinate its own learning rate
and sets most weights to exactly zero, so what travels to the executors is a short list of weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.word_hashes import find_words, hash_spans, mix, text_slices

FEATURE_BITS = 20
STEM_BYTES = (4, 5, 6)
SKIPS = (1, 2, 3)  # distance to the second word of a pair; 1 is a plain word pair
MAX_TRAINING_ROWS = 12_000
EPOCHS = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 0.1

_MASK = np.uint64((1 << FEATURE_BITS) - 1)
_CONSTANT = 0


def _features(texts: pa.Array) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Yield (first row, end row, [(rows, feature indices) of each kind of feature])."""
    for row, end, content, offsets in text_slices(texts):
        starts, ends, words = find_words(content, offsets)
        hashes, *stems = hash_spans(content, starts, ends, *(np.minimum(ends, starts + n) for n in STEM_BYTES))
        rows = np.repeat(np.arange(end - row), np.diff(words))
        kinds = [(rows, hashes), *((rows, stem + np.uint64(n)) for n, stem in zip(STEM_BYTES, stems))]
        for skip in SKIPS:
            inside = rows[skip:] == rows[:-skip]
            kinds.append((rows[skip:][inside], mix(hashes[:-skip][inside] * np.uint64(2 * skip + 1) + hashes[skip:][inside])))
        yield row, end, [(rows, (values & _MASK).astype(np.int64)) for rows, values in kinds]


class FtrlProximal:
    """Per-coordinate FTRL-proximal state for features that a text holds or lacks."""

    def __init__(self):
        self.z = np.zeros(1 << FEATURE_BITS)
        self.n = np.zeros(1 << FEATURE_BITS)

    def weights(self, features: np.ndarray) -> np.ndarray:
        z, n = self.z[features], self.n[features]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def learn(self, features: np.ndarray, label: int) -> None:
        weights = self.weights(features)
        gradient = _probability(weights.sum()) - label
        n = self.n[features]
        rate_change = (np.sqrt(n + gradient**2) - np.sqrt(n)) / ALPHA
        self.z[features] += gradient - rate_change * weights
        self.n[features] = n + gradient**2


def _probability(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def _learn_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        labels = batch["label"].to_numpy()
        for row, end, kinds in _features(batch["text"]):
            rows, features = map(np.concatenate, zip(*kinds))
            order = np.argsort(rows, kind="stable")
            parts = np.split(features[order], np.searchsorted(rows[order], np.arange(1, end - row)))
            examples += [(np.unique(np.append(p, _CONSTANT)).astype(np.int32), y) for p, y in zip(parts, labels[row:end])]
    model = FtrlProximal()
    for _ in range(EPOCHS):
        for features, label in examples:
            model.learn(features, label)
    weights = model.weights(np.arange(1 << FEATURE_BITS))
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["feature", "weight"])


def learn_toxicity(examples: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Learn from (text, label) rows; returns the features with a weight and their weights.

    At most ``max_rows`` rows are used, chosen by a hash of the text, so a rerun chooses the same.
    Rows without a label are left out; without any rows every text scores 0.5.
    """
    sample = (examples.where(F.col("label").isNotNull())
              .select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("text"), "label").limit(max_rows))
    learned = sample.coalesce(1).mapInArrow(_learn_weights, "feature bigint, weight double").toPandas()
    return learned["feature"].to_numpy(np.int64), learned["weight"].to_numpy(np.float64)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to documents, keeping their columns.

    Whole texts are scored, null ones as empty; a column named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FEATURE_BITS)
        table[shared.value[0]] = shared.value[1]
        for batch in batches:
            totals = np.full(len(batch), table[_CONSTANT])
            for row, end, kinds in _features(batch["text"].cast(pa.string())):
                hits = []
                for rows, features in kinds:
                    found = table[features] != 0
                    hits.append(rows[found] << FEATURE_BITS | features[found])
                once = np.unique(np.concatenate(hits))
                once = once[(once & int(_MASK)) != _CONSTANT]
                totals[row:end] += np.bincount(once >> FEATURE_BITS, table[once & int(_MASK)], end - row)
            yield batch.append_column("score", pa.array(_probability(totals)))

    docs = docs.drop("score")
    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
