"""Quality scores by a vote of the most similar labelled documents.

A document is a vector of term weights: its bytes, its words and the shapes of its words, each
hashed into a fixed number of terms. A truncated singular value decomposition of the labelled
documents turns these into short latent-semantic vectors. Every document is compared with all
labelled vectors in blocks, and the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.word_hashes import find_words, hash_spans, mix, text_slices

BYTE_TERMS, WORD_TERMS, SHAPE_TERMS = 256, 1024, 512
TERMS = BYTE_TERMS + WORD_TERMS + SHAPE_TERMS
DIMENSIONS = 48
NEIGHBOURS = 25
MAX_LABELLED_ROWS = 6_000
BLOCK_ROWS = 512

_KIND = np.full(256, 1)  # of a byte: 0 letter, 1 other sign, 2 digit, 3 upper-case letter
_KIND[97:123] = _KIND[128:] = 0
_KIND[48:58] = 2
_KIND[65:91] = 3


def _term_weights(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (first row, end row, term weights as a matrix with unit rows)."""
    for first, last, content, offsets in text_slices(texts):
        starts, ends, words = find_words(content, offsets)
        hashes = hash_spans(content, starts, ends)[0]
        for row in range(0, last - first, BLOCK_ROWS):
            end = min(row + BLOCK_ROWS, last - first)
            part = slice(words[row], words[end])
            signs = content[offsets[row]:offsets[end]]
            sign_rows = np.repeat(np.arange(end - row), np.diff(offsets[row:end + 1]))
            word_rows = np.repeat(np.arange(end - row), np.diff(words[row:end + 1]))
            word, start, stop = hashes[part], starts[part], ends[part]
            again = np.zeros(len(word), dtype=np.uint64)
            again[1:] = (word[1:] == word[:-1]) & (word_rows[1:] == word_rows[:-1])
            middle = (start + stop) // 2
            shape = np.zeros(len(word), dtype=np.uint64)
            for value in (_KIND[content[start]], _KIND[content[middle]], content[stop - 1], np.minimum(stop - start, 4), again):
                shape = shape * np.uint64(257) + value.astype(np.uint64)
            terms = np.zeros((end - row, TERMS), dtype=np.float32)
            for at, size, rows, values in (
                    (0, BYTE_TERMS, sign_rows, signs.astype(np.int64)),
                    (BYTE_TERMS, WORD_TERMS, word_rows, (word % np.uint64(WORD_TERMS)).astype(np.int64)),
                    (BYTE_TERMS + WORD_TERMS, SHAPE_TERMS, word_rows, (mix(shape) % np.uint64(SHAPE_TERMS)).astype(np.int64))):
                counts = np.bincount(rows * size + values, minlength=(end - row) * size).reshape(-1, size)
                share = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
                terms[:, at:at + size] = share
            yield first + row, first + end, terms / np.sqrt(3)


def _unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _learn_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights, labels = [], []
    for batch in batches:
        labels.append(batch["label"].to_numpy())
        weights += [terms for _, _, terms in _term_weights(batch["text"])]
    weights, labels = np.concatenate(weights), np.concatenate(labels)
    mean = weights.mean(axis=0)
    centred = weights - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, -DIMENSIONS:].astype(np.float32)
    vectors = _unit_rows(centred @ axes)
    rows = [("mean", mean, 0.0), *(("axis", axis, 0.0) for axis in axes.T), *(("example", v, float(y)) for v, y in zip(vectors, labels))]
    yield pa.RecordBatch.from_pydict({"kind": [r[0] for r in rows], "vector": [r[1] for r in rows], "label": [r[2] for r in rows]},
                                     schema=pa.schema([("kind", pa.string()), ("vector", pa.list_(pa.float32())), ("label", pa.float64())]))


def learn_quality(examples: DataFrame, max_rows: int = MAX_LABELLED_ROWS) -> dict[str, np.ndarray] | None:
    """Learn latent-semantic vectors from (text, label) rows; None if there are no labelled rows.

    At most ``max_rows`` rows are used, chosen by a hash of the text, so a rerun chooses the same.
    """
    sample = (examples.where(F.col("label").isNotNull())
              .select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("text"), "label").limit(max_rows).coalesce(1))
    if sample.isEmpty():
        return None
    rows = sample.mapInArrow(_learn_vectors, "kind string, vector array<float>, label double").toArrow()
    kinds = np.array(rows["kind"].to_pylist())
    vectors = rows["vector"].combine_chunks()
    pick = lambda kind: np.stack(vectors.filter(pa.array(kinds == kind)).to_numpy(zero_copy_only=False))
    return {"mean": pick("mean")[0], "axes": pick("axis").T.copy(), "examples": pick("example"),
            "labels": rows["label"].to_numpy()[kinds == "example"]}


def score_quality(docs: DataFrame, model: dict[str, np.ndarray] | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely good) to documents, keeping their columns.

    Whole texts are scored, null ones as empty; a column named score is replaced. Without a model
    every text scores 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = np.full(len(batch), 0.5)
            if model:
                nearest = min(NEIGHBOURS, len(model["labels"]))
                for row, end, terms in _term_weights(batch["text"].cast(pa.string())):
                    vectors = _unit_rows((terms - model["mean"]) @ model["axes"])
                    likeness = vectors @ model["examples"].T
                    best = np.argpartition(likeness, -nearest, axis=1)[:, -nearest:]
                    votes = np.maximum(np.take_along_axis(likeness, best, axis=1), 1e-6) ** 4
                    scores[row:end] = (votes * model["labels"][best]).sum(axis=1) / votes.sum(axis=1)
            yield batch.append_column("score", pa.array(np.clip(scores, 0, 1)))

    docs = docs.drop("score")
    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
