"""Near-duplicate documents by MinHash bands, odd sketches and a check on full shingle sets.

A document is the set of its word shingles. Documents with equal sets are one node. MinHash values
in bands put similar nodes into common buckets; nodes that buckets connect, directly or over
others, form a neighbourhood, and two nodes that are similar enough are in the same neighbourhood
but for a chance of about one in a million. Within a neighbourhood, odd sketches (the MinHash
samples folded into a parity bitmap) give each pair's similarity from the population count of an
XOR. Pairs that may reach the threshold are confirmed on their full sets.

Neighbourhoods are worked off in blocks of bounded size, which return a few links that connect
their nodes rather than all pairs. Nothing is capped: a large neighbourhood is cut into blocks and
each pair of blocks is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.components import connected_components
from llm.shared_tables import SharedTables
from llm.word_hashes import distinct_per_row, mix, shingles, word_slices

BANDS, BAND_ROWS = 50, 6  # at similarity 0.8 all bands differ with probability (1 - 0.8**6)**50 = 3e-7
SAMPLES = BANDS * BAND_ROWS
SKETCH_WORDS = 16  # of 64 bits
ESTIMATE_MARGIN = 0.15  # more than five standard deviations of the estimate near 0.8
BLOCK_NODES = 1024

_STEPS = np.random.default_rng(11).integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNED = "row bigint, doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, sketch binary, text string"


def _samples(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash samples, one row of SAMPLES values for each non-empty set."""
    out = np.empty((SAMPLES, len(offsets) - 1), dtype=np.uint64)
    for k, step in enumerate(_STEPS):
        out[k] = np.minimum.reduceat(values * step, offsets[:-1])
    return mix(out).T


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    bits = mix(samples + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(64 * SKETCH_WORDS)
    sketches = np.zeros((len(samples), SKETCH_WORDS), dtype=np.uint64)
    rows = np.arange(len(samples))
    for k in range(SAMPLES):
        sketches[rows, bits[:, k] >> np.uint64(6)] ^= np.uint64(1) << (bits[:, k] & np.uint64(63))
    return sketches


def estimated_similarity(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarities estimated from odd sketches."""
    size = 64 * SKETCH_WORDS
    odd = np.bitwise_count(others ^ sketch).sum(axis=1)
    differing = -size / 2 * np.log(np.maximum(1 - 2 * odd / size, 1e-9))
    return 1 - differing / (2 * SAMPLES)


def _sign(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[tuple[int, int]] = set()
            for row, end, hashes, word_offsets in word_slices(batch["text"]):
                values, offsets = distinct_per_row(*shingles(hashes, word_offsets, words))
                counts = np.diff(offsets)
                full = np.flatnonzero(counts)
                sums = np.zeros((2, end - row), dtype=np.uint64)
                if len(full):
                    starts = np.append(offsets[:-1][full], len(values))
                    sums[0, full] = np.add.reduceat(mix(values + np.uint64(1)), starts[:-1])
                    sums[1, full] = np.add.reduceat(mix(values ^ np.uint64(0xABCDEF)), starts[:-1])
                new = np.zeros(end - row, dtype=bool)
                for at in full:
                    key = (int(sums[0, at]), int(sums[1, at]))
                    new[at] = key not in seen
                    seen.add(key)
                bands, sketches, at = [None] * (end - row), [None] * (end - row), np.flatnonzero(new)
                if len(at):
                    values = values[np.repeat(new, counts)]
                    samples = _samples(values, np.concatenate(([0], np.cumsum(counts[at]))))
                    buckets = np.zeros((len(at), BANDS), dtype=np.uint64)
                    for k in range(BAND_ROWS):
                        buckets = mix(buckets * np.uint64(31) + samples[:, k::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
                    for place, band, sketch in zip(at, buckets.view(np.int64), _odd_sketches(samples)):
                        bands[place], sketches[place] = band, sketch.tobytes()
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["doc_id"], pa.array(counts), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
                     pa.array(np.where(new, part["text"].to_numpy(zero_copy_only=False), None), pa.string())],
                    names=["row", "doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch", "text"])

    return sign


def _connect(values: np.ndarray, offsets: np.ndarray, sketches: np.ndarray, threshold: float) -> np.ndarray:
    """For each set the first set that a chain of confirmed links leads to."""
    _, places = np.unique(values, return_inverse=True)
    sizes, marked = np.diff(offsets), np.zeros(int(places.max()) + 1, dtype=np.int64)
    root, waiting = np.full(len(sizes), -1), np.arange(len(sizes))
    percent = round(threshold * 100)
    while len(waiting):
        first, waiting = waiting[0], waiting[1:]
        root[first], edge = first, [first]
        while edge and len(waiting):
            at = edge.pop()
            likely = estimated_similarity(sketches[at], sketches[waiting]) >= threshold - ESTIMATE_MARGIN
            likely &= 100 * np.minimum(sizes[waiting], sizes[at]) >= percent * np.maximum(sizes[waiting], sizes[at])
            others = waiting[likely]
            if not len(others):
                continue
            own = places[offsets[at]:offsets[at + 1]]
            marked[own] = 1
            lengths = sizes[others]
            firsts = np.concatenate(([0], np.cumsum(lengths)))
            taken = np.repeat(offsets[:-1][others] - firsts[:-1], lengths) + np.arange(firsts[-1])
            common = np.add.reduceat(marked[places[taken]], firsts[:-1])
            marked[own] = 0
            linked = others[100 * common >= percent * (lengths + sizes[at] - common)]
            root[linked] = first
            edge.extend(linked)
            waiting = waiting[root[waiting] < 0]
    return root


def _link_block(words: int, threshold: float):
    def link(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        texts = block["text"].combine_chunks() if block["text"].num_chunks != 1 else block["text"].chunk(0)
        parts = [distinct_per_row(*shingles(hashes, offsets, words)) for _, _, hashes, offsets in word_slices(texts)]
        values = np.concatenate([v for v, _ in parts])
        sizes = np.concatenate([np.diff(o) for _, o in parts])
        firsts = np.concatenate(([0], np.cumsum(sizes)))
        sketches = np.frombuffer(b"".join(block["sketch"].to_pylist()), dtype=np.uint64).reshape(-1, SKETCH_WORDS)
        nodes, near = block["node"].to_numpy(), block["near"].to_numpy()
        order = np.argsort(near, kind="stable")
        a, b = [], []
        for members in np.split(order, np.flatnonzero(np.diff(near[order])) + 1):
            own = np.concatenate([values[firsts[m]:firsts[m + 1]] for m in members])
            root = _connect(own, np.concatenate(([0], np.cumsum(sizes[members]))), sketches[members], threshold)
            a.append(nodes[members])
            b.append(nodes[members[root]])
        a, b = np.concatenate(a), np.concatenate(b)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return link


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: doc_id, n_shingles (size of the set of different shingles),
    component_id (smallest doc_id that links lead to) and kept (doc_id is component_id). Words are
    split at ASCII white space with A-Z lower-cased; a text with fewer than ``words`` words is one
    shingle. Texts without words, and null texts, have no shingles and are linked with nothing.
    A null doc_id never becomes a component_id while another id is there.
    """
    rows = _classes(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row")), words, threshold, SharedTables(docs.sparkSession))
    least = rows.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return (rows.join(least, "class")
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def keep_one_of_similar(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document, with all its columns, of each group of near duplicates: the one with the smallest doc_id, null last.

    Texts without words are in no group and stay.
    """
    tables, working = SharedTables(docs.sparkSession), SharedTables(docs.sparkSession)
    numbered, _ = tables.write(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("_row")))
    kept, _ = tables.write(
        _classes(numbered.select("document.doc_id", "document.text", "_row"), words, threshold, working).groupBy("class")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select(F.col("first.row").alias("_row")))
    working.clear()  # signatures and texts of the comparison, before the documents are shuffled
    # Row numbers take far less room in files than in memory, so their file size is no bound for a broadcast.
    return numbered.join(kept.hint("merge"), "_row", "left_semi").select("document.*")


def _classes(docs: DataFrame, words: int, threshold: float, tables: SharedTables) -> DataFrame:
    """(class, row, doc_id, n_shingles) of documents numbered by ``_row``; the result reads ``tables``."""
    texts = docs.select(F.col("_row").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    signed, _ = tables.write(texts.mapInArrow(_sign(words), _SIGNED))

    # One node for each different set: the first row that has it.
    sets = (signed.where("bands is not null").groupBy("set_a", "set_b").agg(F.min("row").alias("node")))
    sets, _ = tables.write(sets)
    buckets = (signed.where("bands is not null").select("row", "bands").join(sets.select("node"), F.col("row") == F.col("node"))
               .select("node", F.explode("bands").alias("bucket")))
    buckets, bucket_path = tables.write(buckets)
    first = buckets.groupBy("bucket").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket", "first")
    near = connected_components(buckets.join(first, "bucket").where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")))
    tables.remove(bucket_path)

    links = connected_components(_confirmed_links(signed, near, words, threshold))
    classes = sets.join(links, "node", "left").select("set_a", "set_b", F.coalesce("root", "node").alias("class"))
    return (signed.select("row", "doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
            .withColumn("class", F.coalesce("class", -1 - F.col("row"))))


def _confirmed_links(signed: DataFrame, near: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links (a, b) that connect what belongs together in each neighbourhood (node, root)."""
    sizes = near.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    total = sizes.where(F.col("size") <= BLOCK_NODES).agg(F.sum("size")).first()[0] or 0
    parts = F.ceil(F.col("size") / BLOCK_NODES)
    part = F.pmod(F.xxhash64("node"), parts)
    # Small neighbourhoods share blocks; a large one has a block for each pair of its parts.
    placed = (near.join(sizes, "root").withColumns({"part": part, "other": F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))})
              .select("node", F.col("root").alias("near"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                      F.when(F.col("size") <= BLOCK_NODES, F.pmod(F.xxhash64("root"), F.lit(total // BLOCK_NODES + 1)))
                      .otherwise(-1 - F.col("root")).alias("block")))
    full = signed.select(F.col("row").alias("node"), "sketch", "text")
    return (placed.join(full, "node").groupBy("block", "low", "high")
            .applyInArrow(_link_block(words, threshold), "a bigint, b bigint"))
