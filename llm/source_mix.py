"""A training mix that takes from every source the share its weight asks for.

The words of each source, document after document, are packed into blocks of fixed length. The
mix is a sequence of slots in output shards. For each shard a multinomial draw says how many slots
each source fills; the probabilities follow what each source still has to give, so that all shards
together give each source exactly its target. A source's n-th slot is mapped to one of its blocks
by a pseudorandom permutation of the block numbers, a new one for each pass over the source, and
slots and blocks meet in a join by block number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.shared_tables import SharedTables
from llm.word_hashes import count_words, find_words, text_slices

BLOCK_WORDS = 64
SHARD_SLOTS = 8192
ORDER_BUCKETS = 1024
MAX_SOURCES = 10_000


@dataclass(frozen=True)
class MixPlan:
    """How much the mix takes: weights repeat over the sources in code-point order, null last."""

    weights: tuple[float, ...] = (3, 1, 2)
    share: float = 1.5  # words of the mix for each word of the input
    max_passes: float = 2.0  # no source gives more than this times its size
    seed: int = 1


def source_targets(sizes: np.ndarray, plan: MixPlan) -> np.ndarray:
    """Words to take from each source: by weight, stopped at ``max_passes`` sizes, the excess shared again."""
    weights = np.resize(np.array(plan.weights, dtype=float), len(sizes))
    limits, targets = sizes * plan.max_passes, np.zeros(len(sizes))
    total, open_ = min(plan.share * sizes.sum(), limits.sum()), np.ones(len(sizes), dtype=bool)
    while open_.any():
        rest = total - limits[~open_].sum()
        targets[open_] = rest * weights[open_] / weights[open_].sum()
        above = open_ & (targets > limits)
        if not above.any():
            break
        targets[above] = limits[above]
        open_ &= ~above
    return targets


def _permutation(blocks: int, passed: int, source: int, seed: int) -> tuple[int, int]:
    """Step and start of the permutation n -> (step * n + start) mod blocks of one pass over a source."""
    draws = np.random.default_rng([seed, source, passed])
    step = int(draws.integers(1, min(blocks, 2**26) + 1))
    while math.gcd(step, blocks) != 1:
        step = step % min(blocks, 2**26) + 1
    return step, int(draws.integers(blocks))


def _source_passes(size: int, target: float, source: int, plan: MixPlan) -> list[dict]:
    """The passes over one source: slots of each, its permutation, and the words its last slot takes."""
    blocks, words, passes = -(-size // BLOCK_WORDS), round(target), []
    while words > 0:
        step, start = _permutation(blocks, len(passes), source, plan.seed)
        if words >= size:
            slots, last = blocks, BLOCK_WORDS
        else:
            short_at = (blocks - 1 - start) * pow(step, -1, blocks) % blocks if blocks > 1 else 0
            slots = -(-words // BLOCK_WORDS)
            if short_at < slots:  # the source's last block is shorter than the others
                missing = words + blocks * BLOCK_WORDS - size
                slots = min(-(-missing // BLOCK_WORDS), blocks)
                last = missing - (slots - 1) * BLOCK_WORDS if short_at < slots - 1 else words - (slots - 1) * BLOCK_WORDS
            else:
                last = words - (slots - 1) * BLOCK_WORDS
        passes.append({"passed": len(passes), "blocks": blocks, "step": step, "start": start, "slots": slots, "last_words": last})
        words -= size
    return passes


def _draw_shards(slots: np.ndarray, seed: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard's number and the slots that each source fills in it."""
    draws, left, shard = np.random.default_rng(seed), slots.copy(), 0
    while left.any():
        counts = np.zeros(len(slots), dtype=np.int64)
        want = min(SHARD_SLOTS, int(left.sum()))
        while (more := want - counts.sum()) > 0:
            rest = left - counts
            counts += np.minimum(draws.multinomial(more, rest / rest.sum()), rest)
        yield shard, counts
        left -= counts
        shard += 1


def _with_sizes(docs: DataFrame) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("_words", pa.array(count_words(batch["text"].cast(pa.string()))))

    schema = T.StructType([*docs.schema.fields, T.StructField("_words", T.LongType())])
    return docs.mapInArrow(add, schema).withColumn("_row", F.monotonically_increasing_id())


def _positions(sized: DataFrame) -> DataFrame:
    """(_row, source, _words, first): where each document's words begin among its source's words.

    Documents follow each other by a hash of doc_id and size. A source is cut into buckets, whose
    totals are summed first, so no task holds a whole source.
    """
    rows = sized.select("_row", "doc_id", "source", "_words",
                        F.pmod(F.xxhash64("doc_id", "_words"), F.lit(ORDER_BUCKETS)).alias("bucket")).where("_words > 0")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("source", "bucket").agg(F.sum("_words").alias("words"))
              .select(F.col("source").alias("s"), F.col("bucket").alias("b"),
                      F.coalesce(F.sum("words").over(before), F.lit(0)).alias("bucket_first")))
    within = (Window.partitionBy("source", "bucket").orderBy("doc_id", "_words", "_row")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("ahead", F.coalesce(F.sum("_words").over(within), F.lit(0)))
            .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
            .select("_row", "source", "_words", (F.col("bucket_first") + F.col("ahead")).alias("first")))


def _source_table(sized: DataFrame, plan: MixPlan) -> pd.DataFrame:
    """One row per source, in code-point order, null last: its size and target."""
    found = sized.groupBy("source").agg(F.sum("_words").alias("source_size")).limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"a mix is planned for {MAX_SOURCES} sources at most")
    found.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = np.array([row["source_size"] or 0 for row in found], dtype=np.int64)
    return pd.DataFrame({"source": pd.Series([row["source"] for row in found], dtype=object), "source_no": np.arange(len(found)),
                         "source_size": sizes, "target": source_targets(sizes, plan)})


def _drawn_blocks(spark, sources: pd.DataFrame, plan: MixPlan) -> DataFrame:
    """(source_no, block, passed, take, shard): the block that fills each slot and how many of its words count."""
    passes = [{"source_no": row.source_no, **p} for row in sources.itertuples()
              for p in _source_passes(row.source_size, row.target, row.source_no, plan)]
    slots = np.bincount([p["source_no"] for p in passes], [p["slots"] for p in passes], len(sources)).astype(np.int64)
    taken, runs = np.zeros(len(sources), dtype=np.int64), []
    for shard, counts in _draw_shards(slots, plan.seed):
        runs += [(shard, int(s), int(taken[s]), int(taken[s] + counts[s])) for s in np.flatnonzero(counts)]
        taken += counts
    before = 0
    for at, p in enumerate(passes):
        before = before + passes[at - 1]["slots"] if at and passes[at - 1]["source_no"] == p["source_no"] else 0
        p["slots_before"] = before
    shards = spark.createDataFrame(runs, "shard long, source_no long, from_slot long, to_slot long")
    numbered = shards.select("shard", "source_no", F.explode(F.sequence("from_slot", F.col("to_slot") - 1)).alias("slot"))
    passes = spark.createDataFrame([tuple(int(p[k]) for k in ("source_no", "passed", "blocks", "step", "start", "slots", "last_words", "slots_before")) for p in passes],
                                   "source_no long, passed long, blocks long, step long, start long, slots long, last_words long, slots_before long")
    slot = F.col("slot") - F.col("slots_before")
    return (numbered.join(F.broadcast(passes), "source_no").where((slot >= 0) & (slot < F.col("slots")))
            .select("source_no", ((slot * F.col("step") + F.col("start")) % F.col("blocks")).alias("block"), "passed", "shard",
                    F.when(slot == F.col("slots") - 1, F.col("last_words")).otherwise(BLOCK_WORDS).alias("take")))


def _taken_spans(sized: DataFrame, sources: DataFrame, drawn: DataFrame) -> DataFrame:
    """(_row, passed, from_word, to_word): the part of each document that each drawn block takes."""
    pieces = (_positions(sized).join(F.broadcast(sources.select(F.col("source").alias("s"), "source_no")), F.col("source").eqNullSafe(F.col("s")))
              .select("_row", "source_no", "first", "_words", F.explode(F.sequence(
                  F.floor(F.col("first") / BLOCK_WORDS), F.floor((F.col("first") + F.col("_words") - 1) / BLOCK_WORDS))).alias("block")))
    start = F.col("block") * BLOCK_WORDS - F.col("first")
    return (pieces.join(drawn, ["source_no", "block"])
            .select("_row", "passed", F.greatest(start, F.lit(0)).alias("from_word"),
                    F.least(start + F.col("take"), F.col("_words")).alias("to_word"))
            .where("from_word < to_word"))


def _plan_mix(docs: DataFrame, plan: MixPlan, columns: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    spark = docs.sparkSession
    sized, _ = SharedTables(spark).write(_with_sizes(docs).select(*columns, "_words", "_row"))
    table = _source_table(sized, plan)
    sources = spark.createDataFrame([(r.source, int(r.source_no), int(r.source_size), float(r.target)) for r in table.itertuples()],
                                    "source string, source_no long, source_size long, target double")
    return sized, sources, _taken_spans(sized, sources, _drawn_blocks(spark, table, plan))


def mixed_word_counts(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """Words that the mix takes of every document.

    Returns one row per input row: doc_id, size (words), source_size, target (of its source) and
    taken (repeats counted, at most ``max_passes`` times the size, rounded up to whole passes).
    Null and empty texts have size 0 and give nothing; a null source is a source like any other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    sized, sources, spans = _plan_mix(docs, plan, ["doc_id", "source"])
    taken = spans.groupBy("_row").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return (sized.join(taken, "_row", "left")
            .join(F.broadcast(sources.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", F.col("_words").alias("size"), "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def _continuous(spans: list[dict]) -> Iterator[tuple[int, int]]:
    """First and end words of the parts that spans cover without a gap."""
    begin = end = None
    for span in sorted(spans, key=lambda s: s["from_word"]):
        if span["from_word"] != end:
            if end is not None:
                yield begin, end
            begin = span["from_word"]
        end = span["to_word"]
    yield begin, end


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each continuous part of a text."""
    for batch in batches:
        spans = batch["spans"].to_pylist()
        for row, end, content, offsets in text_slices(batch["text"]):
            starts, ends, words = find_words(content, offsets)
            data, texts, rows = content.tobytes(), [], []
            for k in range(end - row):
                for from_word, to_word in _continuous(spans[row + k]):
                    first, last = words[k] + from_word, words[k] + to_word
                    begin = offsets[k] if from_word == 0 else starts[first]
                    texts.append(data[begin:offsets[k + 1] if last == words[k + 1] else ends[last - 1]].decode("utf-8"))
                    rows.append(row + k)
            yield pa.RecordBatch.from_arrays([batch["document"].take(pa.array(rows, pa.int64())), pa.array(texts, pa.string())], names=["document", "text"])


def mixed_documents(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix as documents: for each document and pass, a row for every continuous part that the pass takes of it.

    All columns of the input are kept, whatever their names; a document that is taken whole keeps its
    text as it is, and n_chars, if there is one, is that of the new text. Parts that did not follow
    each other are never joined. Documents without words are left out.
    """
    packed = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("document"), "doc_id",
                         F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    sized, _, spans = _plan_mix(packed, plan, packed.columns)
    passes = spans.groupBy("_row", "passed").agg(F.collect_list(F.struct("from_word", "to_word")).alias("spans"))
    chosen = sized.join(passes, "_row").select("document", "text", "spans")
    mixed = chosen.mapInArrow(_cut_texts, chosen.drop("spans").schema)
    made = {"text": F.col("text"), "n_chars": F.length("text")}
    return mixed.select(*[(made[field.name].cast(field.dataType) if field.name in made else F.col("document").getField(field.name))
                          .alias(field.name) for field in docs.schema.fields])
