"""Phrase collocations by set-oriented mining of sorted occurrence relations (SETM).

The relation of length k says which phrase of k words stands at which position. A phrase is known
by a number. Every length goes through the same steps:

1. Count every phrase of the relation in its language and drop the occurrences of the rare ones
   (a semi-join with the frequent phrases).
2. Merge-join what is left with itself at adjacent positions of the same piece of text: a phrase of
   k words and the one that begins a word later make a phrase of k + 1 words.

Relations are stored as tables. One row holds the occurrences of a run of documents of one
language, sorted by position, and pieces of text lie at least one position apart. So the merge
join needs no shuffle, and only the different phrases of such a block, with their counts, are
shuffled: a phrase that makes up a third of the corpus is one row for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.byte_tokens import Numbering
from llm.shared_tables import SharedTables

BLOCK_BYTES = 16_000_000
SHARES = 64
_MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
_GAP, _NOTHING = b"\n", b""
# phrases: for every position the phrase that begins there, as its place in the lists that follow, or
# a negative number. A binary holds 32-bit (phrases) or 64-bit integers (lefts, rights, counts), which
# Spark moves without looking at each of them.
_WORDS = "block bigint, lang string, phrases binary, words array<string>, counts binary"
_PHRASES = "block bigint, phrases binary, lefts binary, rights binary, counts binary"


class _Block:
    """Words of consecutive documents of one language, by position."""

    def __init__(self, lang: str):
        self.lang, self.positions = lang, 0
        self.numbers = Numbering({_GAP: 0, _NOTHING: 1})
        self.words: list[np.ndarray] = []

    def add(self, text: str) -> int:
        """Add a document and return its size in bytes."""
        content = text.encode("utf-8").lower().translate(_MARKS).replace(b"\n", b" \n ")
        found = np.fromiter(map(self.numbers.__getitem__, content.split(b" ")), np.int32)
        self.words.append(np.append(found[found != 1], np.int32(0)) - np.int32(2))  # the next document is another piece
        self.positions += len(self.words[-1])
        return len(content)

    def row(self, block: int) -> pa.RecordBatch:
        words = np.concatenate(self.words)
        texts = pa.array(list(self.numbers)[2:], pa.binary()).cast(pa.string())
        counts = np.bincount(words[words >= 0], minlength=len(texts))
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([self.lang]), pa.array([words.tobytes()]), pa.ListArray.from_arrays([0, len(texts)], texts),
             pa.array([counts.astype(np.int64).tobytes()])], names=["block", "lang", "phrases", "words", "counts"])


def _word_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The relation of single words. Block numbers leave room for a number for each phrase of a block."""
    number, blocks = TaskContext.get().partitionId() << 40, {}

    def finished(lang: str) -> pa.RecordBatch:
        nonlocal number
        block = blocks.pop(lang)
        number += block.positions
        return block.row(number - block.positions)

    held = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            if lang not in blocks:
                blocks[lang] = _Block(lang)
            held += blocks[lang].add(text.as_py())
            if held >= BLOCK_BYTES:
                yield from map(finished, list(blocks))
                held = 0
    yield from map(finished, list(blocks))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [int(np.frombuffer(counts.as_buffer(), np.int64).sum()) for counts in batch["counts"]]
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(sizes, pa.int64())], names=["lang", "n"])


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge-join of each block's frequent phrases with those that begin one position later."""
    for batch in batches:
        for at in range(len(batch)):
            phrases = np.maximum(np.frombuffer(batch["phrases"][at].as_buffer(), np.int32), -1)
            frequent, ids = (batch[name][at].values.to_numpy() for name in ("frequent", "ids"))
            numbers = np.full(int(phrases.max()) + 2, -1, dtype=np.int64)  # the last one stands for "no phrase here"
            numbers[frequent] = np.arange(len(frequent))
            kept = numbers[phrases]
            joined = np.flatnonzero((kept[:-1] >= 0) & (kept[1:] >= 0))
            pairs, found, counts = np.unique(kept[joined] * len(frequent) + kept[joined + 1], return_inverse=True, return_counts=True)
            if len(pairs):
                longer = np.full(len(phrases), -1, dtype=np.int32)
                longer[joined] = found
                lists = [pa.array([values.astype(np.int64).tobytes()]) for values in (ids[pairs // len(frequent)], ids[pairs % len(frequent)], counts)]
                yield pa.RecordBatch.from_arrays([batch["block"][at:at + 1], pa.array([longer.tobytes()]), *lists],
                                                 names=["block", "phrases", "lefts", "rights", "counts"])


def _rows_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each different phrase of each block, with its number and its place in the block."""
    for batch in batches:
        for at in range(len(batch)):
            columns = {}
            for name in batch.schema.names[1:]:
                value = batch[name][at]
                columns[name] = pa.array(np.frombuffer(value.as_buffer(), np.int64)) if name != "words" and name != "lang" else value
            size = len(columns["counts"])
            if "words" in columns:
                columns |= {"lang": pa.repeat(columns["lang"], size), "words": columns["words"].values}
            places = np.arange(size)
            yield pa.RecordBatch.from_pydict({"number": places + batch["block"][at].as_py(), "at": places.astype(np.int32), **columns})


def _frequent(relation: DataFrame, names: list[str], min_count: int) -> DataFrame:
    """(block, at, own, id, a) and the naming columns of every phrase of a block that is frequent.

    a is the phrase's count. Its id is the number of its first row, whose ``own`` is true.
    """
    types = {"lang": "string", "words": "string"}
    schema = ", ".join(f"{name} {types.get(name, 'bigint')}" for name in (*names, "counts"))
    rows = relation.select("block", *names, "counts").mapInArrow(_rows_of_blocks, f"number bigint, at int, {schema}")
    same = Window.partitionBy(*names)
    return (rows.withColumns({"a": F.sum("counts").over(same), "id": F.min("number").over(same)}).where(F.col("a") >= min_count)
            .select((F.col("number") - F.col("at")).alias("block"), "at", (F.col("id") == F.col("number")).alias("own"), "id", "a", *names))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact for counts below 10^14."""
    a, left, right = (count.cast("decimal(14,0)") for count in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def find_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, absorbed: float = 0.5, top: int = 2000) -> DataFrame:
    """The phrases of 2 to ``max_words`` words that stand together more often than their parts would suggest, by language.

    Letters A to Z are lower-cased; marks and line ends cut a text into pieces, spaces and tabs a
    piece into words. Phrases with at least ``min_count`` occurrences within pieces are scored by
    their worst cut in two, 1,000,000 * a * a / (l * r) rounded down, from the counts a of the phrase,
    l of the part before the cut and r of the part behind it; of equal cuts the first counts. A
    phrase is left out where a longer one that holds it has at least the share ``absorbed`` of its
    occurrences.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score of each language's ``top``
    phrases by score, then count, then phrase in byte order. A null language is ``und``, null and empty
    texts have no words, repeated rows count as often as they occur, and other columns play no part.
    """
    tables = SharedTables(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    relation, stored = tables.write(texts.where(F.length("text") > 0).mapInArrow(_word_occurrences, _WORDS))
    words = relation.select("lang", "counts").mapInArrow(_count_words, "lang string, n bigint")
    languages, _ = tables.write(words.groupBy("lang").agg(F.sum("n").alias("n")))
    frequent, _ = tables.write(_frequent(relation, ["lang", "words"], min_count))
    # firsts and lasts: counts of a phrase's first and last 1, 2, ... words.
    known = frequent.where("own").select("id", "lang", "a", F.col("words").alias("phrase"), F.array("a").alias("firsts"), F.array("a").alias("lasts"))
    candidates = []
    for length in range(2, max_words + 1):
        in_block = frequent.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "id"))).alias("kept")).select(
            "block", F.col("kept.at").alias("frequent"), F.col("kept.id").alias("ids"))
        shorter = stored
        relation, stored = tables.write(relation.select("block", "phrases").join(in_block, "block").mapInArrow(_extend, _PHRASES))
        tables.remove(shorter)
        frequent, _ = tables.write(_frequent(relation, ["lefts", "rights"], min_count))
        longer = frequent.where("own").select("id", "a", "lefts", "rights")
        if candidates:
            candidates[-1] = _without_absorbed(candidates[-1], longer, absorbed)
        left = known.select(F.col("id").alias("lefts"), "lang", F.col("phrase").alias("left_phrase"), "firsts")
        right = known.select(F.col("id").alias("rights"), F.substring_index("phrase", " ", -1).alias("last_word"), "lasts")
        known, _ = tables.write(longer.join(left, "lefts").join(right, "rights").select(
            "id", "lang", "a", F.concat_ws(" ", "left_phrase", "last_word").alias("phrase"),
            F.concat("firsts", F.array("a")).alias("firsts"), F.concat("lasts", F.array("a")).alias("lasts")))
        cuts = [F.struct(_score(F.col("a"), F.col("firsts")[cut - 1], F.col("lasts")[length - cut - 1]).alias("score"), F.lit(cut).alias("cut"),
                         F.col("firsts")[cut - 1].alias("l"), F.col("lasts")[length - cut - 1].alias("r")) for cut in range(1, length)]
        candidates.append(known.withColumn("worst", F.array_min(F.array(*cuts))).select("id", "lang", "phrase", "a", "worst.l", "worst.r", "worst.score"))
    found = candidates[0]
    for more in candidates[1:]:
        found = found.unionByName(more)
    # Each of many shares of a language gives its own best first, so no task sorts all its phrases.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = Window.partitionBy("lang", F.pmod("id", F.lit(SHARES))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    best = Window.partitionBy("lang").orderBy(*order)
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(languages, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _without_absorbed(shorter: DataFrame, longer: DataFrame, absorbed: float) -> DataFrame:
    """Phrases whose commonest continuation by one word is rare enough; no longer one occurs more often than that."""
    parts = longer.select(F.explode(F.array("lefts", "rights")).alias("id"), F.col("a").alias("within"))
    within = parts.groupBy("id").agg(F.max("within").alias("within"))
    return (shorter.join(within, "id", "left").where(F.coalesce(F.col("within"), F.lit(0)) < F.lit(str(absorbed)).cast("decimal(10,6)") * F.col("a"))
            .drop("within"))
