"""Exact duplicates by distributed most-significant-digit radix partitioning.

Texts are equal when they are identical after removing ASCII white space. All texts start in one
group; each round splits every group by the next bytes of its texts (the digit), and only groups
of two or more texts with bytes left go on. Equality rests on the bytes themselves, not on a
digest. Digits grow eightfold from round to round, so a text of n bytes needs about log8(n)
rounds, and texts that differ early never travel again.

Equal texts within one Arrow batch are put together before the first shuffle, so even a text
that a third of all rows share reaches a group as one row per batch. What a group has in common (its
size, its smallest id, the document to keep) is aggregated before it is shuffled, and joined back to
the group's rows; adaptive execution splits that join where a group is large.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.shared_tables import SharedTables

FIRST_DIGIT_BYTES = 256
DIGIT_GROWTH = 8
ASCII_SPACE = b" \t\n\x0b\x0c\r"

_MEMBER = "struct<doc_id: bigint, n_chars: bigint, row: bigint>"
_COMBINED = f"members array<{_MEMBER}>, text_sha256 string, rest binary"


def _combine_equal_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per different normalised text of a batch, with the documents that hold it."""
    members_type = pa.list_(pa.struct([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("row", pa.int64())]))
    for batch in batches:
        groups: dict[bytes, list] = {}
        for doc_id, row, text in zip(batch["doc_id"].to_pylist(), batch["row"].to_pylist(), batch["text"]):
            text = text.as_py() or ""
            key = text.encode("utf-8").translate(None, ASCII_SPACE)
            groups.setdefault(key, []).append({"doc_id": doc_id, "n_chars": len(text), "row": row})
        yield pa.RecordBatch.from_arrays([
            pa.array(list(groups.values()), members_type),
            pa.array([hashlib.sha256(key).hexdigest() for key in groups], pa.string()),
            pa.array(list(groups), pa.binary()),
        ], names=["members", "text_sha256", "rest"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with equal texts and choose the one to keep.

    Returns one row per input row: doc_id, keep_id (the document that stays), group_size, kept and
    text_sha256 (of the normalised text in UTF-8). Of equal texts, the row with the most
    characters in its original text stays, then the one with the smallest doc_id (null last);
    of fully repeated rows exactly one stays. Null texts count as empty, and empty texts are
    equal to each other and to texts of white space only. Other columns play no part.
    """
    rows = docs.select("doc_id", "text", F.lit(None).cast("long").alias("row"))
    return _group_equal_texts(rows).drop("row")


def keep_one_of_equal(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, that ``exact_duplicates`` keeps."""
    numbered, _ = SharedTables(docs.sparkSession).write(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")))
    groups = _group_equal_texts(numbered.select("document.doc_id", "document.text", "row"))
    return numbered.join(groups.where("kept").select("row"), "row", "left_semi").select("document.*")


def _group_equal_texts(docs: DataFrame) -> DataFrame:
    tables = SharedTables(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), "row")
    state, path = tables.write(texts.mapInArrow(_combine_equal_texts, _COMBINED)
                               .withColumns({"id": F.monotonically_increasing_id(), "group": F.lit(0).cast("long"), "open": F.lit(True)}))
    finished, width = [], FIRST_DIGIT_BYTES
    while not state.isEmpty():
        digit = F.substring("rest", 1, width).alias("digit")
        shared = (state.select("id", "group", digit).groupBy("group", "digit").agg(F.min("id").alias("next"), F.count(F.lit(1)).alias("together"))
                  .where("together > 1"))
        split, written = tables.write(
            state.select("id", "members", "text_sha256", "group", digit, F.expr(f"substring(rest, {width + 1})").alias("rest"))
            .join(shared, ["group", "digit"], "left")
            .withColumn("open", F.col("next").isNotNull() & (F.length("digit") == width))
            .select("id", "members", "text_sha256", F.coalesce("next", "id").alias("group"), "open",
                    F.when(F.col("open"), F.col("rest")).alias("rest")))
        tables.remove(path)
        done, _ = tables.write(split.where("not open").select("id", "group", "members", "text_sha256"))
        finished.append(done)
        state, path = split.where("open"), written
        width *= DIGIT_GROWTH
    return _choose_kept(finished or [state.select("id", "group", "members", "text_sha256")])


def _choose_kept(finished: list[DataFrame]) -> DataFrame:
    groups = finished[0]
    for more in finished[1:]:
        groups = groups.unionByName(more)
    # Each row holds the equal texts of one batch: pick its best member, then the best of the group.
    rank = F.transform("members", lambda m, i: F.struct(
        (-m["n_chars"]).alias("fewer"), m["doc_id"].isNull().alias("no_id"), m["doc_id"].alias("doc_id"), i.alias("at")))
    groups = groups.withColumn("best", F.array_min(rank)).withColumn(
        "row", F.struct("best.fewer", "best.no_id", "best.doc_id", "id", "best.at"))
    kept = groups.groupBy("group").agg(F.min("row").alias("keep"), F.sum(F.size("members")).alias("group_size"))
    return (groups.join(kept, "group").select("keep", "row", "group_size", "text_sha256", F.posexplode("members").alias("at", "member"))
            .select(F.col("member.doc_id").alias("doc_id"), F.col("keep.doc_id").alias("keep_id"), "group_size",
                    ((F.col("row") == F.col("keep")) & (F.col("at") == F.col("keep.at"))).alias("kept"), "text_sha256", "member.row"))
