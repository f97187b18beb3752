"""Token ids of a corpus as binary files for training.

The documents are written in ascending order of doc_id. Each part of the corpus has two files:

* ``<part>.ids``: the ids of its documents one after the other, little-endian unsigned 16-bit
  integers (32-bit ones for vocabularies above 65,536 ids). Every document ends with an end id.
* ``<part>.npz``: where each document ends and which doc_id it has, both Elias-Fano coded
  (see ``elias_fano``), and the number of leading documents without doc_id.

The Parquet table ``parts`` in the same folder lists the parts in order. A part's name is unique
to the attempt that wrote it, so a task that ran twice leaves files that no list names.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.byte_tokens import byte_tokenizer, groups_of_texts, read_definition, sums_of_runs
from llm.elias_fano import AscendingNumbers

END_ID = 0
PART_TOKENS = 1 << 27
PART_DOCUMENTS = 1 << 20
READ_DOCUMENTS = 4096
_PARTS = "partition int, number int, name string, width int, n_documents bigint, n_tokens bigint"


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    local = folder.removeprefix("file:") if folder.startswith("file:") else folder
    if "://" not in local:
        return fs.LocalFileSystem(), "/" + local.lstrip("/")
    return fs.FileSystem.from_uri(folder)


class _PartWriter:
    """Writes one part; ``close`` adds its index and returns its row of the list of parts."""

    def __init__(self, folder: str, partition: int, number: int, width: int):
        self.files, path = _open_folder(folder)
        self.partition, self.number, self.width = partition, number, width
        self.name = f"{partition:06d}-{number:04d}-{uuid.uuid4().hex}"
        self.path = f"{path}/{self.name}"
        self.ids = self.files.open_output_stream(self.path + ".ids")
        self.lengths: list[np.ndarray] = []
        self.doc_ids: list[np.ndarray] = []
        self.without_id = self.n_tokens = self.n_documents = 0

    def add(self, ids: np.ndarray, lengths: np.ndarray, doc_ids: pa.Array) -> None:
        self.ids.write(ids.astype(f"<u{self.width}").tobytes())
        self.lengths.append(lengths)
        self.without_id += doc_ids.null_count
        self.doc_ids.append(doc_ids.drop_null().to_numpy(zero_copy_only=False))
        self.n_tokens += len(ids)
        self.n_documents += len(lengths)

    def close(self) -> dict:
        self.ids.close()
        doc_ids, ends = np.concatenate(self.doc_ids), np.cumsum(np.concatenate(self.lengths))
        first = doc_ids[:1]
        content = io.BytesIO()
        np.savez(content, without_id=np.array(self.without_id), first_id=first,
                 **AscendingNumbers.of(ends).arrays("ends"),
                 **AscendingNumbers.of(doc_ids.astype(np.uint64) - first.astype(np.uint64)).arrays("doc_ids"))
        with self.files.open_output_stream(self.path + ".npz") as file:
            file.write(content.getbuffer())
        return {"partition": self.partition, "number": self.number, "name": self.name, "width": self.width,
                "n_documents": self.n_documents, "n_tokens": self.n_tokens}


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Encode whole texts and write them to ``folder``, which all executors must reach; return the list of parts.

    Null texts count as empty and have the end id only. Documents without doc_id come first; rows
    with the same doc_id stand side by side, in an order that depends on their texts alone.
    Other columns are left out. The folder must not hold token files yet.
    """
    session = docs.sparkSession
    definition = session.sparkContext.broadcast(read_definition(tokenizer_path))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(definition.value)
        width = 2 if max(tokenizer.vocabulary.values()) < 1 << 16 else 4
        partition, number, part, rows = TaskContext.get().partitionId(), 0, None, []
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            for first, end in groups_of_texts(texts):
                ids, lengths = tokenizer.encode_all(texts[first:end])
                part = part or _PartWriter(folder, partition, number, width)
                part.add(np.insert(ids, np.cumsum(lengths), END_ID), lengths + 1, batch["doc_id"][first:end])
                if part.n_tokens >= PART_TOKENS or part.n_documents >= PART_DOCUMENTS:
                    rows.append(part.close())
                    part, number = None, number + 1
        if part:
            rows.append(part.close())
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("partition", pa.int32()), ("number", pa.int32()), ("name", pa.string()), ("width", pa.int32()),
                ("n_documents", pa.int64()), ("n_tokens", pa.int64())]))

    # The text's hash and the row number split a doc_id that very many rows share.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumns({"hash": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    ordered = rows.repartitionByRange("doc_id", "hash", "row").sortWithinPartitions("doc_id", "hash", "row")
    ordered.select("doc_id", "text").mapInArrow(write, _PARTS).write.parquet(f"{folder}/parts")
    return session.read.schema(_PARTS).parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of token files, in order within each part.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids, a binary of
    little-endian unsigned 32-bit integers.
    """
    parts = spark.read.schema(_PARTS).parquet(f"{folder}/parts")
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open_folder(folder)
        for batch in batches:
            for part in batch.to_pylist():
                with files.open_input_file(f"{path}/{part['name']}.npz") as file:
                    index = dict(np.load(io.BytesIO(file.read())))
                with files.open_input_file(f"{path}/{part['name']}.ids") as file:
                    yield from _read_part(part, index, file)

    return placed.repartition(max(1, parts.count())).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def _read_part(part: dict, index: dict[str, np.ndarray], file: pa.NativeFile) -> Iterator[pa.RecordBatch]:
    ends, doc_ids = (AscendingNumbers.from_arrays(index, name) for name in ("ends", "doc_ids"))
    without_id, width, position = int(index["without_id"]), part["width"], 0
    for first in range(0, ends.count, READ_DOCUMENTS):
        stops = ends.between(first, first + READ_DOCUMENTS).astype(np.int64)
        ids = np.frombuffer(file.read(int(stops[-1] - position) * width), dtype=f"<u{width}").astype("<u4")
        starts = np.concatenate([[position], stops[:-1]])
        known = doc_ids.between(max(0, first - without_id), max(0, first + len(stops) - without_id))
        values = (known + index["first_id"].astype(np.uint64)).astype(np.int64) if len(known) else np.zeros(0, np.int64)
        column = pa.concat_arrays([pa.nulls(len(stops) - len(values), pa.int64()), pa.array(values)])
        offsets = np.concatenate([[0], stops - position]) * 4
        content = pa.Array.from_buffers(pa.large_binary(), len(stops), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)])
        yield pa.RecordBatch.from_arrays([column, pa.array(starts + part["start"]), pa.array(stops - starts), content.cast(pa.binary())],
                                         names=["doc_id", "start", "n_tokens", "ids"])
        position = int(stops[-1])
