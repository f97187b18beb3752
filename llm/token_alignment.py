"""Aligns the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Two tokens are linked where their bytes overlap,
and places where tokens of both end cut the tokens into groups that cover the same bytes.

The token ends of both sides, taken over many documents at once, are two ascending lists, and the
links are the steps of their merge. Binary searches along diagonals of the merge path cut it into
pieces of equal work, however long a document is. A piece needs nothing from the others: it emits
its links and the common ends it meets, and the common ends of all pieces, put one after the
other, close the groups that began in an earlier piece.

How often two ids are linked in the corpus is counted in Spark: a piece sends each of its
different id pairs once, so a pair that makes up a third of all links is a few rows.
"""

from __future__ import annotations

import functools
import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from llm.byte_tokens import byte_tokenizer, groups_of_texts, read_definition, sums_of_runs
from llm.piece_tokens import SPACE_SYMBOL, is_plain_bpe, read_model
from llm.shared_tables import SharedTables

PIECE_STEPS = 1 << 20
_DOCUMENT = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                       ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string())])
# rows and row_links: the documents of a piece and how many of its links each has; links: the place
# of each link's id pair in (a, b), whose counts are those within the piece.
_PIECE = pa.schema([("piece", pa.int64()), ("rows", pa.list_(pa.int64())), ("row_links", pa.list_(pa.int64())),
                    ("links", pa.list_(pa.int32())), ("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32())),
                    ("counts", pa.list_(pa.int64()))])


def merge_path_cuts(a_ends: np.ndarray, b_ends: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces of ``steps`` merge steps begin and end in both lists.

    Each diagonal holds the points with the same number of steps done; a binary search on all
    diagonals at once finds the one that the merge passes. Of equal ends, the first list's goes first.
    """
    total = len(a_ends) + len(b_ends)
    done = np.append(np.arange(0, total, steps), total)
    low, high = np.maximum(0, done - len(b_ends)), np.minimum(done, len(a_ends))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        a, b = a_ends[np.minimum(middle, len(a_ends) - 1)], b_ends[np.clip(done - middle - 1, 0, len(b_ends) - 1)]
        further = open_ & (a <= b)
        low, high = np.where(further, middle + 1, low), np.where(open_ & ~further, middle, high)
    return low, done - low


def merge_piece(a_ends: np.ndarray, b_ends: np.ndarray, a_from: int, a_to: int, b_from: int, b_to: int):
    """Links and common ends of one piece, as positions (a, b) in both lists."""
    a, b = a_ends[a_from:a_to], b_ends[b_from:b_to]
    beside_a = b_from + np.searchsorted(b, a, "left")  # the other side's token when a token ends
    beside_b = a_from + np.searchsorted(a, b, "right")
    common = b_ends[np.minimum(beside_a, len(b_ends) - 1)] == a
    # After a common end nothing overlaps until the other side's equal end is passed, too.
    overlaps = (beside_b == 0) | (a_ends[beside_b - 1] != b)
    links = (np.concatenate([np.arange(a_from, a_to), beside_b[overlaps]]),
             np.concatenate([beside_a, np.arange(b_from, b_to)[overlaps]]))
    return links, (np.arange(a_from, a_to)[common], beside_a[common])


class TokenPair:
    """Both tokenizers with the bytes of each of their ids."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        self.byte_tokenizer = byte_tokenizer(byte_definition, True)
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        # Byte-level BPE writes printable bytes as themselves and the others as characters from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        other = [byte for byte in range(256) if byte not in printable]
        value = {chr(byte): byte for byte in printable} | {chr(0x100 + n): byte for n, byte in enumerate(other)}
        vocabulary = self.byte_tokenizer.vocabulary
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.a_bytes[number] = bytes(value[char] for char in token)
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(number) else piece.replace(SPACE_SYMBOL, " ").encode()
                        for number, piece in ((n, self.pieces.id_to_piece(n)) for n in range(self.pieces.get_piece_size()))]
        self.a_lengths, self.b_lengths = (np.array([len(token) for token in side]) for side in (self.a_bytes, self.b_bytes))
        if len(set(self.a_bytes) & {bytes([byte]) for byte in range(256)}) < 256 or not is_plain_bpe(piece_model):
            raise ValueError("both tokenizers must keep a text's bytes as they are")
        # Each id's text in the listing of groups, followed by a comma or, as the last of its side, by the other mark.
        self.marked = pa.array([f"{number}{mark}".encode() for side, last in ((self.a_bytes, "|"), (self.b_bytes, ";"))
                                for number in range(len(side)) for mark in (",", last)], pa.binary())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both sides and each text's numbers of them; none for a text whose bytes do not come out equal.

        Both tokenizers keep a text's bytes but for one case: U+2581 (3 bytes) comes out as a space. So
        equal lengths mean equal bytes.
        """
        a, a_counts = self.byte_tokenizer.encode_all([" " + text if text else "" for text in texts])
        ids, b_counts = array("i"), np.empty(len(texts), dtype=np.int64)
        for number, found in enumerate(self.pieces.encode(texts, num_threads=1)):
            ids.extend(found)
            b_counts[number] = len(found)
        b = np.array(ids, dtype=np.int32)
        equal = sums_of_runs(self.a_lengths[a], a_counts) == sums_of_runs(self.b_lengths[b], b_counts)
        return a[np.repeat(equal, a_counts)], np.where(equal, a_counts, 0), b[np.repeat(equal, b_counts)], np.where(equal, b_counts, 0)

    def list_groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> pa.BinaryArray:
        """The ids as texts with the marks that follow them, group after group.

        ``a_last`` and ``b_last`` are the positions of each group's last tokens.
        """
        a_before, b_before = np.concatenate([[0], a_last + 1]), np.concatenate([[0], b_last + 1])
        a_places = np.arange(len(a)) + np.repeat(b_before[:-1], np.diff(a_before))
        b_places = np.arange(len(b)) + np.repeat(a_before[1:], np.diff(b_before))
        numbers = np.empty(len(a) + len(b), dtype=np.int64)
        numbers[a_places], numbers[b_places] = 2 * a, 2 * b + len(self.a_bytes) * 2
        numbers[a_places[a_last]] += 1
        numbers[b_places[b_last]] += 1
        return self.marked.take(pa.array(numbers))


@functools.lru_cache(maxsize=1)
def _token_pair(byte_definition: str, piece_model: bytes) -> TokenPair:
    return TokenPair(byte_definition, piece_model)


def _batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    """Rows of one of the two kinds that the first pass returns; the other kind's columns are null."""
    arrays = {field.name: pa.array(column, field.type) for field, column in zip(schema, columns)}
    rows = len(columns[0])
    both = [*_DOCUMENT, *_PIECE]
    return pa.RecordBatch.from_arrays([arrays.get(field.name, pa.nulls(rows, field.type)) for field in both],
                                      names=[field.name for field in both])


def _align_texts(tokens: TokenPair, rows: np.ndarray, doc_ids: pa.Array, texts: list[str], piece: int,
                 digest_groups: bool) -> Iterator[pa.RecordBatch]:
    """The rows of pieces, numbered from ``piece``, and then those of the documents."""
    a, a_counts, b, b_counts = tokens.encode(texts)
    document = np.repeat(np.arange(len(texts)), a_counts)
    n_links, common = np.zeros(len(texts), dtype=np.int64), []
    if len(a):
        a_ends, b_ends = np.cumsum(tokens.a_lengths[a]), np.cumsum(tokens.b_lengths[b])
        cuts = list(zip(*merge_path_cuts(a_ends, b_ends, PIECE_STEPS)))
        for number, ((a_from, b_from), (a_to, b_to)) in enumerate(zip(cuts, cuts[1:])):
            (link_a, link_b), ends = merge_piece(a_ends, b_ends, a_from, a_to, b_from, b_to)
            common.append(ends)
            order = np.argsort(link_a, kind="stable")
            link_a, link_b = link_a[order], link_b[order]
            here = np.bincount(document[link_a], minlength=len(texts))
            n_links += here
            pairs, places, counts = np.unique(a[link_a].astype(np.int64) << 32 | b[link_b], return_inverse=True, return_counts=True)
            yield _batch(_PIECE, [[piece + number], [rows[here > 0]], [here[here > 0]], [places.astype(np.int32)],
                                  [(pairs >> 32).astype(np.int32)], [(pairs & 0xFFFFFFFF).astype(np.int32)], [counts]])
    # Common ends of all pieces in order: a group that began in an earlier piece closes here.
    a_last, b_last = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*common) if common else ((), ())))
    n_groups = np.bincount(document[a_last], minlength=len(texts))
    _, offsets, content = tokens.list_groups(a, b, a_last, b_last).buffers()
    ends = np.frombuffer(offsets, np.int32)[np.concatenate([[0], np.cumsum(a_counts + b_counts)])]
    listed = memoryview(content or b"")
    groups = [bytes(listed[start:max(start, end - 1)]) for start, end in zip(ends, ends[1:])]
    groups = [hashlib.sha256(group).hexdigest() if group and digest_groups else group.decode() for group in groups]
    yield _batch(_DOCUMENT, [rows, doc_ids, a_counts, b_counts, n_groups, n_links, groups])


def align_tokens(docs: DataFrame, byte_tokenizer_path: str, piece_model_path: str, digest_groups: bool = False) -> DataFrame:
    """Align the tokens of a byte-level BPE (a) and a SentencePiece BPE (b) over whole texts.

    Returns one row per input row: doc_id, n_a and n_b (tokens), n_groups, n_links, groups (the ids
    of each group, such as ``a1,a2|b1;a3|b2,b3``), n_best (links whose id pair is the most
    frequent one of its b id in all documents, ties included) and count_sum (over its links: how
    often their id pairs are linked in all documents). With ``digest_groups`` the listing, which is
    several times as long as the text, is replaced by its SHA-256 before anything is stored.

    Both sides encode the text behind one space, without special tokens. Null and empty texts, and
    texts that one side does not reproduce byte by byte, have no tokens: zeros and no groups.
    Other columns play no part.
    """
    session = docs.sparkSession
    tables = SharedTables(session)
    definition = session.sparkContext.broadcast(read_definition(byte_tokenizer_path))
    model = session.sparkContext.broadcast(read_model(piece_model_path))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, piece = _token_pair(definition.value, model.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            rows = batch["row"].to_numpy()
            for first, end in groups_of_texts(texts):
                for found in _align_texts(tokens, rows[first:end], batch["doc_id"][first:end], texts[first:end], piece, digest_groups):
                    yield found
                    piece += 1

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                           F.col("text").cast("string").alias("text"))
    aligned = numbered.mapInArrow(align, from_arrow_schema(pa.schema([*_DOCUMENT, *_PIECE])))
    aligned, _ = tables.write(aligned)
    documents = aligned.where("row is not null").select(*_DOCUMENT.names)
    pieces = aligned.where("piece is not null").select(*_PIECE.names)

    pairs = pieces.select("piece", F.posexplode(F.arrays_zip("a", "b", "counts")).alias("at", "pair")).select("piece", "at", "pair.*")
    linked = pairs.groupBy("a", "b").agg(F.sum("counts").alias("linked"))
    linked = linked.withColumn("best", F.col("linked") == F.max("linked").over(Window.partitionBy("b")))
    answers = (pairs.join(linked, ["a", "b"]).groupBy("piece")
               .agg(F.sort_array(F.collect_list(F.struct("at", "linked", "best"))).alias("answers"))
               .select("piece", F.col("answers.linked").alias("linked"), F.col("answers.best").alias("best")))
    sums = (pieces.select("piece", "rows", "row_links", "links").join(answers, "piece")
            .mapInArrow(_sum_links, "row bigint, n_best bigint, count_sum bigint")
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (documents.join(sums, "row", "left").drop("row")
            .withColumns({name: F.coalesce(name, F.lit(0)) for name in ("n_best", "count_sum")}))


def _sum_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(len(batch)):
            rows, row_links, links, linked, best = (
                batch[name][at].values.to_numpy(zero_copy_only=False) for name in ("rows", "row_links", "links", "linked", "best"))
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(sums_of_runs(best[links], row_links)),
                                              pa.array(sums_of_runs(linked[links], row_links))], names=["row", "n_best", "count_sum"])
