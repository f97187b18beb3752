"""SentencePiece BPE encoding and decoding with a table of last tokens.

For every prefix of a text, BPE's result ends in one particular token. Going through the prefixes
from left to right, an automaton lists the vocabulary's tokens that end there; the one whose
predecessor (the last token of the prefix before it) it can stand beside is that prefix's last
token. Two tokens can stand side by side if BPE never merges across the boundary between them.
The ids are then read off backwards from the whole text's last token. Time is linear in the text.

The model must be a BPE model with byte fallback, no text normalisation and a leading space added.
"""

from __future__ import annotations

import functools
import hashlib
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

SPACE_SYMBOL = "▁"
CACHED_CHUNKS = 150_000
CACHED_CHUNK_CHARS = 40
_NORMAL, _CONTROL, _BYTE, _BPE = 1, 3, 6, 2
_NEVER = float("inf")


def _parse(model: bytes) -> sentencepiece_model_pb2.ModelProto:
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    return proto


def is_plain_bpe(model: bytes) -> bool:
    """True for a BPE model with byte fallback that adds one leading space and changes nothing else."""
    proto = _parse(model)
    spec = proto.normalizer_spec
    return (proto.trainer_spec.model_type == _BPE and proto.trainer_spec.byte_fallback and spec.add_dummy_prefix
            and not spec.precompiled_charsmap and not spec.remove_extra_whitespaces)


class PieceVocabulary:
    """Encoder and decoder for one model file's content."""

    def __init__(self, model: bytes):
        proto = _parse(model)
        if not is_plain_bpe(model):
            raise ValueError("only BPE models with byte fallback, a leading space and no normalisation are supported")
        pieces = [p.piece.replace(SPACE_SYMBOL, " ") for p in proto.pieces]
        self.ids = {pieces[i]: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.merge_time = {text: -proto.pieces[i].score for text, i in self.ids.items()}
        self.texts = pieces
        self.lengths = [len(text) for text in pieces]
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.end_id = next(i for i, p in enumerate(proto.pieces) if p.type == _CONTROL and p.piece == "</s>")
        content = {i: text.encode("utf-8") for text, i in self.ids.items()}
        content |= {i: bytes([value]) for value, i in self.byte_ids.items()}
        self.content = [content.get(i, b"") for i in range(len(pieces))]
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self._beside: dict[int, bool] = {}
        self._chunks: dict[str, array] = {}
        self._older_chunks: dict[str, array] = {}
        self._edges: dict[int, tuple[list, list]] = {}
        # Merges never cross a line end, nor the place where a space follows something else,
        # unless a token spans such a place.
        self._splits = not any("\n" in text or re.search("[^ ] ", text) for text in self.ids)

    def _edge_parts(self, token: int) -> tuple[list, list]:
        """The parts that touch the token's left and right edge while BPE builds it.

        Each part comes with the times at which it appears and at which it is merged into the next,
        and that merge's own place in the order of merges.
        """
        if token in self._edges:
            return self._edges[token]
        parts = list(self.texts[token])
        left, right = [[parts[0], 0.0, _NEVER, _NEVER]], [[parts[-1], 0.0, _NEVER, _NEVER]]
        now = 0.0
        while len(parts) > 1:
            time, at = min((self.merge_time.get(parts[k] + parts[k + 1], _NEVER), k) for k in range(len(parts) - 1))
            if time == _NEVER:
                break
            now = max(now, time)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            for edge, touched in ((left, at == 0), (right, at == len(parts) - 1)):
                if touched:
                    edge[-1][2:] = now, time
                    edge.append([parts[at], now, _NEVER, _NEVER])
        self._edges[token] = left, right
        return left, right

    def _can_stand_beside(self, first: int, second: int) -> bool:
        """True if BPE leaves the boundary between the two tokens alone; of equal merges the left one goes first."""
        for right, right_from, right_to, right_merge in self._edge_parts(first)[1]:
            for left, left_from, left_to, left_merge in self._edge_parts(second)[0]:
                time = self.merge_time.get(right + left)
                if (time is not None and right_from <= left_to and left_from < right_to
                        and time < right_merge and time <= left_merge):
                    return False
        return True

    def _encode_chunk(self, chunk: str) -> array:
        last = [-1] * (len(chunk) + 1)  # -1: a character that no token holds
        lengths, beside = self.lengths, self._beside
        for end, token in self.automaton.iter(chunk):
            if last[end + 1] >= 0:
                continue
            before = end + 1 - lengths[token]
            if before and (previous := last[before]) >= 0:
                pair = previous << 20 | token
                fits = beside.get(pair)
                if fits is None:
                    if len(beside) >= CACHED_CHUNKS:
                        beside.clear()
                    fits = beside[pair] = self._can_stand_beside(previous, token)
                if not fits:
                    continue
            last[end + 1] = token
        ids, at = array("i"), len(chunk)
        while at:
            token = last[at]
            if token >= 0:
                ids.append(token)
                at -= lengths[token]
            else:
                at -= 1
                ids.extend(self.byte_ids[value] for value in reversed(chunk[at].encode("utf-8")))
        ids.reverse()
        return ids

    def _cached(self, chunk: str) -> array:
        ids = self._chunks.get(chunk)
        if ids is None:
            ids = self._older_chunks.get(chunk) or self._encode_chunk(chunk)
            if len(chunk) <= CACHED_CHUNK_CHARS:
                if len(self._chunks) >= CACHED_CHUNKS:  # what is still in use moves on from the older half
                    self._older_chunks = dict(self._chunks)
                    self._chunks.clear()
                self._chunks[chunk] = ids
        return ids

    def encode(self, text: str, out: array | None = None) -> array:
        """Append the text's ids and the end id to ``out``."""
        out = array("i") if out is None else out
        if text:
            text = " " + text.replace(SPACE_SYMBOL, " ")
            if self._splits:
                known, line_end = self._chunks, self._cached("\n")
                for number, line in enumerate(text.split("\n")):
                    if number:
                        out.extend(line_end)
                    for chunk in re.findall(" *[^ ]+| +", line):
                        out.extend(known.get(chunk) or self._cached(chunk))
            else:
                out.extend(self._encode_chunk(text))
        out.append(self.end_id)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the leading space that encoding added."""
        return b"".join(map(self.content.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


def read_model(path: str) -> bytes:
    """Content of a model file on the machine that plans the job; it travels to the executors with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """The ``ids`` (array of int, ending in the end id) of documents.

    Returns doc_id and ids, one row per input row; whole texts are encoded, null ones as empty.
    Other columns are left out.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model.value)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                flat, offsets = array("i"), [0]
                for text in part["text"]:
                    vocabulary.encode(text.as_py() or "", flat)
                    offsets.append(len(flat))
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(flat, dtype=np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], names=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Replace ``ids`` by ``n_tokens``, their digest ``ids_sha256`` and the ``decoded`` text; null ids count as none.

    The digest is over the decimal ids joined by single spaces.
    """
    model = encoded.sparkSession.sparkContext.broadcast(read_model(model_path))

    @F.pandas_udf(T.StringType())
    def decode(ids):
        vocabulary = _vocabulary(model.value)
        return ids.map(lambda row: vocabulary.decode([] if row is None else row.tolist()))

    return encoded.select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          decode("ids").alias("decoded"))


def round_trip_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode whole texts, decode the ids again and return digests of both, in one pass over the texts.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by single spaces) and
    decoded_sha256 (of the decoded text in UTF-8), one row per input row; null texts count as empty.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model.value)
        numbers = pa.array([f"{number} ".encode() for number in range(len(vocabulary.content))], pa.binary())
        content = pa.array(vocabulary.content, pa.binary())
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                flat, ends = array("i"), [0]
                for text in part["text"]:
                    vocabulary.encode(text.as_py() or "", flat)
                    ends.append(len(flat))
                ids = pa.array(np.frombuffer(flat, dtype=np.int32))
                listed = [hashlib.sha256(text[:-1]).hexdigest() for text in _joined(numbers.take(ids), ends)]
                decoded = [hashlib.sha256(bytes(text).removeprefix(b" ").decode("utf-8", "replace").encode()).hexdigest()
                           for text in _joined(content.take(ids), ends)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(ends), pa.int64()), pa.array(listed), pa.array(decoded)],
                                                 names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _joined(tokens: pa.BinaryArray, ends: list[int]) -> Iterator[memoryview]:
    """The bytes of consecutive runs of tokens, which lie side by side in the array's buffer."""
    _, offsets, content = tokens.buffers()
    places = np.frombuffer(offsets, np.int32)[ends]
    return (memoryview(content)[start:end] for start, end in zip(places, places[1:]))
