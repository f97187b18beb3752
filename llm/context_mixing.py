"""Probability of texts by logistic mixing of hashed-context bit predictors.

A text is read as its words in lower case, one space after each and a line feed at the end.
Bytes are predicted bit by bit. Each predictor looks up how often a 0 and a 1 followed its own
context: the word so far, or the last four, two or one bytes of it. A gate, chosen by how much the
longer contexts have seen, selects the weights that mix the predictions; the weights are learned
online, and a last table corrects the mixed probability by what came of such probabilities before.

The bit predictors count every different word once, so they tell how likely a new word is. A word
that the learned texts hold also has its share of all their words; the two are mixed by the chance
that the next word is new (the share of words seen once). In the same way a text that is a copy of
a learned one gets a part of the probability by the number of its copies.

The one and the two words before are contexts, too. For this a word is a code of CODE_BITS bits of its
hash, predicted bit by bit from the running text. Three predictors tell how often a 0 and a 1 followed
the bits so far: in all texts, after the word before, and after the two words before. A gate, chosen by
how much the two contexts have seen, selects the weights that mix them; they are learned on all words
that the learned texts hold, and no word counts as its own evidence. What the mixed probability gains
over that of all texts is added to the probability of the word by itself. Text starts and ends are
words like any other here.

Each word of a text is sent once, to the part that its word before belongs to. Both contexts are whole
there, so their counts are exact and grow with the texts. A word before that is so common that it would
fill more than a part is counted in several, each with about PART_WORDS of its followers.

Words with a share of at least 2**-FREQUENT_BITS of all words, of which there can be no more than
2**FREQUENT_BITS, travel to the texts; the other words meet the texts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.shared_tables import SharedTables
from llm.word_hashes import find_words, hash_spans, mix, text_slices

SLOT_BITS = 21
SLOTS_A_ROW = 4096
CONTEXT_BYTES = (None, 4, 2, 1)  # None: the whole word so far
GATES, STEPS, REFINED = 16 * 8, 32, 0.5
LEARNING_RATE, LEARNING_WORDS = 0.15, 500
BATCH_WORDS = 10_000
COPY_SHARE = 0.05
FREQUENT_BITS = 20
SMOOTHING = 0.1
CODE_BITS = 16
PART_WORDS = 1 << 19
LISTED_WORDS = 1 << 20  # words that a task holds before it sends them to their parts
INHERITED = 0.5  # a context starts with the odds of all texts, which count as much as this many words
FIRST_MIX = (1.0, 0.5, 0.5)  # weights of all texts, the word before and the two words before
HOLD = 20  # how strongly weights stay what they were at the bit before
END = b"\n"

_INPUTS = len(CONTEXT_BYTES) + 1
_FOLLOWER = ("<u4", "<u4", "<u4", "<u2", "u1")  # word, word before, word before that, step to its text, learned
_GAIN = ("<u2", "<i4")  # step to the text, thousandths
_SEEN_LEVELS = np.minimum(np.log2(np.arange(128) + 1), 7).astype(np.int32)


def _pack(columns: list[np.ndarray], types: tuple[str, ...]) -> bytes:
    """Columns of equal length byte by byte, so that the high bytes of small numbers take next to no room."""
    planes = [np.ascontiguousarray(v.astype(t).view(np.uint8).reshape(len(v), -1).T).tobytes() for v, t in zip(columns, types)]
    return pa.compress(b"".join(planes), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int, types: tuple[str, ...]) -> list[np.ndarray]:
    widths = [np.dtype(t).itemsize for t in types]
    planes = np.frombuffer(pa.decompress(packed, size * sum(widths), "zstd", asbytes=True), dtype=np.uint8).reshape(-1, size)
    return [np.ascontiguousarray(v.T).view(t).ravel() for v, t in zip(np.split(planes, np.cumsum(widths)[:-1]), types)]


def _lower(content: np.ndarray) -> np.ndarray:
    return np.where((content >= 65) & (content <= 90), content + 32, content).astype(np.uint8)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, uses): each slice's different words and their number in texts to learn from."""
    for batch in batches:
        learn = batch["learn"].to_numpy(zero_copy_only=False).astype(bool)
        for row, end, content, offsets in text_slices(batch["text"]):
            starts, ends, words = find_words(content, offsets)
            if not len(starts):
                continue
            hashes = hash_spans(content, starts, ends)[0]
            _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            uses = np.bincount(which, np.repeat(learn[row:end], np.diff(words)))
            # Words and the gaps between them, as one binary array over the same bytes.
            bounds = np.stack((starts, ends), axis=1).ravel().astype(np.int32)
            pieces = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(_lower(content))])
            yield pa.RecordBatch.from_arrays([pieces.take(pa.array(2 * first)), pa.array(uses.astype(np.int64))], names=["word", "uses"])


class _WordBits:
    """The bits of many words, each with its slot in every predictor's table.

    Words that begin alike share the bits of that beginning: ``times`` tells how many words hold
    each of the different bytes, and ``sums`` adds up what was found for them word by word.
    """

    def __init__(self, words: pa.Array):
        ended = pc.binary_join_element_wise(words, pa.scalar(b" ", words.type), pa.scalar(b"", words.type))
        ended = pc.if_else(pc.equal(words, pa.scalar(END, words.type)), words, ended).cast(pa.large_binary())
        _, offsets, data = ended.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[ended.offset:ended.offset + len(ended) + 1]
        content = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        self.words, self.word = len(ended), np.repeat(np.arange(len(ended)), np.diff(offsets))
        here, begin = np.arange(len(content)), np.repeat(offsets[:-1], np.diff(offsets))
        _, first, self.byte, self.times = np.unique(
            hash_spans(content, begin, here + 1)[0], return_index=True, return_inverse=True, return_counts=True)
        self.content = content[first]
        self.contexts = [hash_spans(content, begin[first] if n is None else np.maximum(begin[first], first - n), first)[0] + np.uint64(k)
                         for k, n in enumerate(CONTEXT_BYTES)]

    def parts(self, size: int = 1 << 13) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray]]]:
        """Which bytes, one bit of each, and its slots."""
        for start in range(0, len(self.content), size):
            part = slice(start, start + size)
            content = self.content[part]
            for k in range(8):
                node = ((1 << k) | (content >> (8 - k)).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                yield part, (content >> (7 - k)) & 1, [(mix(c[part] ^ node) >> np.uint64(64 - SLOT_BITS)).view(np.int64) for c in self.contexts]

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, values[self.byte], self.words)


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.slice(start, size)


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 << SLOT_BITS, dtype=np.uint32)
    for batch in _slices(batches, BATCH_WORDS):
        bits = _WordBits(batch["word"])
        times = bits.times.astype(np.uint32)
        for part, bit, slots in bits.parts():
            for slot in slots:
                np.add.at(counts, 2 * slot + bit, times[part])
    rows = counts.reshape(-1, SLOTS_A_ROW)
    used = np.flatnonzero(rows.any(axis=1))
    packed = [_pack([rows[part]], ("<u4",)) for part in used]
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(packed, pa.binary())], names=["part", "counts"])


def _add_counts(rows: pa.Table) -> pa.Table:
    total = np.zeros(SLOTS_A_ROW)
    for packed in rows["counts"].to_pylist():
        total += _unpack(packed, SLOTS_A_ROW, ("<u4",))[0]
    return pa.table({"part": rows["part"].slice(0, 1), "counts": pa.array([total.astype(np.float32)], pa.list_(pa.float32()))})


def _first_weights() -> np.ndarray:
    """Trust the whole word so far as much as it has been seen, and the shorter contexts for the rest."""
    seen = np.minimum(np.arange(GATES) // 8 / 5, 1)
    weights = np.zeros((GATES, _INPUTS))
    weights[:, 0] = seen
    weights[:, 1:3] = (1 - seen)[:, None] * 0.5
    return weights


class _Mixer:
    """Gated weights and the correcting table; ``learn`` updates both, ``probability`` applies them."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray | None = None, outcomes: np.ndarray | None = None):
        self.counts = counts.reshape(-1, 2)
        self.weights = _first_weights() if weights is None else weights
        levels = 1 / (1 + np.exp(-(np.arange(STEPS) - STEPS / 2 + 0.5) / 2))
        self.outcomes = np.zeros((16, STEPS, 2)) if outcomes is None else outcomes
        refined = self.outcomes + 20 * np.stack((1 - levels, levels), axis=1)
        self.refined = refined[..., 1] / refined.sum(axis=2)

    @cached_property
    def known(self) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of a 1 in each slot, and how much it has seen."""
        zeros, ones = self.counts.T
        return np.log((ones + 0.05) / (zeros + 0.05)), np.log2(zeros + ones + 1).astype(np.int8)

    @cached_property
    def others(self) -> tuple[np.ndarray, np.ndarray]:
        """The same without the bit itself, as what is learned from must not predict itself; the odds by slot and bit."""
        zeros, ones = self.counts.T
        odds = np.empty_like(self.counts)
        odds[:, 0] = np.log((ones + 0.05) / (np.maximum(zeros - 1, 0) + 0.05))
        odds[:, 1] = np.log((np.maximum(ones - 1, 0) + 0.05) / (zeros + 0.05))
        return odds.ravel(), np.log2(np.maximum(zeros + ones, 1)).astype(np.int8)

    def _mix(self, inputs: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> tuple:
        gate = (np.minimum(first, 15) * np.int8(8) + np.minimum(second >> 1, 7)).astype(np.int64)
        *weights, constant = np.ascontiguousarray(self.weights.T)
        total = constant.take(gate) * 0.3
        for weight, values in zip(weights, inputs):
            total += weight.take(gate) * values
        np.clip(total, -15, 15, out=total)
        step = np.clip((2 * total + STEPS / 2).astype(np.int64), 0, STEPS - 1)
        return gate, 1 / (1 + np.exp(-total)), step

    def learn(self, bit: np.ndarray, slots: list[np.ndarray], times: np.ndarray) -> None:
        odds, levels = self.others
        inputs = [odds.take(2 * slot + bit) for slot in slots]
        gate, mixed, step = self._mix(inputs, levels.take(slots[0]), levels.take(slots[1]))
        error = times * (bit - mixed)
        total = np.maximum(np.bincount(gate, times, GATES), 1)
        inputs.append(np.full(len(bit), 0.3))
        scale = np.maximum(np.bincount(gate, times * sum(v**2 for v in inputs), GATES) / total, 1)
        for k, values in enumerate(inputs):
            self.weights[:, k] += 4 * LEARNING_RATE * np.bincount(gate, error * values, GATES) / total / scale
        self.outcomes += np.bincount(((gate >> 3) * STEPS + step) * 2 + bit, times, self.outcomes.size).reshape(self.outcomes.shape)

    def probability(self, slots: list[np.ndarray]) -> np.ndarray:
        """Probability of a 1."""
        odds, levels = self.known
        gate, mixed, step = self._mix([odds.take(slot) for slot in slots], levels.take(slots[0]), levels.take(slots[1]))
        refined = (1 - REFINED) * mixed + REFINED * self.refined.take((gate >> 3) * STEPS + step)
        return np.clip(refined, 1e-6, 1 - 1e-6)


def _learn_mixer(counts):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, words = _Mixer(counts.value), 0
        for batch in _slices(batches, LEARNING_WORDS):
            bits = _WordBits(batch["word"])
            for _, bit, slots in bits.parts(len(bits.content)):
                mixer.learn(bit, slots, bits.times)
            words += len(batch)
        values = np.concatenate((mixer.weights.ravel() * words, mixer.outcomes.ravel(), [words]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "value"])

    return learn


def _learn_gates(words: DataFrame, counts) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Weights and outcomes learned on every word: each task learns on its own words, and the weights are averaged."""
    learned = (words.mapInArrow(_learn_mixer(counts), "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
               .orderBy("place").toPandas()["value"].to_numpy())
    if not len(learned) or not learned[-1]:
        return None, None
    return learned[:GATES * _INPUTS].reshape(GATES, _INPUTS) / learned[-1], learned[GATES * _INPUTS:-1].reshape(16, STEPS, 2)


def _score_words(counts, learned, tokens: int, new_share: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = _Mixer(counts.value, *learned.value)
        for batch in _slices(batches, BATCH_WORDS):
            bits = _WordBits(batch["word"])
            chance = np.ones(len(bits.content))
            for part, bit, slots in bits.parts():
                chance[part] *= np.abs(1 - bit - mixer.probability(slots))
            words = batch["word"].cast(pa.large_string())
            _, offsets, data = words.buffers()
            bounds = np.frombuffer(offsets, dtype=np.int64)[words.offset:words.offset + len(words) + 1]
            content = np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]]
            hashes = hash_spans(content, bounds[:-1] - bounds[0], bounds[1:] - bounds[0])[0]
            new = bits.sums(np.log10(chance)) + np.log10(new_share)
            known = (1 - new_share) * batch["uses"].to_numpy() / max(tokens, 1)
            logs = np.where(known > 0, np.log10(known + 10.0**new + 1e-300), new)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch["uses"], pa.array(logs)], names=["hash", "uses", "log10_p"])

    return score


class _Lookup:
    """Places of hashes among many sorted ones. Hashes spread evenly, so their first bits tell nearly where they are."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.append(hashes, np.iinfo(np.int64).max)
        self.starts = np.searchsorted(hashes, np.arange(-(1 << 16), 1 << 16) << 47)
        self.most = int(np.diff(self.starts, append=len(hashes)).max())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's place, and whether it is there at all."""
        at = self.starts.take((hashes >> 47) + (1 << 16))
        for _ in range(self.most):
            at += self.hashes.take(at) < hashes
        known = self.hashes.take(at) == hashes
        return np.minimum(at, len(self.hashes) - 2), known


def _score_texts(frequent, log_all: float):
    """Sums over each text's frequent words, and its other words as rows to be joined."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, uses, logs = frequent.value
        lookup = _Lookup(hashes)
        for batch in batches:
            for row, end, content, offsets in text_slices(batch["text"]):
                starts, ends, words = find_words(content, offsets)
                rows = np.repeat(np.arange(end - row), np.diff(words))
                word = hash_spans(content, starts, ends)[0].view(np.int64)
                at, known = lookup.find(word)
                sums = [np.bincount(rows[known], values, end - row) for values in (
                    (uses[at[known]] > 0), np.log10(uses[at[known]] + SMOOTHING) - log_all, logs[at[known]])]
                rest, rest_rows = word[~known], rows[~known]
                order = np.lexsort((rest, rest_rows))
                rest, rest_rows = rest[order], rest_rows[order]
                new = np.flatnonzero(np.append(True, (rest[1:] != rest[:-1]) | (rest_rows[1:] != rest_rows[:-1]))[:len(rest)])
                times = np.diff(np.append(new, len(rest)))
                ids = batch["row"].to_numpy()[row:end]
                n, m = end - row, len(new)
                order = np.arange(len(word)) - np.repeat(words[:-1], np.diff(words))
                whole = np.concatenate(([0], np.cumsum(mix(word.view(np.uint64) + order.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))))
                whole = np.diff(whole[words]).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate((ids, ids[rest_rows[new]]))),
                    pa.array(np.concatenate((whole, rest[new]))), pa.array(np.arange(n + m) < n),
                    pa.array(np.concatenate((np.diff(words), times)).astype(np.int64)),
                    *(pa.array(np.concatenate((s, np.zeros(m)))) for s in sums)], names=["row", "hash", "whole", "times", "known", "base", "log10_p"])

    return score


def _end_hash() -> np.uint64:
    return hash_spans(np.frombuffer(END, dtype=np.uint8), np.array([0]), np.array([1]))[0][0]


def _list_followers(frequent, ranks, parts: int, growth: float):
    """(part, slice, size, followers): every word and end with the two before it, by the part of the word before.

    A frequent word is known by its rank, any other by 31 bits of its hash after a leading 1.
    """
    def pack(found: list[tuple], first: int, learn: np.ndarray) -> pa.RecordBatch:
        part, *columns = (np.concatenate(v) for v in zip(*found))
        order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
        part, *columns = part[order], *(v[order] for v in columns)
        bounds = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        packed = []
        for start, end in zip(bounds[:-1], bounds[1:]):
            *words, rows = (v[start:end] for v in columns)
            packed.append(_pack([*words, np.diff(rows, prepend=0), learn[rows]], _FOLLOWER))
        return pa.RecordBatch.from_arrays([pa.array(part[bounds[:-1]]), pa.array(np.full(len(packed), first)),
                                           pa.array(np.diff(bounds)), pa.array(packed, pa.binary())], names=["part", "slice", "size", "followers"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, uses, _ = frequent.value
        lookup = _Lookup(hashes)
        shares = (uses * growth / PART_WORDS).astype(np.uint64) + np.uint64(1)
        end_word, spread = _end_hash(), np.uint64(0x9E3779B97F4A7C15)
        for batch in _slices(batches, 1 << 16):
            learn, ids, found, listed, base = batch["learn"].to_numpy(zero_copy_only=False), batch["row"].to_numpy(), [], 0, 0
            docs = batch["doc_id"].fill_null(0).to_numpy().view(np.uint64)
            for row, end, content, offsets in text_slices(batch["text"]):
                starts, ends, words = find_words(content, offsets)
                # Each text is followed by an end, which is also what stands before the next text's first word.
                word = np.insert(hash_spans(content, starts, ends)[0], words[1:], end_word)
                first, rows = words[:-1] + np.arange(end - row), np.repeat(np.arange(end - row, dtype=np.int32), np.diff(words) + 1)
                at, known = lookup.find(word.view(np.int64))
                place = (np.arange(len(word)) - first[rows]).astype(np.uint64)
                share = np.where(known, shares[at], np.uint64(1))
                word = np.where(known, ranks.value[at], (word >> np.uint64(33)).astype(np.uint32) | np.uint32(1 << 31))
                before, share = np.roll(word, 1), np.roll(share, 1)
                two_before = np.roll(before, 1)
                two_before[first] = word[-1]
                share = mix(docs[row:end][rows] * spread + place) % share
                part = (mix(before + share * spread) % np.uint64(parts)).astype(np.int32)
                found.append((part, word, before, two_before, rows + np.int32(row - base)))
                listed += len(word)
                if listed >= LISTED_WORDS or end == len(batch):  # so that memory does not grow with the length of the texts
                    yield pack(found, ids[base], learn[base:end])
                    found, listed, base = [], 0, end

    return follow


def _code_odds(codes: np.ndarray, uses: np.ndarray, new_share: float) -> np.ndarray:
    """Log odds of a 1 after each start of a code in all texts; a start is the number of its bits after a leading 1."""
    level = np.full(1 << CODE_BITS, new_share / (1 << CODE_BITS))  # new words spread over all codes
    level[codes] += (1 - new_share) * uses / max(uses.sum(), 1)
    odds = np.zeros(1 << CODE_BITS)
    while len(level) > 1:
        zeros, ones = level[::2], level[1::2]
        odds[len(zeros):2 * len(zeros)] = np.log(ones / zeros)
        level = zeros + ones
    return odds.astype(np.float32)


class _Followers:
    """Different words after each of many contexts, sorted, as a tree whose nodes are the starts of their codes.

    ``held_out`` and ``learned`` say how often each word was seen in texts of either kind.
    """

    def __init__(self, context: np.ndarray, code: np.ndarray, held_out: np.ndarray, learned: np.ndarray):
        keys = context << CODE_BITS | code
        steps = np.minimum(np.append(2 << CODE_BITS, keys[1:] ^ keys[:-1])[:len(keys)], 2 << CODE_BITS)  # the highest bit tells where two words part
        self.places, self.columns = np.arange(len(keys)), tuple(v.astype(np.int32) for v in (code, held_out, learned, steps))
        self.total, self.gains = np.zeros((2, np.count_nonzero(steps >> CODE_BITS))), np.zeros((2, len(keys)))

    def grow(self, place: int) -> None:
        """Go on to the nodes that end with the bit at ``place``, and list what others tell something about.

        Nodes with held-out words come first, then those with learned words, of which none counts for itself.
        """
        code, held_out, learned, steps = self.columns
        starts = steps >= 1 << place
        self.node, first = np.cumsum(starts) - 1, np.flatnonzero(starts)  # each word's node, each node's first word
        held_out, same = np.add.reduceat(held_out, first), np.add.reduceat(learned, first)
        parent = np.cumsum(steps[first] >= 2 << place) - 1
        self.place, self.total, self.seen = place, self.total[:, parent], np.bincount(parent, same).astype(np.int64)[parent]
        new, old = np.flatnonzero((held_out > 0) & (self.seen > 0)), np.flatnonzero((same > 0) & (self.seen > 1))
        self.nodes, self.split = np.concatenate((new, old)), len(new)
        self.times = np.concatenate((held_out[new], same[old]))
        self.first = first[self.nodes]
        self.start = code[self.first] >> place
        self.bit = self.start & 1
        same, other = same[self.nodes], (self.seen - same)[self.nodes]
        same[len(new):] -= 1
        self.zeros, self.ones = np.where(self.bit, other, same), np.where(self.bit, same, other)

    def gain(self, values: np.ndarray) -> np.ndarray:
        """Add the listed nodes' values to what their starts gained; returns which words go on.

        Words after starts that were learned once at most have all that they gain, as have whole codes.
        """
        self.total[0, self.nodes[:self.split]] += values[:self.split]
        self.total[1, self.nodes[self.split:]] += values[self.split:]
        more = (self.seen > 1) & (self.place > 0)
        still = more[self.node]
        self.gains[:, self.places[~still]] = self.total[:, self.node[~still]]
        self.places, self.columns, self.total = self.places[still], tuple(v[still] for v in self.columns), self.total[:, more]
        return still


def _mixed_odds(weights: np.ndarray, gate: np.ndarray, inputs: list[np.ndarray]) -> np.ndarray:
    return np.clip(sum(weights[:, k].astype(np.float32)[gate] * values for k, values in enumerate(inputs)), -40, 40)


def _learn_weights(weights: np.ndarray, gate: np.ndarray, inputs: list[np.ndarray], bit: np.ndarray, times: np.ndarray | int = 1) -> np.ndarray:
    """Weights that predict the bits better, each seen so many times, found by a Newton step for each gate."""
    gates, n = len(weights), len(inputs)
    one = 1 / (1 + np.exp(-_mixed_odds(weights, gate, inputs)))
    error, curve = times * (bit - one), times * one * (1 - one)
    slope = np.stack([np.bincount(gate, error * v, gates) for v in inputs], axis=1)
    bend = np.zeros((gates, n, n)) + HOLD * np.eye(n)
    for k in range(n):
        weighted = curve * inputs[k]
        for other in range(k + 1):
            sums = np.bincount(gate, weighted * inputs[other], gates)
            bend[:, k, other] += sums
            if other < k:
                bend[:, other, k] += sums
    return np.clip(weights + np.linalg.solve(bend, slope[..., None])[..., 0], -1, 3)


def _evidence(zeros: np.ndarray, ones: np.ndarray, zero: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of a 1 in a context that starts with the odds of all texts, and how much it has seen, from 0 to 7."""
    odds = np.log((ones.astype(np.float32) + INHERITED * one) / (zeros.astype(np.float32) + INHERITED * zero))
    return odds, _SEEN_LEVELS[np.minimum(zeros + ones, 127)]


def _context_gains(code: np.ndarray, before: np.ndarray, two_before: np.ndarray, learned: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """What the one and two words before add to the log10 probability of each word of a whole part.

    Equal words after equal ones gain the same, so everything is worked out once for each node of the two trees.
    """
    last = (1 << CODE_BITS) - 1
    pairs, pair = np.unique(before.astype(np.uint64) << np.uint64(32) | two_before, return_inverse=True)
    context = np.cumsum(np.diff(pairs >> np.uint64(32), prepend=pairs[:1] >> np.uint64(32)) > 0)
    keys, word = np.unique(pair << CODE_BITS | code, return_inverse=True)
    seen = [np.bincount(word[learned == k], minlength=len(keys)) for k in (0, 1)]
    by_two = _Followers(keys >> CODE_BITS, keys & last, *seen)
    keys, above = np.unique(context[keys >> CODE_BITS] << CODE_BITS | keys & last, return_inverse=True)
    by_one = _Followers(keys >> CODE_BITS, keys & last, *(np.bincount(above, v, len(keys)).astype(np.int64) for v in seen))
    weights, up = np.tile(np.array(FIRST_MIX), (64, 1)), above
    for place in range(CODE_BITS - 1, -1, -1):
        if not len(by_one.places):
            break
        by_one.grow(place)
        n, bit, times, learned_from = len(by_one.nodes), by_one.bit, by_one.times, np.arange(len(by_one.nodes)) >= by_one.split
        base = odds[(1 << (CODE_BITS - 1 - place)) | (by_one.start >> 1) & (last >> (place + 1))]
        one, zero = 1 / (1 + np.exp(-base)), 1 / (1 + np.exp(base))
        by_word, level = _evidence(by_one.zeros, by_one.ones, zero, one)
        inputs, gate = [base, by_word - base, np.zeros(n, dtype=np.float32)], 8 * level
        if len(up):
            by_two.grow(place)
            at = np.zeros((2, len(by_one.seen)), dtype=np.int64)
            at[learned_from.astype(np.int64), by_one.nodes] = np.arange(n)
            learned_two = np.arange(len(by_two.nodes)) >= by_two.split
            at = at[learned_two.astype(np.int64), by_one.node[up[by_two.first]]]
            by_words, level = _evidence(by_two.zeros, by_two.ones, zero[at], one[at])
            twice = by_one.seen[by_one.nodes[at]] > 1  # a single learned word counts after the word before only
            inputs = [np.concatenate((v, w)) for v, w in zip(inputs, (base[at], inputs[1][at], (by_words - base[at]) * twice))]
            gate, bit = np.concatenate((gate, gate[at] + level * twice)), np.concatenate((bit, by_two.bit))
            times = np.concatenate((times - np.bincount(at, by_two.times, n), by_two.times))
            learned_from = np.concatenate((learned_from, learned_two))
        known = np.flatnonzero(learned_from & (times > 0))
        weights = _learn_weights(weights, gate[known], [v[known] for v in inputs], bit[known].astype(np.float32), times[known].astype(np.float32))
        against = (1 - 2 * bit).astype(np.float32)
        gain = np.log1p(np.exp(against * inputs[0])) - np.log1p(np.exp(against * _mixed_odds(weights, gate, inputs)))
        if len(up):
            up = up[by_two.gain(gain[n:] - gain[at])]
        up = (np.cumsum(by_one.gain(gain[:n])) - 1)[up]
    return (by_one.gains[:, above] + by_two.gains)[learned.astype(np.int64), word] / np.log(10)


def _score_followers(known):
    """(slice, size, gains): gains of one part's words, added up for each text and sent back to where the texts are."""
    def score(table: pa.Table) -> pa.Table:
        odds, codes = known.value
        sizes = table["size"].to_numpy()
        found = [_unpack(packed, size, _FOLLOWER) for packed, size in zip(table["followers"].to_pylist(), sizes)]
        word, before, two_before, steps, learned = (np.concatenate(v) for v in zip(*found))
        code = np.where(word >> 31, (word & 0x7FFFFFFF) >> (31 - CODE_BITS), codes[np.minimum(word, len(codes) - 1)])
        starts = np.concatenate(([0], np.cumsum(sizes)))
        new = steps > 0
        new[starts[:-1]] = True
        texts = np.flatnonzero(new)
        gains = np.round(1000 * np.add.reduceat(_context_gains(code, before, two_before, learned, odds), texts))
        bounds = np.searchsorted(texts, starts)
        return pa.table({"slice": table["slice"], "size": np.diff(bounds), "gains": pa.array(
            [_pack([steps[texts[a:b]], gains[a:b]], _GAIN) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())})

    return score


def _add_gains(table: pa.Table) -> pa.Table:
    found = [_unpack(packed, size, _GAIN) for packed, size in zip(table["gains"].to_pylist(), table["size"].to_pylist())]
    total = np.bincount(np.concatenate([np.cumsum(steps, dtype=np.int64) for steps, _ in found]), np.concatenate([gains for _, gains in found]))
    return pa.table({"row": table["slice"][0].as_py() + np.arange(len(total)), "gain": total / 1000})


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score whole texts with a model learned from the rows where ``learn`` is true.

    Returns one row per input row: doc_id, learned (it was learned from), n_tokens (words and one
    end), n_known (tokens that the learned texts hold), train_tokens (all tokens learned from),
    base_score (log10 probability by token frequency with 0.1 added to each count), score (log10
    probability by this model) and bits_per_byte. Null texts count as empty and have the end only.
    """
    tables, spark = SharedTables(docs.sparkSession), docs.sparkSession
    share = spark.sparkContext.broadcast
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ends = texts.agg(F.lit(END).alias("word"), F.coalesce(F.sum(F.col("learn").cast("long")), F.lit(0)).alias("uses"))
    words = (texts.select("learn", "text").mapInArrow(_count_words, "word binary, uses bigint")
             .groupBy("word").agg(F.sum("uses").alias("uses")).unionByName(ends))
    words, _ = tables.write(words)
    tokens, distinct, once = words.agg(F.sum("uses"), F.count(F.when(F.col("uses") > 0, 1)), F.count(F.when(F.col("uses") == 1, 1))).first()
    new_share = min(max((once + 1) / (tokens + 2), 1e-6), 0.5)
    log_all = float(np.log10(tokens + SMOOTHING * (distinct + 1)))

    seen = words.where("uses > 0")
    parts = (seen.mapInArrow(_count_bits, "part bigint, counts binary")
             .groupBy("part").applyInArrow(_add_counts, "part bigint, counts array<float>").toArrow())
    counts = np.zeros((2 << SLOT_BITS) // SLOTS_A_ROW * SLOTS_A_ROW, dtype=np.float32).reshape(-1, SLOTS_A_ROW)
    for part, values in zip(parts["part"].to_pylist(), parts["counts"]):
        counts[part] = values.values.to_numpy()
    counts = share(counts.ravel())
    learned = share(_learn_gates(seen, counts))

    scored, _ = tables.write(words.mapInArrow(_score_words(counts, learned, tokens, new_share), "hash bigint, uses bigint, log10_p double"))
    frequent = F.col("uses") >= max(tokens, 1) / 2**FREQUENT_BITS
    common = scored.where(frequent).toArrow().sort_by("hash")
    common = [common[c].to_numpy() for c in ("hash", "uses", "log10_p")] if len(common) else [np.zeros(1, dtype=np.int64)] * 3
    common = share(common)
    end = scored.where(F.col("hash") == int(_end_hash().view(np.int64))).first()

    sums = texts.select("row", "text").mapInArrow(
        _score_texts(common, log_all), "row bigint, hash bigint, whole boolean, times bigint, known double, base double, log10_p double")
    sums, _ = tables.write(sums)
    others = (sums.where("not whole").select("row", "hash", "times").join(scored.where(~frequent), "hash")
              .select("row", F.lit(0).cast("long").alias("n"), (F.col("times") * (F.col("uses") > 0).cast("int")).alias("known"),
                      (F.col("times") * (F.log10(F.col("uses") + SMOOTHING) - log_all)).alias("base"), (F.col("times") * F.col("log10_p")).alias("log10_p")))
    totals = (sums.where("whole").select("row", F.col("times").alias("n"), "known", "base", "log10_p").unionByName(others)
              .groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n", "known", "base", "log10_p"))))
    # What the words before add.
    everything = sums.where("whole").agg(F.coalesce(F.sum(F.col("times") + 1), F.lit(0))).first()[0]
    codes = scored.groupBy(F.shiftrightunsigned("hash", 64 - CODE_BITS).alias("code")).agg(F.sum("uses").alias("uses")).toArrow()
    by_rank = np.argsort(-common.value[1], kind="stable")
    ranks = np.empty(len(by_rank), dtype=np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    known = share((_code_odds(codes["code"].to_numpy(), codes["uses"].to_numpy(), new_share),
                   (common.value[0][by_rank].view(np.uint64) >> np.uint64(64 - CODE_BITS)).astype(np.uint32)))
    followers = _list_followers(common, share(ranks), everything // PART_WORDS + 1, everything / max(tokens, 1))
    gains = (texts.mapInArrow(followers, "part int, slice bigint, size bigint, followers binary")
             .groupBy("part").applyInArrow(_score_followers(known), "slice bigint, size bigint, gains binary")
             .groupBy("slice").applyInArrow(_add_gains, "row bigint, gain double"))
    # Texts that are copies of learned ones, by a hash of their whole word sequence.
    keys = sums.where("whole").select("row", F.col("hash").alias("copy"))
    rows = texts.select("row", "doc_id", "learn", (F.octet_length("text") + 1).alias("bytes")).join(keys, "row")
    copies = rows.groupBy("copy").agg(F.sum(F.col("learn").cast("long")).alias("copies"))
    by_words = F.col("log10_p") + F.coalesce("gain", F.lit(0.0)) + float(end["log10_p"] + np.log10(1 - COPY_SHARE))
    others_like_it = F.col("copies") - F.col("learn").cast("long")  # a text is no copy of itself
    as_copy = F.when(others_like_it > 0, F.log10(others_like_it * (COPY_SHARE / max(int(end["uses"]), 1))))
    larger, smaller = F.greatest(by_words, as_copy), F.least(by_words, as_copy)
    score = F.when(others_like_it > 0, larger + F.log10(1 + F.pow(F.lit(10.0), smaller - larger))).otherwise(by_words)
    return (rows.join(copies, "copy").join(totals, "row").join(gains, "row", "left").withColumn("score", score)
            .select("doc_id", F.col("learn").alias("learned"), (F.col("n") + 1).cast("long").alias("n_tokens"),
                    (F.col("known") + int(end["uses"] > 0)).cast("long").alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"),
                    (F.col("base") + float(np.log10(end["uses"] + SMOOTHING)) - log_all).alias("base_score"),
                    "score", (-F.col("score") / float(np.log10(2)) / F.col("bytes")).alias("bits_per_byte")))
