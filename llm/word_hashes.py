"""Words of many texts as 64-bit hashes, computed for a whole Arrow column at once.

A word is a maximal run of characters other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), with A-Z lower-cased. Hashes are equal for equal
words and differ otherwise, but for chance collisions of 64-bit values (about n^2 / 2^65 for n
different words). Work is done in slices of bounded size, so memory does not depend on how many
rows a batch holds; a single text longer than a slice makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, UTF-8 bytes, row offsets into them); null texts are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, content[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def find_words(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First bytes and end bytes of all words in order, and each row's offsets into them."""
    if not len(content):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    inside = ~_IS_SPACE[content]
    row_start = np.zeros(len(content) + 1, dtype=bool)
    row_start[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | row_start[:-1]))
    ends = np.flatnonzero(inside & (~after | row_start[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(content: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """Hashes of the bytes from each start to each end, one array for each array of ends."""
    powers, inverse = _powers_up_to(len(content))
    sums = np.zeros(len(content) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[content] * powers[:len(content)], out=sums[1:])
    return [mix((sums[end] - sums[starts]) * inverse[starts]) for end in ends]


def word_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, word hashes, row offsets into the hashes)."""
    for row, end, content, offsets in text_slices(texts):
        starts, ends, word_offsets = find_words(content, offsets)
        yield row, end, hash_spans(content, starts, ends)[0], word_offsets


def shingles(hashes: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``words`` words within a row; returns hashes and row offsets.

    A row with fewer words (but at least one) gives its whole sequence as one shingle; a row
    without words gives none.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate(([0], np.cumsum(made)))
    rows = np.repeat(np.arange(len(counts)), made)
    first = offsets[:-1][rows] + np.arange(out_offsets[-1]) - out_offsets[:-1][rows]
    last = offsets[1:][rows]
    value = np.zeros(len(first), dtype=np.uint64)
    padded = np.concatenate((hashes, np.zeros(words, dtype=np.uint64)))
    for k in range(words):
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + np.where(first + k < last, padded[first + k], np.uint64(k)))
    return value, out_offsets


def distinct_per_row(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row's values and drop repeats."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    first = np.ones(len(values), dtype=bool)
    first[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[first], np.searchsorted(rows[first], np.arange(len(offsets)))


def count_words(texts: pa.Array) -> np.ndarray:
    """Number of words of each text; null texts have none."""
    counts = np.zeros(len(texts), dtype=np.int64)
    for row, end, content, offsets in text_slices(texts):
        inside = ~_IS_SPACE[content]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        firsts = offsets[:-1][np.diff(offsets) > 0]
        starts[firsts] = inside[firsts]
        counts[row:end] = np.diff(np.concatenate(([0], np.cumsum(starts)))[offsets])
    return counts
