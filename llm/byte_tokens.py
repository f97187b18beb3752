"""Byte-level BPE ids of many texts at once, by the tokenizers library.

Most words of a corpus occur again and again. The library's splitting pattern never joins a word
with what stands before its leading space, so a word is encoded once, remembered for a while,
and the texts' ids are put together from the words' ids. The result equals encoding each
text as a whole.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

GROUP_CHARS = 1_000_000
WORDS_AT_ONCE = 200
KNOWN_WORDS = 1_000_000
# White space as the library's splitting pattern sees it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A run of letters and digits never joins a mark behind it, so "word," is two words here.
_WORD = re.compile(f" ?[^\\W_]+(?=[.,;:!?])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class Numbering(dict):
    """Numbers keys from 0 in the order in which they are first looked up."""

    def __missing__(self, key) -> int:
        number = self[key] = len(self)
        return number


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat((starts - before).astype(np.int32), lengths) + np.arange(int(lengths.sum()), dtype=np.int32)


def sums_of_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values``; runs follow one another and may be empty."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def groups_of_texts(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges (first, end) of texts that are together no longer than ``GROUP_CHARS``, or one text alone."""
    first, chars = 0, 0
    for number, text in enumerate(texts):
        if number > first and chars + len(text) > GROUP_CHARS:
            yield first, number
            first, chars = number, 0
        chars += len(text)
    if first < len(texts):
        yield first, len(texts)


class ByteTokenizer:
    """Encoder for one tokenizer definition (the text of a ``tokenizer.json`` file).

    With ``plain_specials`` a special token's string inside a text is ordinary text; otherwise it
    becomes the special token.
    """

    def __init__(self, definition: str, plain_specials: bool = False):
        parts = json.loads(definition)
        splitting = parts["pre_tokenizer"]
        if (parts["normalizer"] or parts["model"]["type"] != "BPE" or splitting["type"] != "ByteLevel"
                or splitting["add_prefix_space"] or not splitting["use_regex"]):
            raise ValueError("only byte-level BPE without normalisation or an added space is supported")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain_specials
        self.vocabulary: dict[str, int] = self.tokenizer.get_vocab()
        self.specials = [] if plain_specials else [token["content"] for token in parts["added_tokens"]]
        self.line_end = self._encode("\n")[0]
        self._forget_words()

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn_words(self, words: list[str]) -> None:
        """Encode words that follow those already known.

        Words are encoded as lines of a longer text, where a line end is always a token of its own.
        White space could join the line ends and is encoded by itself.
        """
        starts, lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        blank = np.fromiter((word.isspace() for word in words), bool, len(words))
        lines = np.flatnonzero(~blank)
        for first in range(0, len(lines), WORDS_AT_ONCE):
            some = lines[first:first + WORDS_AT_ONCE]
            found = self._encode("".join(words[number] + "\n" for number in some))
            ends = np.flatnonzero(np.array(found) == self.line_end)
            starts[some] = len(self.ids) + np.concatenate([[0], ends[:-1] + 1])
            lengths[some] = len(self.ids) + ends - starts[some]
            self.ids.extend(found)
        for number in np.flatnonzero(blank):
            found = self._encode(words[number])
            starts[number], lengths[number] = len(self.ids), len(found)
            self.ids.extend(found)
        self.starts.frombytes(starts.tobytes())
        self.lengths.frombytes(lengths.tobytes())

    def _forget_words(self) -> None:
        self.numbers = Numbering()
        self.ids, self.starts, self.lengths = array("i"), array("q"), array("q")

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and each text's number of ids."""
        if len(self.numbers) > KNOWN_WORDS:
            self._forget_words()
        known, words, counts = len(self.numbers), array("i"), []
        for text in texts:
            before = len(words)
            if any(special in text for special in self.specials):
                words.append(-1)
            else:
                words.extend(map(self.numbers.__getitem__, _WORD.findall(text)))
            counts.append(len(words) - before)
        self._learn_words(list(itertools.islice(self.numbers, known, None)))
        ids, starts, lengths = np.frombuffer(self.ids, np.int32), np.frombuffer(self.starts, np.int64), np.frombuffer(self.lengths, np.int64)
        order, counts = np.array(words, dtype=np.int64), np.array(counts, dtype=np.int64)
        whole = [self._encode(texts[number]) for number in np.searchsorted(np.cumsum(counts), np.flatnonzero(order < 0), "right")]
        if whole:  # texts with special tokens are encoded as they are and stand behind the words
            sizes = np.array([len(found) for found in whole], dtype=np.int64)
            order[order < 0] = len(starts) + np.arange(len(whole))
            starts = np.concatenate([starts, len(ids) + np.cumsum(sizes) - sizes])
            lengths = np.concatenate([lengths, sizes])
            ids = np.concatenate([ids, *(np.array(found, dtype=np.int32) for found in whole)])
        return ids[concatenated_ranges(starts[order], lengths[order])], sums_of_runs(lengths[order], counts)


@functools.lru_cache(maxsize=2)
def byte_tokenizer(definition: str, plain_specials: bool = False) -> ByteTokenizer:
    """One encoder per worker process and definition."""
    return ByteTokenizer(definition, plain_specials)


def read_definition(path: str) -> str:
    """Content of a tokenizer file on the machine that plans the job; it travels to the executors with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
