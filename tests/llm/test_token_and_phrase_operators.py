"""Token alignment, token files and collocations against the tokenizer libraries and plain loops.

The texts are made up for the tests, odd characters and special tokens' strings included.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from llm import byte_tokens, collocations, token_alignment, token_files
from llm.elias_fano import AscendingNumbers
from llm.queries import BYTE_TOKENIZER, PHRASE_COLLOCATIONS_SQL, PIECE_MODEL, tokenizer_path

COLUMNS = "doc_id long, text string, lang string, row string, a string, start string, rank string"
PARTS = ["the", " The", "  ", "\n", "a.b", " over, all", "é", "日本", "🙂", "\t", "'s", "12 345", "\x00", "\x1c", "\x85", "​", " ", ";", "x"]


@pytest.fixture(scope="module")
def rows():
    """Repeated rows and ids, null values, a very long text, and columns that clash with the operators' own."""
    draw = random.Random(11)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(1, 60))) for _ in range(150)]
    texts += [None, "", " ", "a ▁ b", "<|endoftext|> and  <|endoftext|>", "</s><0x41>", "over all the " * 4000, "same text"] + ["same text"] * 30
    found = [(number if number % 17 else None, text, ("en", "de", None)[number % 3], "r", "a", "s", "k") for number, text in enumerate(texts)]
    return found + found[:9]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


@pytest.mark.parametrize("plain", [False, True])
def test_byte_tokens_equal_the_library(plain, library):
    encoder = byte_tokens.ByteTokenizer(byte_tokens.read_definition(tokenizer_path(BYTE_TOKENIZER)), plain)
    library = Tokenizer.from_str(library.to_str())
    library.encode_special_tokens = plain
    draw = random.Random(2)
    texts = ["".join(draw.choices([*PARTS, "<|endoftext|>", "　", "᠎", "\r"], k=draw.randint(0, 12))) for _ in range(5000)]
    ids, lengths = encoder.encode_all(texts)
    parts = np.split(ids, np.cumsum(lengths)[:-1])
    assert [part.tolist() for part in parts] == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_ascending_numbers_are_read_back_from_any_place():
    draw = np.random.default_rng(5)
    for count, greatest in [(0, 1), (1, 0), (1, 2**63), (900, 10), (900, 2**64 - 1), (3000, 3000), (513, 1 << 20)]:
        numbers = np.sort(draw.integers(0, greatest, count, dtype=np.uint64, endpoint=True))
        numbers[count // 2:] = numbers[-1:]  # a long run of equal numbers
        coded = AscendingNumbers.of(numbers)
        again = AscendingNumbers.from_arrays(coded.arrays("n"), "n")
        for _ in range(100):
            first, end = sorted(draw.integers(0, count + 2, 2))
            assert again.between(int(first), int(end)).tolist() == numbers[first:end].tolist()


@pytest.mark.parametrize("part_tokens", [1 << 27, 500])
def test_token_files_hold_every_document_in_order(spark, docs, rows, none, library, scratch, part_tokens, monkeypatch):
    monkeypatch.setattr(token_files, "PART_TOKENS", part_tokens)
    monkeypatch.setattr(byte_tokens, "GROUP_CHARS", 400)
    token_files.write_token_files(docs, tokenizer_path(BYTE_TOKENIZER), scratch + "/tokens")
    found = sorted(token_files.read_token_files(spark, scratch + "/tokens").collect(), key=lambda row: row.start)
    assert [row.doc_id for row in found] == sorted((row[0] for row in rows), key=lambda doc_id: (doc_id is not None, doc_id))
    want = Counter((row[0], tuple(library.encode(row[1] or "", add_special_tokens=False).ids) + (0,)) for row in rows)
    assert Counter((row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in found) == want
    start = 0
    for row in found:
        assert (row.start, row.n_tokens) == (start, len(row.ids) // 4)
        start += row.n_tokens
    token_files.write_token_files(none, tokenizer_path(BYTE_TOKENIZER), scratch + "/none")
    assert token_files.read_token_files(spark, scratch + "/none").count() == 0


def _ends(tokens: list[bytes]) -> list[int]:
    return np.cumsum([len(token) for token in tokens]).tolist()


@pytest.mark.parametrize("steps", [1 << 20, 7])
def test_token_alignment_matches_plain_loops(docs, rows, none, library, steps, monkeypatch):
    monkeypatch.setattr(token_alignment, "PIECE_STEPS", steps)
    rows = [row for row in rows if steps > 7 or len(row[1] or "") < 5000]
    docs = docs if steps > 7 else docs.where(F.coalesce(F.length("text"), F.lit(0)) < 5000)
    library = Tokenizer.from_str(library.to_str())
    library.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    aligned, linked = [], Counter()
    for doc_id, text, *_ in rows:
        links, groups, a, b = [], [], [], []
        if text and "▁" not in text:
            encoded = library.encode(" " + text, add_special_tokens=False)
            a, b = encoded.ids, pieces.encode(text)
            # The byte ranges of a's tokens, from the ranges of characters that the library reports for whole characters.
            a_ends = _ends([_byte_level(token) for token in encoded.tokens])
            b_ends = _ends([bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in
                            ((i, pieces.id_to_piece(i)) for i in b)])
            assert a_ends[-1] == b_ends[-1] == len((" " + text).encode())
            at_b = 0
            for i, end in enumerate(a_ends):
                start = a_ends[i - 1] if i else 0
                while at_b and b_ends[at_b - 1] > start:
                    at_b -= 1
                while b_ends[at_b] <= start:
                    at_b += 1
                j = at_b
                while j < len(b) and (b_ends[j - 1] if j else 0) < end:
                    links.append((a[i], b[j]))
                    j += 1
            common, a_from, b_from = sorted(set(a_ends) & set(b_ends)), 0, 0
            for end in common:
                a_to, b_to = a_ends.index(end) + 1, b_ends.index(end) + 1
                groups.append(",".join(map(str, a[a_from:a_to])) + "|" + ",".join(map(str, b[b_from:b_to])))
                a_from, b_from = a_to, b_to
        aligned.append((doc_id, a, b, groups, links))
        linked.update(links)
    most = defaultdict(int)
    for (_, b), count in linked.items():
        most[b] = max(most[b], count)
    want = Counter((doc_id, len(a), len(b), len(groups), len(links), ";".join(groups), sum(linked[pair] == most[pair[1]] for pair in links),
                    sum(linked[pair] for pair in links)) for doc_id, a, b, groups, links in aligned)
    paths = tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_MODEL)
    found = token_alignment.align_tokens(docs, *paths).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    assert Counter(map(tuple, found.collect())) == want
    assert token_alignment.align_tokens(none, *paths, digest_groups=True).count() == 0


def _byte_level(token: str) -> bytes:
    """A byte-level token's bytes: what is no printable byte stands from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = [byte for byte in range(256) if byte not in printable]
    return bytes(ord(char) if ord(char) < 0x100 else other[ord(char) - 0x100] for char in token)


def test_collocations_match_reference_sql(spark, docs, none, scratch, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 3000)
    docs.write.parquet(scratch + "/documents")
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{scratch}/documents/*.parquet')")
    want = connection.execute(PHRASE_COLLOCATIONS_SQL).fetchall()
    assert len(want) >= 10
    assert sorted(map(tuple, collocations.find_collocations(docs).collect())) == sorted(want)
    assert collocations.find_collocations(none).count() == 0


def test_longer_collocations_match_a_plain_loop(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choices("ab", k=12)) for _ in range(60)]
    found = collocations.find_collocations(spark.createDataFrame([(text, "x") for text in texts], "text string, lang string"),
                                           max_words=5, min_count=20, absorbed=0.45, top=1000)
    counts = Counter(tuple(words[i:i + size]) for words in map(str.split, texts) for size in range(1, 6) for i in range(13 - size))
    frequent = {phrase: count for phrase, count in counts.items() if len(phrase) > 1 and count >= 20}
    want = set()
    for phrase, a in frequent.items():
        cuts = [(10**6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
        inside = [count for longer, count in frequent.items() if len(longer) > len(phrase) and f" {' '.join(phrase)} " in f" {' '.join(longer)} "]
        if all(count < 0.45 * a for count in inside):
            want.add((" ".join(phrase), a, min(cuts)[0]))
    assert {(row.phrase, row.a, row.score) for row in found.collect()} == want and want
