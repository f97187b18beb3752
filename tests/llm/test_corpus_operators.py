"""The corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from llm import (
    context_mixing,
    exact_dedup,
    near_dedup,
    personal_data,
    piece_tokens,
    quality,
    sharding,
    source_mix,
    toxicity,
    vector_search,
)
from llm.word_hashes import hash_spans

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ra") for b in ("t", "n", "rim", "dol", "pes")]


def _texts(seed: int = 3) -> list[str | None]:
    """Invented texts: copies, near copies, odd white space, very long and empty ones."""
    draw = random.Random(seed)
    texts: list[str | None] = [" ".join(draw.choices(WORDS, k=draw.randint(1, 120))) for _ in range(120)]
    for text in texts[:40]:
        words = text.split()
        words[draw.randrange(len(words))] = "changed"
        texts += [" ".join(words), text, text.replace(" ", "\n ") + " ", text.upper()]
    return texts + [None, "", " \t\n", "é", "one", "one", "x" * 30_000, "a b " * 20_000]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with null ids and sources, repeated rows, and a column that clashes with a result's name."""
    rows = [(i if i != 7 else None, t, "en", None if i % 11 == 0 else f"s{i % 3}", len(t or ""), "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows + rows[:5], COLUMNS).repartition(5, "doc_id").cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def _key(value):
    return (value is None, value or 0)


def test_exact_duplicates_match_brute_force(docs, none, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FIRST_DIGIT_BYTES", 8)
    groups: dict[str, list] = {}
    for row in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", row.text or ""), []).append(row)
    want = []
    for text, rows in groups.items():
        keep = min(rows, key=lambda r: (-len(r.text or ""), _key(r.doc_id))).doc_id
        want += [(r.doc_id, keep, len(rows), hashlib.sha256(text.encode()).hexdigest()) for r in rows]
    found = exact_dedup.exact_duplicates(docs).collect()
    order = lambda row: (_key(row[0]), row[3])
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=order) == sorted(want, key=order)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter({r.text_sha256: 1 for r in found})
    assert exact_dedup.keep_one_of_equal(docs).count() == len(groups)
    assert exact_dedup.exact_duplicates(none).count() == 0


@pytest.mark.parametrize("block", [1024, 4])
def test_near_duplicates_match_brute_force(docs, block, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", block)
    rows = docs.collect()
    sets = []
    for row in rows:
        words = (row.text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = {r: min((_key(rows[i].doc_id) for i in range(len(rows)) if root[i] == r))[1] for r in set(root)}
    want = sorted(((rows[i].doc_id or -1, len(sets[i]), least[root[i]]) for i in range(len(rows))))
    found = near_dedup.near_duplicates(docs, words=2).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or 0) for r in found) == want


def test_near_duplicates_of_no_documents(none):
    assert near_dedup.near_duplicates(none).count() == 0


def test_piece_tokens_equal_the_library(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    vocabulary = piece_tokens.PieceVocabulary(piece_tokens.read_model(model))
    draw = random.Random(5)
    pieces = list(vocabulary.ids)
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 8))) for _ in range(3000)]
    texts += ["".join(draw.choices("  ab\n.é日🙂▁0", k=draw.randint(1, 30))) for _ in range(3000)] + [" " * n + "x" for n in range(70)]
    for text in texts + ["", "</s> <0x0A> <unk>"]:
        ids = vocabulary.encode(text).tolist()
        assert ids == library.encode(text, add_eos=True)
        assert vocabulary.decode(ids) == library.decode(ids)
    encoded = piece_tokens.encode_texts(docs, model)
    want = Counter((r.doc_id, tuple(library.encode(r.text or "", add_eos=True))) for r in docs.collect())
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == want
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = Counter((doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(list(ids)))) for doc_id, ids in want.elements())
    assert Counter(map(tuple, piece_tokens.round_trip_digests(docs, model).collect())) == digests


def test_shards_are_gapless_and_only_the_new_shard_gains(docs, none):
    rows = sharding.assign_shards(docs, 7, slot_buckets=3).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 7) for r in rows)
    assert sharding.assign_shards(none, 7).count() == 0


def test_jump_shard_is_even(spark):
    counts = spark.range(40_000).groupBy(sharding.jump_shard(F.col("id"), 10)).count().collect()
    assert len(counts) == 10 and all(3_700 < r["count"] < 4_300 for r in counts)


def test_mix_meets_targets(docs, none):
    rows = source_mix.mixed_word_counts(docs).collect()
    assert sum(r["size"] for r in rows) == sum(len((r.text or "").encode().split()) for r in docs.collect())
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 1
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == sum(r.taken for r in rows)
    again = source_mix.mixed_word_counts(docs).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))
    assert source_mix.mixed_word_counts(none).count() == 0


def test_targets_share_the_excess():
    sizes = np.array([100, 100, 1000])
    targets = source_mix.source_targets(sizes, source_mix.MixPlan())
    assert targets.tolist() == [200, 200, 1400]
    assert source_mix.source_targets(np.zeros(0, dtype=np.int64), source_mix.MixPlan()).tolist() == []


def test_top_matches_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.normal(0, 0.3, (300, 6)))]
    odd = [(300, None), (301, [None] * 6), (302, [float("nan")] * 6), (None, [1.0] * 6), (303, [0.0] * 6), (305, vectors[5][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").repartition(3)
    values = {r.vec_id: np.floor(64 * np.array(r.embedding, dtype=float)).astype(int) for r in table.collect()
              if r.vec_id is not None and r.vec_id not in (300, 301, 302)}
    want = []
    for query in [i for i in values if i % 20 == 0]:
        scores = sorted((-int(values[query] @ v), i) for i, v in values.items() if i != query)[:5]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    found = vector_search.top_matches(table, F.col("vec_id") % 20 == 0, k=5)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert vector_search.top_matches(table.where("false"), F.lit(True)).count() == 0


def test_personal_data_is_found_and_discovered(spark, none):
    # Made-up addresses and numbers.
    rows = [(i, f"filler é words then contact address: user{i}@mail{i}.example.org and more") for i in range(12)]
    rows += [(100, "filler text with contact address: someone@intranet7 and more"), (101, "at 10.0.0.255 or 10.0.0.256"),
             (102, "card 4111 1111 1111 1111, phone +1 (555) 010-9999."), (103, None), (104, "1" * 50_000 + "a" * 50_000)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    assert (found[3].n_email, found[3].base) == (1, f"email:{rows[3][1].index('user3')}:{rows[3][1].index(' and more')}")
    assert found[100].n_email == 0 and found[100].spans == f"email:{rows[12][1].index('someone')}:{rows[12][1].index(' and more')}"
    assert found[101].base == "ip:3:13"
    assert found[102].base == "card:5:24,phone:32:49"
    assert found[103].spans == found[104].spans == ""
    assert personal_data.find_personal_data(none).count() == 0


def test_numbers_with_spaces_are_discovered_whole(spark):
    # Made-up phone numbers.
    rows = [(i, f"filler you can call me at +1 (017) 555-{7000 + i} today") for i in range(24)]
    rows += [(100, "filler please call me at 0175 555 7713, today"), (101, "filler please call me at (017) 555 99 12."), (102, "it was 0175 555 7714 then")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[100].spans, found[101].spans, found[102].spans) == ("phone:25:38", "phone:25:40", "")
    assert all(found[i].spans == found[i].base == "phone:26:43" for i in range(24))


def test_unknown_identifiers_do_not_count_against_a_context(spark):
    # Made-up addresses; a third of those in the first context has a form that no fixed pattern knows.
    rows = [(i, f"filler contact address: user{i}@mail{i}.example.org and more") for i in range(12)]
    rows += [(100 + i, f"filler contact address: user{i}@intranet{i} and more") for i in range(6)] + [(200, "filler contact address: 2021-05-06 and more")]
    # As many dates as addresses: this context tells nothing.
    rows += [(300 + i, f"filler last seen: other{i}@mail{i}.example.org") for i in range(8)] + [(400 + i, f"filler last seen: 2021-05-{10 + i}") for i in range(8)]
    rows += [(500, "filler last seen: somebody@intranet")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[100 + i].spans == f"email:24:{24 + len(f'user{i}@intranet{i}')}" for i in range(6))
    assert found[200].spans == found[500].spans == found[400].spans == ""


def test_text_probabilities(docs, none):
    learn = F.col("doc_id") % 4 != 0
    rows = context_mixing.score_texts(docs, learn).collect()
    texts = [((r.text or "").encode().lower().split() + [b"\n"], r.doc_id is not None and r.doc_id % 4 != 0, r.doc_id) for r in docs.collect()]
    counts = Counter(w for words, learned, _ in texts if learned for w in words)
    total = sum(counts.values())
    scale = math.log10(total + 0.1 * (len(counts) + 1))
    want = sorted((_key(i), len(w), sum(counts[x] > 0 for x in w), round(sum(math.log10(counts[x] + 0.1) - scale for x in w), 3)) for w, _, i in texts)
    assert sorted((_key(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 3)) for r in rows) == want
    assert {r.train_tokens for r in rows} == {total} and all(r.score < 0 for r in rows)
    assert context_mixing.score_texts(none, learn).count() == 0


def test_the_word_before_counts(spark):
    draw = random.Random(6)
    after = {word: draw.sample(WORDS, 3) for word in WORDS}  # invented texts in which three words can follow each word

    def text() -> str:
        words = [draw.choice(WORDS)]
        while len(words) < 60:
            words.append(draw.choice(after[words[-1]]))
        return " ".join(words)

    held_out = [text() for _ in range(20)]
    rows = [(i, text()) for i in range(100, 700)] + list(enumerate(held_out)) + [(20 + i, " ".join(sorted(t.split()))) for i, t in enumerate(held_out)]
    scored = {r.doc_id: r for r in context_mixing.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100).collect()}
    # The same words in another order are less likely, and by as much as a plain count of all contexts says.
    gain = _plain_context_gains([(i, t.split(), i >= 100) for i, t in rows])
    for i, t in enumerate(held_out):
        assert scored[i].score > scored[i].base_score and scored[i].score > scored[20 + i].score
        assert scored[i].score - scored[20 + i].score == pytest.approx(gain[i] - gain[20 + i], abs=0.2)


def _plain_context_gains(texts) -> Counter:
    """Gains by the one and two words before, each start of a code looked up in plain dictionaries."""
    bits = context_mixing.CODE_BITS
    seen = [(i, *run, learned) for i, words, learned in texts for run in zip(["\n", "\n", *words], ["\n", *words], [*words, "\n"])]
    code = {w: int(hash_spans(np.frombuffer(w.encode(), dtype=np.uint8), np.array([0]), np.array([len(w)]))[0][0]) >> (64 - bits) for *_, w, _ in seen}
    uses = Counter(w for *_, w, learned in seen if learned)
    total = sum(uses.values())
    new = min(max((sum(n == 1 for n in uses.values()) + 1) / (total + 2), 1e-6), 0.5)
    gains, weights = Counter(), np.tile(np.array(context_mixing.FIRST_MIX), (64, 1))
    for left in range(bits, 0, -1):
        share, counts = Counter(), Counter()
        for w, n in uses.items():
            share[code[w] >> (left - 1)] += (1 - new) * n / total
        for _, two, one, w, learned in seen:
            counts[one, code[w] >> (left - 1)] += learned
            counts[two, one, code[w] >> (left - 1)] += learned
        rows = []
        for i, two, one, w, learned in seen:
            start, bit = code[w] >> left, (code[w] >> (left - 1)) & 1
            zero_share, one_share = (share[2 * start + b] + new / 2 ** (bits - left + 1) for b in (0, 1))
            p = one_share / (zero_share + one_share)
            inputs, levels = [math.log(p / (1 - p))], []
            for context in ((one,), (two, one)):
                no, yes = (counts[(*context, 2 * start + b)] - (learned and bit == b) for b in (0, 1))
                inputs.append(math.log((yes + 0.5 * p) / (no + 0.5 * (1 - p))) - inputs[0])
                levels.append(min(int(math.log2(no + yes + 1)), 7))
            if levels[0]:
                rows.append((i, bit, learned, p, 8 * levels[0] + levels[1], *inputs))
        i, bit, learned, p, gate, *inputs = (np.array(v) for v in zip(*rows))
        weights = context_mixing._learn_weights(weights, gate[learned], [v[learned] for v in inputs], bit[learned])
        mixed = 1 / (1 + np.exp(-sum(weights[gate, k] * v for k, v in enumerate(inputs))))
        for text, gain in zip(i.tolist(), np.log10(np.where(bit == 1, mixed / p, (1 - mixed) / (1 - p)))):
            gains[text] += gain
    return gains


def test_two_words_before_count_together(spark):
    # Invented texts: what follows two words depends on both, and either of them alone tells nothing.
    draw = random.Random(8)

    def text(turn: int) -> str:
        words = []
        for _ in range(30):
            one, two = draw.randrange(4), draw.randrange(4)
            words += [f"first{one}", f"second{two}", f"third{(one + two + turn) % 4}"]
        return " ".join(words)

    rows = [(i, text(0)) for i in range(100, 500)] + [(i, text(i % 2)) for i in range(40)]
    scored = {r.doc_id: r.score for r in context_mixing.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100).collect()}
    assert min(scored[i] for i in range(0, 40, 2)) > max(scored[i] for i in range(1, 40, 2)) + 30


def test_busy_words_are_counted_in_parts(spark, monkeypatch):
    draw = random.Random(9)
    rows = [(i, " ".join(w for _ in range(40) for w in ("the", draw.choice(WORDS[:8])))) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    whole = {r.doc_id: r.score for r in context_mixing.score_texts(table, F.col("doc_id") >= 30).collect()}
    monkeypatch.setattr(context_mixing, "PART_WORDS", 2000)
    parts = {r.doc_id: r.score for r in context_mixing.score_texts(table, F.col("doc_id") >= 30).collect()}
    assert parts.keys() == whole.keys() and all(parts[i] == pytest.approx(whole[i], rel=0.05) for i in whole)


def test_listing_long_texts_takes_bounded_memory():
    draw = np.random.default_rng(10)
    texts = [" ".join(map(str, draw.integers(0, 50_000, 4000))) for _ in range(1000)]  # invented texts of 4 million words in one batch
    batch = pa.RecordBatch.from_pydict({"row": range(1000), "doc_id": range(1000), "learn": [True] * 1000, "text": texts})
    frequent, ranks = SimpleNamespace(value=[np.zeros(1, dtype=np.int64)] * 3), SimpleNamespace(value=np.zeros(1, dtype=np.uint32))
    tracemalloc.start()
    listed = sum(sum(found["size"].to_pylist()) for found in context_mixing._list_followers(frequent, ranks, 8, 1.0)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert listed == 4001 * 1000 and peak < 160e6


def test_held_out_texts_are_likelier_than_by_word_frequency(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    scored = context_mixing.score_texts(table, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0).where("not learned").toPandas()
    assert scored["score"].mean() > scored["base_score"].mean()


def test_gates_are_learned_on_every_word(spark, monkeypatch):
    learned, learn_gates = [], context_mixing._learn_gates
    monkeypatch.setattr(context_mixing, "_learn_gates", lambda *given: learned.append(learn_gates(*given)) or learned[-1])
    words = 110_000
    table = spark.range(110).select(F.col("id").alias("doc_id"), F.expr("array_join(transform(sequence(0, 999), i -> lpad(id * 1000 + i, 6, '0')), ' ')").alias("text"))
    assert context_mixing.score_texts(table, F.lit(True)).count() == 110
    # Eight bits for each byte of each word and the space after it, and for the one end.
    assert learned[0][1].sum() == 8 * (7 * words + 1)


def test_toxicity_and_quality_on_held_out_rows(spark, none):
    # Invented insults and junk mark the rows to find.
    draw, rows = random.Random(4), []
    for i in range(900):
        words = draw.choices(WORDS, k=60)
        if i % 4 == 0:
            words[draw.randrange(60)] = draw.choice(["zonkhead", "blergface"])
        junk = i % 5 == 0
        rows.append((i, " ".join(w + "###" for w in words) if junk else " ".join(words), int(i % 4 == 0), int(not junk)))
    table = spark.createDataFrame(rows + [(1000, None, None, None), (1001, "", None, None)], "doc_id long, text string, toxic int, good int")
    for name, learn, score in (("toxic", toxicity.learn_toxicity, toxicity.score_toxicity), ("good", quality.learn_quality, quality.score_quality)):
        model = learn(table.where("doc_id % 3 != 0").select("text", F.col(name).alias("label")))
        scored = score(table, model).collect()
        assert len(scored) == 902 and all(0 <= r.score <= 1 for r in scored)
        held_out = [r for r in scored if r.doc_id % 3 == 0 and r[name] is not None]
        assert sum((r.score >= 0.5) == bool(r[name]) for r in held_out) >= 0.97 * len(held_out)
        assert score(none, learn(table.where("false").select("text", F.col(name).alias("label")))).count() == 0


def test_pipeline_stages_keep_the_documents_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        if name != "source_mix":
            assert 0.8 * before <= docs.count() <= before
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == docs.count()


def test_mixed_rows_are_continuous_parts_of_their_documents(spark):
    texts = [" ".join(f"d{i}w{n}" for n in range(40 + 37 * (i % 9))) + " " for i in range(300)]
    table = spark.createDataFrame([(i, t, f"s{i % 4}", "kept") for i, t in enumerate(texts)], "doc_id long, text string, source string, spans string")
    mixed = source_mix.mixed_documents(table).collect()
    assert all(row.text in texts[row.doc_id] and row.spans == "kept" for row in mixed)
    assert sum(len(row.text.split()) for row in mixed) == sum(r.taken for r in source_mix.mixed_word_counts(table).collect())


def test_columns_with_inner_names_are_kept(docs):
    clashing = docs.withColumns({name: F.lit(name) for name in ("_row", "_words", "row", "passed", "spans", "document", "group")})
    for keep in (exact_dedup.keep_one_of_equal, near_dedup.keep_one_of_similar, source_mix.mixed_documents):
        found = keep(clashing)
        assert found.schema.names == clashing.schema.names
        assert all(row["_row"] == "_row" and row["spans"] == "spans" for row in found.collect())
