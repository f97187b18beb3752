"""Jobs of (spark, base_dir) that apply the operators to the corpus tables.

``base_dir`` holds one Parquet table per name: documents (doc_id, text, lang, source, n_chars),
labels (doc_id, quality, toxic) and embeddings (vec_id, embedding, label).
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import (
    collocations,
    context_mixing,
    exact_dedup,
    near_dedup,
    personal_data,
    piece_tokens,
    quality,
    sharding,
    source_mix,
    token_alignment,
    token_files,
    toxicity,
    vector_search,
)
from llm.shared_tables import shared_folder

SHARDS = 24
TOXIC_FROM = 0.7
GOOD_FROM = 0.3
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in the training shards."""
    return sharding.assign_shards(read_table(spark, base_dir, "documents"), SHARDS)


def piece_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text that they decode to."""
    return piece_tokens.round_trip_digests(read_table(spark, base_dir, "documents"), tokenizer_path(PIECE_MODEL))


def labelled_texts(spark: SparkSession, base_dir: str, label: str, max_rows: int, held_out: Column | None = None) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents that a model may learn from.

    The sample is drawn from the labels, so only its own texts are moved; its size bounds the broadcast.
    """
    labels = read_table(spark, base_dir, "labels").where(F.col(label).isNotNull())
    if held_out is not None:
        labels = labels.where(~held_out)
    sample = labels.select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(max_rows)
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return documents.join(F.broadcast(sample), "doc_id").select("text", "label")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the documents is held out from learning."""
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = toxicity.learn_toxicity(labelled_texts(spark, base_dir, "toxic", toxicity.MAX_TRAINING_ROWS, held_out))
    scored = toxicity.score_toxicity(read_table(spark, base_dir, "documents").select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality; a fifth of the documents is held out from learning."""
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = quality.learn_quality(labelled_texts(spark, base_dir, "quality", quality.MAX_LABELLED_ROWS, held_out))
    scored = quality.score_quality(read_table(spark, base_dir, "documents").select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def source_mix_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    return source_mix.mixed_word_counts(read_table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to, by two-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents"), words=2, threshold=0.8)


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log10 probability; a tenth of the documents is held out from learning."""
    learn = F.coalesce(_fold(10) != 0, F.lit(True))
    scored = context_mixing.score_texts(read_table(spark, base_dir, "documents"), learn)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector."""
    return vector_search.top_matches(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def token_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    aligned = token_alignment.align_tokens(read_table(spark, base_dir, "documents"), tokenizer_path(BYTE_TOKENIZER),
                                           tokenizer_path(PIECE_MODEL), digest_groups=True)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    found = collocations.find_collocations(read_table(spark, base_dir, "documents"))
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


PHRASE_COLLOCATIONS_SQL = (Path(__file__).parent / "collocations.sql").read_text(encoding="utf-8")


def token_file_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of the corpus's token files, which are written to the shared folder first."""
    folder = f"{shared_folder(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, base_dir, "documents"), tokenizer_path(BYTE_TOKENIZER), folder)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
