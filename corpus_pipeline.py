"""Prepares a training corpus from raw documents: filter, deduplicate, mix and tokenise.

Each stage is a function of (spark, docs, sf_dir). Its result is written as Parquet and read again as
the next stage's documents. ``sf_dir`` is the folder of the tables; the labels that the toxicity
filter learns from and the texts they belong to are read there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import exact_dedup, near_dedup, piece_tokens, source_mix, toxicity
from llm.queries import PIECE_MODEL, TOXIC_FROM, labelled_texts, read_table
from llm.shared_tables import SharedTables

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    examples = labelled_texts(spark, sf_dir, "toxic", toxicity.MAX_TRAINING_ROWS)
    return toxicity.score_toxicity(docs, toxicity.learn_toxicity(examples)).where(F.col("score") < TOXIC_FROM).select(*COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.keep_one_of_equal(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, by five-word shingles."""
    return near_dedup.keep_one_of_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the training mix takes, or the parts of them, repeated as often as it takes them."""
    return source_mix.mixed_documents(docs).select(*COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return piece_tokens.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)).select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    tables, docs = SharedTables(spark), read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = tables.write(stage(spark, docs, sf_dir))
    return docs
