"""Training-data reports over the stored tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from obsflow.llm import (
    best_fit,
    language_model,
    mixing,
    packing,
    phrases,
    quality_rules,
    secret_scan,
    similarity_join,
    token_files,
    toxicity,
    vector_search,
)
from obsflow.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How a mix of all sources at target weights uses each document."""
    return mixing.words_taken(read_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in every document."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), id_bytes=0)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and toxic spans."""
    return toxicity.toxicity_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similarity_join.similar_groups(read_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token files, as read back from them."""
    return token_files.token_file_documents(token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json")))


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, its distance from ordinary prose, and whether it is kept."""
    return quality_rules.judge_texts(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a language model of nine tenths of them."""
    return language_model.score_documents(read_table(spark, folder, "documents"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in as few sequences of 1,024 tokens as possible."""
    return best_fit.pack_best_fit(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), keep_ids=False)
