"""Turns the stored documents into packed training sequences.

Each stage takes (spark, docs, folder) and works on what the stage before it
kept. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.llm import mixing, packing, secret_scan, similarity_join, toxicity
from obsflow.llm.common import stored
from obsflow.llm.queries import tokenizer_file
from obsflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    return toxicity.without_toxic(docs, read_table(spark, folder, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity_join.one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their credentials masked."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often, and as far, as their source's target weight takes them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids, two bytes each, placed in sequences of 4,096."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), id_bytes=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_copy),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents`; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-pipeline")
    return docs
