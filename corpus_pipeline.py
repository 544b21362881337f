"""Prepare a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, in
their own columns; the last returns training sequences.  A stage's result is
written before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sentiloom.llm.binary_packing import pack_documents
from sentiloom.llm.compression_rules import passing_documents
from sentiloom.llm.exact_dedup import without_copies
from sentiloom.llm.jaccard_join import keep_one_per_component
from sentiloom.llm.source_mix import mixed_documents
from sentiloom.session import materialize, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or random."""
    return passing_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document for each text."""
    return without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return keep_one_per_component(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the words."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut token ids into sequences of power-of-two length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
