"""Turn raw documents into training sequences: clean, deduplicate, mask personal data and pack.

Each stage takes ``(spark, docs, data_dir)`` and gets all that the one before it
kept, written as Parquet and read again. All but the last return the columns of
the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from brook.llm.frames import read_table, store, with_new_text
from brook.llm.packing import pack_documents
from brook.llm.personal_data import find_personal_data
from brook.llm.quality import judge_documents
from brook.llm.repeats import remove_repeats
from brook.llm.simhash import without_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    return with_new_text(judge_documents(docs, carry=True).where("kept"), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, that with the smallest id, of each near-duplicate group."""
    return without_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long passages that an earlier one has; those with no other text go."""
    cleaned = remove_repeats(docs, carry=True)
    return with_new_text(cleaned.where("n_removed < n_words or n_words = 0"), docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return with_new_text(find_personal_data(docs, replace=True, carry=True), docs)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents packed into sequences of at most 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("personal_data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs
