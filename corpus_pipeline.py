"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes (spark, docs, base_dir) and returns what it keeps.  Between
stages the documents are written to the cluster's shared folder, so that a
later stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from budgetlens.llm.benchmark_overlap import drop_contaminated
from budgetlens.llm.byte_pairs import with_token_ids
from budgetlens.llm.languages import keep_known_languages
from budgetlens.llm.near_copies import drop_near_copies
from budgetlens.llm.personal_data import redact_personal_data
from budgetlens.llm.tables import open_table, written


def identify_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without text in any language."""
    return keep_known_languages(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of near-copies."""
    return drop_near_copies(docs, similarity=0.8)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    return drop_contaminated(docs, open_table(spark, base_dir, "benchmark"), window=10)


def redact(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return with_token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("identify_languages", identify_languages),
    ("remove_near_copies", remove_near_copies),
    ("remove_benchmark_passages", remove_benchmark_passages),
    ("redact", redact),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = open_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)
