"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  The first four return documents
with unchanged columns; the last returns pieces of token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.llm.contamination import remove_contamination
from strata.llm.jobs import TOKENIZER
from strata.llm.line_duplicates import drop_duplicate_lines
from strata.llm.near_duplicates import drop_near_duplicates
from strata.llm.packing import pack
from strata.llm.quality_rules import drop_low_quality
from strata.operators.storage import materialize
from strata.sources.raw import read_raw


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject repetitive documents and those unlike their language."""
    return drop_low_quality(docs)


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line of every group of similar lines."""
    return drop_duplicate_lines(docs)


def keep_first_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of documents; drop documents that mostly consist of them."""
    return remove_contamination(docs, read_raw(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", keep_first_lines),
    ("near_dedup", keep_first_documents),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    docs = read_raw(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
