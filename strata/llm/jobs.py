"""Runnable corpus jobs: each takes a SparkSession and the folder that holds the tables.

They read ``documents``, ``pages``, ``benchmark`` and ``labels`` (Parquet) whole
and return one row per document, page, line or piece, with digests in place of
long values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.contamination import find_contamination
from strata.llm.credentials import find_credentials
from strata.llm.importance_resampling import importance_resample
from strata.llm.line_duplicates import duplicate_lines
from strata.llm.main_text import extract_main_text
from strata.llm.near_duplicates import near_duplicates
from strata.llm.packing import pack
from strata.llm.quality_model import score_quality
from strata.llm.quality_rules import judge_quality
from strata.llm.resharding import reshard
from strata.llm.vector_codes import codebook_digest, compress_vectors
from strata.llm.web_archive import read_archives, write_archives
from strata.operators.joins import broadcast_if_small
from strata.operators.storage import materialize, scratch_path
from strata.sources.raw import read_raw

TOKENIZER = "word_bpe_49k.json"


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return extract_main_text(read_raw(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark windows, and of which items."""
    found = find_contamination(read_raw(spark, folder, "documents"), read_raw(spark, folder, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 80% of their word pairs."""
    return near_duplicates(read_raw(spark, folder, "documents"), words=2)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files below the checkpoint folder and list the records read back."""
    root = scratch_path(spark, "archives")
    write_archives(read_raw(spark, folder, "pages"), root)
    return read_archives(spark, root).drop("payload", "url")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 4096 tokens, with a checksum of their ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(read_raw(spark, folder, "documents"), tokenizer).drop("ids")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts, distances from the language and verdict of every document."""
    return judge_quality(read_raw(spark, folder, "documents"))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = find_credentials(read_raw(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.array(*map(F.lit, ["assign", "access", "hex", "login", "endpoint", "opaque"]))
    placed = F.transform(
        F.concat("strong", "linked"),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("p"), s["kind"].alias("kind"), s["end"].alias("end")),
    )
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(joined(F.col("strong")), 256).alias("base_sha256"),
        joined(F.array_sort(placed)).alias("spans"),
    )


def document_line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every document with the first line that it resembles."""
    return duplicate_lines(read_raw(spark, folder, "documents"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document."""
    return score_quality(read_raw(spark, folder, "documents"), read_raw(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Move the documents from one shard per group of sources into eight shards of equal bytes."""
    docs = read_raw(spark, folder, "documents")
    old = F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(16)).cast("int")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return reshard(docs.withColumn("old_shard", old), 8).select(
        "doc_id",
        "size",
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of every embedding, with its squared error and that of all embeddings of its label."""
    coded, books = compress_vectors(read_raw(spark, folder, "embeddings"))
    coded = materialize(coded, "vector_codes")
    per_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(per_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its place in a tenth of the corpus drawn to resemble the benchmark."""
    return importance_resample(read_raw(spark, folder, "documents"), read_raw(spark, folder, "benchmark"))
