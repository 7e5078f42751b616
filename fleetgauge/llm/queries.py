"""Corpus operators applied to the tables of a source folder, one function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetgauge.llm import (archives, decontamination, lexical_search, main_text, multi_index, near_duplicates, near_vectors,
                            pieces, repeats, sharding, toxicity)
from fleetgauge.session import scratch_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    placed = sharding.shard_records(_table(spark, source_dir, "documents"), "doc_id", "text", 16,
                                    scratch_dir(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def decontaminate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of each is hit."""
    return decontamination.contamination_report(_table(spark, source_dir, "documents"),
                                                _table(spark, source_dir, "benchmark"))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to ZIP-packaged web archives and read back record by record."""
    return archives.archive_round_trip(_table(spark, source_dir, "pages"))


def deduplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents"))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document by a model of the labelled ones that are not held out."""
    documents = _table(spark, source_dir, "documents")
    model = toxicity.train_on_labels(documents, _table(spark, source_dir, "labels"))
    return toxicity.score(documents, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def deduplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return near_vectors.near_vectors(_table(spark, source_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document, by the SentencePiece model in the folder TOKENIZER_DIR names."""
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(_table(spark, source_dir, "documents"), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "restored")


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier document has."""
    left = repeats.remove_repeats(_table(spark, source_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def extract_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every page without what surrounds it."""
    pages = _table(spark, source_dir, "pages")
    return main_text.extract_main_text(pages, main_text.train_on_pages(pages)).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def rank_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item's terms best."""
    return lexical_search.search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def find_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every 20th one."""
    embeddings = _table(spark, source_dir, "embeddings")
    return multi_index.nearest(embeddings.where("vec_id % 20 = 0"), embeddings)
