"""From raw documents to token ids: a corpus cleaned in stages.

Each stage takes all that the one before it kept, is written as Parquet and read
again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetgauge.llm import decontamination, near_duplicates, pieces, repeats, toxicity
from fleetgauge.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5 by a model of the labelled ones."""
    model = toxicity.train_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id.

    Of rows that repeat a doc_id one stays; rows without doc_id all stay.
    """
    kept = near_duplicates.near_duplicates(docs).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    chosen = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.select(docs.columns).union(docs.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 bytes or more that an earlier document has.

    Rows without doc_id stay as they are; of rows that repeat one, each keeps its own text.
    """
    named = docs.where("doc_id IS NOT NULL")
    left = (repeats.remove_repeats(named, whole_characters=True)
            .select(F.col("doc_id").alias("left_id"), "text_hash", F.col("kept").cast("string").alias("left_over"))
            .dropDuplicates(["left_id", "text_hash"]))
    bare = named.select(
        F.struct(*[F.when(F.col(c).isNotNull(), F.lit("")).alias(c) if c == "text" else F.col(c) for c in docs.columns]).alias("row"),
        F.xxhash64(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("row_hash"))
    text = F.when(F.col("row.text").isNotNull(), F.col("left_over"))
    new = {"text": text, "n_chars": F.coalesce(F.char_length(text).cast("long"), F.col("row.n_chars"))}
    cut = bare.join(left, (F.col("row.doc_id") == F.col("left_id")) & (F.col("row_hash") == F.col("text_hash")))
    return cut.select([new.get(c, F.col("row")[c]).alias(c) for c in docs.columns]).union(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark, each row judged by its own text."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    hit = decontamination.contaminated_documents(docs, benchmark).where("n_hit > 0").select(F.col("doc_id").alias("hit_id"), "text_hash").distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]) & (F.xxhash64(docs["text"]) == hit["text_hash"]), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text, by the SentencePiece model in the folder TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(docs, pieces.load_vocabulary(model))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("drop benchmark passages", drop_contaminated),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
