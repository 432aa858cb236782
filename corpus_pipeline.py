"""Turn a table of raw documents into training sequences, stage by stage.

Each stage takes the rows that the stage before it kept, written as Parquet.
``run`` does the same in one go, with its own step tables.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm.decontamination import without_benchmark
from cashcast.llm.near_dedup import near_duplicates
from cashcast.llm.personal_data import fit_personal_data
from cashcast.llm.sentencepiece_scan import encode_documents
from cashcast.llm.toxicity import fit_toxicity, labelled_documents
from cashcast.llm.workspace import Workspace

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return fit_toxicity(labelled_documents(docs, labels, "toxic")).keep(docs, TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each document.

    Rows are one document where both ``doc_id`` and ``text`` agree, nulls
    included.  Different texts under one id, or without an id, are documents of
    their own and stay unless they are near-duplicates.
    """
    digest = F.xxhash64("text")
    shared = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(digest).alias("low"), F.max(digest).alias("high"))
    shared = Workspace(spark, "shared-ids").save(shared.where("low <> high").select("doc_id", F.lit(True).alias("_shared")), "ids")
    # Keys made from id and text lie above all usual ids, so that a group rather keeps a document with an id of its own.
    made = F.shiftrightunsigned(F.xxhash64(F.lit("document"), "doc_id", "text"), 2) + F.lit(1 << 62)
    own = F.when(F.col("_shared").isNull(), F.col("doc_id").cast("long"))
    keyed = docs.join(shared, "doc_id", "left").select(*docs.columns, F.coalesce(own, made).alias("_key"))
    kept = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kind."""
    masked = fit_personal_data(docs).mask_texts(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the texts into SentencePiece ids, the form that training reads."""
    ids = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return ids.select("doc_id", F.size("ids").alias("n_ids"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return work.finish(STAGES[-1][1](spark, docs, sf_dir))
