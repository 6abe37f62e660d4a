"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes all documents the one before it kept, as a table read back
from Parquet, and the folder of the tables it may consult.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import bpe, decontaminate, quality, simhash_dedup, substring_dedup
from daybook.llm.saved import saved


#: Texts handed to Python at once; the usual 10,000 long ones would take hundreds of megabytes on both sides.
BATCH_ROWS = 1000


def small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage, after setting the session's Arrow batches to ``BATCH_ROWS``."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return run_stage


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are neither junk nor toxic, by models trained on the labelled ones among them."""
    models = quality.train_models(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, models).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked by three bits or fewer."""
    return simhash_dedup.keep_one_of_each_group(docs, shingle=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those of which nothing is left go."""
    cut = substring_dedup.remove_repeated_passages(docs).where("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, neither as it is nor with other values."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.round_trip(docs.select("doc_id", "text"), vocabulary)
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("quality", small_batches(drop_junk)),
    ("near_duplicates", small_batches(drop_near_duplicates)),
    ("repeated_passages", small_batches(cut_repeated_passages)),
    ("benchmark_leaks", small_batches(drop_benchmark_leaks)),
    ("tokens", small_batches(encode_documents)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared checkpoint folder before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
