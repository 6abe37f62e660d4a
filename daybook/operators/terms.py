"""A word index over archived messages: which days and topics hold a word, and in how many messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def message_terms(rows: DataFrame) -> DataFrame:
    """``term, day, topic, n_messages`` of archive rows: runs of letters and decimal digits, lower-cased one by one."""
    words = F.regexp_extract_all("content", F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    terms = F.array_distinct(F.transform(F.array_distinct(words), F.lower))
    return rows.select("day", "topic", F.explode(terms).alias("term")).groupBy("term", "day", "topic").agg(
        F.count(F.lit(1)).alias("n_messages")
    )


def write_term_index(rows: DataFrame, path: str) -> None:
    """Store the index in order of terms, so a look-up skips every row group whose range lacks the term."""
    order = ["term", "day", "topic"]
    message_terms(rows).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)


def find_term(spark: SparkSession, path: str, term: str) -> DataFrame:
    """The days and topics whose messages hold ``term``, for ``read_archive`` to open."""
    return spark.read.parquet(path).where(F.col("term") == F.lower(F.lit(term)))
