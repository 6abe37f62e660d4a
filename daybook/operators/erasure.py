"""Erasing everything stored under one message key, as when a customer's data must go.

An archive that keeps keys has a Bloom filter on them in every file, so the
search opens only files that may hold the key. Each file that does is replaced
by one with its other rows. A replacement is one rename, so whenever the job is
stopped every file is whole, old or new, and running it again does the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import storage
from daybook.functions.days import local_day
from daybook.operators.archive import PARTITION_COLUMNS, cluster_by_partition
from daybook.operators.joins import materialize
from daybook.operators.prepare import split_rejects, to_archive_rows
from daybook.schemas import MESSAGE_SCHEMA

ROWS = "msg_partition int, msg_offset bigint, key binary, content string"
REJECTS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MESSAGE_SCHEMA) + ", reason string"
ERASED = "key_sha256 string, file string, day date, topic string, n_messages bigint"


def _write(rows: DataFrame, path: str, *partition_by: str) -> None:
    # Adaptive filters take no more room than a file's keys need.
    rows.write.mode("append").partitionBy(*partition_by).options(
        **{"parquet.bloom.filter.enabled#key": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
    ).parquet(path)


def write_keyed_archive(messages: DataFrame, root: str) -> None:
    """Append messages with their keys below ``root``: ``archive`` by day and topic, and ``rejects`` with a reason."""
    good, rejects = split_rejects(messages)
    rows = to_archive_rows(good, keep=("msg_partition", "msg_offset", "key"))
    _write(cluster_by_partition(rows, "key"), storage.join(root, "archive"), *PARTITION_COLUMNS)
    _write(rejects, storage.join(root, "rejects"))


def read_keyed_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archived messages below ``root``: day, topic, msg_partition, msg_offset, key, content."""
    rows = spark.read.schema(f"{ROWS}, day string, topic string").parquet(storage.join(root, "archive"))
    return rows.select(
        F.col("day").cast("date").alias("day"), F.coalesce("topic", F.lit("")).alias("topic"),
        "msg_partition", "msg_offset", "key", "content",
    )


def erase_key(spark: SparkSession, root: str, key: bytes, replace: Callable[[str | None, str], None]) -> None:
    """Erase all messages with exactly this key from the archive and the rejects below ``root``.

    Messages without a key, or with another, stay, whatever they say. What is
    erased is counted in ``erasures`` (see ``erased_messages``), which knows
    the key only by its digest.

    Replacing a file destroys the old one. That is for the owner of the archive
    to do: ``replace(new, old)`` has to put the file ``new`` in the place of
    ``old`` in one step, or remove ``old`` where ``new`` is None.
    """
    archive, rejects = storage.join(root, "archive"), storage.join(root, "rejects")
    _erase(spark, archive, f"{ROWS}, day string, topic string", F.col("day").cast("date"), key, root, replace)
    _erase(spark, rejects, REJECTS, local_day("arrival_ts", "UTC"), key, root, replace)


def _erase(spark: SparkSession, folder: str, schema: str, day, key: bytes, root: str, replace) -> None:
    if not storage.has_data_files(spark, folder):
        return
    rows = spark.read.schema(schema).parquet(folder).withColumn("file", F.col("_metadata.file_path"))
    held = F.col("key") == F.lit(bytearray(key))
    counts = rows.where(held).groupBy("file", day.alias("day"), F.coalesce("topic", F.lit("")).alias("topic")).agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    found = materialize(counts.select(F.sha2(F.lit(bytearray(key)), 256).alias("key_sha256"), "*"), "files-with-key")
    files = [r["file"] for r in found.select("file").distinct().toLocalIterator()]
    if not files:
        return
    # Counted before the first file is replaced. A job run again counts the files that are left a second time, by the same name.
    found.write.mode("append").parquet(storage.join(root, "erasures"))
    staging = storage.new_run_folder(spark, "erasure")
    others = rows.where(F.col("_metadata.file_path").isin(files) & ~F.coalesce(held, F.lit(False)))
    if folder.endswith("archive"):
        others = others.drop(*PARTITION_COLUMNS)
    _write(others.withColumn("old", F.md5("file")).drop("file").repartition("old"), staging, "old")
    written = dict(storage.list_folders(spark, staging))
    for file in files:
        new = written.get(f"old={hashlib.md5(file.encode()).hexdigest()}")
        replace(storage.only_file(spark, new) if new else None, storage.from_uri(spark, file))
    storage.remove_own(spark, staging)


def erased_messages(spark: SparkSession, root: str) -> DataFrame:
    """How many messages were erased, by digest of the key, day and topic."""
    path = storage.join(root, "erasures")
    if not storage.has_data_files(spark, path):
        return spark.createDataFrame([], ERASED).drop("file")
    once = spark.read.schema(ERASED).parquet(path).dropDuplicates(["key_sha256", "file", "day", "topic"])
    return once.groupBy("key_sha256", "day", "topic").agg(F.sum("n_messages").alias("n_messages"))
