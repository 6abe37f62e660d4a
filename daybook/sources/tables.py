"""Batch and streaming readers of the archiver's input tables, always with explicit schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from daybook import storage
from daybook.schemas import (
    ARCHIVE_ROW_SCHEMA,
    COMMIT_SCHEMA,
    FLAT_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    TOPIC_SCHEMA,
)

# File names of the input tables inside a tables folder.
MESSAGES_TABLE = "topic_messages.parquet"
TOPICS_TABLE = "topics.parquet"
COMMITS_TABLE = "group_offsets.parquet"
FLAT_FILES_TABLE = "flat_files.parquet"
ARCHIVE_ROWS_TABLE = "archive_rows.parquet"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table file ``name`` inside a folder of tables."""
    return storage.join(tables_dir, name)


def read_parquet(spark: SparkSession, path: str, schema, *, streaming: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet at ``path`` (a folder or a single file) with ``schema``.

    A streaming file source needs a folder, so a single file is read as its
    folder filtered to that file name.
    """
    if not streaming:
        return spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_messages(spark: SparkSession, path: str, *, streaming: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Message records (topic, msg_partition, msg_offset, arrival_ts, ts_type, key, value)."""
    return read_parquet(spark, path, MESSAGE_SCHEMA, streaming=streaming,
                        max_files_per_trigger=max_files_per_trigger)


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    """The topic catalog (topic, charset, zone, retention_days, created_ts, owner)."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Consumer-group commit history (group_id, topic, msg_partition, next_offset, ...)."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def read_flat_lines(spark: SparkSession, path: str) -> DataFrame:
    """Legacy archive lines as a table (host, file_name, line_no, line)."""
    return spark.read.schema(FLAT_LINE_SCHEMA).parquet(path)


def read_archive_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a columnar archive kept as one table (day, topic, ..., archived_ts)."""
    return spark.read.schema(ARCHIVE_ROW_SCHEMA).parquet(path)
