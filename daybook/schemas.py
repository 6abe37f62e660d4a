"""Explicit schemas of every table the archiver reads or writes.

Nothing is ever inferred: partition inference would turn a topic named ``007``
into the integer 7, and a streamed text archive cannot be read back with a
``DATE`` partition column, so readers always pass these schemas.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One delivered broker record. Partition and offset carry a prefix because
# their bare names are SQL keywords. arrival_ts is a UTC wall time without zone.
MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("arrival_ts", TimestampNTZType()),
        StructField("ts_type", IntegerType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

# The topic catalog: one row per registered topic.
TOPIC_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("charset", StringType()),
        StructField("zone", StringType()),
        StructField("retention_days", IntegerType()),
        StructField("created_ts", TimestampNTZType()),
        StructField("owner", StringType()),
    ]
)

# Commit history of consumer groups: the group will next read next_offset.
COMMIT_SCHEMA = StructType(
    [
        StructField("group_id", StringType()),
        StructField("topic", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("next_offset", LongType()),
        StructField("committed_ts", TimestampNTZType()),
        StructField("metadata", StringType()),
    ]
)

# Lines of legacy per-machine archive files named dd-MM-yy_topic.
FLAT_LINE_SCHEMA = StructType(
    [
        StructField("host", StringType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

# A columnar archive row, as stored in a Parquet archive.
ARCHIVE_ROW_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("topic", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("content", StringType()),
        StructField("archived_ts", TimestampNTZType()),
    ]
)

# Read schemas of the two archive layouts. The partition columns day and topic
# are read as strings and cast afterwards; see operators.archive.
TEXT_ARCHIVE_READ_SCHEMA = StructType(
    [
        StructField("value", StringType()),
        StructField("day", StringType()),
        StructField("topic", StringType()),
    ]
)

PARQUET_ARCHIVE_READ_SCHEMA = StructType(
    [
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("content", StringType()),
        StructField("archived_ts", TimestampNTZType()),
        StructField("day", StringType()),
        StructField("topic", StringType()),
    ]
)

# Start positions saved beside a checkpoint.
POSITION_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("start_offset", LongType()),
    ]
)
