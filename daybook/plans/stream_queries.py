"""Streaming jobs over the message table, each run until drained and read back.

Each job reads the message table as a stream with an explicit schema, keeps
its state in a fresh checkpoint under the session's shared checkpoint folder
and returns its output table once the stream has read everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from daybook import storage
from daybook.functions.text import decode_payload
from daybook.operators.archive import read_archive
from daybook.sources.positions import partition_bounds
from daybook.sources.tables import MESSAGES_TABLE, read_messages, table_path
from daybook.streaming import batches, closed_days, matching, running, sessions, silence
from daybook.streaming.archiver import AVAILABLE_NOW

COUNTS_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("topic", StringType()),
        StructField("n_messages", LongType()),
        StructField("n_bytes", LongType()),
    ]
)

RATE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("window_start", TimestampNTZType()),
        StructField("window_end", TimestampNTZType()),
        StructField("n_messages", LongType()),
    ]
)

KEY_STATE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("key", BinaryType()),
        StructField("msg_offset", LongType()),
        StructField("arrival_ts", TimestampNTZType()),
        StructField("value", BinaryType()),
    ]
)


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, MESSAGES_TABLE), streaming=True)


def stream_archive_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A running table of messages and content bytes archived per UTC day and topic.

    The state is one row per day and topic, small enough for the default
    state store.
    """
    run = storage.new_run_folder(spark, "stream_archive_counts")
    changes = storage.join(run, "counts")
    q = running.write_changes(
        running.archive_counts(_stream(spark, tables_dir)), changes, storage.join(run, "checkpoint"),
        trigger=AVAILABLE_NOW, large_state=False,
    )
    q.awaitTermination()
    return running.current_table(spark, changes, COUNTS_SCHEMA, ["day", "topic"])


def stream_topic_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic in one-minute windows of record time, counted as they stream in."""
    run = storage.new_run_folder(spark, "stream_topic_rate")
    changes = storage.join(run, "rates")
    q = running.write_changes(
        running.topic_rate(_stream(spark, tables_dir)), changes, storage.join(run, "checkpoint"),
        trigger=AVAILABLE_NOW,
    )
    q.awaitTermination()
    return running.current_table(spark, changes, RATE_SCHEMA, ["topic", "window_start"])


def stream_archive_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive a stream storing each message once, however often it was delivered."""
    run = storage.new_run_folder(spark, "stream_archive_dedup")
    root = storage.join(run, "archive")
    q = running.dedup_archive_stream(_stream(spark, tables_dir), root, storage.join(run, "checkpoint"),
                                     trigger=AVAILABLE_NOW)
    q.awaitTermination()
    return read_archive(spark, root, format="parquet").select(
        "day", "topic", "msg_partition", "msg_offset", "content"
    )


def stream_lag_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every micro-batch of the archiver, how far its position trails each partition's log end.

    The log end is listed anew for every batch. Returns every report row:
    batch_id, topic, msg_partition, position, end_offset, lag, caught_up.
    """
    run = storage.new_run_folder(spark, "stream_lag_monitor")
    log = table_path(tables_dir, MESSAGES_TABLE)
    q = batches.archive_batches(_stream(spark, tables_dir), run, storage.join(run, "checkpoint"), trigger=AVAILABLE_NOW,
                                log_end=lambda: partition_bounds(read_messages(spark, log)))
    q.awaitTermination()
    return batches.lag_reports(spark, run).withColumn("caught_up", F.col("lag") == 0)


def stream_closed_day_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ordered text file per topic and day, as soon as the topic has messages of a later day."""
    run = storage.new_run_folder(spark, "stream_closed_day_export")
    q = closed_days.export_closed_days(_stream(spark, tables_dir), run, storage.join(run, "checkpoint"), trigger=AVAILABLE_NOW)
    q.awaitTermination()
    return closed_days.exported_days(spark, run)


def stream_key_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message key's current state per topic partition; a message without payload deletes its key."""
    run = storage.new_run_folder(spark, "stream_key_snapshot")
    changes = storage.join(run, "states")
    q = running.write_changes(
        running.key_states(_stream(spark, tables_dir)), changes, storage.join(run, "checkpoint"), trigger=AVAILABLE_NOW,
    )
    q.awaitTermination()
    states = running.current_table(spark, changes, KEY_STATE_SCHEMA, ["topic", "msg_partition", "key"])
    return states.where("value IS NOT NULL").select(
        "topic", "msg_partition", "key", "msg_offset", "arrival_ts", decode_payload("value", "UTF-8").alias("content")
    )


def topic_silence_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times of over ten minutes in which a topic partition received nothing, by the broker's clock."""
    run = storage.new_run_folder(spark, "topic_silence_alarm")
    silence.watch_silence(_stream(spark, tables_dir), run, storage.join(run, "checkpoint"), trigger=AVAILABLE_NOW).awaitTermination()
    return silence.silence_alarms(spark, run)


def cross_topic_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each application error with the number of clicks of the same client in the hour before it, and the last of them."""
    run = storage.new_run_folder(spark, "cross_topic_match")
    errors, clicks = (_stream(spark, tables_dir).where(F.col("topic") == topic) for topic in ("app.error", "app.click"))
    for query in matching.match_before(errors, clicks, run, storage.join(run, "checkpoint"), trigger=AVAILABLE_NOW):
        query.awaitTermination()
    return matching.matched_events(spark, run).select(
        "msg_partition", "msg_offset", "key", F.col("arrival_ts").alias("error_ts"), decode_payload("value", "UTF-8").alias("error_text"),
        F.col("n_matches").alias("n_clicks"), F.col("latest.arrival_ts").alias("click_ts"), decode_payload("latest.value", "UTF-8").alias("click_text"),
    )


def device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of activity of each message key, parted by pauses of over half an hour."""
    run = storage.new_run_folder(spark, "device_sessions")
    root = storage.join(run, "activity")
    sessions.record_sessions(_stream(spark, tables_dir), root, storage.join(run, "checkpoint"), trigger=AVAILABLE_NOW).awaitTermination()
    return sessions.recorded_sessions(spark, root)
