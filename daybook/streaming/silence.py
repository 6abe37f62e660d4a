"""Alarms for topic partitions that stop receiving messages, kept right when messages are read late.

A partition's messages form spans of activity with longer pauses between them.
The spans known so far are one row per pause, however many messages there are.
Every batch merges its own into them, compares the silences with those before
and reports which were raised, ended or withdrawn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook import storage
from daybook.functions.days import wall_time
from daybook.sources.positions import PARTITION_KEY
from daybook.streaming.archiver import apply_trigger
from daybook.streaming.batches import guard_batches
from daybook.streaming.running import write_batch_once

SPANS = "topic string, msg_partition int, begin timestamp_ntz, end timestamp_ntz"
SILENCES = "topic string, msg_partition int, silent_from timestamp_ntz, silent_until timestamp_ntz"
CHANGES = f"batch_id bigint, {SILENCES}, change string"
LOG_APPEND = 1


def _later(time: str, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), F.col(time))


def numbered_spans(spans: DataFrame, keys: Sequence[str], minutes: int) -> DataFrame:
    """Add ``span``, the same number for spans of a key that overlap or are at most ``minutes`` apart."""
    by_begin = Window.partitionBy(*keys).orderBy("begin", "end")
    before = F.max("end").over(by_begin.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("before", before).withColumn("new", F.when(F.col("begin") <= _later("before", minutes), 0).otherwise(1))
    return starts.withColumn("span", F.sum("new").over(by_begin.rowsBetween(Window.unboundedPreceding, 0))).drop("before", "new")


def merge_spans(spans: DataFrame, minutes: int) -> DataFrame:
    """Join spans of a partition that overlap or are at most ``minutes`` apart."""
    return numbered_spans(spans, PARTITION_KEY, minutes).groupBy(*PARTITION_KEY, "span").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("span")


def active_spans(messages: DataFrame, minutes: int) -> DataFrame:
    """Spans of activity by the broker's clock; messages stamped by their producers do not count."""
    timed = messages.where((F.col("ts_type") == LOG_APPEND) & F.col("topic").isNotNull() & F.col("arrival_ts").isNotNull())
    # Messages of one window are never further apart than it is long, so busy partitions shrink before they are sorted.
    windows = timed.groupBy(*PARTITION_KEY, F.window("arrival_ts", f"{minutes} minutes")).agg(
        F.min("arrival_ts").alias("begin"), F.max("arrival_ts").alias("end")
    )
    return merge_spans(windows.drop("window"), minutes)


def silences(spans: DataFrame, minutes: int) -> DataFrame:
    """Pauses of over ``minutes`` between spans, and after the last one until the newest message of all."""
    newest = spans.agg(F.max("end")).first()[0]
    lasting = F.lit(False) if newest is None else _later("silent_from", minutes) < wall_time(newest)
    after = F.lead("begin").over(Window.partitionBy(*PARTITION_KEY).orderBy("begin"))
    paused = spans.select(*PARTITION_KEY, F.col("end").alias("silent_from"), after.alias("silent_until"))
    return paused.where(F.col("silent_until").isNotNull() | lasting)


def changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """What became of each silence: ``raised`` while it lasts, ``ended`` (also if it was over when found) or ``withdrawn``."""
    key = [*PARTITION_KEY, "silent_from"]
    old = before.select(*key, F.col("silent_until").alias("old_until"), F.lit(True).alias("known"))
    both = old.join(now.withColumn("holds", F.lit(True)), key, "full")
    change = F.when(F.col("holds").isNull(), "withdrawn").when(F.col("silent_until").isNotNull(), "ended").otherwise("raised")
    same = F.col("known") & F.col("holds") & F.col("old_until").eqNullSafe(F.col("silent_until"))
    return both.where(~F.coalesce(same, F.lit(False))).select(*key, "silent_until", change.alias("change"))


def watch_silence(messages: DataFrame, root: str, checkpoint: str, *, minutes: int = 10, trigger: str = "1 minute",
                  query_name: str | None = None) -> StreamingQuery:
    """Watch a stream for partitions without messages for over ``minutes``; see ``silence_alarms`` and ``alarm_changes``.

    Time is the newest time stamp of any partition. A message that is read
    late corrects the alarms it refutes, so the order of reading does not matter.
    """
    guard_batches(messages.sparkSession, storage.join(root, "spans"), checkpoint)

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def stored(kind: str, number: int, schema: str) -> DataFrame:
            if number < 0:
                return spark.createDataFrame([], schema)
            return spark.read.schema(schema).parquet(storage.join(root, kind, f"batch_id={number}"))

        spans = merge_spans(stored("spans", batch_id - 1, SPANS).unionByName(active_spans(batch, minutes)), minutes)
        write_batch_once(spans.coalesce(1), storage.join(root, "spans", f"batch_id={batch_id}"))
        now = silences(stored("spans", batch_id, SPANS), minutes)
        write_batch_once(now.coalesce(1), storage.join(root, "silences", f"batch_id={batch_id}"))
        changed = changes(stored("silences", batch_id - 1, SILENCES), stored("silences", batch_id, SILENCES))
        write_batch_once(changed.coalesce(1), storage.join(root, "changes", f"batch_id={batch_id}"))

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    if query_name:
        writer = writer.queryName(query_name)
    return apply_trigger(writer, trigger).start()


def silence_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Every silence as known after the last batch; ``silent_until`` is null while it lasts."""
    folders = storage.list_folders(spark, storage.join(root, "silences"))
    done = [int(name.removeprefix("batch_id=")) for name, _ in folders]
    # A batch that was cut off is the last one.
    for number in sorted(done, reverse=True):
        folder = storage.join(root, "silences", f"batch_id={number}")
        if storage.is_committed(spark, folder):
            return spark.read.schema(SILENCES).parquet(folder)
    return spark.createDataFrame([], SILENCES)


def alarm_changes(spark: SparkSession, root: str) -> DataFrame:
    """What every batch raised, ended or withdrew."""
    folder = storage.join(root, "changes")
    if not storage.has_data_files(spark, folder):
        return spark.createDataFrame([], CHANGES)
    return spark.read.schema(CHANGES).parquet(folder)
