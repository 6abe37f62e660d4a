"""When devices were active: their messages grouped into sessions while they stream in.

Every batch stores what it adds to the half hours of each device: how many new
messages, of which topics, from when to when. A session is a row of half hours
without a longer pause, so late messages extend or join sessions by themselves,
and a busy device never has more rows than there are half hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook import storage
from daybook.streaming.archiver import apply_trigger
from daybook.streaming.batches import guard_batches
from daybook.streaming.running import rocksdb_state, write_batch_once
from daybook.streaming.silence import numbered_spans

PARTS = "key binary, slot timestamp_ntz, begin timestamp_ntz, end timestamp_ntz, n_messages bigint, topics array<string>"


def record_sessions(messages: DataFrame, root: str, checkpoint: str, *, minutes: int = 30, trigger: str = "1 minute",
                    query_name: str | None = None) -> StreamingQuery:
    """Store the activity of every message key below ``root``, for sessions with pauses of at most ``minutes``.

    A message counts once however often it is delivered, over restarts too, and
    however late; so the state holds every message's position, on disk.
    """
    spark = messages.sparkSession
    guard_batches(spark, root, checkpoint)
    timed = messages.where("topic IS NOT NULL AND key IS NOT NULL AND arrival_ts IS NOT NULL")
    once = timed.select("topic", "msg_partition", "msg_offset", "key", "arrival_ts").dropDuplicates(["topic", "msg_partition", "msg_offset"])

    def store(batch: DataFrame, batch_id: int) -> None:
        slots = batch.groupBy("key", F.window("arrival_ts", f"{minutes} minutes")["start"].alias("slot")).agg(
            F.min("arrival_ts").alias("begin"), F.max("arrival_ts").alias("end"), F.count(F.lit(1)).alias("n_messages"),
            F.collect_set("topic").alias("topics"),
        )
        write_batch_once(slots, storage.join(root, f"batch_id={batch_id}"))

    writer = once.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    if query_name:
        writer = writer.queryName(query_name)
    with rocksdb_state(spark):
        return apply_trigger(writer, trigger).start()


def recorded_sessions(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    """All sessions so far, finished and open: key, session_start, session_end, n_messages, n_topics."""
    parts = spark.read.schema(PARTS).parquet(root) if storage.has_data_files(spark, root) else spark.createDataFrame([], PARTS)
    slots = parts.groupBy("key", "slot").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.sum("n_messages").alias("n_messages"), F.flatten(F.collect_set("topics")).alias("topics")
    )
    return numbered_spans(slots, ["key"], minutes).groupBy("key", "span").agg(
        F.min("begin").alias("session_start"), F.max("end").alias("session_end"), F.sum("n_messages").alias("n_messages"),
        F.size(F.array_distinct(F.flatten(F.collect_list("topics")))).cast("long").alias("n_topics"),
    ).drop("span")
