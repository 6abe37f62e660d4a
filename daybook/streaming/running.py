"""Running tables kept up to date while the archiver streams.

A streaming aggregation in update mode emits, per micro-batch, only the groups
whose values changed. Each batch's changes are written to their own folder
``batch_id=N``; a replayed batch covers the same offsets, so a folder an
earlier attempt committed is kept and the replay writes nothing, and a retry
never doubles a row. The current table is the latest change of every group,
taken with a map-side-combined aggregation over the change log. Each batch
writes only what changed, and the aggregation state lives in the checkpoint,
so the counts resume after a restart.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from daybook import storage
from daybook.functions.days import processing_clock
from daybook.functions.text import utf8_bytes
from daybook.operators.prepare import to_archive_rows
from daybook.streaming.archiver import apply_trigger, guard_checkpoint


# State store kept on local disk per executor and backed up to the checkpoint,
# so state larger than memory does not sit on the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Start queries inside this block with the RocksDB state store, then restore the session setting.

    A query keeps the provider it was first started with in its checkpoint.
    """
    before = spark.conf.get(STATE_PROVIDER_CONF, None)
    spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_PROVIDER_CONF)
        else:
            spark.conf.set(STATE_PROVIDER_CONF, before)


def write_batch_once(batch: DataFrame, folder: str, *partition_by: str, format: str = "parquet") -> None:
    """Write one micro-batch's output to its own folder unless an earlier attempt committed it."""
    if not storage.is_committed(batch.sparkSession, folder):
        batch.write.mode("overwrite").partitionBy(*partition_by).format(format).save(folder)


def write_changes(aggregated: DataFrame, changes_root: str, checkpoint: str, *,
                  trigger: str = "1 minute", query_name: str | None = None,
                  large_state: bool = True) -> StreamingQuery:
    """Stream the changed groups of ``aggregated`` into a per-batch change log.

    ``large_state`` keeps the aggregation state in the RocksDB state store;
    turn it off for state that stays small, such as one row per day and topic.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, storage.join(changes_root, f"batch_id={batch_id}"))

    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if not large_state:
        return apply_trigger(writer, trigger).start()
    with rocksdb_state(aggregated.sparkSession):
        return apply_trigger(writer, trigger).start()


def _latest(changes: DataFrame, schema: StructType, keys: Sequence[str]) -> DataFrame:
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _newest_snapshot(spark: SparkSession, changes_root: str) -> tuple[int, str] | None:
    """(upto batch id, folder) of the newest committed snapshot of a change log, if any."""
    best = None
    for name, folder in storage.list_folders(spark, storage.join(changes_root, "_snapshots")):
        if name.startswith("upto=") and storage.path_exists(spark, storage.join(folder, "_SUCCESS")):
            upto = int(name[len("upto="):])
            if best is None or upto > best[0]:
                best = (upto, folder)
    return best


def current_table(spark: SparkSession, changes_root: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The latest value of every group in a change log (one row per key).

    Starts from the newest snapshot (``snapshot_changes``) when there is one
    and reads only the batch folders after it; partition pruning on
    ``batch_id`` skips the rest.
    """
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    snapshot = _newest_snapshot(spark, changes_root)
    parts = []
    if snapshot is not None:
        upto, folder = snapshot
        parts.append(spark.read.schema(schema).parquet(folder).withColumn("batch_id", F.lit(upto).cast("bigint")))
    if storage.has_data_files(spark, changes_root):
        changes = spark.read.schema(full).parquet(changes_root)
        if snapshot is not None:
            changes = changes.where(F.col("batch_id") > F.lit(snapshot[0]))
        parts.append(changes)
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _latest(rows, schema, keys)


def snapshot_changes(spark: SparkSession, changes_root: str, schema: StructType, keys: Sequence[str]) -> int | None:
    """Fold every committed batch of a change log into a new snapshot; returns its last batch id.

    The snapshot goes to ``_snapshots/upto=N`` (a hidden folder readers of the
    change log skip), written once; earlier batch folders are kept but no
    longer read. Safe to run while the stream writes: batches after ``N``
    are read on top of it.
    """
    if not storage.has_data_files(spark, changes_root):
        return None
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    upto = spark.read.schema(full).parquet(changes_root).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    folder = storage.join(changes_root, "_snapshots", f"upto={upto}")
    if storage.path_exists(spark, storage.join(folder, "_SUCCESS")):
        return upto
    changes = spark.read.schema(full).parquet(changes_root).where(F.col("batch_id") <= F.lit(upto))
    previous = _newest_snapshot(spark, changes_root)
    if previous is not None:
        changes = changes.where(F.col("batch_id") > F.lit(previous[0]))
        base = _latest(
            spark.read.schema(schema).parquet(previous[1]).withColumn("batch_id", F.lit(previous[0]).cast("bigint"))
            .unionByName(changes), schema, keys,
        )
    else:
        base = _latest(changes, schema, keys)
    base.write.mode("append").parquet(folder)
    return upto


def archive_counts(messages: DataFrame) -> DataFrame:
    """Messages and content bytes per (day, topic) of archivable rows, UTC days, UTF-8."""
    rows = to_archive_rows(messages)
    return rows.groupBy("day", "topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(utf8_bytes("content")).cast("bigint").alias("n_bytes"),
    )


def key_states(messages: DataFrame) -> DataFrame:
    """The newest message of every key in each topic partition; a null ``value`` means the key is deleted."""
    newest = messages.where("topic IS NOT NULL AND key IS NOT NULL").groupBy("topic", "msg_partition", "key").agg(
        F.max("msg_offset").alias("msg_offset"), F.max_by(F.struct("arrival_ts", "value"), "msg_offset").alias("m")
    )
    return newest.select("topic", "msg_partition", "key", "msg_offset", "m.arrival_ts", "m.value")


def topic_rate(messages: DataFrame, width: str = "1 minute") -> DataFrame:
    """Messages per topic in tumbling windows of record time aligned to whole UTC minutes.

    No watermark: late and far-off records still count in their own window,
    so window state is kept for the life of the query.
    """
    timed = messages.where(F.col("topic").isNotNull() & F.col("arrival_ts").isNotNull())
    return timed.groupBy("topic", F.window("arrival_ts", width).alias("w")).agg(
        F.count(F.lit(1)).alias("n_messages")
    ).select(
        "topic",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n_messages",
    )


def dedup_archive_stream(messages: DataFrame, root: str, checkpoint: str, *,
                         trigger: str = "1 minute", query_name: str | None = None) -> StreamingQuery:
    """Archive a stream storing each message (topic, msg_partition, msg_offset) once.

    Seen keys are kept in checkpointed state, so a copy delivered in a later
    batch, or after a restart, is dropped. Copies of a key are identical, so
    keeping the first arrival loses nothing. Surviving rows are regrouped by
    day and topic before the write, so each micro-batch writes one file per
    day and topic instead of one per state partition and day and topic.

    The state holds every key seen, so it grows with the log; it is kept in
    the RocksDB state store, on disk rather than on the heap. A new checkpoint
    on a sink that already holds a log is refused.
    """
    guard_checkpoint(messages.sparkSession, root, checkpoint)
    rows = to_archive_rows(messages, keep=("msg_partition", "msg_offset"))
    unique = rows.dropDuplicates(["topic", "msg_partition", "msg_offset"]).repartition("day", "topic")
    out = unique.select(
        "msg_partition", "msg_offset", "content",
        processing_clock().alias("archived_ts"),
        "day", "topic",
    )
    writer = (
        out.writeStream.format("parquet")
        .option("path", root)
        .option("checkpointLocation", checkpoint)
        .partitionBy("day", "topic")
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    with rocksdb_state(messages.sparkSession):
        return apply_trigger(writer, trigger).start()


def broker_lag(progress: dict) -> list[dict]:
    """Per topic partition lag from one progress report of a query reading a broker.

    The broker source reports, per micro-batch, the offsets it read up to
    (``endOffset``) and the newest offsets available (``latestOffset``), each
    as ``{topic: {partition: offset}}``. Returns one
    ``{"batch_id", "topic", "msg_partition", "position", "end_offset", "lag"}``
    per partition; only offsets, never data, pass through the Spark driver.
    """
    import json

    rows = []
    for source in progress.get("sources", []):
        end, latest = source.get("endOffset"), source.get("latestOffset")
        if not end or not latest:
            continue
        end = json.loads(end) if isinstance(end, str) else end
        latest = json.loads(latest) if isinstance(latest, str) else latest
        for topic, partitions in latest.items():
            for partition, log_end in partitions.items():
                position = end.get(topic, {}).get(partition)
                rows.append({
                    "batch_id": progress.get("batchId"),
                    "topic": topic,
                    "msg_partition": int(partition),
                    "position": position,
                    "end_offset": log_end,
                    "lag": None if position is None else max(log_end - position, 0),
                })
    return rows
