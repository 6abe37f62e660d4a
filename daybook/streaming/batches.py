"""Archiving each micro-batch as a whole: its messages, its refusals and a report of both.

One streaming query reads the source once and gives every output the same
rows, so no message can reach one output and miss another. Each output of a
batch goes to its own folder ``batch_id=N`` and counts once its write has
ended well; a batch repeated after a crash keeps what is complete and writes
the rest again. The report comes last, so a reported batch is a stored batch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook import storage
from daybook.operators.archive import PARTITION_COLUMNS, archive_columns, cluster_by_partition
from daybook.operators.prepare import split_rejects, to_archive_rows
from daybook.sources.positions import PARTITION_KEY
from daybook.streaming.archiver import CheckpointMismatchError, apply_trigger, batch_counts_columns
from daybook.streaming.running import write_batch_once

REPORT_SCHEMA = (
    "batch_id bigint, n_input bigint, n_archived bigint, n_null_payload bigint, n_null_topic bigint, n_null_clock bigint"
)
LAG_SCHEMA = "batch_id bigint, topic string, msg_partition int, position bigint, end_offset bigint, lag bigint"

log = logging.getLogger(__name__)


def guard_batches(spark: SparkSession, outputs: str, checkpoint: str) -> None:
    """Refuse a new checkpoint on old outputs: its batch ids would start at 0 and pass for stored ones."""
    if storage.list_folders(spark, outputs) and not storage.checkpoint_has_progress(spark, checkpoint):
        raise CheckpointMismatchError(f"{outputs} holds batches of another checkpoint than {checkpoint}")


def partition_lag(batch: DataFrame, earlier: DataFrame, log_end: DataFrame) -> DataFrame:
    """How far the archiver trails each partition's log end once ``batch`` is stored.

    ``earlier`` is the report before it. A partition of which nothing was read
    yet stands at its earliest offset.
    """
    read = batch.where("topic IS NOT NULL").select(*PARTITION_KEY, (F.col("msg_offset") + 1).alias("position"))
    position = earlier.select(*PARTITION_KEY, "position").unionByName(read).groupBy(*PARTITION_KEY).agg(F.max("position").alias("position"))
    ends = log_end.select(*PARTITION_KEY, "earliest_offset", "end_offset")
    return ends.join(position, PARTITION_KEY, "left").select(
        *PARTITION_KEY, F.coalesce("position", "earliest_offset").alias("position"), "end_offset"
    ).withColumn("lag", F.col("end_offset") - F.col("position"))


def archive_batches(messages: DataFrame, root: str, checkpoint: str, *, trigger: str = "1 minute",
                    query_name: str | None = None, log_end: Callable[[], DataFrame] | None = None) -> StreamingQuery:
    """Archive a stream below ``root``: folders ``archive``, ``rejects`` and ``reports``.

    A write that fails is logged at once and ends the query with its cause.
    ``log_end`` lists topic, msg_partition, earliest_offset and end_offset of
    the log; it is asked anew after every batch, and the lag goes to ``lag``.
    """
    guard_batches(messages.sparkSession, storage.join(root, "archive"), checkpoint)

    def store(batch: DataFrame, batch_id: int) -> None:
        def folder(kind: str) -> str:
            return storage.join(root, kind, f"batch_id={batch_id}")

        batch.persist()
        try:
            rows = to_archive_rows(batch, keep=("msg_partition", "msg_offset"))
            rows = cluster_by_partition(rows.select(*archive_columns(rows, "parquet")))
            write_batch_once(rows, folder("archive"), *PARTITION_COLUMNS)
            write_batch_once(split_rejects(batch)[1], folder("rejects"))
            if log_end is not None:
                earlier = _batches(batch.sparkSession, storage.join(root, "lag", f"batch_id={batch_id - 1}"), LAG_SCHEMA)
                write_batch_once(partition_lag(batch, earlier, log_end()), folder("lag"))
            write_batch_once(batch.agg(*batch_counts_columns("arrival_ts")), folder("reports"))
        except Exception:
            log.exception("batch %s was not archived", batch_id)
            raise
        finally:
            batch.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    if query_name:
        writer = writer.queryName(query_name)
    return apply_trigger(writer, trigger).start()


def _batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not storage.has_data_files(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(folder)
    return rows.select("batch_id", *[c for c in rows.columns if c != "batch_id"])


def batch_reports(spark: SparkSession, root: str) -> DataFrame:
    """The report of every batch archived below ``root``, also while the archiver runs."""
    return _batches(spark, storage.join(root, "reports"), REPORT_SCHEMA)


def lag_reports(spark: SparkSession, root: str) -> DataFrame:
    """Position, log end and lag of every topic partition after every batch."""
    return _batches(spark, storage.join(root, "lag"), LAG_SCHEMA)
