"""Finished daily files while messages still stream in.

A topic's day is closed once a message of the topic has a later day. Its file
is then built from all stored rows of that day and put in place by a rename,
so readers see whole files only. Rows that arrive for a closed day replace
its file as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from daybook import storage
from daybook.functions.days import archive_name
from daybook.operators.archive import PARTITION_COLUMNS, cluster_by_partition
from daybook.operators.export import export_ordered
from daybook.operators.joins import materialize
from daybook.operators.prepare import to_archive_rows
from daybook.streaming.archiver import apply_trigger
from daybook.streaming.batches import guard_batches
from daybook.streaming.running import current_table, write_batch_once

EXPORT_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("topic", StringType()),
        StructField("archive_name", StringType()),
        StructField("n_messages", LongType()),
        StructField("file_md5", StringType()),
    ]
)
ROWS_SCHEMA = "msg_partition int, msg_offset bigint, content string, day string, topic string, batch_id bigint"
DAYS_SCHEMA = "day date, topic string"


def days_to_export(touched: DataFrame, before: DataFrame) -> DataFrame:
    """(day, topic) of the files to build after a batch: days it closed, and closed days it added rows to.

    ``touched`` has the days and topics of the batch, ``before`` each topic's latest day before it.
    """
    newest = touched.groupBy("topic").agg(F.max("day").alias("newest"))
    ends = before.withColumnRenamed("day", "end").join(newest, "topic", "full").select("topic", "end", F.greatest("end", "newest").alias("latest"))
    closed = ends.where("end < latest").select(F.col("end").alias("day"), "topic")
    late = touched.join(ends, "topic").where("day < latest").select("day", "topic")
    return closed.union(late).distinct()


def _export(spark: SparkSession, root: str, due: DataFrame, batch_id: int) -> DataFrame:
    """Build the files of the days ``due``; only their folders are listed and read."""
    stored = storage.join(root, "rows")
    dates = [r["day"] for r in due.select("day").distinct().toLocalIterator()]
    result = spark.createDataFrame([], EXPORT_SCHEMA)
    # File names have two digits for the year, so each century has its own folder.
    for century in sorted({day.year // 100 for day in dates}):
        wanted = [day for day in dates if day.year // 100 == century]
        rows = spark.read.schema(ROWS_SCHEMA).option("basePath", stored).parquet(*[storage.join(stored, f"day={day}") for day in wanted])
        rows = rows.where(F.col("batch_id") <= batch_id)
        rows = rows.withColumns({"day": F.col("day").cast("date"), "topic": F.coalesce("topic", F.lit(""))})
        named = rows.join(due, ["day", "topic"], "left_semi").withColumn("archive_name", archive_name("day", "topic"))
        files = export_ordered(named, storage.join(root, "files", f"{century:02d}xx"))
        names = due.where(F.col("day").isin(wanted)).withColumn("archive_name", archive_name("day", "topic"))
        result = result.unionByName(names.join(files, "archive_name").select(*EXPORT_SCHEMA.fieldNames()))
    return result


def export_closed_days(messages: DataFrame, root: str, checkpoint: str, *, trigger: str = "1 minute",
                       query_name: str | None = None) -> StreamingQuery:
    """Keep one ordered text file per closed day and topic below ``root/files``.

    Stored rows lie in ``root/rows``; ``exported_days`` lists the files.
    """
    guard_batches(messages.sparkSession, storage.join(root, "latest"), checkpoint)

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def folder(kind: str, number: int = batch_id) -> str:
            return storage.join(root, kind, f"batch_id={number}")

        if storage.is_committed(spark, folder("exports")):
            return
        rows = to_archive_rows(batch, keep=("msg_partition", "msg_offset")).withColumn("batch_id", F.lit(batch_id))
        # A repeated batch has the same days and topics, so it replaces what a first attempt left.
        cluster_by_partition(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            *PARTITION_COLUMNS, "batch_id"
        ).parquet(storage.join(root, "rows"))
        write_batch_once(rows.select(*PARTITION_COLUMNS).distinct(), folder("days"))
        touched = spark.read.schema(DAYS_SCHEMA).parquet(folder("days"))
        before = spark.createDataFrame([], DAYS_SCHEMA)
        if batch_id:
            before = spark.read.schema(DAYS_SCHEMA).parquet(folder("latest", batch_id - 1))
        latest = touched.unionByName(before).groupBy("topic").agg(F.max("day").alias("day"))
        write_batch_once(latest, folder("latest"))
        due = materialize(days_to_export(touched, before), "days-due")
        write_batch_once(_export(spark, root, due, batch_id), folder("exports"))

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    if query_name:
        writer = writer.queryName(query_name)
    return apply_trigger(writer, trigger).start()


def exported_days(spark: SparkSession, root: str) -> DataFrame:
    """The daily files as they stand: day, topic, archive_name, n_messages and file_md5."""
    return current_table(spark, storage.join(root, "exports"), EXPORT_SCHEMA, ["day", "topic"])
