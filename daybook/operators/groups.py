"""Taking over from a consumer group: archive from its committed positions on, then commit new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import storage
from daybook.functions.days import processing_clock
from daybook.operators.archive import PARTITION_COLUMNS, cluster_by_partition
from daybook.operators.prepare import archivable, split_rejects, to_archive_rows
from daybook.sources.kafka import BrokerTopics
from daybook.sources.positions import PARTITION_KEY, committed_positions
from daybook.streaming.running import write_batch_once

COMMITS = "group_id string, topic string, msg_partition int, next_offset bigint, committed_ts timestamp_ntz"
RANGES = "topic string, msg_partition int, start_offset bigint, commit_offset bigint, committed_ts timestamp_ntz"
OUTCOME = "topic string, msg_partition int, start_offset bigint, n_archived bigint, n_rejected bigint, commit_offset bigint"


def log_ends(messages: DataFrame) -> DataFrame:
    """topic, msg_partition and log_end (one past the last offset) of every partition."""
    return messages.where("topic IS NOT NULL").groupBy(*PARTITION_KEY).agg((F.max("msg_offset") + 1).alias("log_end"))


def group_ranges(ends: DataFrame, commits: DataFrame, group_id: str, max_offsets: int | None = None) -> DataFrame:
    """Per topic partition, the offsets the group reads next: from ``start_offset`` up to before ``commit_offset``.

    Without a commit, or with one past the log end, the group starts at the
    log end. ``max_offsets`` limits how far one run reads in each partition.
    """
    committed = committed_positions(commits, group_id).select(*PARTITION_KEY, "next_offset", "committed_ts")
    start = F.when(F.col("next_offset") <= F.col("log_end"), F.col("next_offset")).otherwise(F.col("log_end"))
    stop = F.col("log_end") if max_offsets is None else F.least("log_end", start + max_offsets)
    return ends.join(committed, PARTITION_KEY, "left").select(
        *PARTITION_KEY, start.alias("start_offset"), stop.alias("commit_offset"), "committed_ts"
    )


def resume_group(messages: DataFrame | BrokerTopics, commits: DataFrame, group_id: str, root: str, *,
                 max_offsets: int | None = None) -> DataFrame:
    """Archive, as text by day and topic, what ``group_id`` has not read yet; returns the outcome per topic partition.

    ``messages`` is a table of messages, or the topics of a broker; of those only the unread offsets are fetched. Each run settles its offsets once, then writes ``archive``, ``rejects``
    and last its ``commits`` below ``root``, each in a folder ``run=N``. A run
    that was cut off is finished by the next call with the same offsets; after
    that the next run starts at the positions committed here.
    """
    spark = commits.sparkSession
    commits_root = storage.join(root, "commits")
    last = max((int(name.removeprefix("run=")) for name, _ in storage.list_folders(spark, commits_root)), default=-1)
    # Only the last run can have been cut off.
    number = last + 1 if last < 0 or storage.is_committed(spark, storage.join(commits_root, f"run={last}")) else last

    def folder(kind: str, run: int = number) -> str:
        return storage.join(root, kind, f"run={run}")

    # Each run commits every partition, so the commits of the run before stand for all earlier ones.
    known = commits.select("group_id", *PARTITION_KEY, "next_offset", "committed_ts")
    if number:
        known = known.unionByName(spark.read.schema(COMMITS).parquet(folder("commits", number - 1)))
    on_broker = isinstance(messages, BrokerTopics)
    ends = messages.log_ends(spark) if on_broker else log_ends(messages)
    write_batch_once(group_ranges(ends, known, group_id, max_offsets), folder("ranges"))
    ranges = spark.read.schema(RANGES).parquet(folder("ranges"))
    if on_broker:
        unread = messages.between(ranges)
    else:
        unread = messages.join(ranges, PARTITION_KEY).where("msg_offset >= start_offset AND msg_offset < commit_offset")
        unread = unread.select(*messages.columns)
    write_batch_once(cluster_by_partition(to_archive_rows(unread)), folder("archive"), *PARTITION_COLUMNS, format="text")
    write_batch_once(split_rejects(unread)[1], folder("rejects"))
    counts = unread.groupBy(*PARTITION_KEY).agg(
        F.count_if(archivable()).alias("n_archived"), F.count_if(~archivable()).alias("n_rejected")
    )
    outcome = ranges.join(counts, PARTITION_KEY, "left").na.fill(0, ["n_archived", "n_rejected"])
    write_batch_once(outcome.select(*PARTITION_KEY, "start_offset", "n_archived", "n_rejected", "commit_offset"), folder("outcome"))
    # Never earlier than the commit it follows, whatever clock stamped that one.
    new = ranges.select(
        F.lit(group_id).alias("group_id"), *PARTITION_KEY, F.col("commit_offset").alias("next_offset"),
        F.greatest(processing_clock(), "committed_ts").alias("committed_ts"),
    )
    write_batch_once(new, folder("commits"))
    return spark.read.schema(OUTCOME).parquet(folder("outcome"))
