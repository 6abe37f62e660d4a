"""Read positions: where each topic partition starts, and what a consumer group has committed.

A position table has one row per (topic, msg_partition) and is therefore small
next to the message log. It is joined with ``operators.joins.join_small``,
which computes it once into a table, checks its size and broadcasts it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import storage
from daybook.functions.days import wall_time
from daybook.operators.joins import join_small
from daybook.schemas import POSITION_SCHEMA

PARTITION_KEY = ["topic", "msg_partition"]


def committed_positions(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """Each group's position per topic partition: its latest commit.

    The latest commit has the greatest ``committed_ts``, ties going to the
    larger ``next_offset``; a rewind that is latest is the position. Repeated
    commit rows change nothing. One aggregation with map-side combining, no
    sort: ``max`` over a (committed_ts, next_offset) struct.
    """
    if group_id is not None:
        commits = commits.where(F.col("group_id") == F.lit(group_id))
    latest = commits.groupBy("group_id", *PARTITION_KEY).agg(
        F.max(F.struct("committed_ts", "next_offset")).alias("c")
    )
    return latest.select(
        "group_id", *PARTITION_KEY,
        F.col("c.next_offset").alias("next_offset"),
        F.col("c.committed_ts").alias("committed_ts"),
    )


def partition_bounds(messages: DataFrame) -> DataFrame:
    """A broker's offset listing: per topic partition, offset range, record count, time range.

    ``n_records`` counts distinct offsets, so repeated deliveries count once.
    The distinct count is planned as a two-level aggregation keyed first by
    (topic, partition, offset), which spreads a hot partition over many tasks.
    """
    return (
        messages.where(F.col("topic").isNotNull())
        .groupBy(*PARTITION_KEY)
        .agg(
            F.min("msg_offset").alias("earliest_offset"),
            F.max("msg_offset").alias("latest_offset"),
            F.count_distinct("msg_offset").alias("n_records"),
            F.min("arrival_ts").alias("min_arrival_ts"),
            F.max("arrival_ts").alias("max_arrival_ts"),
        )
        .select(
            *PARTITION_KEY,
            "earliest_offset",
            "latest_offset",
            (F.col("latest_offset") + 1).alias("end_offset"),
            "n_records",
            "min_arrival_ts",
            "max_arrival_ts",
        )
    )


def _offset_range(messages: DataFrame, *, null_topic: bool = False) -> DataFrame:
    if not null_topic:
        messages = messages.where(F.col("topic").isNotNull())
    return (
        messages.groupBy(*PARTITION_KEY)
        .agg(F.min("msg_offset").alias("lowest"), (F.max("msg_offset") + 1).alias("end_offset"))
    )


def group_start_positions(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Where ``group_id`` resumes each partition of ``messages``, reset policy earliest.

    The position is the group's latest commit; with no commit, or one past the
    end of the partition's log, the partition starts at its lowest offset.
    """
    committed = committed_positions(commits, group_id).select(*PARTITION_KEY, "next_offset")
    ranges = _offset_range(messages)
    return ranges.join(committed, PARTITION_KEY, "left").select(
        *PARTITION_KEY,
        F.when(
            F.col("next_offset").isNull() | (F.col("next_offset") > F.col("end_offset")),
            F.col("lowest"),
        )
        .otherwise(F.col("next_offset"))
        .alias("start_offset"),
    )


def time_start_positions(messages: DataFrame, start: datetime | str) -> DataFrame:
    """Per partition, the lowest offset stamped at or after ``start`` (UTC wall time).

    Partitions with no such record have no row.
    """
    t = F.lit(start).cast("timestamp_ntz") if isinstance(start, str) else wall_time(start)
    return (
        messages.where(F.col("topic").isNotNull() & (F.col("arrival_ts") >= t))
        .groupBy(*PARTITION_KEY)
        .agg(F.min("msg_offset").alias("start_offset"))
    )


def latest_start_positions(messages: DataFrame) -> DataFrame:
    """Per partition, one past the highest offset present: the log end.

    Rows without a topic form a partition group of their own, so a consumer
    starting at the log end skips them too.
    """
    return _offset_range(messages, null_topic=True).select(
        *PARTITION_KEY, F.col("end_offset").alias("start_offset")
    )


def start_from(messages: DataFrame, positions: DataFrame, *, unknown: str = "earliest") -> DataFrame:
    """Keep the rows at or above their partition's start offset.

    ``unknown="earliest"`` reads partitions without a position from their first
    row; ``unknown="skip"`` drops them. A position with a null topic applies
    to rows without a topic. Works on batch and streaming ``messages``;
    ``positions`` must be a static DataFrame.
    """
    if unknown not in ("earliest", "skip"):
        raise ValueError("unknown must be 'earliest' or 'skip'")
    pos = positions.select(
        F.col("topic").alias("_start_topic"), F.col("msg_partition").alias("_start_partition"), "start_offset"
    )
    how = "left" if unknown == "earliest" else "inner"
    on = F.col("topic").eqNullSafe(F.col("_start_topic")) & (F.col("msg_partition") == F.col("_start_partition"))
    joined = join_small(messages, pos, on, how)
    keep = F.col("msg_offset") >= F.col("start_offset")
    if unknown == "earliest":
        keep = F.col("start_offset").isNull() | keep
    return joined.where(keep).select(*messages.columns)


def pinned_positions(spark: SparkSession, checkpoint: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """Positions computed once and saved beside ``checkpoint``, then reused on every restart.

    A file source has no "latest": recomputing positions on restart would skip
    whatever landed while the job was stopped, so they are pinned on first use.
    """
    path = storage.join(checkpoint, "start_positions")
    if not storage.is_committed(spark, path):
        compute().select(*PARTITION_KEY, F.col("start_offset").cast("bigint")).write.mode("overwrite").parquet(path)
    return spark.read.schema(POSITION_SCHEMA).parquet(path)
