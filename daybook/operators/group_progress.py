"""How far a consumer group had got when each message arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.joins import join_small
from daybook.sources.positions import PARTITION_KEY


def commit_state_at_arrival(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """For each message the group's latest commit of its partition at that time, and the ``backlog`` it left.

    Messages and commits are put in one order of time, and each message takes
    the last commit before it. That is done by the hour, so that a busy
    partition is spread over many tasks; an hour without a commit before the
    message takes the last one of an earlier hour.
    """
    hour = [*PARTITION_KEY, "hour"]
    timed = messages.where("topic IS NOT NULL AND arrival_ts IS NOT NULL").dropDuplicates([*PARTITION_KEY, "msg_offset"])
    own = commits.where(F.col("group_id") == F.lit(group_id)).select(*PARTITION_KEY, F.struct("committed_ts", "next_offset").alias("commit"))
    no_commit = F.lit(None).cast(own.schema["commit"].dataType)
    events = own.select(*PARTITION_KEY, F.col("commit.committed_ts").alias("at"), F.lit(None).cast("long").alias("msg_offset"), "commit").unionByName(
        timed.select(*PARTITION_KEY, F.col("arrival_ts").alias("at"), "msg_offset", no_commit.alias("commit"))
    ).withColumn("hour", F.date_trunc("HOUR", "at").cast("timestamp_ntz"))

    # Commits come before the messages of the same time, and the largest of them last.
    in_order = Window.partitionBy(*hour).orderBy("at", F.col("msg_offset").isNotNull(), "commit", "msg_offset")
    latest = F.last("commit", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    seen = events.withColumn("latest", latest).where("msg_offset IS NOT NULL")

    earlier = Window.partitionBy(*PARTITION_KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(*hour).agg(F.max("commit").alias("last")).select(*hour, F.last("last", ignorenulls=True).over(earlier).alias("before"))
    joined = join_small(seen, hours.where("before IS NOT NULL"), hour, "left").withColumn("commit", F.coalesce("latest", "before"))
    return joined.select(
        *PARTITION_KEY, "msg_offset", F.col("at").alias("arrival_ts"), "commit.next_offset", "commit.committed_ts",
        F.greatest(F.col("msg_offset") - F.col("commit.next_offset"), F.when(F.col("commit").isNotNull(), F.lit(0).cast("long"))).alias("backlog"),
    )
