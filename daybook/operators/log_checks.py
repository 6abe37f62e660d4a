"""Checks over the message log and the commit history, before an archive is trusted.

Ordered questions (gaps between offsets, records stamped before an earlier
one, commits that move backwards) are answered with a bucketed scan instead of
one window over a whole topic partition: a partition may hold a third of all
messages, and a window keyed by it would put all of them in one task. Offsets
(or commit days) are cut into buckets; each bucket is scanned on its own, and
a second, tiny window over one summary row per bucket carries the state from
bucket to bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.text import contains_byte, count_char, is_well_formed_utf8, starts_with_bom, utf8_bytes

PARTITION_KEY = ["topic", "msg_partition"]
MESSAGE_KEY = ["topic", "msg_partition", "msg_offset"]

# Offsets per scan bucket. A bucket is one window partition, so this bounds
# the rows any one task holds in a window, however hot a topic partition is.
OFFSET_BUCKET = 1 << 20


def _bucketed_offsets(messages: DataFrame, bucket: int, extra: list[str]) -> DataFrame:
    """Distinct (topic, msg_partition, msg_offset, *extra) with a bucket number.

    Hash-partitioned by (topic, msg_partition, bucket), which serves both the
    duplicate removal and the per-bucket window with a single shuffle. The
    key columns are filtered for nulls here, once, so the branches that reuse
    this result stay identical and share one scan and one shuffle.
    """
    present = F.col("topic").isNotNull() & F.col("msg_partition").isNotNull() & F.col("msg_offset").isNotNull()
    keyed = messages.where(present).select(
        *MESSAGE_KEY, *extra, F.floor(F.col("msg_offset") / F.lit(bucket)).alias("bucket")
    )
    return keyed.repartition("topic", "msg_partition", "bucket").dropDuplicates(MESSAGE_KEY)


def offset_gaps(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Missing offset ranges strictly inside each partition's lowest and highest offset.

    One row per maximal run of missing offsets: gap_start, gap_end, n_missing.
    Repeated deliveries do not matter.
    """
    offs = _bucketed_offsets(messages, bucket, [])
    in_bucket = Window.partitionBy(*PARTITION_KEY, "bucket").orderBy("msg_offset")
    inner = (
        offs.withColumn("prev", F.lag("msg_offset").over(in_bucket))
        .where(F.col("msg_offset") - F.col("prev") > 1)
        .select(*PARTITION_KEY, (F.col("prev") + 1).alias("gap_start"), (F.col("msg_offset") - 1).alias("gap_end"))
    )
    summary = offs.groupBy(*PARTITION_KEY, "bucket").agg(
        F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi")
    )
    across = Window.partitionBy(*PARTITION_KEY).orderBy("bucket")
    between = (
        summary.withColumn("prev_hi", F.lag("hi").over(across))
        .where(F.col("lo") - F.col("prev_hi") > 1)
        .select(*PARTITION_KEY, (F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end"))
    )
    gaps = inner.unionByName(between)
    return gaps.select(
        *PARTITION_KEY, "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("n_missing")
    )


def late_records(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Records stamped earlier than some record with a lower offset in the same partition.

    ``prior_max`` is the greatest arrival_ts at lower offsets; a record below
    it is late by ``lateness_us`` microseconds. Repeated deliveries count once;
    rows without a timestamp take no part. A prefix maximum: per bucket, then
    carried across buckets.
    """
    timed = messages.where(F.col("arrival_ts").isNotNull())
    offs = _bucketed_offsets(timed, bucket, ["arrival_ts"])
    in_bucket = (
        Window.partitionBy(*PARTITION_KEY, "bucket")
        .orderBy("msg_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = offs.withColumn("local_max", F.max("arrival_ts").over(in_bucket))
    summary = offs.groupBy(*PARTITION_KEY, "bucket").agg(F.max("arrival_ts").alias("bucket_max"))
    across = Window.partitionBy(*PARTITION_KEY).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*PARTITION_KEY, "bucket", F.max("bucket_max").over(across).alias("carried_max"))
    joined = local.join(carried, [*PARTITION_KEY, "bucket"], "left")
    prior = F.greatest(F.col("local_max"), F.col("carried_max"))
    return (
        joined.withColumn("prior_max", prior)
        .where(F.col("arrival_ts") < F.col("prior_max"))
        .select(
            *MESSAGE_KEY,
            "arrival_ts",
            F.timestamp_diff("MICROSECOND", F.col("arrival_ts"), F.col("prior_max")).alias("lateness_us"),
        )
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once, with the number of copies."""
    return (
        messages.where(F.col("topic").isNotNull())
        .groupBy(*MESSAGE_KEY)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose next_offset is below that of the commit just before them.

    Commits of a group partition are ordered by committed_ts, ties by
    next_offset; repeated rows count once. Bucketed by commit day, with the
    last commit of each day carried to the next non-empty day.
    """
    group_key = ["group_id", "topic", "msg_partition"]
    present = F.col("group_id").isNotNull() & F.col("topic").isNotNull() & F.col("msg_partition").isNotNull()
    rows = (
        commits.where(present)
        .select(*group_key, "committed_ts", "next_offset")
        .withColumn("bucket", F.to_date("committed_ts"))
        .repartition(*group_key, "bucket")
        .dropDuplicates([*group_key, "committed_ts", "next_offset"])
    )
    order = F.struct("committed_ts", "next_offset")
    in_bucket = Window.partitionBy(*group_key, "bucket").orderBy("committed_ts", "next_offset")
    local = rows.withColumn("prev_local", F.lag(order).over(in_bucket))
    summary = rows.groupBy(*group_key, "bucket").agg(F.max(order).alias("last"))
    across = Window.partitionBy(*group_key).orderBy("bucket")
    carried = summary.select(*group_key, "bucket", F.lag("last").over(across).alias("prev_bucket"))
    joined = local.join(carried, [*group_key, "bucket"], "left")
    prev = F.coalesce(F.col("prev_local"), F.col("prev_bucket"))
    return (
        joined.withColumn("prev", prev)
        .where(F.col("next_offset") < F.col("prev.next_offset"))
        .select(
            *group_key,
            "committed_ts",
            F.col("prev.next_offset").alias("prev_offset"),
            "next_offset",
        )
    )


def framing_issues(messages: DataFrame) -> DataFrame:
    """Per topic, payloads a line-per-message text archive cannot hold faithfully.

    A row may count in several columns; the null topic forms its own row.
    """
    v = F.col("value")
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(v.isNull(), 1)).alias("n_null"),
        F.count(F.when(F.octet_length(v) == 0, 1)).alias("n_empty"),
        F.count(F.when(contains_byte("value", 0x0A), 1)).alias("n_with_lf"),
        F.count(F.when(contains_byte("value", 0x0D), 1)).alias("n_with_cr"),
        F.count(F.when(starts_with_bom("value"), 1)).alias("n_with_bom"),
        F.count(F.when(v.isNotNull() & ~is_well_formed_utf8(v), 1)).alias("n_invalid_utf8"),
    )


def archive_file_sizes(rows: DataFrame) -> DataFrame:
    """Messages, lines and bytes of each daily text file, from rows with archive_name and content."""
    return rows.groupBy("archive_name").agg(
        F.count(F.lit(1)).alias("n_messages"),
        (F.count(F.lit(1)) + F.sum(count_char("content", "\n"))).cast("bigint").alias("n_lines"),
        F.sum(utf8_bytes("content") + 1).cast("bigint").alias("n_bytes"),
    )


def top_keys(messages: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` keys with most rows per topic, ties by key bytes ascending.

    The per-topic limit is planned as a partial top-n before the shuffle, so
    no task ever sorts all keys of a topic. The null key ranks last and is
    dropped after ranking, so the per-key counts feed both the ranking and the
    topic totals from one scan. ``share`` divides by all rows of the topic,
    null keys included.
    """
    from daybook.functions.text import decode_utf8

    per_key = messages.where(F.col("topic").isNotNull()).groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    totals = per_key.groupBy("topic").agg(F.sum("n_messages").alias("total"))
    order = Window.partitionBy("topic").orderBy(
        F.col("key").isNull().asc(), F.col("n_messages").desc(), F.col("key").asc()
    )
    top = per_key.withColumn("rank", F.row_number().over(order)).where(
        (F.col("rank") <= n) & F.col("key").isNotNull()
    )
    return top.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        decode_utf8("key").alias("key_text"),
        "n_messages",
        (F.col("n_messages") / F.col("total")).alias("share"),
    )


def partition_spread(messages: DataFrame) -> DataFrame:
    """Per topic, how unevenly rows spread over partitions (max over mean)."""
    per = messages.where(F.col("topic").isNotNull()).groupBy("topic", "msg_partition").agg(
        F.count(F.lit(1)).alias("n")
    )
    agg = per.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_partitions"),
        F.sum("n").alias("n_messages"),
        F.max("n").alias("max_per_partition"),
        F.min("n").alias("min_per_partition"),
    )
    return agg.select(
        "topic",
        "n_partitions",
        "n_messages",
        "max_per_partition",
        "min_per_partition",
        (F.col("max_per_partition") / (F.col("n_messages") / F.col("n_partitions"))).alias("skew"),
    )


def case_collisions(names: DataFrame) -> DataFrame:
    """Names in column ``topic`` that differ only in letter case, grouped by their lower case."""
    distinct = names.where(F.col("topic").isNotNull()).select("topic").distinct()
    grouped = distinct.groupBy(F.lower("topic").alias("folded")).agg(
        F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("topic")).alias("names")
    )
    return grouped.where(F.col("n_names") > 1)
