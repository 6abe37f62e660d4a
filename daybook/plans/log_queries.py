"""Reports over the message log, the topic catalog and consumer-group commits.

Each function takes a Spark session and the folder holding the input tables,
and returns a lazy DataFrame. Where a report's result can be stated in plain
SQL, the statement sits beside it as ``*_SQL``, written for DuckDB over views
named like the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook import storage
from daybook.functions.days import archive_name, day_label, local_day
from daybook.functions.text import SUPPORTED_CHARSETS, canonical_charset, decode_payload
from daybook.operators import disorder, group_progress, log_checks, templates
from daybook.operators.joins import join_small
from daybook.operators.prepare import to_archive_rows
from daybook.sources import positions
from daybook.sources.subscribe import read_topic, subscribe, subscribe_pattern
from daybook.sources.tables import (
    COMMITS_TABLE,
    MESSAGES_TABLE,
    TOPICS_TABLE,
    read_commits,
    read_messages,
    read_topics,
    table_path,
)

# Parameters of the standard reports.
SUBSCRIBED_TOPIC = "sensor.temperature"
TOPIC_PATTERN = r"sensor\..*"
RESUMING_GROUP = "archiver"
REPLAY_FROM = "2015-06-29 00:00:00"
LOCAL_ZONE = "America/Fortaleza"
GREP_TOPIC = "gateway.heartbeat"
GREP_TERM = "degraded"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, MESSAGES_TABLE))


def _topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topics(spark, table_path(tables_dir, TOPICS_TABLE))


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_commits(spark, table_path(tables_dir, COMMITS_TABLE))


# --- subscription and read positions -----------------------------------------

TOPIC_SUBSCRIBE_SQL = """
SELECT topic, msg_partition, msg_offset, arrival_ts, ts_type, key, value
FROM topic_messages WHERE topic = 'sensor.temperature'
"""


def topic_subscribe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All messages of one topic, every column unchanged; the filter reaches the Parquet scan."""
    return read_topic(spark, table_path(tables_dir, MESSAGES_TABLE), SUBSCRIBED_TOPIC, streaming=False)


TOPIC_PATTERN_SUBSCRIBE_SQL = r"""
SELECT topic, msg_partition, msg_offset FROM topic_messages
WHERE regexp_full_match(topic, 'sensor\..*')
"""


def topic_pattern_subscribe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of every topic whose whole name matches a pattern (case-sensitive)."""
    rows = subscribe_pattern(_messages(spark, tables_dir), TOPIC_PATTERN)
    return rows.select("topic", "msg_partition", "msg_offset")


_GROUP_LATEST_SQL = """
SELECT group_id, topic, msg_partition, next_offset, committed_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, msg_partition
                               ORDER BY committed_ts DESC, next_offset DESC) AS rn
  FROM group_offsets) WHERE rn = 1
"""

TOPIC_START_POSITION_SQL = f"""
WITH c AS ({_GROUP_LATEST_SQL}),
r AS (SELECT topic, msg_partition, min(msg_offset) AS lo, max(msg_offset) + 1 AS end_offset
      FROM topic_messages WHERE topic IS NOT NULL GROUP BY 1, 2),
p AS (SELECT r.topic, r.msg_partition,
             CASE WHEN c.next_offset IS NULL OR c.next_offset > r.end_offset THEN r.lo
                  ELSE c.next_offset END AS start_offset
      FROM r LEFT JOIN (SELECT * FROM c WHERE group_id = 'archiver') c
        ON r.topic = c.topic AND r.msg_partition = c.msg_partition)
SELECT m.topic, m.msg_partition, m.msg_offset
FROM topic_messages m JOIN p ON m.topic = p.topic AND m.msg_partition = p.msg_partition
WHERE m.msg_offset >= p.start_offset
"""


def topic_start_position(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Messages a consumer group reads when it resumes from its committed positions.

    Positions are computed once and saved beside ``checkpoint`` (by default a
    new folder); a restart with the same checkpoint reuses them.
    """
    messages = _messages(spark, tables_dir)
    starts = positions.pinned_positions(
        spark, checkpoint or storage.new_run_folder(spark, "resumed-group"),
        lambda: positions.group_start_positions(messages, _commits(spark, tables_dir), RESUMING_GROUP),
    )
    rows = positions.start_from(messages.where(F.col("topic").isNotNull()), starts, unknown="earliest")
    return rows.select("topic", "msg_partition", "msg_offset")


TOPIC_START_AT_TIME_SQL = """
WITH s AS (SELECT topic, msg_partition, min(msg_offset) AS start_offset FROM topic_messages
           WHERE topic IS NOT NULL AND arrival_ts >= TIMESTAMP '2015-06-29 00:00:00' GROUP BY 1, 2)
SELECT m.topic, m.msg_partition, m.msg_offset, m.arrival_ts
FROM topic_messages m JOIN s ON m.topic = s.topic AND m.msg_partition = s.msg_partition
WHERE m.msg_offset >= s.start_offset
"""


def topic_start_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay each partition from its first record stamped at or after a point in time."""
    messages = _messages(spark, tables_dir)
    starts = positions.time_start_positions(messages, REPLAY_FROM)
    rows = positions.start_from(messages, starts, unknown="skip")
    return rows.select("topic", "msg_partition", "msg_offset", "arrival_ts")


GROUP_POSITIONS_SQL = _GROUP_LATEST_SQL


def group_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each consumer group's committed position per topic partition."""
    return positions.committed_positions(_commits(spark, tables_dir))


PARTITION_OFFSETS_SQL = """
SELECT topic, msg_partition, min(msg_offset) AS earliest_offset, max(msg_offset) AS latest_offset,
       max(msg_offset) + 1 AS end_offset, count(DISTINCT msg_offset) AS n_records,
       min(arrival_ts) AS min_arrival_ts, max(arrival_ts) AS max_arrival_ts
FROM topic_messages WHERE topic IS NOT NULL GROUP BY 1, 2
"""


def partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic partition's offset range, record count and time range."""
    return positions.partition_bounds(_messages(spark, tables_dir))


CONSUMER_LAG_SQL = f"""
WITH p AS ({_GROUP_LATEST_SQL}),
e AS (SELECT topic, msg_partition, max(msg_offset) + 1 AS end_offset
      FROM topic_messages WHERE topic IS NOT NULL GROUP BY 1, 2)
SELECT p.group_id, p.topic, p.msg_partition, p.next_offset, e.end_offset,
       CASE WHEN p.next_offset <= e.end_offset THEN e.end_offset - p.next_offset END AS lag,
       p.next_offset > e.end_offset AS out_of_range
FROM p JOIN e ON p.topic = e.topic AND p.msg_partition = e.msg_partition
"""


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group's committed position trails the end of each partition's log."""
    committed = positions.committed_positions(_commits(spark, tables_dir))
    ends = positions.partition_bounds(_messages(spark, tables_dir)).select(
        "topic", "msg_partition", "end_offset"
    )
    joined = committed.join(ends, ["topic", "msg_partition"])
    behind = F.col("next_offset") <= F.col("end_offset")
    return joined.select(
        "group_id",
        "topic",
        "msg_partition",
        "next_offset",
        "end_offset",
        F.when(behind, F.col("end_offset") - F.col("next_offset")).alias("lag"),
        (F.col("next_offset") > F.col("end_offset")).alias("out_of_range"),
    )


COMMIT_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, msg_partition, committed_ts, next_offset FROM group_offsets),
l AS (SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, msg_partition
                                       ORDER BY committed_ts, next_offset) AS prev_offset FROM d)
SELECT group_id, topic, msg_partition, committed_ts, prev_offset, next_offset FROM l
WHERE next_offset < prev_offset
"""


def commit_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards, making it read messages again."""
    return log_checks.commit_regressions(_commits(spark, tables_dir))


# --- log health --------------------------------------------------------------

OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, msg_partition, msg_offset FROM topic_messages WHERE topic IS NOT NULL),
l AS (SELECT *, lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS prev FROM d)
SELECT topic, msg_partition, prev + 1 AS gap_start, msg_offset - 1 AS gap_end,
       msg_offset - prev - 1 AS n_missing
FROM l WHERE msg_offset - prev > 1
"""


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges inside each partition, to tell lost messages from expected gaps."""
    return log_checks.offset_gaps(_messages(spark, tables_dir))


DUPLICATE_DELIVERIES_SQL = """
SELECT topic, msg_partition, msg_offset, count(*) AS n_copies FROM topic_messages
WHERE topic IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once, which an at-least-once archive stores repeatedly."""
    return log_checks.duplicate_deliveries(_messages(spark, tables_dir))


LATE_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT topic, msg_partition, msg_offset, arrival_ts FROM topic_messages
           WHERE topic IS NOT NULL AND arrival_ts IS NOT NULL),
l AS (SELECT *, max(arrival_ts) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d)
SELECT topic, msg_partition, msg_offset, arrival_ts,
       epoch_us(prior_max) - epoch_us(arrival_ts) AS lateness_us
FROM l WHERE arrival_ts < prior_max
"""


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records stamped earlier than a record before them in the same partition."""
    return log_checks.late_records(_messages(spark, tables_dir))


def payload_framing_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, payloads a line-per-message text archive cannot hold faithfully."""
    return log_checks.framing_issues(_messages(spark, tables_dir))


def archive_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, lines and bytes of each daily archive file, to plan storage."""
    rows = to_archive_rows(_messages(spark, tables_dir), with_name=True)
    return log_checks.archive_file_sizes(rows)


KEY_SKEW_TOP_SQL = """
WITH k AS (SELECT topic, key, count(*) AS n FROM topic_messages WHERE topic IS NOT NULL GROUP BY 1, 2),
t AS (SELECT topic, sum(n) AS total FROM k GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, key ASC) AS rk
      FROM k WHERE key IS NOT NULL)
SELECT r.topic, CAST(rk AS INTEGER) AS rank, decode(key) AS key_text, n AS n_messages,
       n / total AS share
FROM r JOIN t ON r.topic = t.topic WHERE rk <= 5
"""


def key_skew_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five keys carrying most traffic in each topic."""
    return log_checks.top_keys(_messages(spark, tables_dir), 5)


PARTITION_SKEW_SQL = """
WITH p AS (SELECT topic, msg_partition, count(*) AS n FROM topic_messages
           WHERE topic IS NOT NULL GROUP BY 1, 2)
SELECT topic, count(*) AS n_partitions, sum(n) AS n_messages, max(n) AS max_per_partition,
       min(n) AS min_per_partition, max(n) / (sum(n) / count(*)) AS skew
FROM p GROUP BY 1
"""


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, how unevenly messages spread over partitions."""
    return log_checks.partition_spread(_messages(spark, tables_dir))


def archive_grep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived messages of one topic whose text contains a term, ignoring case."""
    messages = subscribe(_messages(spark, tables_dir), GREP_TOPIC)
    rows = to_archive_rows(messages, keep=("msg_partition", "msg_offset"))
    hit = F.contains(F.lower(F.col("content")), F.lower(F.lit(GREP_TERM)))
    return rows.where(hit).select("day", "msg_partition", "msg_offset", "content")


# --- catalog -----------------------------------------------------------------

CASE_COLLIDING_TOPICS_SQL = """
WITH n AS (SELECT topic FROM topic_messages WHERE topic IS NOT NULL
           UNION SELECT topic FROM topics WHERE topic IS NOT NULL)
SELECT lower(topic) AS folded, count(*) AS n_names, list_sort(list(topic)) AS names
FROM n GROUP BY 1 HAVING count(*) > 1
"""


def case_colliding_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic names that differ only in letter case, whose archive folders clash."""
    names = _messages(spark, tables_dir).select("topic").unionByName(
        _topics(spark, tables_dir).select("topic")
    )
    return log_checks.case_collisions(names)


TOPIC_CATALOG_CHECK_SQL = """
WITH m AS (SELECT topic, count(*) AS n FROM topic_messages WHERE topic IS NOT NULL GROUP BY 1)
SELECT coalesce(m.topic, t.topic) AS topic, t.topic IS NOT NULL AS in_catalog,
       coalesce(m.n, 0) AS n_messages,
       coalesce(upper(t.charset) IN ('UTF-8', 'ISO-8859-1', 'US-ASCII'), false) AS charset_known
FROM m FULL JOIN topics t ON m.topic = t.topic
"""


def topic_catalog_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each topic seen in the log or the catalog is registered, with a known charset."""
    counts = (
        _messages(spark, tables_dir).where(F.col("topic").isNotNull())
        .groupBy("topic").agg(F.count(F.lit(1)).alias("n_messages"))
    )
    catalog = _topics(spark, tables_dir).select(
        F.col("topic").alias("c_topic"),
        F.upper("charset").isin(*SUPPORTED_CHARSETS).alias("known"),
    )
    joined = counts.join(catalog, counts["topic"] == catalog["c_topic"], "full")
    return joined.select(
        F.coalesce("topic", "c_topic").alias("topic"),
        F.col("c_topic").isNotNull().alias("in_catalog"),
        F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
        F.coalesce("known", F.lit(False)).alias("charset_known"),
    )


# --- dating and decoding -----------------------------------------------------

ARCHIVE_ROUTE_SQL = """
SELECT strftime(arrival_ts, '%d-%m-%y') || '_' || topic AS archive_name, count(*) AS n_messages
FROM topic_messages WHERE value IS NOT NULL AND topic IS NOT NULL AND arrival_ts IS NOT NULL
GROUP BY 1
"""


def archive_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages landing in each daily archive file."""
    rows = to_archive_rows(_messages(spark, tables_dir), with_name=True)
    return rows.groupBy("archive_name").agg(F.count(F.lit(1)).alias("n_messages"))


ARRIVAL_DAY_SQL = """
SELECT topic, msg_partition, msg_offset,
       CAST(timezone('America/Fortaleza', arrival_ts AT TIME ZONE 'UTC') AS DATE) AS day,
       strftime(CAST(timezone('America/Fortaleza', arrival_ts AT TIME ZONE 'UTC') AS DATE), '%d-%m-%y') AS day_label
FROM topic_messages
"""


def arrival_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's local calendar day and dd-MM-yy label in a chosen zone."""
    messages = _messages(spark, tables_dir)
    day = local_day("arrival_ts", LOCAL_ZONE)
    return messages.select(
        "topic", "msg_partition", "msg_offset", day.alias("day"), day_label(day).alias("day_label")
    )


ARRIVAL_DAY_BY_TOPIC_ZONE_SQL = """
WITH z AS (SELECT m.topic, m.msg_partition, m.msg_offset, m.arrival_ts,
                  coalesce(t.zone, 'UTC') AS zone
           FROM topic_messages m LEFT JOIN topics t ON m.topic = t.topic),
d AS (SELECT *, CAST(timezone(zone, arrival_ts AT TIME ZONE 'UTC') AS DATE) AS day FROM z)
SELECT topic, msg_partition, msg_offset, zone, day,
       strftime(day, '%d-%m-%y') || '_' || topic AS archive_name
FROM d
"""


def _with_catalog(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Messages joined (left, exact name) to catalog columns; the catalog is broadcast after a size check."""
    catalog = _topics(spark, tables_dir).select("topic", *cols)
    return join_small(_messages(spark, tables_dir), catalog, "topic", "left")


def arrival_day_by_topic_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message dated in its topic's catalog zone (UTC when unknown)."""
    rows = _with_catalog(spark, tables_dir, "zone").withColumn("zone", F.coalesce("zone", F.lit("UTC")))
    day = local_day("arrival_ts", F.col("zone"))
    return rows.select(
        "topic", "msg_partition", "msg_offset", "zone", day.alias("day"),
        archive_name(day, "topic").alias("archive_name"),
    )


def payload_decode_by_charset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload decoded with its topic's declared charset, bad bytes replaced."""
    rows = _with_catalog(spark, tables_dir, "charset").withColumn("charset", canonical_charset("charset"))
    return rows.select(
        "topic", "msg_partition", "msg_offset", "charset",
        decode_payload("value", F.col("charset")).alias("content"),
    )


ARCHIVE_MISSING_DAYS_SQL = """
WITH d AS (SELECT DISTINCT topic, CAST(arrival_ts AS DATE) AS day FROM topic_messages
           WHERE value IS NOT NULL AND topic IS NOT NULL AND arrival_ts IS NOT NULL),
l AS (SELECT topic, day, lag(day) OVER (PARTITION BY topic ORDER BY day) AS prev FROM d)
SELECT topic, CAST(prev + 1 AS DATE) AS first_missing_day, CAST(day - 1 AS DATE) AS last_missing_day,
       CAST(day - prev - 1 AS BIGINT) AS n_days
FROM l WHERE day - prev > 1
"""


def archive_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of UTC days inside each topic's archived span on which nothing was archived.

    Such days point at an archiver outage, or at clocks far off (records
    stamped 1970 or decades ahead open long spans). One row per run of
    missing days: topic, first_missing_day, last_missing_day, n_days. The
    window runs over one row per topic and day, which the calendar bounds.
    """
    rows = to_archive_rows(_messages(spark, tables_dir))
    days = rows.select("topic", "day").distinct()
    prev = F.lag("day").over(Window.partitionBy("topic").orderBy("day"))
    gaps = days.withColumn("prev", prev).where(F.datediff("day", "prev") > 1)
    return gaps.select(
        "topic",
        F.date_add("prev", 1).alias("first_missing_day"),
        F.date_sub("day", 1).alias("last_missing_day"),
        (F.datediff("day", "prev") - 1).cast("bigint").alias("n_days"),
    )


# A day is flagged when its count is this many times above or below the topic's median day.
VOLUME_SHIFT_FACTOR = 3.0

TOPIC_DAY_VOLUME_SHIFT_SQL = """
WITH d AS (SELECT topic, CAST(arrival_ts AS DATE) AS day, count(*) AS n_messages FROM topic_messages
           WHERE value IS NOT NULL AND topic IS NOT NULL AND arrival_ts IS NOT NULL GROUP BY 1, 2),
m AS (SELECT topic, quantile_cont(n_messages, 0.5) AS median_per_day FROM d GROUP BY 1)
SELECT d.topic, d.day, d.n_messages, m.median_per_day, d.n_messages / m.median_per_day AS ratio
FROM d JOIN m ON d.topic = m.topic
WHERE d.n_messages >= 3.0 * m.median_per_day OR d.n_messages * 3.0 <= m.median_per_day
"""


def topic_day_volume_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose archived message count is far from the topic's usual day.

    Per topic, the median of its daily counts (UTC days, archivable rows) is
    the usual day; a day at least ``VOLUME_SHIFT_FACTOR`` times above or below
    it is reported with its ratio, to catch runaway or silent producers. The
    median runs over one row per topic and day.
    """
    days = to_archive_rows(_messages(spark, tables_dir)).groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    medians = days.groupBy("topic").agg(F.percentile("n_messages", 0.5).alias("median_per_day"))
    joined = days.join(medians, "topic")
    factor = F.lit(VOLUME_SHIFT_FACTOR)
    shifted = (F.col("n_messages") >= factor * F.col("median_per_day")) | (
        F.col("n_messages") * factor <= F.col("median_per_day")
    )
    return joined.where(shifted).select(
        "topic", "day", "n_messages", "median_per_day",
        (F.col("n_messages") / F.col("median_per_day")).alias("ratio"),
    )


# Commits within this many seconds before a group's latest commit set its rate.
CATCHUP_RATE_WINDOW_SECONDS = 24 * 3600

GROUP_CATCHUP_ETA_SQL = f"""
WITH p AS ({_GROUP_LATEST_SQL}),
w AS (SELECT c.group_id, c.topic, c.msg_partition,
             arg_min(c.next_offset, c.committed_ts) AS first_offset, min(c.committed_ts) AS first_ts
      FROM group_offsets c JOIN p ON c.group_id = p.group_id AND c.topic = p.topic
                                  AND c.msg_partition = p.msg_partition
      WHERE c.committed_ts >= p.committed_ts - INTERVAL 86400 SECOND
      GROUP BY 1, 2, 3),
e AS (SELECT topic, msg_partition, max(msg_offset) + 1 AS end_offset
      FROM topic_messages WHERE topic IS NOT NULL GROUP BY 1, 2),
r AS (SELECT p.group_id, p.topic, p.msg_partition, p.next_offset, e.end_offset,
             e.end_offset - p.next_offset AS lag,
             CASE WHEN p.committed_ts > w.first_ts
                  THEN (p.next_offset - w.first_offset)
                       / (epoch_us(p.committed_ts) - epoch_us(w.first_ts)) * 1e6 END AS rate
      FROM p JOIN w ON p.group_id = w.group_id AND p.topic = w.topic AND p.msg_partition = w.msg_partition
      JOIN e ON p.topic = e.topic AND p.msg_partition = e.msg_partition)
SELECT group_id, topic, msg_partition, next_offset, end_offset, lag,
       rate AS offsets_per_second,
       CASE WHEN lag <= 0 THEN 0.0 WHEN rate > 0 THEN lag / rate END AS eta_seconds
FROM r
"""


def group_catchup_eta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each consumer group needs to catch up with each partition's log end.

    lag is the log end minus the group's position; offsets_per_second is how
    fast the group advanced over the day before its latest commit (from its
    first commit in that day to its latest); eta_seconds is lag over that
    rate: 0 when caught up, null when the group is not advancing. All steps
    aggregate one row per group partition or per commit, with no window over
    a whole commit history.
    """
    commits = _commits(spark, tables_dir)
    latest = positions.committed_positions(commits)
    window_start = F.col("p_ts") - F.make_dt_interval(secs=F.lit(CATCHUP_RATE_WINDOW_SECONDS))
    latest_ts = latest.select("group_id", "topic", "msg_partition", F.col("committed_ts").alias("p_ts"))
    recent = (
        join_small(commits, latest_ts, ["group_id", "topic", "msg_partition"])
        .where(F.col("committed_ts") >= window_start)
        .groupBy("group_id", "topic", "msg_partition")
        .agg(F.min(F.struct("committed_ts", "next_offset")).alias("first"))
    )
    ends = positions.partition_bounds(_messages(spark, tables_dir)).select("topic", "msg_partition", "end_offset")
    joined = latest.join(recent, ["group_id", "topic", "msg_partition"]).join(ends, ["topic", "msg_partition"])
    seconds = F.timestamp_diff("MICROSECOND", F.col("first.committed_ts"), F.col("committed_ts")) / F.lit(1e6)
    rate = F.when(seconds > 0, (F.col("next_offset") - F.col("first.next_offset")) / seconds)
    lag = F.col("end_offset") - F.col("next_offset")
    eta = F.when(lag <= 0, F.lit(0.0)).when(rate > 0, lag / rate)
    return joined.select(
        "group_id", "topic", "msg_partition", "next_offset", "end_offset",
        lag.alias("lag"), rate.alias("offsets_per_second"), eta.alias("eta_seconds"),
    )


def payload_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message patterns of each topic, with variable words masked, and how many messages have each."""
    return templates.payload_templates(_messages(spark, tables_dir))


COMMIT_STATE_AT_ARRIVAL_SQL = """
WITH m AS (SELECT DISTINCT topic, msg_partition, msg_offset, arrival_ts FROM topic_messages
           WHERE topic IS NOT NULL AND arrival_ts IS NOT NULL),
c AS (SELECT topic, msg_partition, committed_ts, max(next_offset) AS next_offset FROM group_offsets
      WHERE group_id = 'archiver' GROUP BY topic, msg_partition, committed_ts)
SELECT m.topic, m.msg_partition, m.msg_offset, m.arrival_ts, c.next_offset, c.committed_ts,
       CASE WHEN c.next_offset IS NOT NULL THEN greatest(m.msg_offset - c.next_offset, 0) END AS backlog
FROM m ASOF LEFT JOIN c ON m.topic = c.topic AND m.msg_partition = c.msg_partition AND m.arrival_ts >= c.committed_ts
"""


def commit_state_at_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the archiver's group had got when each message arrived."""
    return group_progress.commit_state_at_arrival(_messages(spark, tables_dir), _commits(spark, tables_dir), RESUMING_GROUP)


ARRIVAL_DISORDER_SQL = """
WITH m AS (SELECT DISTINCT topic, msg_partition, msg_offset, arrival_ts FROM topic_messages
           WHERE topic IS NOT NULL AND arrival_ts IS NOT NULL),
n AS (SELECT topic, msg_partition, count(*) AS n_messages FROM m GROUP BY topic, msg_partition),
d AS (SELECT a.topic, a.msg_partition, count(*) AS n_disordered FROM m a JOIN m b
      ON a.topic = b.topic AND a.msg_partition = b.msg_partition AND a.msg_offset < b.msg_offset AND a.arrival_ts > b.arrival_ts
      GROUP BY a.topic, a.msg_partition)
SELECT n.topic, n.msg_partition, n_messages, coalesce(n_disordered, 0) AS n_disordered,
       CASE WHEN n_messages > 1 THEN coalesce(n_disordered, 0) / (n_messages::DOUBLE * (n_messages - 1) / 2) END AS share
FROM n LEFT JOIN d ON n.topic = d.topic AND n.msg_partition = d.msg_partition
"""


def arrival_disorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pairs of messages of each partition have their times out of order."""
    return disorder.arrival_disorder(_messages(spark, tables_dir))
