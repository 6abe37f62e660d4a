"""Archiving jobs over a folder of input tables, each returning what it stored, read back.

Every job writes into a fresh folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``), then returns a DataFrame read back from
storage, so what is checked is what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import storage
from daybook.functions.days import archive_name, on_utc_day, wall_time
from daybook.functions.text import decode_payload
from daybook.operators import erasure, flat, layout, maintenance, readings, terms
from daybook.operators.archive import read_archive, write_archive, write_rejects
from daybook.operators.export import export_ordered
from daybook.operators.groups import resume_group
from daybook.operators.joins import join_small, materialize
from daybook.operators.prepare import reject_reason, split_rejects, to_archive_rows
from daybook.sources.tables import (
    ARCHIVE_ROWS_TABLE,
    COMMITS_TABLE,
    FLAT_FILES_TABLE,
    MESSAGES_TABLE,
    TOPICS_TABLE,
    read_archive_rows,
    read_commits,
    read_flat_lines,
    read_messages,
    read_topics,
    table_path,
)
from daybook.streaming.archiver import AVAILABLE_NOW, archive_stream as archive_messages
from daybook.streaming.run import start_archiver

# Parameters of the standard jobs.
READ_TOPIC = "sensor.temperature"
READ_FIRST_DAY = "2015-06-20"
READ_LAST_DAY = "2015-06-23"
REWRITE_DAY = "2015-06-22"
ARCHIVER_GROUP = "archiver"
SENSOR_TOPICS = "sensor."
ERASED_KEY = b"gw-central-01"

MESSAGE_KEY = ["topic", "msg_partition", "msg_offset"]


def _messages(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, MESSAGES_TABLE), streaming=streaming)


def _with_name(rows: DataFrame) -> DataFrame:
    return rows.select("day", "topic", archive_name("day", "topic").alias("archive_name"), "content")


def import_archive_rows(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Lay the archive_rows table out as a Parquet archive partitioned by day and topic."""
    write_archive(read_archive_rows(spark, table_path(tables_dir, ARCHIVE_ROWS_TABLE)), root, format="parquet")


# --- the archiver ------------------------------------------------------------

def archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuous archiver: stream every topic's messages into a text archive by day and topic.

    The stream runs with a run-until-drained trigger on a fresh checkpoint. It
    appends each message as content plus LF, keeps an exact Parquet archive
    beside it (message boundaries and offsets survive there) and writes
    rejected rows to their own sink. The result is the exact archive read back:
    day, topic, archive_name, content.
    """
    run = storage.new_run_folder(spark, "archive_stream")
    exact = storage.join(run, "archive_exact")
    handle = start_archiver(
        spark,
        messages=table_path(tables_dir, MESSAGES_TABLE),
        archive=storage.join(run, "archive"),
        exact_archive=exact,
        rejects=storage.join(run, "rejects"),
        checkpoint=storage.join(run, "checkpoint"),
        trigger=AVAILABLE_NOW,
    )
    handle.await_termination()
    return _with_name(read_archive(spark, exact, format="parquet"))


def archive_stream_wallclock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archiver filing each message under the day it is processed, by wall clock.

    This is how a consumer stamping its files with the current date behaves:
    the day is the UTC date of the micro-batch's processing time, not of the
    record's own timestamp.
    """
    run = storage.new_run_folder(spark, "archive_stream_wallclock")
    exact = storage.join(run, "archive_exact")
    handle = archive_messages(
        _messages(spark, tables_dir, streaming=True),
        {"text": storage.join(run, "archive"), "parquet": exact},
        storage.join(run, "checkpoint"),
        clock=None,
        trigger=AVAILABLE_NOW,
    )
    handle.await_termination()
    rows = read_archive(spark, exact, format="parquet")
    return rows.select(
        "day", "topic", archive_name("day", "topic").alias("archive_name"),
        "msg_partition", "msg_offset", "content", "archived_ts",
    )


def archive_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-archive the whole message table into a separate root, as the stream would.

    Rejected rows go to a rejects folder; the Parquet layout keeps message
    boundaries, so the rows read back equal the streaming archiver's.
    """
    run = storage.new_run_folder(spark, "archive_backfill")
    root = storage.join(run, "archive")
    messages = _messages(spark, tables_dir)
    good, rejects = split_rejects(messages)
    write_archive(to_archive_rows(good, keep=("msg_partition", "msg_offset")), root, format="parquet")
    write_rejects(rejects, storage.join(run, "rejects"))
    return _with_name(read_archive(spark, root, format="parquet"))


def archive_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside every message that cannot be archived, with its reason, counted per reason.

    Counts by reason are gathered as job metrics while the rejects are
    written, in the same pass.
    """
    run = storage.new_run_folder(spark, "archive_rejects")
    path = storage.join(run, "rejects")
    messages = _messages(spark, tables_dir)
    _, rejects = split_rejects(messages)
    write_rejects(rejects, path)
    stored = spark.read.schema(messages.schema.add("reason", "string")).parquet(path)
    return stored.select("topic", "msg_partition", "msg_offset", "reason")


def archive_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After archiving, account for every input row per topic partition: archived or rejected.

    The archive is read back from storage. The job fails if any partition's
    input count differs from archived plus rejected.
    """
    run = storage.new_run_folder(spark, "archive_reconcile")
    root = storage.join(run, "archive")
    messages = _messages(spark, tables_dir)
    write_archive(to_archive_rows(messages, keep=("msg_partition", "msg_offset")), root, format="parquet")
    archived = (
        read_archive(spark, root, format="parquet")
        .groupBy("topic", "msg_partition")
        .agg(F.count(F.lit(1)).alias("n_archived"))
    )
    inputs = messages.groupBy("topic", "msg_partition").agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count(F.when(reject_reason().isNotNull(), 1)).alias("n_rejected"),
        F.count_distinct("msg_offset").alias("n_offsets"),
    )
    cond = inputs["topic"].eqNullSafe(archived["topic"]) & (inputs["msg_partition"] == archived["msg_partition"])
    joined = inputs.join(archived, cond, "left").select(
        inputs["topic"],
        inputs["msg_partition"],
        "n_input",
        F.coalesce("n_archived", F.lit(0)).cast("bigint").alias("n_archived"),
        "n_rejected",
        (F.col("n_input") - F.col("n_offsets")).alias("n_redelivered"),
    )
    result = materialize(joined, "reconcile")
    broken = result.where(F.col("n_input") != F.col("n_archived") + F.col("n_rejected"))
    if not broken.isEmpty():
        raise AssertionError(f"archive does not account for every input row: {broken.take(5)}")
    return result


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a text archive, read it back split on LF only, and count each distinct line."""
    run = storage.new_run_folder(spark, "archive_lines")
    root = storage.join(run, "archive")
    write_archive(to_archive_rows(_messages(spark, tables_dir)), root, format="text")
    lines = read_archive(spark, root, format="text", keep_bom=True)
    return lines.groupBy(F.col("content").alias("line")).agg(F.count(F.lit(1)).alias("n"))


def archive_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive in Parquet partitioned by day and topic and read it back with an explicit schema."""
    run = storage.new_run_folder(spark, "archive_parquet_roundtrip")
    root = storage.join(run, "archive")
    write_archive(to_archive_rows(_messages(spark, tables_dir), keep=("msg_partition", "msg_offset")),
                  root, format="parquet")
    return read_archive(spark, root, format="parquet").select(
        "day", "topic", "msg_partition", "msg_offset", "content"
    )


def archive_ordered_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text file per day and topic, lines in partition then offset order, with each file's MD5."""
    run = storage.new_run_folder(spark, "archive_ordered_export")
    rows = to_archive_rows(_messages(spark, tables_dir), keep=("msg_partition", "msg_offset"), with_name=True)
    return export_ordered(rows, storage.join(run, "files"))


# --- reading archives back ---------------------------------------------------

ARCHIVE_READ_SQL = """
SELECT day, topic, msg_partition, msg_offset, content FROM archive_rows
WHERE topic = 'sensor.temperature' AND day BETWEEN DATE '2015-06-20' AND DATE '2015-06-23'
"""


def archive_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One topic over an inclusive day range, reading only those partitions of the archive."""
    run = storage.new_run_folder(spark, "archive_read")
    root = storage.join(run, "archive")
    import_archive_rows(spark, tables_dir, root)
    rows = read_archive(spark, root, topic=READ_TOPIC, first_day=READ_FIRST_DAY, last_day=READ_LAST_DAY,
                        format="parquet")
    return rows.select("day", "topic", "msg_partition", "msg_offset", "content")


ARCHIVE_READ_FLAT_SQL = r"""
WITH f AS (SELECT *, CASE WHEN regexp_full_match(file_name, '(?s)\d{2}-\d{2}-\d{2}_.+')
                          THEN try_strptime('20' || substr(file_name, 7, 2) || '-' || substr(file_name, 4, 2)
                                            || '-' || substr(file_name, 1, 2), '%Y-%m-%d') END AS d
           FROM flat_files)
SELECT host, file_name, line_no, CAST(d AS DATE) AS day, substr(file_name, 10) AS topic, line AS content
FROM f WHERE d IS NOT NULL
"""


def archive_read_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of legacy dd-MM-yy_topic files, with day and topic taken from each file name."""
    return flat.readable_lines(read_flat_lines(spark, table_path(tables_dir, FLAT_FILES_TABLE)))


FLAT_NAME_QUARANTINE_SQL = r"""
WITH f AS (SELECT host, file_name, count(*) AS n_lines FROM flat_files GROUP BY 1, 2),
g AS (SELECT *, regexp_full_match(file_name, '(?s)\d{2}-\d{2}-\d{2}_.+') AS m,
             try_strptime('20' || substr(file_name, 7, 2) || '-' || substr(file_name, 4, 2)
                          || '-' || substr(file_name, 1, 2), '%Y-%m-%d') AS d FROM f)
SELECT host, file_name, CASE WHEN NOT m THEN 'no_match' ELSE 'bad_date' END AS reason, n_lines
FROM g WHERE NOT m OR d IS NULL
"""


def flat_name_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy files whose names cannot be read as day and topic, with the reason."""
    return flat.quarantine_report(read_flat_lines(spark, table_path(tables_dir, FLAT_FILES_TABLE)))


def flat_archive_migrate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move legacy files of all hosts into the day and topic partitioned archive.

    Files with unreadable names go to a quarantine folder. Returns, per day and
    topic written, the lines migrated and the hosts that held such a file,
    counted from the archive read back.
    """
    run = storage.new_run_folder(spark, "flat_archive_migrate")
    root = storage.join(run, "archive")
    quarantine = storage.join(run, "quarantine")
    lines = read_flat_lines(spark, table_path(tables_dir, FLAT_FILES_TABLE))
    flat.migrate_flat_lines(lines, root, quarantine)
    migrated = flat.read_migrated(spark, root)
    return migrated.groupBy("day", "topic").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("host").alias("n_hosts")
    )


# --- keeping a Parquet archive right -----------------------------------------

def archive_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert newly delivered messages into an existing archive keyed by message.

    Existing keys keep their stored row (origin ``existing``); keys only in the
    log are inserted once (origin ``new``). The result is the merged archive
    read back, one row per key.
    """
    run = storage.new_run_folder(spark, "archive_merge")
    root = storage.join(run, "archive")
    import_archive_rows(spark, tables_dir, root)
    merged_at = maintenance.merge_messages(spark, root, _messages(spark, tables_dir))
    rows = maintenance.first_copy_per_key(read_archive(spark, root, format="parquet"))
    origin = F.when(F.col("archived_ts") == wall_time(merged_at), F.lit("new")).otherwise(
        F.lit("existing")
    )
    return rows.select(*MESSAGE_KEY, "day", "content", origin.alias("origin"))


ARCHIVE_DEDUP_SQL = """
SELECT day, topic, msg_partition, msg_offset, content, archived_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, msg_partition, msg_offset
                               ORDER BY archived_ts, day, content) AS rn
  FROM archive_rows) WHERE rn = 1
"""


def archive_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove rows an archive holds twice after a replayed write, rewriting only affected partitions.

    The earliest-archived copy of each message stays; copies archived at the
    same time are told apart by day, then content, so the choice is stable.
    """
    run = storage.new_run_folder(spark, "archive_dedup")
    root = storage.join(run, "archive")
    import_archive_rows(spark, tables_dir, root)
    maintenance.dedup_archive(spark, root)
    return read_archive(spark, root, format="parquet").select(
        "day", "topic", "msg_partition", "msg_offset", "content", "archived_ts"
    )


ARCHIVE_COMPACT_SQL = """
SELECT day, topic, msg_partition, msg_offset, content, archived_ts FROM archive_rows
"""


def archive_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite each day and topic partition into few large files, every row kept."""
    run = storage.new_run_folder(spark, "archive_compact")
    root = storage.join(run, "archive")
    import_archive_rows(spark, tables_dir, root)
    maintenance.compact_archive(spark, root)
    return read_archive(spark, root, format="parquet").select(
        "day", "topic", "msg_partition", "msg_offset", "content", "archived_ts"
    )


def archive_day_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild one archive day from the message log, leaving all other days untouched.

    Every delivery of that UTC day is kept. Returns the whole resulting archive.
    """
    run = storage.new_run_folder(spark, "archive_day_rewrite")
    root = storage.join(run, "archive")
    import_archive_rows(spark, tables_dir, root)
    todays = _messages(spark, tables_dir).where(on_utc_day("arrival_ts", REWRITE_DAY))
    rebuilt = to_archive_rows(todays, keep=("msg_partition", "msg_offset"))
    maintenance.rewrite_day(spark, root, REWRITE_DAY, rebuilt)
    return read_archive(spark, root, format="parquet").select(
        "day", "topic", "msg_partition", "msg_offset", "content"
    )


def archive_content_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare stored contents with the log's payloads decoded by each topic's charset.

    One row per topic: shared keys and keys whose stored content differs.
    """
    catalog = read_topics(spark, table_path(tables_dir, TOPICS_TABLE)).select("topic", "charset")
    messages = join_small(_messages(spark, tables_dir).where(F.col("value").isNotNull()), catalog, "topic", "left")
    expected = (
        messages.select(*MESSAGE_KEY, decode_payload("value", F.col("charset")).alias("expected"))
        .dropDuplicates(MESSAGE_KEY)
    )
    stored = read_archive_rows(spark, table_path(tables_dir, ARCHIVE_ROWS_TABLE)).select(*MESSAGE_KEY, "content")
    per_key = stored.join(expected, MESSAGE_KEY).groupBy(*MESSAGE_KEY).agg(
        F.max((F.col("content") != F.col("expected")).cast("int")).alias("bad")
    )
    return per_key.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("bad").cast("bigint").alias("n_mismatch")
    )


# Date on which retention is checked.
RETENTION_AS_OF = "2015-07-06"

ARCHIVE_RETENTION_DUE_SQL = """
WITH p AS (SELECT topic, day, count(*) AS n_rows FROM archive_rows GROUP BY 1, 2)
SELECT p.topic, p.day, p.n_rows, t.retention_days,
       CAST(p.day + t.retention_days AS DATE) AS expires_on
FROM p JOIN topics t ON p.topic = t.topic
WHERE t.retention_days IS NOT NULL AND p.day + t.retention_days <= DATE '2015-07-06'
"""


def due_partitions(archive: DataFrame, catalog: DataFrame, as_of: str) -> DataFrame:
    """(topic, day, n_rows, retention_days, expires_on) of partitions expired on ``as_of``."""
    per_day = archive.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("n_rows"))
    kept = catalog.where(F.col("retention_days").isNotNull()).select("topic", "retention_days")
    joined = join_small(per_day, kept, "topic")
    expires = F.date_add("day", F.col("retention_days"))
    return joined.where(expires <= F.lit(as_of).cast("date")).select(
        "topic", "day", "n_rows", "retention_days", expires.alias("expires_on")
    )


def archive_retention_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive partitions whose topic's retention has run out on the check date.

    A day of a topic with retention N days expires N days after that day; a
    topic without a retention, or missing from the catalog, is kept forever.
    One row per (topic, day) due for removal, with its row count, so a purge
    is done knowingly.
    """
    archive = read_archive_rows(spark, table_path(tables_dir, ARCHIVE_ROWS_TABLE))
    catalog = read_topics(spark, table_path(tables_dir, TOPICS_TABLE))
    return due_partitions(archive, catalog, RETENTION_AS_OF)


ARCHIVE_PURGE_SQL = """
SELECT a.day, a.topic, a.msg_partition, a.msg_offset, a.content
FROM archive_rows a LEFT JOIN topics t ON a.topic = t.topic
WHERE t.retention_days IS NULL OR a.day + t.retention_days > DATE '2015-07-06'
"""


def archive_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retire the archive partitions whose retention has run out, and return what remains.

    Expired (day, topic) folders are moved under the archive's hidden
    ``_replaced/`` folder rather than deleted, so a purge can be undone; the
    result is the archive read back afterwards.
    """
    run = storage.new_run_folder(spark, "archive_purge")
    root = storage.join(run, "archive")
    import_archive_rows(spark, tables_dir, root)
    catalog = read_topics(spark, table_path(tables_dir, TOPICS_TABLE))
    due = due_partitions(read_archive(spark, root, format="parquet"), catalog, RETENTION_AS_OF)
    maintenance.retire_partitions(spark, root, due)
    return read_archive(spark, root, format="parquet").select(
        "day", "topic", "msg_partition", "msg_offset", "content"
    )


def compare_text_with_exact(spark: SparkSession, text_root: str, exact_root: str) -> DataFrame:
    """Per day and topic, the lines a text archive holds against the lines its exact archive implies.

    The exact archive's contents are split on LF (a trailing LF gives a final
    empty line), the text archive is read line by line with leading
    byte-order marks kept, and the two multisets of lines are compared:
    n_text_lines, n_expected_lines and n_mismatched_lines (lines present more
    often on one side than the other, counted with multiplicity).
    """
    text = read_archive(spark, text_root, format="text", keep_bom=True).select(
        "day", "topic", F.col("content").alias("line")
    )
    exact = read_archive(spark, exact_root, format="parquet").select(
        "day", "topic", F.explode(F.split("content", "\n", -1)).alias("line")
    )
    key = ["day", "topic", "line"]
    t = text.groupBy(*key).agg(F.count(F.lit(1)).alias("n_text"))
    e = exact.groupBy(*key).agg(F.count(F.lit(1)).alias("n_exact"))
    both = t.join(e, key, "full").fillna(0, ["n_text", "n_exact"])
    return both.groupBy("day", "topic").agg(
        F.sum("n_text").cast("bigint").alias("n_text_lines"),
        F.sum("n_exact").cast("bigint").alias("n_expected_lines"),
        F.sum(F.abs(F.col("n_text") - F.col("n_exact"))).cast("bigint").alias("n_mismatched_lines"),
    )


def archive_text_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the archiver and prove its text archive holds every message's lines.

    The streaming archiver writes the text archive and the exact Parquet
    archive from the same messages; the check compares them per day and topic
    (``compare_text_with_exact``). Every row should show no mismatched lines.
    """
    run = storage.new_run_folder(spark, "archive_text_check")
    text, exact = storage.join(run, "archive"), storage.join(run, "archive_exact")
    handle = start_archiver(
        spark,
        messages=table_path(tables_dir, MESSAGES_TABLE),
        archive=text,
        exact_archive=exact,
        checkpoint=storage.join(run, "checkpoint"),
        trigger=AVAILABLE_NOW,
    )
    handle.await_termination()
    return compare_text_with_exact(spark, text, exact)


def archive_group_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive what a consumer group has not read yet and commit its new positions; one row per topic partition."""
    commits = read_commits(spark, table_path(tables_dir, COMMITS_TABLE))
    return resume_group(_messages(spark, tables_dir), commits, ARCHIVER_GROUP, storage.new_run_folder(spark, "archive_group_resume"))


def sensor_readings_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from the JSON messages of the sensor topics; what cannot be read goes to a quarantine."""
    run = storage.new_run_folder(spark, "sensor_readings_load")
    loaded = storage.join(run, "readings")
    sensors = _messages(spark, tables_dir).where(F.col("topic").startswith(SENSOR_TOPICS))
    readings.load_readings(sensors, loaded, storage.join(run, "quarantine"))
    return spark.read.parquet(loaded)


def archive_term_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word of the archived messages, the days and topics that hold it and in how many messages."""
    index = storage.join(storage.new_run_folder(spark, "archive_term_index"), "terms")
    terms.write_term_index(to_archive_rows(_messages(spark, tables_dir)), index)
    return spark.read.parquet(index)


def archive_erase_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all messages with their keys, erase one key from archive and rejects, and return what is left.

    The archive is this run's own, so the run may replace its files.
    """
    root = storage.new_run_folder(spark, "archive_erase_key")
    erasure.write_keyed_archive(_messages(spark, tables_dir), root)
    erasure.erase_key(spark, root, ERASED_KEY, lambda new, old: storage.replace_own(spark, new, old))
    return erasure.read_keyed_archive(spark, root)


def archive_clustered_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived messages, laid out for look-ups by key and by time, with the file that holds each."""
    root = storage.new_run_folder(spark, "archive_clustered_layout")
    layout.write_clustered(_messages(spark, tables_dir), root)
    return layout.read_clustered(spark, root)
