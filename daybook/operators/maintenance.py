"""Keeping a Parquet archive right: merging new messages, dropping replayed copies,
compacting small files and rebuilding a day.

Jobs that replace data never read and overwrite one folder in the same Spark
job. They write the replacement partitions to a staging folder first, then
swap each partition folder in with two file-system renames (old folder out,
new folder in), so a reader sees either the old or the new files of a
partition and never a half-written mix. Replaced folders are moved under the
archive's hidden ``_replaced/<run>/`` folder rather than deleted; readers skip
names that start with ``_``.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook import storage
from daybook.functions.days import wall_time
from daybook.functions.text import utf8_bytes
from daybook.operators.archive import (
    PARQUET_ARCHIVE_READ_SCHEMA, archive_columns, read_archive, refuse_sink_root, write_archive,
)
from daybook.operators.joins import join_small, materialize

MESSAGE_KEY = ["topic", "msg_partition", "msg_offset"]

# Target size of one compacted Parquet file, in bytes of content.
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Bytes counted per row on top of its content when sizing files (keys, time stamp).
ROW_OVERHEAD_BYTES = 64


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def partition_dirs(spark: SparkSession, root: str, depth: int) -> list[str]:
    """Relative partition folders ``depth`` levels under ``root`` (metadata only)."""
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(base):
        return []
    level = [("", base)]
    for _ in range(depth):
        nxt = []
        for rel, path in level:
            for status in fs.listStatus(path):
                name = str(status.getPath().getName())
                if status.isDirectory() and "=" in name and not name.startswith(("_", ".")):
                    nxt.append((f"{rel}/{name}" if rel else name, status.getPath()))
        level = nxt
    return [rel for rel, _ in level]


def topic_dirs(spark: SparkSession, root: str, days: list[str]) -> list[str]:
    """Relative ``day=D/topic=T`` folders of the given days only (metadata only)."""
    fs, jvm = _fs(spark, root)
    out = []
    for day in days:
        folder = jvm.org.apache.hadoop.fs.Path(storage.join(root, f"day={day}"))
        if not fs.exists(folder):
            continue
        for status in fs.listStatus(folder):
            name = str(status.getPath().getName())
            if status.isDirectory() and name.startswith("topic="):
                out.append(f"day={day}/{name}")
    return out


# Folder name Spark gives a partition whose value is null or empty.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def partition_values(rel: str) -> tuple[str, ...]:
    """Values of a relative partition folder such as ``day=2015-06-22/topic=a.b``.

    Spark's default partition holds the empty topic name (archived rows always
    have a topic), so it reads as ``""``.
    """
    values = (unquote(part.split("=", 1)[1]) for part in rel.split("/"))
    return tuple("" if v == DEFAULT_PARTITION_NAME else v for v in values)


def _move_aside(fs, Path, root: str, rel: str, run_id: str) -> None:
    target = Path(storage.join(root, rel))
    if fs.exists(target):
        aside = Path(storage.join(root, "_replaced", run_id, rel))
        fs.mkdirs(aside.getParent())
        if not fs.rename(target, aside):
            raise OSError(f"could not move {target} aside")


def move_aside(spark: SparkSession, root: str, rel_dirs: list[str], run_id: str) -> None:
    """Move each ``root/rel`` folder to ``root/_replaced/run_id/rel``, out of readers' sight."""
    fs, jvm = _fs(spark, root)
    for rel in rel_dirs:
        _move_aside(fs, jvm.org.apache.hadoop.fs.Path, root, rel, run_id)


def _adopt(fs, jvm, new, target) -> None:
    """Move ``new`` to ``target``; files that lie in ``target`` already stay beside it."""
    if not fs.exists(target):
        fs.mkdirs(target.getParent())
        if not fs.rename(new, target):
            raise OSError(f"could not move {new} into place")
        return
    for status in fs.listStatus(new):
        child = jvm.org.apache.hadoop.fs.Path(target, status.getPath().getName())
        if status.isDirectory():
            _adopt(fs, jvm, status.getPath(), child)
        elif not fs.rename(status.getPath(), child):
            raise OSError(f"could not move {status.getPath()} into place")
    fs.delete(new, True)


def swap_partitions(spark: SparkSession, root: str, staging: str, rel_dirs: list[str], run_id: str,
                    read_files: list[str] = ()) -> None:
    """Replace each ``root/rel`` folder by ``staging/rel``; the old one moves to ``root/_replaced/run_id/rel``.

    A folder absent from staging leaves the partition empty (its old rows are
    moved aside); a folder absent from root is simply added. With
    ``read_files``, the files the replacement was made from, files that
    arrived since then return to the partition. What is to be done is written
    down first, so ``start_maintenance`` can finish a swap that was cut off.
    """
    fs, jvm = _fs(spark, root)
    there = lambda rel: fs.exists(jvm.org.apache.hadoop.fs.Path(storage.join(staging, rel)))
    plan = [("replace" if there(rel) else "remove", rel) for rel in rel_dirs]
    plan += [("read", str(path).rsplit("/", 1)[-1]) for path in read_files]
    spark.createDataFrame(plan, SWAP_PLAN).write.json(storage.join(staging, "plan"))
    _finish_swap(spark, root, staging, run_id)


SWAP_PLAN = "action string, name string"


def _finish_swap(spark: SparkSession, root: str, staging: str, run_id: str) -> None:
    fs, jvm = _fs(spark, root)
    Path = jvm.org.apache.hadoop.fs.Path
    plan = [tuple(r) for r in spark.read.schema(SWAP_PLAN).json(storage.join(staging, "plan")).collect()]
    read = {name for action, name in plan if action == "read"}
    for action, rel in sorted(p for p in plan if p[0] != "read"):
        target, new = Path(storage.join(root, rel)), Path(storage.join(staging, rel))
        aside = Path(storage.join(root, "_replaced", run_id, rel))
        if (action == "remove" or fs.exists(new)) and not fs.exists(aside):
            _move_aside(fs, Path, root, rel, run_id)
        if fs.exists(new):
            _adopt(fs, jvm, new, target)
        if read and fs.exists(aside):
            for status in fs.listStatus(aside):
                name = str(status.getPath().getName())
                if name not in read and not name.startswith(("_", ".")):
                    fs.mkdirs(target)
                    if not fs.rename(status.getPath(), Path(target, name)):
                        raise OSError(f"could not return {name} to {target}")


def start_maintenance(spark: SparkSession, root: str) -> None:
    """Check that ``root`` may be rewritten, and finish what an interrupted job left half done.

    The folder of a streaming sink is refused: its readers follow a list of
    files and would miss the new ones. Only one maintenance job may run on an
    archive at a time.
    """
    refuse_sink_root(spark, root)
    fs, jvm = _fs(spark, root)
    for run_id, staging in storage.list_folders(spark, storage.join(root, "_staging")):
        if storage.is_committed(spark, storage.join(staging, "plan")):
            _finish_swap(spark, root, staging, run_id)
            done = jvm.org.apache.hadoop.fs.Path(storage.join(root, "_replaced", f"{run_id}-staging"))
            fs.mkdirs(done.getParent())
            fs.rename(jvm.org.apache.hadoop.fs.Path(staging), done)


def stored_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows of a Parquet archive with every column its files hold, also those other jobs added."""
    rows = read_archive(spark, root, format="parquet")
    if not storage.has_data_files(spark, root):
        return rows
    found = spark.read.option("mergeSchema", "true").parquet(root).schema
    extra = [f for f in found if f.name not in rows.columns]
    raw = spark.read.schema(StructType([*PARQUET_ARCHIVE_READ_SCHEMA.fields, *extra])).parquet(root)
    return raw.withColumns({"day": F.col("day").cast("date"), "topic": F.coalesce("topic", F.lit(""))})


def _all_columns(rows: DataFrame) -> list:
    stored = archive_columns(rows, "parquet")
    return stored[:-2] + [F.col(c) for c in rows.columns if c not in PARQUET_ARCHIVE_READ_SCHEMA.fieldNames()] + stored[-2:]


def merge_messages(spark: SparkSession, root: str, messages: DataFrame) -> datetime:
    """Upsert archivable ``messages`` into the Parquet archive at ``root``, keyed by message.

    A key the archive holds keeps its stored row; a key it lacks is inserted
    once however often it was delivered, with ``archived_ts`` set to the
    returned merge time. Safe to re-run after a failure: keys a previous
    attempt committed are found and skipped.
    """
    from daybook.operators.prepare import to_archive_rows

    merged_at = datetime.now(timezone.utc).replace(tzinfo=None)
    existing = read_archive(spark, root, format="parquet").select(*MESSAGE_KEY)
    new = (
        to_archive_rows(messages, keep=("msg_partition", "msg_offset"))
        .join(existing, MESSAGE_KEY, "left_anti")
        .dropDuplicates(MESSAGE_KEY)
        .withColumn("archived_ts", wall_time(merged_at))
    )
    write_archive(new, root, format="parquet")
    return merged_at


def first_copy_per_key(rows: DataFrame) -> DataFrame:
    """One row per message key: the copy with the earliest archived_ts, all columns as stored.

    Rows without a full key, such as lines of migrated files, are no copies of each other and all stay.
    """
    keyed = F.concat(*MESSAGE_KEY).isNotNull()
    others = [c for c in rows.columns if c not in (*MESSAGE_KEY, "archived_ts", "day", "content")]
    best = rows.where(keyed).groupBy(*MESSAGE_KEY).agg(F.min(F.struct("archived_ts", "day", "content", *others)).alias("b"))
    first = best.select(*[F.col(c) if c in MESSAGE_KEY else F.col("b")[c].alias(c) for c in rows.columns])
    return first.unionByName(rows.where(~keyed))


def dedup_archive(spark: SparkSession, root: str) -> list[str]:
    """Rewrite, in place, the partitions of ``root`` that hold a copy of a repeated message.

    Keeps the earliest-archived copy of each key (copies may sit in different
    day partitions); partitions without copies keep their files. Returns the
    partition folders that were replaced.
    """
    start_maintenance(spark, root)
    rows = stored_rows(spark, root)
    repeated = rows.where(F.concat(*MESSAGE_KEY).isNotNull()).groupBy(*MESSAGE_KEY).count().where(F.col("count") > 1).select(*MESSAGE_KEY)
    affected = materialize(
        rows.join(repeated, MESSAGE_KEY, "left_semi")
        .select(F.col("day").cast("string").alias("d"), F.col("topic").alias("t"))
        .distinct()
    )
    if affected.isEmpty():
        return []
    scoped = join_small(rows.withColumn("d", F.col("day").cast("string")).withColumnRenamed("topic", "t"),
                        affected, ["d", "t"], "left_semi").withColumnRenamed("t", "topic").drop("d")
    run_id = uuid.uuid4().hex
    staging = storage.join(root, "_staging", run_id)
    kept = first_copy_per_key(scoped)
    kept.select(*_all_columns(kept)).write.partitionBy("day", "topic").parquet(staging)
    wanted = {(r["d"], r["t"]) for r in affected.toLocalIterator()}
    days = sorted({d for d, _ in wanted})
    rel = sorted(
        set(partition_dirs(spark, staging, 2))
        | {d for d in topic_dirs(spark, root, days) if partition_values(d) in wanted}
    )
    swap_partitions(spark, root, staging, rel, run_id, rows.inputFiles())
    storage.remove_own(spark, staging)
    return rel


def compact_archive(spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Rewrite each day and topic partition of ``root`` into few files of about ``target_bytes``.

    Every row is kept, copies included. A partition's file count comes from its
    measured size, and rows are spread over that many files by a hash of the
    message key and content (lines of old files have no key), so a hot partition is written by several tasks in parallel.
    """
    start_maintenance(spark, root)
    rows = stored_rows(spark, root)
    n_files = F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes))).cast("int")
    sizes = (
        rows.groupBy("day", "topic")
        .agg(F.sum(utf8_bytes("content") + ROW_OVERHEAD_BYTES).alias("bytes"))
        .select("day", "topic", n_files.alias("n_files"))
    )
    spread = join_small(rows, sizes, ["day", "topic"]).withColumn(
        "slot", F.pmod(F.xxhash64(*MESSAGE_KEY, "archived_ts", "content"), F.col("n_files"))
    )
    run_id = uuid.uuid4().hex
    staging = storage.join(root, "_staging", run_id)
    out = spread.repartition("day", "topic", "slot")
    out = out.drop("n_files", "slot")
    out.select(*_all_columns(out)).write.partitionBy("day", "topic").parquet(staging)
    rel = partition_dirs(spark, staging, 2)
    swap_partitions(spark, root, staging, rel, run_id, rows.inputFiles())
    storage.remove_own(spark, staging)
    return rel


def rewrite_day(spark: SparkSession, root: str, day: date | str, rows: DataFrame) -> None:
    """Replace every row ``root`` holds for ``day`` with ``rows`` (archive rows of that day).

    Other days' folders are not touched. Repeating the rewrite with the same
    rows gives the same archive.
    """
    start_maintenance(spark, root)
    day_str = str(day)
    run_id = uuid.uuid4().hex
    staging = storage.join(root, "_staging", run_id)
    todays = rows.where(F.col("day") == F.lit(day_str).cast("date"))
    todays.select(*archive_columns(todays, "parquet")).write.partitionBy("day", "topic").parquet(staging)
    swap_partitions(spark, root, staging, [f"day={day_str}"], run_id)
    storage.remove_own(spark, staging)


def retire_partitions(spark: SparkSession, root: str, partitions: DataFrame) -> list[str]:
    """Move the (day, topic) partitions listed in ``partitions`` out of the archive at ``root``.

    The folders go under the archive's hidden ``_replaced/<run>/`` folder, so
    readers stop seeing them and nothing is deleted. Returns the moved folders.
    Only the day folders named in ``partitions`` are listed.
    """
    wanted = {(str(r["day"]), r["topic"]) for r in partitions.select("day", "topic").distinct().toLocalIterator()}
    if not wanted:
        return []
    start_maintenance(spark, root)
    days = sorted({d for d, _ in wanted})
    rel = [d for d in topic_dirs(spark, root, days) if partition_values(d) in wanted]
    move_aside(spark, root, rel, uuid.uuid4().hex)
    return rel
