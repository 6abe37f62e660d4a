"""Writing archives partitioned by day and topic, and reading them back.

Two layouts share the folder structure ``day=YYYY-MM-DD/topic=<name>/``:

* ``text``: each message as its content plus LF, like the legacy daily files.
  A message holding k LFs reads back as k + 1 lines.
* ``parquet``: one row per message with its partition, offset and archive
  time, so message boundaries survive byte for byte.

Readers always pass an explicit schema with ``day`` and ``topic`` as strings
(partition inference would turn topic ``007`` into 7, and a streamed text
archive cannot be read with a ``DATE`` partition column) and cast ``day``
afterwards; filters on the partition strings prune folders before any file is
opened.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from daybook import storage
from daybook.functions.days import processing_clock
from daybook.operators.joins import materialize
from daybook.operators.prepare import REJECT_REASONS
from daybook.schemas import PARQUET_ARCHIVE_READ_SCHEMA, TEXT_ARCHIVE_READ_SCHEMA

PARTITION_COLUMNS = ("day", "topic")
FORMATS = ("text", "parquet")

# Data columns of a Parquet archive, in file order, with their types.
PARQUET_DATA_COLUMNS = (
    ("msg_partition", IntegerType()),
    ("msg_offset", LongType()),
    ("content", StringType()),
    ("archived_ts", TimestampNTZType()),
)

TEXT_ROW_SCHEMA = StructType(
    [StructField("day", DateType()), StructField("topic", StringType()), StructField("content", StringType())]
)

PARQUET_ROW_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("topic", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("content", StringType()),
        StructField("archived_ts", TimestampNTZType()),
    ]
)


class ArchiveRootError(ValueError):
    """An archive root cannot be used the way it was asked for."""


def refuse_sink_root(spark: SparkSession, root: str) -> None:
    """Batch appends into a streaming sink's folder are invisible to readers of its root."""
    if storage.has_sink_log(spark, root):
        raise ArchiveRootError(
            f"{root} holds a streaming sink log; batch-write into a separate archive root"
        )


def archive_columns(rows: DataFrame, format: str) -> list[Column]:
    """The columns a layout stores, in order, with absent optional ones as typed nulls."""
    if format == "text":
        return [F.col("content"), F.col("day"), F.col("topic")]
    if format == "parquet":
        cols = []
        for name, dtype in PARQUET_DATA_COLUMNS:
            if name in rows.columns:
                cols.append(F.col(name).cast(dtype))
            elif name == "archived_ts":
                cols.append(processing_clock().alias(name))
            else:
                cols.append(F.lit(None).cast(dtype).alias(name))
        return cols + [F.col("day"), F.col("topic")]
    raise ValueError(f"format must be one of {FORMATS}")


def cluster_by_partition(rows: DataFrame, *order: str) -> DataFrame:
    """Gather each day and topic into few tasks before a partitioned write.

    Without it every task writes a small file into every partition it holds
    rows for. The rebalance shuffle lets adaptive execution merge small
    partitions and split a hot day and topic into files of the advisory size,
    so file counts follow data size rather than task count. Without adaptive
    execution a rebalance would send a hot day and topic to one task, so rows
    are then only sorted within their tasks. ``order`` adds columns to sort
    each file by.
    """
    keys = [*PARTITION_COLUMNS, *order]
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() != "true":
        return rows.sortWithinPartitions(*keys)
    clustered = rows.hint("rebalance", *PARTITION_COLUMNS)
    return clustered.sortWithinPartitions(*keys) if order else clustered


def write_archive(rows: DataFrame, root: str, *, format: str = "text") -> None:
    """Append ``rows`` (day, topic, content, ...) to the archive at ``root``.

    Never truncates or deduplicates what the root already holds. Refuses a
    root written by a streaming sink: backfill into a separate root instead.
    Rows are clustered by day and topic first (``cluster_by_partition``).
    """
    spark = rows.sparkSession
    refuse_sink_root(spark, root)
    out = cluster_by_partition(rows.select(*archive_columns(rows, format)))
    writer = out.write.mode("append").partitionBy(*PARTITION_COLUMNS)
    if format == "text":
        writer.option("lineSep", "\n").text(root)
    else:
        writer.parquet(root)


def write_rejects(rejects: DataFrame, path: str) -> dict[str, int]:
    """Append rejected rows (all message columns plus ``reason``) to ``path``.

    Returns the number of rows written per reason, gathered as job metrics in
    the same pass as the write.
    """
    counts = Observation("rejects_by_reason")
    observed = rejects.observe(
        counts, *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REJECT_REASONS]
    )
    observed.write.mode("append").parquet(path)
    return dict(counts.get)


def _partition_filter(topic: str | None, first_day: date | str | None, last_day: date | str | None) -> Column | None:
    cond = None

    def add(c: Column) -> None:
        nonlocal cond
        cond = c if cond is None else cond & c

    if topic is not None:
        add(F.col("topic").isNull() if topic == "" else F.col("topic") == F.lit(topic))
    if first_day is not None:
        add(F.col("day") >= F.lit(str(first_day)))
    if last_day is not None:
        add(F.col("day") <= F.lit(str(last_day)))
    return cond


def _stored_topic() -> Column:
    """The topic of an archived row. Spark stores an empty partition value as its
    default (null) partition, and archived rows always have a topic, so a null
    read back is the empty name."""
    return F.coalesce(F.col("topic"), F.lit("")).alias("topic")


def read_archive(
    spark: SparkSession,
    root: str,
    *,
    topic: str | None = None,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
    format: str = "text",
    keep_bom: bool = False,
) -> DataFrame:
    """Read an archive back, optionally for one topic over an inclusive day range.

    Only the folders of that topic and those days are listed and read. A root
    with no data files gives an empty result, not an error. For ``text``,
    each row is one line (split on LF only, CR kept); ``keep_bom`` restores a
    byte-order mark the line reader drops at the start of a file.
    """
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    out_schema = TEXT_ROW_SCHEMA if format == "text" else PARQUET_ROW_SCHEMA
    if not storage.has_data_files(spark, root):
        return spark.createDataFrame([], out_schema)
    if format == "text":
        cond = _partition_filter(topic, first_day, last_day)
        if keep_bom:
            raw = read_text_lines(spark, root, TEXT_ARCHIVE_READ_SCHEMA, column="value", where=cond)
        else:
            raw = spark.read.schema(TEXT_ARCHIVE_READ_SCHEMA).option("lineSep", "\n").text(root)
            raw = raw if cond is None else raw.where(cond)
        return raw.select(F.col("day").cast("date").alias("day"), _stored_topic(), F.col("value").alias("content"))
    raw = spark.read.schema(PARQUET_ARCHIVE_READ_SCHEMA).parquet(root)
    cond = _partition_filter(topic, first_day, last_day)
    if cond is not None:
        raw = raw.where(cond)
    return raw.select(
        F.col("day").cast("date").alias("day"),
        _stored_topic(),
        "msg_partition",
        "msg_offset",
        "content",
        "archived_ts",
    )


def read_text_lines(spark: SparkSession, path: str, schema: StructType, *, column: str = "value", where: Column | None = None,
                    with_file: bool = False, with_position: bool = False) -> DataFrame:
    """Read text files split on LF only, keeping a byte-order mark at the start of a file.

    Spark's line reader drops a leading UTF-8 byte-order mark. Every line of a
    file is followed by one LF, so a file whose size exceeds the bytes of its
    lines plus their LFs by three began with a mark; the mark is put back on
    that file's first line, with no Python on the data path. ``where`` picks
    partitions before any file is read. ``with_file`` adds
    the path of each line's file as ``_file``; ``with_position`` also adds
    the split each line was read from (``_block``, its byte start) and a row
    id rising in file order within a split (``_rid``).
    """
    lines = spark.read.schema(schema).option("lineSep", "\n").text(path)
    base = (
        (lines if where is None else lines.where(where))
        .select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_size").alias("_size"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_rid"),
        )
    )
    marked = materialize(
        base.groupBy("_file")
        .agg(F.sum(F.octet_length(column) + 1).alias("_bytes"), F.max("_size").alias("_fsize"))
        .where((F.col("_fsize") - F.col("_bytes")).isin(2, 3))
        .select("_file"),
        "marked-files",
    )
    # Row ids differ from scan to scan, so the marked files' lines are read once into a table that keeps them.
    lines = materialize(base.join(marked, "_file", "left_semi"), "marked-lines")
    firsts = lines.where("_block = 0").groupBy("_file").agg(F.min("_rid").alias("_rid")).withColumn("_bom", F.lit(True))
    restored = lines.join(firsts, ["_file", "_rid"], "left").withColumn(
        column, F.when(F.col("_bom"), F.concat(F.lit("\ufeff"), F.col(column))).otherwise(F.col(column))
    )
    fixed = base.join(marked, "_file", "left_anti").unionByName(restored.drop("_bom"))
    extra = ["_file"] if with_file or with_position else []
    if with_position:
        extra += ["_block", "_rid"]
    return fixed.select(*schema.fieldNames(), *extra)
