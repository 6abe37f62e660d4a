"""The continuous archiver: read messages as a stream, decode, date and append to archives.

Each output is a Structured Streaming file sink with its own checkpoint, which
gives exactly-once appends: read positions are logged before a micro-batch
runs, and a batch whose files were written but not committed is rewritten
under the same batch id and listed once in the sink log. Readers must read
the archive root (never a glob) so the sink log decides what is visible.

One checkpoint stands for one consumer group. On a broker each sink query is
its own consumer of the topic; Spark cannot fan one micro-batch out to several
exactly-once file sinks, so every extra output costs one more read of the
source.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook import storage
from daybook.operators.archive import FORMATS, PARTITION_COLUMNS, archive_columns
from daybook.operators.joins import join_small
from daybook.operators.prepare import MESSAGE_COLUMNS, REJECT_REASONS, archivable, reject_reason, to_archive_rows

AVAILABLE_NOW = "available_now"

# Name of the observed per-batch counts on the first archive query.
COUNTS_METRIC = "archive_counts"


class CheckpointMismatchError(RuntimeError):
    """A new checkpoint was pointed at a sink that already holds a log.

    Batch ids would restart at 0 and the sink would skip every batch id it
    already lists, silently dropping new rows.
    """


@dataclass
class ArchiveRun:
    """Handles of the streaming queries started by one archiver."""

    queries: dict[str, StreamingQuery] = field(default_factory=dict)
    counts: dict[int, dict] = field(default_factory=dict)

    def await_termination(self, timeout: float | None = None, on_batch: Callable[[dict], None] | None = None) -> None:
        """Wait until all queries end; if one fails, stop the others and raise its error.

        ``on_batch`` gets the counts of each micro-batch soon after it ended.
        """
        deadline = None if timeout is None else time.monotonic() + timeout
        told = set(self.counts)
        while True:
            active = [q for q in self.queries.values() if q.isActive]
            for counts in self.batch_counts():
                if on_batch is not None and counts["batch_id"] not in told:
                    told.add(counts["batch_id"])
                    on_batch(counts)
            failed = next((q for q in self.queries.values() if q.exception() is not None), None)
            if failed is not None:
                self.stop()
                raise failed.exception()
            if not active or deadline is not None and time.monotonic() >= deadline:
                return
            time.sleep(0.2)

    def stop(self) -> None:
        for q in self.queries.values():
            q.stop()

    def batch_counts(self) -> list[dict]:
        """Archived and rejected row counts of the micro-batches the first archive query ran.

        Spark keeps the progress of the last batches only; what was seen here
        or in ``await_termination`` is remembered, so a waiting run misses none.
        """
        first = next(iter(self.queries.values()))
        last = first.lastProgress
        if last is not None and last.batchId not in self.counts:
            for p in first.recentProgress:
                metrics = p.observedMetrics.get(COUNTS_METRIC) if p.observedMetrics else None
                if metrics is not None:
                    self.counts[p.batchId] = {"batch_id": p.batchId, **metrics.asDict()}
        return [self.counts[i] for i in sorted(self.counts)]


def apply_trigger(writer, trigger: str):
    """Set a processing-time trigger, or run-until-drained for ``"available_now"``."""
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def guard_checkpoint(spark, sink_root: str, checkpoint: str) -> None:
    """Refuse to start a fresh checkpoint on a sink that already holds a log."""
    if storage.has_sink_log(spark, sink_root) and not storage.checkpoint_has_progress(spark, checkpoint):
        raise CheckpointMismatchError(
            f"{sink_root} already holds a sink log but checkpoint {checkpoint} is new; "
            "resume with the sink's own checkpoint or archive into a new root"
        )


def batch_counts_columns(clock: str | Column | None) -> list[Column]:
    """Per-batch metrics: input rows, archived rows and rejects per reason."""
    reason = reject_reason(clock)
    cols = [F.count(F.lit(1)).alias("n_input"), F.count(F.when(archivable(clock), 1)).alias("n_archived")]
    cols += [F.count(F.when(reason == r, 1)).alias(f"n_{r}") for r in REJECT_REASONS]
    return cols


def with_catalog_settings(messages: DataFrame, catalog: DataFrame, zone: str, charset: str):
    """Attach each message's catalog zone and charset; returns (rows, zone column, charset column)."""
    settings = catalog.select(
        F.col("topic").alias("_catalog_topic"),
        F.col("zone").alias("_catalog_zone"),
        F.col("charset").alias("_catalog_charset"),
    )
    joined = join_small(messages, settings, F.col("topic") == F.col("_catalog_topic"), "left")
    return (
        joined.drop("_catalog_topic"),
        F.coalesce(F.col("_catalog_zone"), F.lit(zone)),
        F.coalesce(F.col("_catalog_charset"), F.lit(charset)),
    )


def archive_stream(
    messages: DataFrame,
    archives: Mapping[str, str],
    checkpoint: str,
    *,
    clock: str | Column | None = "arrival_ts",
    zone: str | Column = "UTC",
    charset: str | Column = "UTF-8",
    rejects_path: str | None = None,
    trigger: str = "1 minute",
    query_name: str | None = None,
    catalog: DataFrame | None = None,
    regroup: bool = False,
) -> ArchiveRun:
    """Start archiving a message stream; returns the running queries.

    ``archives`` maps a layout (``"text"`` or ``"parquet"``) to its root.
    ``clock`` names the column that sets each message's day; ``None`` files
    messages under the processing time of their micro-batch, as a consumer
    stamping files with its wall clock does. ``trigger`` is a processing-time
    interval such as ``"1 minute"``, or ``"available_now"`` to drain what is
    there and stop. With ``rejects_path``, rows that cannot be archived are
    kept with all message columns and a ``reason``. Per-batch counts of
    archived and rejected rows are reported through ``ArchiveRun.batch_counts``.

    With ``catalog`` (a static topic catalog with ``topic``, ``zone`` and
    ``charset``), each message is dated in its topic's zone and decoded with
    its topic's charset instead; topics missing from it use ``zone`` and
    ``charset``. The catalog is joined with a size-checked broadcast of the
    catalog as it stands when the query starts; restart the archiver to pick
    up catalog changes.

    Each task of a micro-batch writes one file per day and topic it holds. A
    broker task reads one topic partition, so that is already few files; for a
    file source whose every split holds all topics, ``regroup=True`` adds a
    shuffle by (day, topic) so each batch writes one file per day and topic.
    """
    if not messages.isStreaming:
        raise ValueError("archive_stream needs a streaming DataFrame; use write_archive for batches")
    if not archives:
        raise ValueError("name at least one archive root")
    spark = messages.sparkSession
    for fmt, root in archives.items():
        if fmt not in FORMATS:
            raise ValueError(f"unknown archive format {fmt!r}")
        guard_checkpoint(spark, root, storage.join(checkpoint, fmt))
    if rejects_path is not None:
        guard_checkpoint(spark, rejects_path, storage.join(checkpoint, "rejects"))
    if catalog is not None:
        messages, zone, charset = with_catalog_settings(messages, catalog, zone, charset)
    run = ArchiveRun()
    try:
        start_sinks(run, messages, archives, checkpoint, clock=clock, zone=zone, charset=charset,
                    rejects_path=rejects_path, trigger=trigger, query_name=query_name, regroup=regroup)
    except Exception:
        run.stop()
        raise
    return run


def start_sinks(run: ArchiveRun, messages: DataFrame, archives: Mapping[str, str], checkpoint: str, *,
                clock, zone, charset, rejects_path, trigger, query_name, regroup) -> None:
    """Start one file-sink query per archive layout, and one for rejects, adding each to ``run``."""
    observed = messages.observe(COUNTS_METRIC, *batch_counts_columns(clock))
    keep = ("msg_partition", "msg_offset")
    for i, (fmt, root) in enumerate(archives.items()):
        source = observed if i == 0 else messages
        rows = to_archive_rows(source, clock=clock, zone=zone, charset=charset,
                               keep=keep if fmt == "parquet" else ())
        out = rows.select(*archive_columns(rows, fmt))
        if regroup:
            out = out.repartition(*PARTITION_COLUMNS)
        writer = (
            out.writeStream.format(fmt)
            .option("path", root)
            .option("checkpointLocation", storage.join(checkpoint, fmt))
            .partitionBy(*PARTITION_COLUMNS)
            .outputMode("append")
        )
        if fmt == "text":
            writer = writer.option("lineSep", "\n")
        if query_name:
            writer = writer.queryName(f"{query_name}_{fmt}")
        run.queries[fmt] = apply_trigger(writer, trigger).start()
    if rejects_path is not None:
        rejects = messages.where(~archivable(clock)).withColumn("reason", reject_reason(clock))
        rejects = rejects.select(*MESSAGE_COLUMNS, "reason")
        writer = (
            rejects.writeStream.format("parquet")
            .option("path", rejects_path)
            .option("checkpointLocation", storage.join(checkpoint, "rejects"))
            .outputMode("append")
        )
        if query_name:
            writer = writer.queryName(f"{query_name}_rejects")
        run.queries["rejects"] = apply_trigger(writer, trigger).start()


def copy_stream(rows: DataFrame, path: str, checkpoint: str, *, trigger: str = "1 minute",
                format: str = "parquet", query_name: str | None = None, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append a stream's rows unchanged to a file sink with exactly-once delivery."""
    guard_checkpoint(rows.sparkSession, path, checkpoint)
    writer = (
        rows.writeStream.format(format)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_by)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    return apply_trigger(writer, trigger).start()
