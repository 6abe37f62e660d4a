"""From message records to archive rows, setting aside what cannot be archived.

These are ``DataFrame -> DataFrame`` transforms and serve batch jobs and
streams alike. They are narrow (no shuffle): decoding, dating and routing run
in the same stage as the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.days import archive_name, day_label, local_day, processing_clock
from daybook.functions.text import decode_payload

# Reasons a message is not archived, tested in this order; one reason per row.
REJECT_REASONS = ("null_payload", "null_topic", "null_clock")

MESSAGE_COLUMNS = ("topic", "msg_partition", "msg_offset", "arrival_ts", "ts_type", "key", "value")


def _clock(clock: str | Column | None) -> Column:
    if clock is None:
        return processing_clock()
    return F.col(clock) if isinstance(clock, str) else clock


def reject_reason(clock: str | Column | None = "arrival_ts") -> Column:
    """``null_payload``, else ``null_topic``, else ``null_clock``; null for an archivable row.

    Empty payloads, ill-formed bytes and unknown topics are archivable.
    """
    reason = F.when(F.col("value").isNull(), F.lit(REJECT_REASONS[0])).when(
        F.col("topic").isNull(), F.lit(REJECT_REASONS[1])
    )
    if clock is not None:
        reason = reason.when(_clock(clock).isNull(), F.lit(REJECT_REASONS[2]))
    return reason


def archivable(clock: str | Column | None = "arrival_ts") -> Column:
    """True for a row that can be archived: it has a payload, a topic and (with a clock column) a time."""
    cond = F.col("value").isNotNull() & F.col("topic").isNotNull()
    if clock is not None:
        cond = cond & _clock(clock).isNotNull()
    return cond


def split_rejects(messages: DataFrame, clock: str | Column | None = "arrival_ts") -> tuple[DataFrame, DataFrame]:
    """``(good, rejects)``: rows that can be archived, and the others with all columns plus ``reason``."""
    good = messages.where(archivable(clock))
    rejects = messages.where(~archivable(clock)).withColumn("reason", reject_reason(clock))
    return good, rejects


def to_archive_rows(
    messages: DataFrame,
    *,
    clock: str | Column | None = "arrival_ts",
    zone: str | Column = "UTC",
    charset: str | Column = "UTF-8",
    keep: Iterable[str] = (),
    with_name: bool = False,
) -> DataFrame:
    """Archivable messages as rows ``(day, topic, content, *keep)``.

    ``day`` is the calendar day of the clock in ``zone``; ``clock=None`` uses
    the processing time of the micro-batch, as a consumer stamping files with
    its wall clock does. ``content`` is the payload decoded with ``charset``
    (fixed, or a column of per-row names). Duplicates stay.
    """
    good = messages.where(archivable(clock))
    day = local_day(_clock(clock), zone)
    cols = [day.alias("day"), F.col("topic"), decode_payload("value", charset).alias("content")]
    if with_name:
        cols.append(archive_name(day, "topic").alias("archive_name"))
    cols.extend(F.col(c) for c in keep)
    return good.select(*cols)


def with_archive_name(rows: DataFrame) -> DataFrame:
    """Add ``archive_name`` (``dd-MM-yy_topic``) to rows holding ``day`` and ``topic``."""
    return rows.withColumn("archive_name", archive_name("day", "topic"))


def payloads(messages: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Only the payload (and any ``keep`` columns); key, partition and offset are dropped, duplicates kept."""
    return messages.select("value", *keep)


def decode_payloads(messages: DataFrame, charset: str | Column = "UTF-8", keep: Iterable[str] = ()) -> DataFrame:
    """Payloads as text in ``content``: bytes that cannot be decoded become U+FFFD; a null stays null."""
    return messages.select(*keep, decode_payload("value", charset).alias("content"))


def with_day(messages: DataFrame, clock: str | Column | None = "arrival_ts", zone: str | Column = "UTC") -> DataFrame:
    """Add each message's calendar ``day`` in ``zone`` and its ``day_label`` (``dd-MM-yy``)."""
    day = local_day(_clock(clock), zone)
    return messages.withColumn("day", day).withColumn("day_label", day_label("day"))
