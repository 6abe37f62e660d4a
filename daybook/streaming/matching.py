"""Joining two streams: for each message of one, the messages of the same key in the time before it in the other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from daybook import storage
from daybook.executors import ship_package
from daybook.functions.days import utc_to_instant
from daybook.streaming.archiver import apply_trigger, copy_stream
from daybook.streaming.batches import guard_batches
from daybook.streaming.running import rocksdb_state, write_batch_once

EVENT = ["msg_partition", "msg_offset"]
EVENTS = "msg_partition int, msg_offset bigint, key binary, arrival_ts timestamp_ntz, value binary"
COUNTS = (
    "msg_partition int, msg_offset bigint, n_matches bigint,"
    " latest struct<arrival_ts: timestamp_ntz, msg_partition: int, msg_offset: bigint, value: binary>"
)
# What the state of a cell holds of each message, and what is found for an event.
STATE = pa.schema([("is_event", pa.bool_()), ("msg_partition", pa.int32()), ("msg_offset", pa.int64()), ("key", pa.binary()),
                   ("micros", pa.int64()), ("value", pa.binary())])
FOUND = (
    "msg_partition int, msg_offset bigint, n_matches bigint,"
    " other_micros bigint, other_msg_partition int, other_msg_offset bigint, other_value binary"
)
# Cells of one time, by the hash of the key; a checkpoint depends on it.
PORTIONS = 4


def _once(messages: DataFrame, delay: str | None) -> DataFrame:
    """Messages with a key and a time, each once however often it was delivered; with ``delay``, ``at`` is the time that says what is late."""
    timed = messages.where("key IS NOT NULL AND arrival_ts IS NOT NULL").select(*EVENT, "key", "arrival_ts", "value")
    if delay is None:
        return timed.dropDuplicates(EVENT)
    # pandas, which gets this column too, knows no times outside these years.
    at = F.greatest(F.lit("1700-01-01").cast("timestamp"), F.least(F.lit("2262-01-01").cast("timestamp"), utc_to_instant("arrival_ts")))
    return timed.withColumn("at", at).withWatermark("at", delay).dropDuplicates([*EVENT, "at"])


def _near_counts(events: pd.DataFrame, others: pd.DataFrame, span: int) -> pd.DataFrame:
    """For each event with matches: how many of ``others`` have its key and came in the ``span`` up to it, and the latest of them.

    One sort puts the start and the end of every event's span among the others
    of its key; the number of others between the two is the count.
    """
    key = pd.factorize(pd.concat([others["key"], events["key"], events["key"]]))[0]
    at = np.concatenate([others["micros"], events["micros"] - span, events["micros"]])
    place = np.repeat([1, 0, 2], [len(others), len(events), len(events)])
    order = np.lexsort((place, at, key))
    seen = np.empty(len(order), "int64")
    seen[order] = np.cumsum(place[order] == 1)
    before, until = seen[len(others):].reshape(2, -1)
    found = until > before
    in_order = np.lexsort((others["msg_offset"], others["msg_partition"], others["micros"], key[: len(others)]))
    latest = others.iloc[in_order[until[found] - 1]]
    return pd.DataFrame({
        **{c: events[c].to_numpy()[found] for c in EVENT}, "n_matches": (until - before)[found],
        **{f"other_{c}": latest[c].to_numpy() for c in ("micros", *EVENT, "value")},
    })


def _match_cell(until: int, batches: Iterator[pd.DataFrame], state: GroupState, span: int, forget: bool) -> Iterator[pd.DataFrame]:
    """Match what is new in one cell: its new events with all others, and its earlier events with the new others.

    With ``forget``, the cell is dropped once no message before ``until`` (milliseconds) is waited for any more.
    """
    if state.hasTimedOut:
        state.remove()
        return
    new = pd.concat(batches, ignore_index=True)[STATE.names]
    old = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new.iloc[:0]
    whole = pd.concat([old, new], ignore_index=True) if len(old) else new
    for events, others in ((new, whole), (old, new)):
        events, others = events[events["is_event"].astype(bool)], others[~others["is_event"].astype(bool)]
        if len(events) and len(others):
            yield _near_counts(events, others, span)
    table, sink = pa.Table.from_pandas(whole, STATE, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, STATE) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    if forget:
        state.setTimeoutTimestamp(max(until, state.getCurrentWatermarkMs()) + 1)


def match_before(events: DataFrame, others: DataFrame, root: str, checkpoint: str, *, within: str = "1 hour",
                 delay: str | None = None, trigger: str = "1 minute") -> list[StreamingQuery]:
    """Match each of ``events`` with the ``others`` of its key that came at the same time or up to ``within`` before it.

    Both are streams of messages of one topic each; either may run ahead. Every
    batch stores one row for each event it found matches of, not one for each
    pair. Messages meet in cells, each a stretch of ``within`` and a portion of
    the keys, where matches are counted without making the pairs. So a key with
    very many messages takes no more work than many keys with few. Without
    ``delay`` nothing is ever too late, and the state keeps all messages on
    disk. With it, messages that trail the newest by more than ``delay`` may go
    unmatched, and the state forgets what no message can match any more.

    Returns the running queries; ``matched_events`` reads their result.
    """
    spark = events.sparkSession
    ship_package(spark)
    guard_batches(spark, storage.join(root, "matches"), storage.join(checkpoint, "matches"))
    span = pd.Timedelta(within) // pd.Timedelta(1, "us")
    # Wall time since 1970, exact in any session zone and for any year.
    micros = F.expr(
        "(unix_date(CAST(arrival_ts AS DATE)) * 86400L + hour(arrival_ts) * 3600 + minute(arrival_ts) * 60) * 1000000"
        " + CAST(extract(SECOND FROM arrival_ts) * 1000000 AS BIGINT)"
    )
    cell = micros - F.pmod(micros, F.lit(span))

    def side(messages: DataFrame, is_event: bool) -> DataFrame:
        # An event looks back into the cell before its own, so the others are in two cells.
        cells, value = (F.array(cell), F.lit(None).cast("binary")) if is_event else (F.array(cell, cell + span), F.col("value"))
        return _once(messages, delay).select(
            *([] if delay is None else ["at"]), F.explode(cells).alias("cell"), F.pmod(F.hash("key"), F.lit(PORTIONS)).alias("portion"),
            F.lit(is_event).alias("is_event"), *EVENT, "key", micros.alias("micros"), value.alias("value"),
        )

    def match(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        return _match_cell(int(key[0] + span) // 1000, batches, state, span, delay is not None)

    def store(batch: DataFrame, batch_id: int) -> None:
        arrival = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, other_micros / 1000000BD)")
        latest = F.struct(arrival.alias("arrival_ts"), *[F.col(f"other_{c}").alias(c) for c in (*EVENT, "value")]).alias("latest")
        write_batch_once(batch.select(*EVENT, "n_matches", latest), storage.join(root, "matches", f"batch_id={batch_id}"))

    matched = side(events, True).union(side(others, False)).groupBy("cell", "portion").applyInPandasWithState(
        match, FOUND, "messages binary", "append", "NoTimeout" if delay is None else "EventTimeTimeout"
    )
    with rocksdb_state(spark):
        writer = matched.writeStream.outputMode("append").option("checkpointLocation", storage.join(checkpoint, "matches"))
        matches = apply_trigger(writer.foreachBatch(store), trigger).start()
    kept = events.where("key IS NOT NULL AND arrival_ts IS NOT NULL").select(*EVENT, "key", "arrival_ts", "value")
    return [matches, copy_stream(kept, storage.join(root, "events"), storage.join(checkpoint, "events"), trigger=trigger)]


def matched_events(spark: SparkSession, root: str) -> DataFrame:
    """Each event once, with ``n_matches`` and the ``latest`` message it matched (null if none; ties: the greatest partition and offset)."""
    events, matches = storage.join(root, "events"), storage.join(root, "matches")
    stored = spark.read.schema(EVENTS).parquet(events) if storage.has_data_files(spark, events) else spark.createDataFrame([], EVENTS)
    counts = spark.read.schema(COUNTS).parquet(matches) if storage.has_data_files(spark, matches) else spark.createDataFrame([], COUNTS)
    whole = counts.groupBy(*EVENT).agg(F.sum("n_matches").alias("n_matches"), F.max("latest").alias("latest"))
    return stored.dropDuplicates(EVENT).join(whole, EVENT, "left").withColumn("n_matches", F.coalesce("n_matches", F.lit(0)))
