"""Restart, recovery and refusal behaviour of the streaming archiver on small landed inputs."""

import collections
import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from daybook.operators.archive import ArchiveRootError, read_archive, write_archive
from daybook.operators.prepare import to_archive_rows
from daybook.schemas import MESSAGE_SCHEMA
from daybook.sources.subscribe import read_topic
from daybook.sources.tables import read_messages
from daybook.streaming.archiver import AVAILABLE_NOW, CheckpointMismatchError, archive_stream


def made_up_messages(start: int, n: int) -> list[tuple]:
    # Made-up message rows for the test: one topic, two partitions, rising offsets,
    # with odd payloads (empty, embedded LF, invalid byte) and one null payload.
    rows = []
    for i in range(start, start + n):
        payload = [b"plain %d" % i, b"", b"two\nlines %d" % i, b"bad \xff %d" % i][i % 4]
        rows.append(("orders.v2", i % 2, 1000 + i, dt.datetime(2015, 6, 30, 23, 59, 50) + dt.timedelta(seconds=i),
                     0, b"k", payload))
    rows.append(("orders.v2", 0, 5000 + start, dt.datetime(2015, 7, 1, 0, 0, 0), 0, b"k", None))
    return rows


def land(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run(spark, landing, archive, checkpoint, rejects):
    stream = read_messages(spark, landing, streaming=True)
    handle = archive_stream(stream, {"parquet": archive, "text": archive + "_text"}, checkpoint,
                            rejects_path=rejects, trigger=AVAILABLE_NOW)
    handle.await_termination()
    return handle


def count(spark, archive):
    return read_archive(spark, archive, format="parquet").count()


def test_restarts_lose_and_repeat_nothing(spark, tmp_path):
    landing, archive = str(tmp_path / "landing"), str(tmp_path / "archive")
    checkpoint, rejects = str(tmp_path / "checkpoint"), str(tmp_path / "rejects")
    land(spark, landing, made_up_messages(0, 10))
    first = run(spark, landing, archive, checkpoint, rejects)
    assert count(spark, archive) == 10
    counts = first.batch_counts()
    assert sum(c["n_archived"] for c in counts) == 10 and sum(c["n_null_payload"] for c in counts) == 1

    land(spark, landing, made_up_messages(10, 5))
    run(spark, landing, archive, checkpoint, rejects)
    assert count(spark, archive) == 15

    run(spark, landing, archive, checkpoint, rejects)
    assert count(spark, archive) == 15

    # A batch written but never committed: move its commit and sink-log entries aside.
    aside = tmp_path / "aside"
    aside.mkdir()
    commits = tmp_path / "checkpoint" / "parquet" / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for folder in (commits, tmp_path / "archive" / "_spark_metadata"):
        for name in (str(last), f".{last}.crc"):
            if (folder / name).exists():
                shutil.move(str(folder / name), str(aside / f"{folder.name}-{name}"))
    run(spark, landing, archive, checkpoint, rejects)
    rows = read_archive(spark, archive, format="parquet")
    assert rows.count() == 15
    assert rows.select("msg_offset").distinct().count() == 15

    text = read_archive(spark, archive + "_text", format="text").count()
    assert text == 15 + sum(1 for _ in range(15) if _ % 4 == 2)
    assert spark.read.parquet(rejects).count() == 2


def test_new_checkpoint_on_old_sink_is_refused(spark, tmp_path):
    landing, archive = str(tmp_path / "landing"), str(tmp_path / "archive")
    land(spark, landing, made_up_messages(0, 4))
    run(spark, landing, archive, str(tmp_path / "ck1"), str(tmp_path / "rejects1"))
    active = len(spark.streams.active)
    with pytest.raises(CheckpointMismatchError):
        run(spark, landing, archive, str(tmp_path / "ck2"), str(tmp_path / "rejects2"))
    assert len(spark.streams.active) == active


def test_batch_write_into_sink_root_is_refused(spark, tmp_path):
    landing, archive = str(tmp_path / "landing"), str(tmp_path / "archive")
    land(spark, landing, made_up_messages(0, 4))
    run(spark, landing, archive, str(tmp_path / "ck"), str(tmp_path / "rejects"))
    rows = to_archive_rows(read_messages(spark, landing))
    with pytest.raises(ArchiveRootError):
        write_archive(rows, archive, format="parquet")


def test_stream_and_batch_subscribe_agree(spark, sf001):
    path = os.path.join(sf001, "topic_messages.parquet")
    batch = read_topic(spark, path, "sensor.temperature", streaming=False)
    stream = read_topic(spark, path, "sensor.temperature")
    q = stream.writeStream.format("memory").queryName("subscribed").trigger(availableNow=True).start()
    q.awaitTermination()
    got = collections.Counter(tuple(r) for r in spark.table("subscribed").collect())
    want = collections.Counter(tuple(r) for r in batch.collect())
    assert got == want and sum(want.values()) > 0


def test_read_archive_of_empty_root_is_empty(spark, tmp_path):
    for fmt in ("text", "parquet"):
        assert read_archive(spark, str(tmp_path / "nothing"), topic="x", format=fmt).count() == 0


def test_archive_read_prunes_partitions(spark, tmp_path):
    rows = spark.createDataFrame(
        [(dt.date(2015, 6, d), t, 0, d, "c") for d in range(18, 26) for t in ("a", "007")],
        "day date, topic string, msg_partition int, msg_offset bigint, content string",
    )
    root = str(tmp_path / "archive")
    write_archive(rows, root, format="parquet")
    df = read_archive(spark, root, topic="007", first_day="2015-06-20", last_day="2015-06-23", format="parquet")
    assert sorted(r["msg_offset"] for r in df.collect()) == [20, 21, 22, 23]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "007" in plan
    files = df.select(F.input_file_name()).distinct().count()
    assert files == 4


def test_runner_dates_and_decodes_by_catalog(spark, odd, tmp_path):
    import brute
    from daybook.streaming.run import start_archiver

    run = start_archiver(
        spark,
        messages=os.path.join(odd, "topic_messages.parquet"),
        archive=str(tmp_path / "text"),
        exact_archive=str(tmp_path / "exact"),
        rejects=str(tmp_path / "rejects"),
        checkpoint=str(tmp_path / "checkpoint"),
        catalog=os.path.join(odd, "topics.parquet"),
        trigger=AVAILABLE_NOW,
    )
    run.await_termination()
    got = collections.Counter(
        (r["day"], r["topic"], r["msg_offset"], r["content"])
        for r in read_archive(spark, str(tmp_path / "exact"), format="parquet").collect()
    )
    topics = {t["topic"]: t for t in brute.table(odd, "topics")}
    want = collections.Counter()
    for m in brute.table(odd, "topic_messages"):
        if brute.archivable(m):
            entry = topics.get(m["topic"], {})
            zone = entry.get("zone") or "UTC"
            charset = brute.canonical(entry.get("charset"))
            want[(brute.local_day(m["arrival_ts"], zone), m["topic"], m["msg_offset"],
                  brute.decode_charset(m["value"], charset))] += 1
    assert got == want
    assert spark.read.parquet(str(tmp_path / "rejects")).columns[-1] == "reason"


def test_command_line_archiver(spark, odd, tmp_path, capsys):
    from daybook.streaming.run import main

    main([
        "--messages", os.path.join(odd, "topic_messages.parquet"),
        "--topics", "sensor.temperature,Sensor.Temperature",
        "--archive", str(tmp_path / "text"),
        "--exact-archive", str(tmp_path / "exact"),
        "--rejects", str(tmp_path / "rejects"),
        "--checkpoint", str(tmp_path / "checkpoint"),
        "--trigger", AVAILABLE_NOW,
    ])
    rows = read_archive(spark, str(tmp_path / "exact"), format="parquet")
    topics = {r["topic"] for r in rows.select("topic").distinct().collect()}
    assert topics == {"sensor.temperature", "Sensor.Temperature"}
    want = read_messages(spark, os.path.join(odd, "topic_messages.parquet")).where(
        "topic IN ('sensor.temperature', 'Sensor.Temperature') AND value IS NOT NULL AND arrival_ts IS NOT NULL"
    ).count()
    assert rows.count() == want
    assert "n_archived" in capsys.readouterr().out


def test_regrouped_stream_writes_one_file_per_day_and_topic(spark, odd, tmp_path):
    stream = read_messages(spark, os.path.join(odd, "topic_messages.parquet"), streaming=True)
    archive_stream(stream, {"text": str(tmp_path / "text")}, str(tmp_path / "ck"), trigger=AVAILABLE_NOW,
                   regroup=True).await_termination()
    rows = read_archive(spark, str(tmp_path / "text"), format="text")
    files = rows.select(F.input_file_name().alias("f"), "day", "topic").distinct()
    per_partition = files.groupBy("day", "topic").count()
    assert per_partition.where("count > 1").count() == 0


def test_batch_cuts_do_not_matter(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    read_messages(spark, os.path.join(odd, "topic_messages.parquet")).repartition(6).write.parquet(landing)
    stream = read_messages(spark, landing, streaming=True, max_files_per_trigger=1)
    run = archive_stream(stream, {"parquet": str(tmp_path / "many")}, str(tmp_path / "ck"), trigger=AVAILABLE_NOW)
    run.await_termination()
    assert len(run.batch_counts()) == 6
    many = collections.Counter(
        (r["day"], r["topic"], r["msg_offset"], r["content"])
        for r in read_archive(spark, str(tmp_path / "many"), format="parquet").collect()
    )
    batch = to_archive_rows(read_messages(spark, os.path.join(odd, "topic_messages.parquet")), keep=("msg_offset",))
    once = collections.Counter((r["day"], r["topic"], r["msg_offset"], r["content"]) for r in batch.collect())
    assert many == once


def test_change_log_snapshots(spark, tmp_path):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from daybook.streaming.running import current_table, snapshot_changes, write_batch_once

    schema = StructType([StructField("k", StringType()), StructField("n", LongType())])
    root = str(tmp_path / "changes")

    def batch(i, rows):
        write_batch_once(spark.createDataFrame(rows, schema), f"{root}/batch_id={i}")

    def table():
        return dict(current_table(spark, root, schema, ["k"]).collect())

    assert snapshot_changes(spark, root, schema, ["k"]) is None
    batch(0, [("a", 1), ("b", 5)])
    batch(1, [("a", 2)])
    assert snapshot_changes(spark, root, schema, ["k"]) == 1
    batch(2, [("b", 7), ("c", 1)])
    assert table() == {"a": 2, "b": 7, "c": 1}
    assert snapshot_changes(spark, root, schema, ["k"]) == 2
    batch(3, [("a", 9)])
    assert table() == {"a": 9, "b": 7, "c": 1}
    assert snapshot_changes(spark, root, schema, ["k"]) == 3
    assert table() == {"a": 9, "b": 7, "c": 1}
    assert sorted(p.name for p in (tmp_path / "changes" / "_snapshots").iterdir()) == ["upto=1", "upto=2", "upto=3"]


def test_empty_topic_name_survives_the_archive(spark, tmp_path):
    # Made-up rows for the test: one topic has an empty name.
    rows = spark.createDataFrame(
        [(dt.date(2015, 6, 30), "", 0, 1, "x"), (dt.date(2015, 6, 30), "t", 0, 2, "y")],
        "day date, topic string, msg_partition int, msg_offset bigint, content string",
    )
    for fmt in ("parquet", "text"):
        root = str(tmp_path / fmt)
        write_archive(rows, root, format=fmt)
        assert sorted(r["topic"] for r in read_archive(spark, root, format=fmt).collect()) == ["", "t"]
        assert [r["content"] for r in read_archive(spark, root, topic="", format=fmt).collect()] == ["x"]


def test_dedup_stream_adds_no_copies_across_restarts(spark, tmp_path):
    from daybook.streaming.running import dedup_archive_stream

    landing, root, checkpoint = str(tmp_path / "landing"), str(tmp_path / "archive"), str(tmp_path / "ck")

    def run_once():
        stream = read_messages(spark, landing, streaming=True)
        dedup_archive_stream(stream, root, checkpoint, trigger=AVAILABLE_NOW).awaitTermination()

    first = made_up_messages(0, 10)
    land(spark, landing, first)
    run_once()
    land(spark, landing, made_up_messages(10, 5) + first[:6])
    run_once()
    run_once()
    rows = read_archive(spark, root, format="parquet")
    keys = rows.select("topic", "msg_partition", "msg_offset")
    assert keys.count() == keys.distinct().count() == 15


def test_running_counts_resume_after_restart(spark, tmp_path):
    from daybook.plans.stream_queries import COUNTS_SCHEMA
    from daybook.streaming.running import archive_counts, current_table, write_changes

    landing, changes, checkpoint = str(tmp_path / "landing"), str(tmp_path / "changes"), str(tmp_path / "ck")

    def run_once():
        stream = read_messages(spark, landing, streaming=True)
        write_changes(archive_counts(stream), changes, checkpoint, trigger=AVAILABLE_NOW,
                      large_state=False).awaitTermination()

    land(spark, landing, made_up_messages(0, 10))
    run_once()
    land(spark, landing, made_up_messages(10, 6))
    run_once()
    got = {(r["day"], r["topic"]): r["n_messages"] for r in current_table(spark, changes, COUNTS_SCHEMA,
                                                                          ["day", "topic"]).collect()}
    batch = to_archive_rows(read_messages(spark, landing)).groupBy("day", "topic").count().collect()
    assert got == {(r["day"], r["topic"]): r["count"] for r in batch}
    assert sum(got.values()) == 16


def test_rejects_are_counted_as_job_metrics(spark, tmp_path):
    from daybook.operators.archive import write_rejects
    from daybook.operators.prepare import split_rejects

    # Made-up messages for the test: one of each reject reason and one good row.
    rows = [
        ("t", 0, 1, dt.datetime(2015, 6, 30), 0, None, None),
        (None, 0, 2, dt.datetime(2015, 6, 30), 0, None, b"x"),
        ("t", 0, 3, None, 0, None, b"y"),
        ("t", 0, 4, dt.datetime(2015, 6, 30), 0, None, b"z"),
    ]
    _, rejects = split_rejects(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    counts = write_rejects(rejects, str(tmp_path / "rejects"))
    assert counts == {"null_payload": 1, "null_topic": 1, "null_clock": 1}
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 3


def test_positions_are_pinned_beside_the_checkpoint(spark, tmp_path):
    from daybook.sources.positions import pinned_positions

    schema = "topic string, msg_partition int, start_offset bigint"
    checkpoint = str(tmp_path / "ck")
    first = pinned_positions(spark, checkpoint, lambda: spark.createDataFrame([("t", 0, 5)], schema))
    again = pinned_positions(spark, checkpoint, lambda: spark.createDataFrame([("t", 0, 99)], schema))
    assert [tuple(r) for r in first.collect()] == [tuple(r) for r in again.collect()] == [("t", 0, 5)]
    assert os.path.isdir(os.path.join(checkpoint, "start_positions"))
