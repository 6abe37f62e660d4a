"""Maintenance jobs on archives that are being written, were left half done, or hold more than messages."""

import datetime as dt

import pytest

from daybook import storage
from daybook.operators import maintenance
from daybook.operators.archive import ArchiveRootError, read_archive, write_archive
from daybook.streaming.running import write_batch_once

DAY = dt.date(2015, 6, 22)


def rows(spark, keys, content="x"):
    stamp = dt.datetime(2015, 6, 23)
    data = [(DAY, f"t{k % 3}", 0, k, f"{content}{k}", stamp) for k in keys]
    return spark.createDataFrame(data, "day date, topic string, msg_partition int, msg_offset long, content string, archived_ts timestamp_ntz")


def contents(spark, root):
    return sorted(r["content"] for r in read_archive(spark, root, format="parquet").collect())


def test_a_streaming_sink_is_left_alone(spark, tmp_path):
    root = str(tmp_path / "sink")
    (tmp_path / "sink" / "_spark_metadata").mkdir(parents=True)
    some = rows(spark, [1])
    for job in (
        lambda: maintenance.compact_archive(spark, root), lambda: maintenance.dedup_archive(spark, root),
        lambda: maintenance.rewrite_day(spark, root, DAY, some), lambda: maintenance.retire_partitions(spark, root, some),
    ):
        with pytest.raises(ArchiveRootError):
            job()


def test_a_swap_cut_off_between_its_renames_is_finished(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "archive")
    write_archive(rows(spark, range(30)), root, format="parquet")
    before = contents(spark, root)

    def killed(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(maintenance, "_adopt", killed)
        with pytest.raises(KeyboardInterrupt):
            maintenance.compact_archive(spark, root)
    assert len(contents(spark, root)) < len(before)
    maintenance.compact_archive(spark, root)
    assert contents(spark, root) == before


def test_files_that_arrive_during_a_compaction_stay_visible(spark, tmp_path, monkeypatch):
    root, swap = str(tmp_path / "archive"), maintenance.swap_partitions
    write_archive(rows(spark, range(30)), root, format="parquet")

    def late(*args):
        write_archive(rows(spark, range(30, 33)), root, format="parquet")
        swap(*args)

    monkeypatch.setattr(maintenance, "swap_partitions", late)
    maintenance.compact_archive(spark, root)
    assert contents(spark, root) == sorted(f"x{k}" for k in range(33))


def test_lines_without_a_message_key_and_their_columns_survive(spark, tmp_path):
    root = str(tmp_path / "archive")
    write_archive(rows(spark, [1, 1, 2]), root, format="parquet")
    lines = spark.createDataFrame([(DAY, "t1", f"line {i}", "host-a", i) for i in range(5)], "day date, topic string, content string, host string, line_no int")
    lines.write.mode("append").partitionBy("day", "topic").parquet(root)
    maintenance.dedup_archive(spark, root)
    maintenance.compact_archive(spark, root)
    assert contents(spark, root) == [*[f"line {i}" for i in range(5)], "x1", "x2"]
    stored = maintenance.stored_rows(spark, root).where("host IS NOT NULL")
    assert sorted((r["host"], r["line_no"], r["content"]) for r in stored.collect()) == [("host-a", i, f"line {i}") for i in range(5)]


def test_a_half_written_batch_is_written_again(spark, tmp_path):
    folder = str(tmp_path / "batch_id=0")
    spark.range(10).write.parquet(folder)
    (tmp_path / "batch_id=0" / "_SUCCESS").unlink()
    write_batch_once(spark.range(100), folder)
    write_batch_once(spark.range(5), folder)
    assert spark.read.parquet(folder).count() == 100 and storage.is_committed(spark, folder)
