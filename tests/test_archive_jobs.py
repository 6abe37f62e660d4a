"""Archive jobs checked against straightforward Python versions of the same computation."""

import collections
import datetime as dt
import os

import pytest

import brute
from daybook.plans import archive_queries, log_queries, stream_queries

FOLDERS = ["odd", "sf0.01"]


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(data_root):
    cache = {}

    def get(folder_name, name):
        key = (folder_name, name)
        if key not in cache:
            cache[key] = brute.table(os.path.join(data_root, folder_name), name)
        return cache[key]

    return get


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_archive_stream_rows(spark, data_root, tables, folder_name):
    got = bag(archive_queries.archive_stream(spark, os.path.join(data_root, folder_name)))
    assert got == brute.archive_rows(tables(folder_name, "topic_messages"))


def test_backfill_equals_stream(spark, data_root, tables):
    folder = os.path.join(data_root, "odd")
    got = bag(archive_queries.archive_backfill(spark, folder))
    assert got == brute.archive_rows(tables("odd", "topic_messages"))


def test_parquet_roundtrip_keeps_bytes_and_numeric_topics(spark, data_root, tables):
    df = archive_queries.archive_parquet_roundtrip(spark, os.path.join(data_root, "odd"))
    assert dict(df.dtypes)["topic"] == "string"
    want = collections.Counter()
    for m in tables("odd", "topic_messages"):
        if brute.archivable(m):
            want[(m["arrival_ts"].date(), m["topic"], m["msg_partition"], m["msg_offset"],
                  brute.decode_utf8(m["value"]))] += 1
    assert bag(df) == want
    assert any(t == "007" for (_, t, *_rest) in want)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_archive_lines_read_back_from_text(spark, data_root, tables, folder_name):
    df = archive_queries.archive_lines(spark, os.path.join(data_root, folder_name))
    got = {r["line"]: r["n"] for r in df.collect()}
    assert got == dict(brute.archive_lines(tables(folder_name, "topic_messages")))


def test_ordered_export_files_and_hashes(spark, data_root, tables):
    df = archive_queries.archive_ordered_export(spark, os.path.join(data_root, "odd"))
    got = {r["archive_name"]: (r["n_messages"], r["file_md5"]) for r in df.collect()}
    assert got == brute.ordered_export(tables("odd", "topic_messages"))


def test_rejects_with_reasons(spark, data_root, tables):
    got = bag(archive_queries.archive_rejects(spark, os.path.join(data_root, "odd")))
    assert got == brute.rejects(tables("odd", "topic_messages"))


def test_reconcile_accounts_for_every_row(spark, data_root, tables):
    got = bag(archive_queries.archive_reconcile(spark, os.path.join(data_root, "odd")))
    assert got == brute.reconcile(tables("odd", "topic_messages"))


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_file_stats(spark, data_root, tables, folder_name):
    got = bag(log_queries.archive_file_stats(spark, os.path.join(data_root, folder_name)))
    assert got == brute.file_stats(tables(folder_name, "topic_messages"))


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_framing_issues(spark, data_root, tables, folder_name):
    got = bag(log_queries.payload_framing_issues(spark, os.path.join(data_root, folder_name)))
    assert got == brute.framing(tables(folder_name, "topic_messages"))


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_decode_by_charset(spark, data_root, tables, folder_name):
    got = bag(log_queries.payload_decode_by_charset(spark, os.path.join(data_root, folder_name)))
    assert got == brute.decode_by_charset(tables(folder_name, "topic_messages"), tables(folder_name, "topics"))


def test_grep(spark, data_root, tables):
    got = bag(log_queries.archive_grep(spark, os.path.join(data_root, "sf0.01")))
    want = brute.grep(tables("sf0.01", "topic_messages"), log_queries.GREP_TOPIC, log_queries.GREP_TERM)
    assert got == want and sum(want.values()) > 0


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_content_check(spark, data_root, tables, folder_name):
    got = bag(archive_queries.archive_content_check(spark, os.path.join(data_root, folder_name)))
    want = brute.content_check(tables(folder_name, "archive_rows"), tables(folder_name, "topic_messages"),
                               tables(folder_name, "topics"))
    assert got == want


def test_merge_upserts_once_per_key(spark, data_root, tables):
    df = archive_queries.archive_merge(spark, os.path.join(data_root, "odd"))
    got = bag(df)
    want = brute.merge(tables("odd", "archive_rows"), tables("odd", "topic_messages"))
    assert {k[:3] for k in got} == {k[:3] for k in want}
    assert sum(got.values()) == len({k[:3] for k in want})
    by_key = {k[:3]: k for k in got}
    for k in want:
        g = by_key[k[:3]]
        assert g[5] == k[5]
        if k[5] == "new":
            assert g[3:5] == k[3:5]


def test_day_rewrite_replaces_only_that_day(spark, data_root, tables):
    got = bag(archive_queries.archive_day_rewrite(spark, os.path.join(data_root, "odd")))
    want = brute.day_rewrite(tables("odd", "archive_rows"), tables("odd", "topic_messages"), dt.date(2015, 6, 22))
    assert got == want


def test_migrate_flat_files(spark, data_root, tables):
    got = bag(archive_queries.flat_archive_migrate(spark, os.path.join(data_root, "odd")))
    lines = tables("odd", "flat_files")
    assert got == brute.migrate(lines)
    quarantined = sum(r["n_lines"] for r in archive_queries.flat_name_quarantine(
        spark, os.path.join(data_root, "odd")).collect())
    assert sum(k[2] for k in got) + quarantined == len(lines)


def test_stream_counts_and_rates(spark, data_root, tables):
    folder = os.path.join(data_root, "odd")
    msgs = tables("odd", "topic_messages")
    assert bag(stream_queries.stream_archive_counts(spark, folder)) == brute.counts_per_day(msgs)
    assert bag(stream_queries.stream_topic_rate(spark, folder)) == brute.topic_rate(msgs)


def test_stream_dedup_archive(spark, data_root, tables):
    got = bag(stream_queries.stream_archive_dedup(spark, os.path.join(data_root, "odd")))
    assert got == brute.dedup_stream(tables("odd", "topic_messages"))


def test_lag_follows_a_growing_log(spark, tmp_path):
    """Made-up log for the test: the archiver reads landings while the log is already longer and gains a partition."""
    from daybook.schemas import MESSAGE_SCHEMA
    from daybook.sources.tables import read_messages
    from daybook.streaming.archiver import AVAILABLE_NOW
    from daybook.streaming.batches import archive_batches, lag_reports

    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    ends = [[("a", 0, 0, 10)], [("a", 0, 0, 12), ("a", 1, 3, 5)]]
    for first, end in zip((0, 4), ends):
        rows = [("a", 0, n, None, 0, None, b"m") for n in range(first, first + 4)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(landing)
        listing = spark.createDataFrame(end, "topic string, msg_partition int, earliest_offset bigint, end_offset bigint")
        archive_batches(read_messages(spark, landing, streaming=True), root, str(tmp_path / "checkpoint"),
                        trigger=AVAILABLE_NOW, log_end=lambda: listing).awaitTermination()
    assert sorted(map(tuple, lag_reports(spark, root).collect())) == [
        (0, "a", 0, 4, 10, 6), (1, "a", 0, 8, 12, 4), (1, "a", 1, 3, 5, 2),
    ]


def test_lag_monitor_covers_every_partition(spark, data_root):
    odd = os.path.join(data_root, "odd")
    rows = stream_queries.stream_lag_monitor(spark, odd).collect()
    partitions = {(m["topic"], m["msg_partition"]) for m in brute.table(odd, "topic_messages") if m["topic"] is not None}
    last = max(r["batch_id"] for r in rows)
    assert {(r["topic"], r["msg_partition"]) for r in rows if r["batch_id"] == last and r["caught_up"]} == partitions


def test_ordered_export_across_many_slices(spark, tmp_path):
    import hashlib
    import random

    from daybook.operators.export import export_ordered

    # Made-up archive rows for the test: two files, three partitions, offsets with
    # gaps and repeated deliveries, one content holding an LF and a name needing
    # escaping, in shuffled order and spread over many range slices.
    rows = []
    names = ("30-06-15_a", "01-07-15_b+c d%2F=e")
    for name in names:
        for part in range(3):
            for off in range(0, 40, 3):
                rows.append((name, part, off, f"{name}|{part}|{off}" + ("\n" if off == 9 else "")))
            rows.append((name, part, 12, f"{name}|{part}|12"))
    random.Random(5).shuffle(rows)
    df = spark.createDataFrame(rows, "archive_name string, msg_partition int, msg_offset bigint, content string")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = {r["archive_name"]: (r["n_messages"], r["file_md5"])
               for r in export_ordered(df.repartition(4), str(tmp_path / "files")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    want = {}
    for name in names:
        mine = sorted((r for r in rows if r[0] == name), key=lambda r: (r[1], r[2]))
        data = "".join(r[3] + "\n" for r in mine).encode()
        want[name] = (len(mine), hashlib.md5(data).hexdigest())
    assert got == want
    assert (tmp_path / "files" / "30-06-15_a").read_bytes().startswith(b"30-06-15_a|0|0\n30-06-15_a|0|3\n")
    visible = sorted(p.name for p in (tmp_path / "files").iterdir() if not p.name.startswith(("_", ".")))
    assert visible == sorted(n.replace("%", "%25").replace("/", "%2F") for n in names)


def test_writes_without_adaptive_execution(spark, data_root, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = bag(archive_queries.archive_backfill(spark, os.path.join(data_root, "odd")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got == brute.archive_rows(tables("odd", "topic_messages"))


def test_text_archive_holds_every_line(spark, data_root, tables):
    rows = archive_queries.archive_text_check(spark, os.path.join(data_root, "odd")).collect()
    assert rows and all(r["n_mismatched_lines"] == 0 for r in rows)
    assert sum(r["n_text_lines"] for r in rows) == sum(brute.archive_lines(tables("odd", "topic_messages")).values())


def test_text_check_sees_a_missing_line(spark, tmp_path):
    from daybook.operators.archive import write_archive

    # Made-up archives for the test: the text archive lacks one line.
    exact = spark.createDataFrame(
        [(dt.date(2015, 6, 30), "t", 0, 1, "a\nb"), (dt.date(2015, 6, 30), "t", 0, 2, "c")],
        "day date, topic string, msg_partition int, msg_offset bigint, content string",
    )
    text = spark.createDataFrame([(dt.date(2015, 6, 30), "t", "a\nb")], "day date, topic string, content string")
    write_archive(exact, str(tmp_path / "exact"), format="parquet")
    write_archive(text, str(tmp_path / "text"), format="text")
    row = archive_queries.compare_text_with_exact(spark, str(tmp_path / "text"), str(tmp_path / "exact")).first()
    assert (row["n_text_lines"], row["n_expected_lines"], row["n_mismatched_lines"]) == (2, 3, 1)


def test_compaction_leaves_fewer_files(spark, data_root, tmp_path):
    from daybook.operators.archive import archive_columns, read_archive
    from daybook.operators.maintenance import compact_archive
    from daybook.sources.tables import read_archive_rows

    rows = read_archive_rows(spark, os.path.join(data_root, "sf0.01", "archive_rows.parquet"))
    root = str(tmp_path / "archive")
    rows.select(*archive_columns(rows, "parquet")).repartition(16).write.partitionBy("day", "topic").parquet(root)

    def files_per_partition():
        counts = collections.Counter()
        for folder, _, names in os.walk(root):
            if "_replaced" in folder or "_staging" in folder:
                continue
            counts[folder] += sum(1 for n in names if n.startswith("part-"))
        return {k: v for k, v in counts.items() if v}

    before = files_per_partition()
    want = bag(read_archive(spark, root, format="parquet"))
    compact_archive(spark, root)
    after = files_per_partition()
    assert set(after) == set(before)
    assert all(n == 1 for n in after.values()) and sum(before.values()) > len(before)
    assert bag(read_archive(spark, root, format="parquet")) == want


def test_day_rewrite_leaves_other_days_files_untouched(spark, data_root, tmp_path):
    from daybook.operators.archive import write_archive
    from daybook.operators.maintenance import rewrite_day
    from daybook.operators.prepare import to_archive_rows
    from daybook.sources.tables import read_archive_rows, read_messages

    root = str(tmp_path / "archive")
    write_archive(read_archive_rows(spark, os.path.join(data_root, "odd", "archive_rows.parquet")), root,
                  format="parquet")

    def other_days():
        out = {}
        for folder, _, names in os.walk(root):
            if "day=2015-06-22" in folder or "_replaced" in folder or "_staging" in folder:
                continue
            for n in names:
                path = os.path.join(folder, n)
                out[path] = os.stat(path).st_mtime_ns
        return out

    before = other_days()
    rows = to_archive_rows(read_messages(spark, os.path.join(data_root, "odd", "topic_messages.parquet")),
                           keep=("msg_partition", "msg_offset"))
    rewrite_day(spark, root, "2015-06-22", rows)
    rewrite_day(spark, root, "2015-06-22", rows)
    assert other_days() == before


def test_merge_and_dedup_are_safe_to_repeat(spark, data_root, tmp_path):
    from daybook.operators.archive import read_archive, write_archive
    from daybook.operators.maintenance import dedup_archive, first_copy_per_key, merge_messages
    from daybook.sources.tables import read_archive_rows, read_messages

    root = str(tmp_path / "archive")
    write_archive(read_archive_rows(spark, os.path.join(data_root, "odd", "archive_rows.parquet")), root,
                  format="parquet")
    messages = read_messages(spark, os.path.join(data_root, "odd", "topic_messages.parquet"))
    merge_messages(spark, root, messages)
    once = read_archive(spark, root, format="parquet").count()
    merge_messages(spark, root, messages)
    assert read_archive(spark, root, format="parquet").count() == once

    assert dedup_archive(spark, root)
    deduped = bag(read_archive(spark, root, format="parquet"))
    assert sum(deduped.values()) == first_copy_per_key(read_archive(spark, root, format="parquet")).count()
    assert dedup_archive(spark, root) == []
    assert bag(read_archive(spark, root, format="parquet")) == deduped
