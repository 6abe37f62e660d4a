"""Closed-day files, group take-over, key states, readings and the word index against plain-Python versions."""

import collections
import datetime as dt
import hashlib
import json
import re
import unicodedata

import pytest

from brute import archivable, decode_utf8, label, table
from daybook import storage
from daybook.operators.groups import resume_group
from daybook.operators.readings import parse_reading
from daybook.operators.terms import find_term, message_terms, write_term_index
from daybook.plans import archive_queries, stream_queries
from daybook.schemas import COMMIT_SCHEMA, MESSAGE_SCHEMA
from daybook.sources.tables import read_messages
from daybook.streaming.archiver import AVAILABLE_NOW, CheckpointMismatchError
from daybook.streaming.batches import archive_batches, batch_reports
from daybook.streaming.closed_days import export_closed_days, exported_days


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def closed_files(messages):
    found, latest = collections.defaultdict(list), {}
    for m in filter(archivable, messages):
        day = m["arrival_ts"].date()
        found[day, m["topic"]].append((m["msg_partition"], m["msg_offset"], decode_utf8(m["value"]) + "\n"))
        latest[m["topic"]] = max(day, latest.get(m["topic"], day))
    return sorted(
        repr((day, topic, f"{label(day)}_{topic}", len(lines), hashlib.md5("".join(x[2] for x in sorted(lines)).encode()).hexdigest()))
        for (day, topic), lines in found.items() if day < latest[topic]
    )


def test_closed_days(spark, tables):
    assert rows(stream_queries.stream_closed_day_export(spark, tables)) == closed_files(table(tables, "topic_messages"))


def message(offset, day, text, topic="a"):
    return (topic, 0, offset, dt.datetime(2015, 6, day, 12), 0, b"k", text)


def test_late_rows_replace_a_closed_days_file(spark, tmp_path):
    landing, root, seen = str(tmp_path / "landing"), str(tmp_path / "out"), []
    for batch in ([message(1, 1, b"x")], [message(3, 2, b"y")], [message(0, 1, b"late")], [message(4, 2, b"z")], []):
        seen += batch
        spark.createDataFrame(batch, MESSAGE_SCHEMA).write.mode("append").parquet(landing)
        stream = read_messages(spark, landing, streaming=True)
        export_closed_days(stream, root, str(tmp_path / "checkpoint"), trigger=AVAILABLE_NOW).awaitTermination()
        want = closed_files([dict(zip(MESSAGE_SCHEMA.fieldNames(), m)) for m in seen])
        assert rows(exported_days(spark, root)) == want
    assert (tmp_path / "out/files/20xx/01-06-15_a").read_text() == "late\nx\n"
    with pytest.raises(CheckpointMismatchError):
        export_closed_days(stream, root, str(tmp_path / "other"), trigger=AVAILABLE_NOW)


def test_group_resumes_at_its_commits(spark, tables):
    messages, ends, commits = table(tables, "topic_messages"), {}, {}
    for m in messages:
        if m["topic"] is not None:
            at = m["topic"], m["msg_partition"]
            ends[at] = max(ends.get(at, 0), m["msg_offset"] + 1)
    for c in table(tables, "group_offsets"):
        if c["group_id"] == "archiver":
            at = c["topic"], c["msg_partition"]
            commits[at] = max(commits.get(at, (dt.datetime.min, 0)), (c["committed_ts"], c["next_offset"]))
    want = {}
    for at, end in ends.items():
        start = commits[at][1] if at in commits and commits[at][1] <= end else end
        read = [m for m in messages if (m["topic"], m["msg_partition"]) == at and m["msg_offset"] >= start]
        good = sum(map(archivable, read))
        want[at] = (start, good, len(read) - good, end)
    got = {(r[0], r[1]): tuple(r[2:]) for r in archive_queries.archive_group_resume(spark, tables).collect()}
    assert got == want


def test_next_run_of_a_group_reads_only_what_is_new(spark, tmp_path):
    messages = spark.createDataFrame([message(n, 1, None if n == 6 else b"m") for n in range(8)], MESSAGE_SCHEMA)
    commit = dict.fromkeys(COMMIT_SCHEMA.fieldNames()) | {
        "group_id": "g", "topic": "a", "msg_partition": 0, "next_offset": 3, "committed_ts": dt.datetime(2999, 1, 1)}
    commits = spark.createDataFrame([tuple(commit.values())], COMMIT_SCHEMA)
    runs = [tuple(resume_group(messages, commits, "g", str(tmp_path), max_offsets=4).first()) for _ in range(3)]
    assert runs == [("a", 0, 3, 3, 1, 7), ("a", 0, 7, 1, 0, 8), ("a", 0, 8, 0, 0, 8)]
    assert len(spark.read.text(str(tmp_path / "archive")).collect()) == 4


def test_key_states(spark, tables):
    state = {}
    for m in table(tables, "topic_messages"):
        if m["topic"] is not None and m["key"] is not None:
            at = m["topic"], m["msg_partition"], bytes(m["key"])
            if at not in state or m["msg_offset"] > state[at]["msg_offset"]:
                state[at] = m
    want = {at: (m["msg_offset"], m["arrival_ts"], decode_utf8(m["value"])) for at, m in state.items() if m["value"] is not None}
    got = stream_queries.stream_key_snapshot(spark, tables).collect()
    assert {(r[0], r[1], bytes(r[2])): tuple(r[3:]) for r in got} == want and len(got) == len(want)


def test_term_index(spark, tables):
    want = collections.Counter()
    for m in filter(archivable, table(tables, "topic_messages")):
        text = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in decode_utf8(m["value"]))
        want.update((w, m["arrival_ts"].date(), m["topic"]) for w in {w.lower() for w in text.split(" ") if w})
    got = archive_queries.archive_term_index(spark, tables).collect()
    assert {tuple(r[:3]): r[3] for r in got} == want and len(got) == len(want)


def test_terms_are_cased_one_by_one_and_found(spark, tmp_path):
    archive = spark.createDataFrame([(dt.date(2015, 6, 1), "a", "ΟΔΟΣ-Οδος İ x_1 ٣é 𐐀"), (dt.date(2015, 6, 2), "a", "...")], "day date, topic string, content string")
    want = {w.lower() for w in ["ΟΔΟΣ", "Οδος", "İ", "x", "1", "٣é", "𐐀"]}
    assert {r["term"] for r in message_terms(archive).collect()} == want
    write_term_index(archive, str(tmp_path / "index"))
    assert [r["n_messages"] for r in find_term(spark, str(tmp_path / "index"), "X").collect()] == [1]


GOOD = '{"device": "d", "site": "s", "at": "2015-06-22T08:30:00.000000Z", "temp_c": -1.5e1, "seq": 7}'


@pytest.mark.parametrize("text, readable", [
    (GOOD, True), (f" \t\r\n{GOOD}\n", True), (GOOD + GOOD, False), (f" {GOOD}", False), (f"[{GOOD}]", False), ("", False),
    (GOOD.replace("7}", "7.0}"), False), (GOOD.replace("7}", "07}"), False), (GOOD.replace("7}", '"7"}'), False),
    (GOOD.replace("7}", f"{2**63 - 1}}}"), True), (GOOD.replace("7}", f"{2**63}}}"), False), (GOOD.replace("7}", "true}"), False),
    (GOOD.replace("-1.5e1", "1e999"), False), (GOOD.replace("-1.5e1", "NaN"), False), (GOOD.replace("-1.5e1", "3"), True),
    (GOOD.replace("06-22", "06-31"), False), (GOOD.replace("Z", "+00:00"), False), (GOOD.replace("seq", "SEQ"), False),
    (GOOD.replace("7}", '"x", "seq": 8}'), True), (GOOD.replace("7}", f'7, "other": [{"9" * 5000}]}}'), True),
])
def test_readable_messages(text, readable):
    assert (parse_reading(text) is not None) == readable


def test_sensor_readings(spark, tables):
    want = {}
    for m in table(tables, "topic_messages"):
        if m["value"] is not None and (m["topic"] or "").startswith("sensor."):
            text = decode_utf8(m["value"]).removeprefix("\ufeff")
            try:
                v = json.loads(text)
                if re.fullmatch(r"[\d-]+T[\d:]+\.\d{6}Z", v["at"]) and type(v["seq"]) is int and type(v["temp_c"]) in (int, float) and type(v["device"]) is type(v["site"]) is str:
                    want[m["topic"], m["msg_partition"], m["msg_offset"]] = (
                        v["device"], v["seq"], float(v["temp_c"]), v["site"], dt.datetime.fromisoformat(v["at"][:-1]))
            except (ValueError, KeyError, TypeError):
                pass
    got = archive_queries.sensor_readings_load(spark, tables).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want and len(got) == len(want)


def test_reports_are_kept_and_a_repeated_batch_counts_once(spark, tmp_path):
    landing, root, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    for offsets in ([1, 2], [3]):
        batch = [message(n, 1, b"m" if n != 2 else None) for n in offsets]
        spark.createDataFrame(batch, MESSAGE_SCHEMA).write.mode("append").parquet(landing)
        archive_batches(read_messages(spark, landing, streaming=True), root, checkpoint, trigger=AVAILABLE_NOW).awaitTermination()
    want = [(0, 2, 1, 1, 0, 0), (1, 1, 1, 0, 0, 0)]
    assert sorted(map(tuple, batch_reports(spark, root).collect())) == want
    # As after a crash before the second batch was committed.
    (tmp_path / "checkpoint/commits/1").unlink()
    (tmp_path / "checkpoint/commits/.1.crc").unlink(missing_ok=True)
    archive_batches(read_messages(spark, landing, streaming=True), root, checkpoint, trigger=AVAILABLE_NOW).awaitTermination()
    assert sorted(map(tuple, batch_reports(spark, root).collect())) == want
    assert spark.read.parquet(storage.join(root, "archive")).count() == 2


def test_an_export_that_is_cut_off_shows_no_file(spark, tmp_path, monkeypatch):
    """The first file breaks off while it is written, as if its task had been killed."""
    import pandas as pd

    from daybook.operators import export

    out, parts = tmp_path / "out", tmp_path / "out/_slices-1/archive_name=01-06-15_a"
    parts.mkdir(parents=True)
    (parts / "part-00000-x.txt").write_text("line\n")
    (tmp_path / "out/_slices-1/_whole").mkdir()

    def killed():
        raise InterruptedError

    monkeypatch.setattr(export.hashlib, "md5", lambda: type("Digest", (), {"update": lambda self, chunk: killed()})())
    with pytest.raises(InterruptedError):
        list(export.concat_parts(iter([pd.DataFrame({"archive_name": ["01-06-15_a"], "folder": [str(parts)]})]), str(out), str(out / "_slices-1/_whole")))
    assert list((out / "_slices-1/_whole").iterdir()) and [p.name for p in out.iterdir()] == ["_slices-1"]


def test_lag_is_measured_against_the_log_as_it_is_then(spark, tmp_path, monkeypatch):
    """The log grows after the archiver has listed it for its first batch."""
    tables = tmp_path / "tables"
    log = str(tables / "topic_messages.parquet")
    spark.createDataFrame([message(n, 1, b"m") for n in range(3)], MESSAGE_SCHEMA).write.parquet(log)
    ends = []

    def start(stream, root, checkpoint, *, log_end, **options):
        ends.append(log_end().first()["end_offset"])
        spark.createDataFrame([message(7, 1, b"m")], MESSAGE_SCHEMA).write.mode("append").parquet(log)
        ends.append(log_end().first()["end_offset"])
        raise InterruptedError

    monkeypatch.setattr(stream_queries.batches, "archive_batches", start)
    with pytest.raises(InterruptedError):
        stream_queries.stream_lag_monitor(spark, str(tables))
    assert ends == [3, 8]
