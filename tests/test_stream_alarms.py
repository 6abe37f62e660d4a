"""Silence alarms and matches between topics against plain Python, in whatever batches the messages come."""

import datetime as dt
import random

import pytest

from brute import decode_utf8, table
from daybook.plans import stream_queries
from daybook.schemas import MESSAGE_SCHEMA
from daybook.sources.tables import read_messages
from daybook.streaming.archiver import AVAILABLE_NOW
from daybook.streaming.matching import match_before, matched_events
from daybook.streaming.sessions import record_sessions, recorded_sessions
from daybook.streaming.silence import alarm_changes, silence_alarms, watch_silence

NAMES = MESSAGE_SCHEMA.fieldNames()


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def all_silences(messages, pause=dt.timedelta(minutes=10)):
    times = {}
    for m in messages:
        if m["ts_type"] == 1 and m["topic"] is not None and m["arrival_ts"] is not None:
            times.setdefault((m["topic"], m["msg_partition"]), set()).add(m["arrival_ts"])
    newest = max((t for own in times.values() for t in own), default=None)
    found = set()
    for partition, own in times.items():
        own = sorted(own)
        found |= {(*partition, a, b) for a, b in zip(own, own[1:]) if b - a > pause}
        if newest - own[-1] > pause:
            found.add((*partition, own[-1], None))
    return found


def all_matches(messages, within=dt.timedelta(hours=1)):
    once = {(m["topic"], m["msg_partition"], m["msg_offset"]): m for m in messages if m["key"] is not None and m["arrival_ts"] is not None}
    clicks = [m for m in once.values() if m["topic"] == "app.click"]
    found = set()
    for m in once.values():
        if m["topic"] == "app.error":
            own = [c for c in clicks if c["key"] == m["key"] and dt.timedelta(0) <= m["arrival_ts"] - c["arrival_ts"] <= within]
            last = max(own, key=lambda c: (c["arrival_ts"], c["msg_partition"], c["msg_offset"]), default={"arrival_ts": None, "value": None})
            found.add((m["msg_partition"], m["msg_offset"], bytes(m["key"]), m["arrival_ts"], decode_utf8(m["value"]), len(own),
                       last["arrival_ts"], decode_utf8(last["value"])))
    return found


def test_silences_of_the_whole_table(spark, tables):
    got = stream_queries.topic_silence_alarm(spark, tables).collect()
    assert {tuple(r) for r in got} == all_silences(table(tables, "topic_messages")) and got


def test_matches_of_the_whole_table(spark, tables):
    got = stream_queries.cross_topic_match(spark, tables).collect()
    assert {(*r[:2], bytes(r[2]), *r[3:]) for r in got} == all_matches(table(tables, "topic_messages")) and got


def at(minute, topic="t", partition=0, offset=0, key=b"k"):
    """A made-up message."""
    return (topic, partition, offset, dt.datetime(2015, 6, 1) + dt.timedelta(minutes=minute), 1, key, b"x")


def land(spark, rows, landing):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_alarms_are_raised_while_silence_lasts_and_corrected_by_late_messages(spark, tmp_path):
    landing, root, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    rng, seen, known = random.Random(2), [], set()
    parts = [[at(rng.choice([0, 5, 10, 11, 20, 21, 60, 75.5]) + 30 * k, partition=rng.randint(0, 2)) for _ in range(4)] for k in (0, 1, 5, 2, 3, 1)]
    for number, part in enumerate([*parts, parts[0]]):
        seen += part
        land(spark, part, landing)
        watch_silence(read_messages(spark, landing, streaming=True), root, checkpoint, trigger=AVAILABLE_NOW).awaitTermination()
        want = all_silences([dict(zip(NAMES, m)) for m in seen])
        assert {tuple(r) for r in silence_alarms(spark, root).collect()} == want
        for r in alarm_changes(spark, root).where(f"batch_id = {number}").collect():
            known = {s for s in known if s[:3] != (r["topic"], r["msg_partition"], r["silent_from"])}
            if r["change"] != "withdrawn":
                known.add((r["topic"], r["msg_partition"], r["silent_from"], r["silent_until"]))
                assert (r["change"] == "raised") == (r["silent_until"] is None)
        assert known == want
    assert alarm_changes(spark, root).where("batch_id = 6").count() == 0


def run_matches(spark, landing, tmp_path, **options):
    errors, clicks = (read_messages(spark, landing, streaming=True).where(f"topic = '{t}'") for t in ("app.error", "app.click"))
    queries = match_before(errors, clicks, str(tmp_path / "out"), str(tmp_path / "checkpoint"), trigger=AVAILABLE_NOW, **options)
    for query in queries:
        query.awaitTermination()
    return queries[0]


def test_matches_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    rng, landing = random.Random(3), str(tmp_path / "landing")
    rows = [at(rng.randint(0, 300), rng.choice(["app.error", "app.click"]), n % 2, n, rng.choice([b"a", b"b", None])) for n in range(80)]
    rows += rng.sample(rows, 10)
    rng.shuffle(rows)
    for start in range(0, 90, 30):
        land(spark, rows[start : start + 30], landing)
        run_matches(spark, landing, tmp_path)
    got = {(r["msg_partition"], r["msg_offset"], r["n_matches"], r["latest"] and r["latest"]["msg_offset"]) for r in matched_events(spark, str(tmp_path / "out")).collect()}
    messages = [dict(zip(NAMES, m)) for m in rows]
    assert {g[:3] for g in got} == {(m[0], m[1], m[5]) for m in all_matches(messages)}


def test_state_shrinks_once_messages_can_no_longer_match(spark, tmp_path):
    landing, sizes = str(tmp_path / "landing"), []
    for hour in (0, 5, 10, 15):
        land(spark, [at(60 * hour + n, t, 0, 100 * hour + n) for n in range(20) for t in ("app.error", "app.click")], landing)
        query = run_matches(spark, landing, tmp_path, delay="10 minutes")
        sizes.append(sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"]))
    got = matched_events(spark, str(tmp_path / "out")).collect()
    assert len(got) == 80 and {r["n_matches"] for r in got} == set(range(1, 21))
    assert sizes[-1] < 4 * 80


def test_a_busy_key_is_matched_without_making_its_pairs(spark, tmp_path):
    n, landing = 60_000, str(tmp_path / "landing")
    for topic in ("app.error", "app.click"):  # made-up messages of one client, ten a second
        rows = spark.range(n).selectExpr(
            f"'{topic}' AS topic", "0 AS msg_partition", "id AS msg_offset", "timestamp_ntz'2015-06-01 00:10:00' + make_dt_interval(0, 0, 0, id / 10) AS arrival_ts",
            "1 AS ts_type", "CAST('k' AS BINARY) AS key", "CAST(id AS STRING) AS value",
        )
        rows.withColumn("value", rows["value"].cast("binary")).write.mode("append").parquet(landing)
    errors, clicks = (read_messages(spark, landing, streaming=True).where(f"topic = '{t}'") for t in ("app.error", "app.click"))
    queries = match_before(errors, clicks, str(tmp_path / "out"), str(tmp_path / "checkpoint"), trigger=AVAILABLE_NOW)
    try:
        assert all([query.awaitTermination(90) for query in queries])
    finally:
        for query in queries:
            query.stop()
    got = matched_events(spark, str(tmp_path / "out"))
    assert got.count() == n
    assert got.where("n_matches <> least(msg_offset, 36000) + 1 OR latest.msg_offset <> msg_offset OR latest.arrival_ts <> arrival_ts").count() == 0


def all_sessions(messages, pause=dt.timedelta(minutes=30)):
    once = {(m["topic"], m["msg_partition"], m["msg_offset"]): m for m in messages if None not in (m["topic"], m["key"], m["arrival_ts"])}
    keys = {}
    for m in once.values():
        keys.setdefault(bytes(m["key"]), []).append((m["arrival_ts"], m["topic"]))
    found = set()
    for key, own in keys.items():
        own.sort()
        cuts = [0, *[i for i in range(1, len(own)) if own[i][0] - own[i - 1][0] > pause], len(own)]
        found |= {(key, own[a][0], own[b - 1][0], b - a, len({t for _, t in own[a:b]})) for a, b in zip(cuts, cuts[1:])}
    return found


def test_sessions_of_the_whole_table(spark, tables):
    got = stream_queries.device_sessions(spark, tables).collect()
    assert {(bytes(r[0]), *r[1:]) for r in got} == all_sessions(table(tables, "topic_messages")) and got


def test_late_messages_join_sessions(spark, tmp_path):
    landing, root, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    seen = []
    for minutes in ([0, 20, 90], [60], [45, 31, 200], [0, 75]):
        seen += [at(m, topic=f"t{m % 2}", offset=m) for m in minutes]
        land(spark, [at(m, topic=f"t{m % 2}", offset=m) for m in minutes], landing)
        record_sessions(read_messages(spark, landing, streaming=True), root, checkpoint, trigger=AVAILABLE_NOW).awaitTermination()
        got = {(bytes(r[0]), *r[1:]) for r in recorded_sessions(spark, root).collect()}
        assert got == all_sessions([dict(zip(NAMES, m)) for m in seen])
