import datetime as dt
import json

from daybook.sources.kafka import from_broker_records, starting_offsets_json


def test_broker_records_map_to_message_schema(spark):
    # Made-up broker records for the test, in the Kafka source's column layout.
    records = spark.createDataFrame(
        [(b"k", b"v", "t.a", 3, 42, dt.datetime(2015, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc), 1)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    row = from_broker_records(records).first()
    assert row.asDict() == {
        "topic": "t.a", "msg_partition": 3, "msg_offset": 42,
        "arrival_ts": dt.datetime(2015, 6, 30, 23, 59, 59), "ts_type": 1, "key": bytearray(b"k"),
        "value": bytearray(b"v"),
    }


def test_starting_offsets_json(spark):
    positions = spark.createDataFrame(
        [("t.a", 0, 10), ("t.a", 1, None), ("t.b", 0, 7), (None, 0, 1)],
        "topic string, msg_partition int, start_offset bigint",
    )
    assert json.loads(starting_offsets_json(positions)) == {"t.a": {"0": 10, "1": -2}, "t.b": {"0": 7}}


def test_broker_lag_from_progress():
    from daybook.streaming.running import broker_lag

    # A made-up progress report of a broker-fed query.
    progress = {
        "batchId": 7,
        "sources": [{
            "description": "KafkaV2[Subscribe[t.a]]",
            "endOffset": '{"t.a":{"0":120,"1":40}}',
            "latestOffset": '{"t.a":{"0":150,"1":40,"2":9}}',
        }],
    }
    rows = sorted(broker_lag(progress), key=lambda r: r["msg_partition"])
    assert [(r["msg_partition"], r["position"], r["end_offset"], r["lag"]) for r in rows] == [
        (0, 120, 150, 30), (1, 40, 40, 0), (2, None, 9, None),
    ]
    assert all(r["batch_id"] == 7 for r in rows)


def test_outputs_of_a_broker_start_at_one_position_and_keep_it(spark, tmp_path, monkeypatch):
    """The broker is replaced by a made-up listing, whose end moves on between two starts."""
    import pytest

    from daybook.schemas import POSITION_SCHEMA
    from daybook.streaming import run

    ends, asked = iter([10, 99]), []
    monkeypatch.setattr(run, "broker_positions", lambda *a, **k: spark.createDataFrame([("a", 0, next(ends))], POSITION_SCHEMA))

    def record(*args, **options):
        asked.append(json.loads(options["starting_offsets"]))
        raise InterruptedError

    monkeypatch.setattr(run, "read_broker", record)
    for _ in range(2):
        with pytest.raises(InterruptedError):
            run.start_archiver(spark, archive=str(tmp_path / "text"), exact_archive=str(tmp_path / "exact"), topics=["a"],
                               rejects=str(tmp_path / "rejects"), checkpoint=str(tmp_path / "checkpoint"), bootstrap_servers="broker:9092")
    assert asked == [{"a": {"0": 10}}] * 2


def test_group_resumes_on_a_broker(spark, tmp_path, monkeypatch):
    """Made-up broker topics: only the unread offsets are asked for."""
    from daybook.operators.groups import resume_group
    from daybook.schemas import COMMIT_SCHEMA, MESSAGE_SCHEMA
    from daybook.sources import kafka

    asked = []

    def read(session, servers, *, starting_offsets, ending_offsets, **options):
        asked.append((json.loads(starting_offsets), json.loads(ending_offsets), options["options"]))
        at = dt.datetime(2015, 6, 1)
        return session.createDataFrame([("a", 0, n, at, 1, None, b"m") for n in range(3, 7)], MESSAGE_SCHEMA)

    monkeypatch.setattr(kafka, "read_broker", read)
    monkeypatch.setattr(kafka, "broker_positions", lambda s, *a, **k: s.createDataFrame([("a", 0, 9)], kafka.POSITION_SCHEMA))
    commit = {"group_id": "g", "topic": "a", "msg_partition": 0, "next_offset": 3, "committed_ts": dt.datetime(2015, 6, 1)}
    commits = spark.createDataFrame([tuple(commit.get(c) for c in COMMIT_SCHEMA.fieldNames())], COMMIT_SCHEMA)
    topics = kafka.BrokerTopics("broker:9092", ("a",), {"kafka.security.protocol": "SSL"})
    assert tuple(resume_group(topics, commits, "g", str(tmp_path), max_offsets=4).first()) == ("a", 0, 3, 4, 0, 7)
    assert asked[0] == ({"a": {"0": 3}}, {"a": {"0": 7}}, {"kafka.security.protocol": "SSL"})


def test_broker_archiver_starts_at_the_groups_positions(spark, tmp_path, monkeypatch):
    """Made-up commits for the test; the broker source itself is replaced by a recorder of its options."""
    import datetime as dt
    import json

    import pytest

    from daybook.schemas import COMMIT_SCHEMA
    from daybook.streaming import run

    names = COMMIT_SCHEMA.fieldNames()
    at = {"group_id": "g", "msg_partition": 0, "committed_ts": dt.datetime(2015, 6, 1)}
    rows = [tuple((at | {"topic": t, "next_offset": n}).get(c) for c in names) for t, n in (("a", 7), ("b", 9))]
    commits = str(tmp_path / "commits")
    spark.createDataFrame(rows, COMMIT_SCHEMA).write.parquet(commits)
    asked = []

    def record(*args, **options):
        asked.append(options)
        raise InterruptedError

    monkeypatch.setattr(run, "read_broker", record)
    with pytest.raises(InterruptedError):
        run.start_archiver(spark, archive=str(tmp_path / "out"), checkpoint=str(tmp_path / "checkpoint"), topics=["a"],
                           bootstrap_servers="broker:9092", commits=commits, group_id="g", max_offsets_per_trigger=5,
                           broker_options={"kafka.security.protocol": "SSL"})
    assert json.loads(asked[0]["starting_offsets"]) == {"a": {"0": 7}}
    assert asked[0]["max_offsets_per_trigger"] == 5 and asked[0]["options"] == {"kafka.security.protocol": "SSL"}
    with pytest.raises(ValueError):
        run.start_archiver(spark, archive="out", checkpoint="c", topics=["a"], bootstrap_servers="b", group_id="g")
