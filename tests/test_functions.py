import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.functions import (
    archive_name,
    day_label,
    decode_payload,
    decode_utf8,
    local_day,
)

# Payload bytes made up for the test, some deliberately corrupted, and the text
# they decode to as UTF-8, replacing each maximal ill-formed subsequence with
# one U+FFFD.
UTF8_CASES = [
    (b"a", "a"),
    (b"", ""),
    (b"b\nc", "b\nc"),
    (b"d\re", "d\re"),
    (b"f\r\n", "f\r\n"),
    (b"a\xc3\xa7\xc3\xa3o", "ação"),
    (b"a\xffb", "a�b"),
    (b"a\xe2\x82", "a�"),
    (b"\xef\xbb\xbfhi", "﻿hi"),
    (b"\xed\xa0\x80x", "���x"),
    (b"\xf0\x80\x80y", "���y"),
    (b"\xe2\x82\xe2\x82\xac", "�€"),
    (b"  padded \t", "  padded \t"),
    (None, None),
]


def test_utf8_decoding_replaces_each_maximal_ill_formed_sequence(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(UTF8_CASES)], "i int, v binary")
    got = dict(df.select("i", decode_utf8("v").alias("s")).collect())
    for i, (raw, want) in enumerate(UTF8_CASES):
        assert got[i] == want, raw
        if raw is not None:
            assert want == raw.decode("utf-8", errors="replace")


def test_written_bytes_are_content_plus_lf(spark, tmp_path):
    df = spark.createDataFrame([(b,) for b, _ in UTF8_CASES if b is not None], "v binary")
    out = str(tmp_path / "t")
    df.select(decode_utf8("v").alias("c")).coalesce(1).write.option("lineSep", "\n").text(out)
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "t").glob("part-*")))
    want = sorted((b.decode("utf-8", errors="replace") + "\n").encode() for b, _ in UTF8_CASES if b is not None)
    assert len(data) == sum(len(w) for w in want)
    assert data.count(b"\n") == sum(w.count(b"\n") for w in want)


@pytest.mark.parametrize(
    "charset, raw, want",
    [
        ("ISO-8859-1", b"a\xe7\xe3o", "ação"),
        ("iso-8859-1", b"\x80\xff", "\x80ÿ"),
        ("US-ASCII", b"ab\x80c\xff", "ab�c�"),
        ("utf-8", b"a\xffb", "a�b"),
        ("windows-1252", b"a\xffb", "a�b"),
    ],
)
def test_charset_decoding(spark, charset, raw, want):
    df = spark.createDataFrame([(raw, charset)], "v binary, cs string")
    assert df.select(decode_payload("v", F.col("cs"))).first()[0] == want
    if charset.upper() in ("ISO-8859-1", "US-ASCII", "UTF-8"):
        assert df.select(decode_payload("v", charset)).first()[0] == want


@pytest.mark.parametrize(
    "utc, zone, label",
    [
        ("2015-07-01 02:59:59", "America/Fortaleza", "30-06-15"),
        ("2015-07-01 03:00:00", "America/Fortaleza", "01-07-15"),
        ("2024-03-11 03:59:59", "America/New_York", "10-03-24"),
        ("2024-03-11 04:00:00", "America/New_York", "11-03-24"),
        ("1970-01-01 00:00:00", "UTC", "01-01-70"),
        ("2036-02-07 06:28:16", "UTC", "07-02-36"),
    ],
)
def test_midnight_in_zone(spark, utc, zone, label):
    df = spark.createDataFrame([(utc,)], "t string").select(F.col("t").cast("timestamp_ntz").alias("ts"))
    got = df.select(day_label(local_day("ts", zone))).first()[0]
    got_col = df.select(day_label(local_day("ts", F.lit(zone)))).first()[0]
    assert got == label and got_col == label


def test_archive_name_keeps_case_and_nulls(spark):
    df = spark.createDataFrame(
        [(dt.date(2015, 6, 30), "Sensor.Temperature"), (dt.date(2015, 6, 30), None), (None, "x")],
        "d date, t string",
    )
    assert [r[0] for r in df.select(archive_name("d", "t")).collect()] == ["30-06-15_Sensor.Temperature", None, None]


def test_dataframe_helpers(spark):
    from daybook.operators.prepare import decode_payloads, payloads, with_archive_name, with_day

    # Made-up messages for the test.
    df = spark.createDataFrame(
        [("t.a", 0, 1, dt.datetime(2015, 7, 1, 2, 0), 0, b"k", b"a\xffb"),
         ("t.a", 0, 2, None, 0, None, None)],
        "topic string, msg_partition int, msg_offset bigint, arrival_ts timestamp_ntz, ts_type int, "
        "key binary, value binary",
    )
    assert payloads(df, keep=("msg_offset",)).columns == ["value", "msg_offset"]
    assert [r["content"] for r in decode_payloads(df).collect()] == ["a�b", None]
    dated = with_day(df, zone="America/Fortaleza").orderBy("msg_offset").collect()
    assert (dated[0]["day"], dated[0]["day_label"]) == (dt.date(2015, 6, 30), "30-06-15")
    assert dated[1]["day"] is None
    named = with_archive_name(with_day(df)).orderBy("msg_offset").collect()
    assert [r["archive_name"] for r in named] == ["01-07-15_t.a", None]
