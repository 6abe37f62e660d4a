"""Laws of archiving, checked on generated messages."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from daybook.operators.archive import read_archive, write_archive
from daybook.operators.prepare import split_rejects, to_archive_rows
from daybook.schemas import MESSAGE_SCHEMA

# Generated messages, made up for the tests, with deliberately broken payloads.
payloads = st.one_of(
    st.none(),
    st.binary(max_size=12),
    st.lists(st.sampled_from([b"a", b"\n", b"\r", b"\xff", b"\xe2\x82", b"\xef\xbb\xbf", b" ", b"\xc3\xa7"]),
             max_size=6).map(b"".join),
)
messages = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["t.a", "T.A", "007"])),
        st.integers(0, 2),
        st.integers(0, 50),
        st.one_of(st.none(), st.datetimes(dt.datetime(2015, 6, 28), dt.datetime(2015, 7, 2))),
        payloads,
    ),
    max_size=25,
)

FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    full = [(t, p, o, ts, 0, None, v) for t, p, o, ts, v in rows]
    return spark.createDataFrame(full, MESSAGE_SCHEMA)


@FAST
@given(rows=messages)
def test_archived_plus_rejected_is_input(spark, rows):
    df = frame(spark, rows)
    good, rejects = split_rejects(df)
    assert good.count() + rejects.count() == len(rows)
    assert rejects.where("reason IS NULL").count() == 0


@FAST
@given(rows=messages)
def test_decoding_matches_python(spark, rows):
    got = sorted(r["content"] for r in to_archive_rows(frame(spark, rows)).collect())
    want = sorted(v.decode("utf-8", errors="replace") for t, _, _, ts, v in rows
                  if t is not None and ts is not None and v is not None)
    assert got == want


@FAST
@given(rows=messages)
def test_text_lines_are_messages_plus_line_feeds(spark, tmp_path_factory, rows):
    root = str(tmp_path_factory.mktemp("lines") / "archive")
    archived = to_archive_rows(frame(spark, rows))
    contents = [r["content"] for r in archived.collect()]
    write_archive(archived, root, format="text")
    lines = read_archive(spark, root, format="text", keep_bom=True).collect()
    assert len(lines) == len(contents) + sum(c.count("\n") for c in contents)
    want = sorted(line for c in contents for line in c.split("\n"))
    assert sorted(r["content"] for r in lines) == want


def python_flat_name(name: str):
    m = re.fullmatch(r"(\d{2})-(\d{2})-(\d{2})_(.+)", name, re.S | re.A)
    if not m:
        return None, None, "no_match"
    try:
        day = dt.date(2000 + int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None, m.group(4), "bad_date"
    return day, m.group(4), None


two_digits = st.integers(0, 99).map(lambda n: f"{n:02d}")
names = st.one_of(
    st.tuples(two_digits, two_digits, two_digits, st.text(max_size=6)).map(lambda t: f"{t[0]}-{t[1]}-{t[2]}_{t[3]}"),
    st.text(alphabet="0123456789-_.ab\n", max_size=14),
)
