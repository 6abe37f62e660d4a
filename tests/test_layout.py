"""The clustered layout keeps every row and its promises about files."""

import collections
import datetime as dt
import re

import pytest

from brute import archivable, decode_utf8, table
from daybook.operators.layout import read_clustered, write_clustered
from daybook.plans import archive_queries
from daybook.sources.tables import read_messages


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_rows_and_files(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = [(*r[:4], r[4] and bytes(r[4]), r[5], r[6]) for r in archive_queries.archive_clustered_layout(spark, folder).collect()]
    want = collections.Counter(
        (m["topic"], m["msg_partition"], m["msg_offset"], m["arrival_ts"], m["key"] and bytes(m["key"]), decode_utf8(m["value"]))
        for m in table(folder, "topic_messages") if archivable(m)
    )
    assert collections.Counter(r[:6] for r in rows) == want
    sizes = collections.Counter(r[6] for r in rows)
    assert len(sizes) == 64 and max(sizes.values()) <= len(rows) / 20
    for value in (lambda r: r[4], lambda r: r[3].replace(minute=0, second=0, microsecond=0)):
        total, files = collections.Counter(map(value, rows)), collections.defaultdict(set)
        for r in rows:
            files[value(r)].add(r[6])
        assert max(len(files[v]) for v, n in total.items() if n < len(rows) / 100) <= 24


def test_look_ups_open_few_files(spark, sf001, tmp_path):
    root = str(tmp_path)
    write_clustered(read_messages(spark, f"{sf001}/topic_messages.parquet"), root)
    everything = read_clustered(spark, root).collect()
    key = next(r["key"] for r in everything if r["key"] and bytes(r["key"]) != b"gw-central-01")
    hour = dt.datetime(2015, 6, 25, 10)
    for options, same in [
        ({"key": bytes(key)}, lambda r: r["key"] == key),
        ({"first": hour, "last": hour + dt.timedelta(hours=1)}, lambda r: hour <= r["arrival_ts"] <= hour + dt.timedelta(hours=1)),
    ]:
        got = read_clustered(spark, root, **options)
        assert sorted(map(str, got.collect())) == sorted(str(r) for r in everything if same(r)) != []
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[[^\]]*file_no", plan)
