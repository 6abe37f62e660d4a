"""Erasing a key against the messages without it, also when the job is stopped midway."""

import collections
import glob

import pyarrow.parquet as pq
import pytest

from brute import archivable, decode_utf8, table
from daybook import storage
from daybook.operators.erasure import erase_key, erased_messages, read_keyed_archive, write_keyed_archive
from daybook.plans import archive_queries
from daybook.sources.tables import read_messages

KEY = b"gw-central-01"


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def left(messages, key):
    return collections.Counter(
        (m["arrival_ts"].date(), m["topic"], m["msg_partition"], m["msg_offset"], m["key"] and bytes(m["key"]), decode_utf8(m["value"]))
        for m in messages if archivable(m) and m["key"] != key
    )


def rows(df):
    return collections.Counter((*r[:4], None if r[4] is None else bytes(r[4]), r[5]) for r in df.collect())


def test_everything_but_the_key_is_left(spark, tables):
    assert rows(archive_queries.archive_erase_key(spark, tables)) == left(table(tables, "topic_messages"), KEY)


def test_a_stopped_erasure_loses_nothing_and_is_finished_by_the_next(spark, odd, tmp_path):
    root, messages = str(tmp_path), table(odd, "topic_messages")
    write_keyed_archive(read_messages(spark, f"{odd}/topic_messages.parquet"), root)
    everything = rows(read_keyed_archive(spark, root))
    replaced = []

    def replace(new, old, limit):
        if len(replaced) == limit:
            raise InterruptedError
        replaced.append(old)
        storage.replace_own(spark, new, old)

    with pytest.raises(InterruptedError):
        erase_key(spark, root, KEY, lambda new, old: replace(new, old, 3))
    now = rows(read_keyed_archive(spark, root))
    assert len(replaced) == 3 and not left(messages, KEY) - now and not now - everything and now != everything

    erase_key(spark, root, KEY, lambda new, old: replace(new, old, None))
    assert rows(read_keyed_archive(spark, root)) == left(messages, KEY)
    stored = [p for p in glob.glob(f"{root}/**/*.parquet", recursive=True) if "/erasures/" not in p]
    assert stored and KEY not in {k for p in stored for k in pq.ParquetFile(p).read(["key"])["key"].to_pylist()}
    assert any(m["key"] is None for m in messages if not archivable(m))
    assert spark.read.parquet(f"{root}/rejects").count() == sum(not archivable(m) and m["key"] != KEY for m in messages)

    want = collections.Counter((m["arrival_ts"] and m["arrival_ts"].date(), m["topic"] or "") for m in messages if m["key"] == KEY)
    assert {(r["day"], r["topic"]): r["n_messages"] for r in erased_messages(spark, root).collect()} == want

    before = len(replaced)
    for key in (KEY, b"not stored"):
        erase_key(spark, root, key, lambda new, old: replace(new, old, None))
    assert len(replaced) == before


def test_files_without_the_key_are_skipped_by_their_filter(spark, tmp_path):
    """Keys of every file span the one looked for, so only the Bloom filters can tell."""
    root = str(tmp_path)
    messages = spark.range(20_000).selectExpr(
        "'t' topic", "0 msg_partition", "id msg_offset", "TIMESTAMP_NTZ'2015-06-01 00:00:00' + make_dt_interval(cast(id % 4 as int)) arrival_ts",
        "1 ts_type", "encode(concat('key-', id), 'UTF-8') key", "encode('x', 'UTF-8') value",
    )
    write_keyed_archive(messages, root)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = glob.glob(f"{root}/archive/*/*/*.parquet")
    for path in paths:
        footer = jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(conf, jvm.org.apache.hadoop.fs.Path(path))
        filters = {str(c.getPath().toDotString()): c.getBloomFilterOffset() > 0 for c in footer.getBlocks()[0].getColumns()}
        assert filters == {"msg_partition": False, "msg_offset": False, "key": True, "content": False}
    assert len(paths) == 4
    held = read_keyed_archive(spark, root).where("key = encode('key-7', 'UTF-8')")
    assert [r["msg_offset"] for r in held.collect()] == [7]
    plan = held._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(key" in plan
