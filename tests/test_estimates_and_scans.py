"""Sketch reports within their stated error, and bucketed scans equal to whole-partition scans."""

import collections
import os

import duckdb
import pytest

import brute
from daybook.operators import log_checks
from daybook.plans import estimate_queries, log_queries
from daybook.sources.tables import read_commits, read_messages


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_keys_within_five_percent(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    exact = brute.distinct_keys(brute.table(folder, "topic_messages"))
    rows = estimate_queries.approx_distinct_keys(spark, folder).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, k = exact[(r["topic"], r["day"])]
        assert r["n_messages"] == n
        assert abs(r["est_keys"] - k) <= 0.05 * k


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_size_quantiles_within_rank_error(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    sizes = brute.sizes(brute.table(folder, "topic_messages"))
    rows = estimate_queries.payload_size_quantiles(spark, folder).collect()
    assert len(rows) == len(sizes)
    for r in rows:
        s = sizes[r["topic"]]
        n = len(s)
        assert r["n_messages"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = r[col]
            assert v in s
            lo, hi = s.index(v) + 1, n - s[::-1].index(v)
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_heavy_hitters_within_tolerance(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    shares = brute.key_shares(brute.table(folder, "topic_messages"))
    got = {(r["topic"], r["key_text"]): r["est_share"]
           for r in estimate_queries.key_heavy_hitters(spark, folder).collect()}
    texts = {(t, k.decode("utf-8", errors="replace")): s for (t, k), s in shares.items()}
    for key, share in texts.items():
        if share >= 0.01:
            assert key in got
    for key, est in got.items():
        assert texts[key] >= 0.009
        assert abs(est - texts[key]) <= 0.001


def _bag(rows):
    return collections.Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ("topic_messages", "group_offsets"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("bucket", [1, 3, 64, 1 << 20])
def test_bucketed_scans_match_whole_partition_scans(spark, data_root, bucket):
    folder = os.path.join(data_root, "odd")
    messages = read_messages(spark, os.path.join(folder, "topic_messages.parquet"))
    rebased = messages.withColumn("msg_offset", messages["msg_offset"] % 100_000)
    gaps = log_checks.offset_gaps(rebased, bucket)
    late = log_checks.late_records(rebased, bucket)
    rebased_sql = "(SELECT * REPLACE (msg_offset % 100000 AS msg_offset) FROM topic_messages)"
    gaps_sql = log_queries.OFFSET_GAPS_SQL.replace("FROM topic_messages", f"FROM {rebased_sql}")
    late_sql = log_queries.LATE_MESSAGES_SQL.replace("FROM topic_messages", f"FROM {rebased_sql}")
    assert _bag(gaps.collect()) == _bag(_duck(folder, gaps_sql))
    assert _bag(late.collect()) == _bag(_duck(folder, late_sql))


def test_commit_regressions_across_days(spark, data_root):
    folder = os.path.join(data_root, "odd")
    commits = read_commits(spark, os.path.join(folder, "group_offsets.parquet"))
    got = _bag(log_checks.commit_regressions(commits).collect())
    assert got == _bag(_duck(folder, log_queries.COMMIT_REGRESSIONS_SQL))
    assert sum(got.values()) > 0
