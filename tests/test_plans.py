"""Physical plans: work stays in the JVM, filters reach the scan, hot keys meet no shuffle join."""

import re

import pytest

from daybook.plans import archive_queries, estimate_queries, log_queries

JVM_ONLY = [
    (log_queries, "topic_subscribe"),
    (log_queries, "topic_start_position"),
    (log_queries, "offset_gaps"),
    (log_queries, "late_messages"),
    (log_queries, "payload_framing_issues"),
    (log_queries, "archive_file_stats"),
    (log_queries, "key_skew_top"),
    (log_queries, "payload_decode_by_charset"),
    (log_queries, "arrival_day_by_topic_zone"),
    (log_queries, "archive_grep"),
    (archive_queries, "archive_content_check"),
    (archive_queries, "archive_read_flat"),
    (estimate_queries, "approx_distinct_keys"),
    (estimate_queries, "key_heavy_hitters"),
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module, name", JVM_ONLY, ids=[n for _, n in JVM_ONLY])
def test_no_python_on_the_data_path(spark, sf001, module, name):
    plan = plan_of(getattr(module, name)(spark, sf001))
    assert not re.search(r"Python|ArrowEval|MapInPandas|FlatMapGroupsInPandas", plan)


def test_topic_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(log_queries.topic_subscribe(spark, sf001))
    assert "EqualTo(topic,sensor.temperature)" in plan


def test_offset_listing_reads_only_needed_columns(spark, sf001):
    plan = plan_of(log_queries.partition_offsets(spark, sf001))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "value" not in schema and "key" not in schema


@pytest.mark.parametrize("name", ["topic_start_position", "arrival_day_by_topic_zone", "payload_decode_by_charset"])
def test_small_sides_are_broadcast(spark, sf001, name):
    plan = plan_of(getattr(log_queries, name)(spark, sf001))
    assert "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_top_keys_limit_before_shuffle(spark, sf001):
    plan = plan_of(log_queries.key_skew_top(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_day_filter_reaches_the_scan(spark, sf001):
    from daybook.functions.days import on_utc_day
    from daybook.sources.tables import read_messages

    df = read_messages(spark, sf001 + "/topic_messages.parquet").where(on_utc_day("arrival_ts", "2015-06-22"))
    plan = plan_of(df)
    assert "GreaterThanOrEqual(arrival_ts" in plan and "LessThan(arrival_ts" in plan
    days = {r[0] for r in df.selectExpr("cast(arrival_ts as date)").distinct().collect()}
    assert {str(d) for d in days} == {"2015-06-22"}


def test_archiving_stage_is_narrow(spark, sf001):
    from daybook.operators.prepare import to_archive_rows
    from daybook.sources.tables import read_messages

    rows = to_archive_rows(read_messages(spark, sf001 + "/topic_messages.parquet"), with_name=True)
    plan = plan_of(rows)
    assert "Exchange" not in plan
    assert not re.search(r"Python|ArrowEval", plan)
    assert "WholeStageCodegen" in plan or "*(" in plan
