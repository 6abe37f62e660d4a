"""Every ready-made job runs on empty input tables and returns a result without failing."""

import pytest

from daybook.plans.__main__ import jobs
from daybook.schemas import ARCHIVE_ROW_SCHEMA, COMMIT_SCHEMA, FLAT_LINE_SCHEMA, MESSAGE_SCHEMA, TOPIC_SCHEMA

TABLES = {
    "topic_messages": MESSAGE_SCHEMA,
    "topics": TOPIC_SCHEMA,
    "group_offsets": COMMIT_SCHEMA,
    "flat_files": FLAT_LINE_SCHEMA,
    "archive_rows": ARCHIVE_ROW_SCHEMA,
}


def job_list():
    return sorted(jobs().items())


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_every_job_is_listed():
    assert len(job_list()) >= 45


@pytest.mark.parametrize("name, job", job_list(), ids=[n for n, _ in job_list()])
def test_job_runs_on_empty_tables(spark, empty_tables, name, job):
    rows = job(spark, empty_tables).collect()
    if name not in ("archive_reconcile",):
        assert rows == []


def test_lag_report_schema_is_stable(spark, empty_tables, odd):
    from daybook.plans.stream_queries import stream_lag_monitor

    assert stream_lag_monitor(spark, empty_tables).schema == stream_lag_monitor(spark, odd).schema
