import os

from daybook.plans.__main__ import jobs, main


def test_lists_jobs(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "consumer_lag: " in out and "archive_stream: " in out
    assert len(jobs()) >= 45


def test_runs_a_job_into_a_new_folder(spark, odd, tmp_path):
    out = str(tmp_path / "lag")
    main(["consumer_lag", "--tables", odd, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns[:3] == ["group_id", "topic", "msg_partition"]
    assert written.count() == jobs()["consumer_lag"](spark, odd).count() > 0
    assert os.path.isdir(out)
