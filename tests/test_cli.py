"""The command-line runner."""

import os

from wardline.__main__ import job_names, main


def test_lists_and_runs_a_job(spark, sf_tiny, scratch, capsys):
    assert "unit_mean_wait" in job_names() and "stream_audit" in job_names()
    assert main(["--list"]) == 0
    out = os.path.join(scratch, "out")
    assert main(["unit_mean_wait", sf_tiny, out]) == 0
    assert spark.read.parquet(out).count() == 48
    assert main(["no_such_job", sf_tiny, out]) == 2
