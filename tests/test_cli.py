"""The command-line entry lists jobs and writes a job's result."""

import os

from tickloom.__main__ import available_jobs, main


def test_list_prints_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in available_jobs():
        assert name in out


def test_runs_a_job_into_an_output_folder(spark, sf0001, tmp_dir):
    out = os.path.join(tmp_dir, "series")
    assert main(["front_month_series", sf0001, out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.count() > 0 and back.columns[:3] == ["run_date", "datetime", "commodity_id"]
