"""The job catalogue: every job is documented and every SQL statement belongs to a job."""

import inspect

from tickloom import jobs
from tickloom.__main__ import available_jobs
from tickloom.oracle import STATEMENTS

# Statements for loads whose runner needs more than (spark, folder): the restart
# drill is checked against the same statement as the range load it repeats.
DRILLS = {"resume_after_stop"}


def test_every_job_is_documented_and_takes_spark_and_a_folder():
    found = available_jobs()
    assert len(found) >= 50
    for name, fn in found.items():
        assert (fn.__doc__ or "").strip(), name
        assert list(inspect.signature(fn).parameters) == ["spark", "base_dir"], name


def test_every_statement_belongs_to_a_job():
    names = set(available_jobs())
    assert set(STATEMENTS) - DRILLS <= names
    assert hasattr(jobs, "range_backfill")
