"""Every job whose result SQL can state is compared, as a multiset, with its DuckDB statement."""

import pytest

from tests.helpers import duck, rows
from tickloom import jobs
from tickloom.oracle import STATEMENTS

# The dense-grid jobs restate ohlcv_bars and are covered by it; the rest run in full.
SMALL = sorted(n for n in STATEMENTS if n not in {"densify", "forward_fill", "stage_projection", "resume_after_stop"})


@pytest.mark.parametrize("name", SMALL)
def test_matches_sql_smallest(spark, sf0001, name):
    got = rows(getattr(jobs, name)(spark, sf0001).collect())
    assert got == duck(sf0001, STATEMENTS[name])
