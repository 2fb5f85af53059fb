"""Every job with reference SQL returns exactly the rows that SQL states, run on an
independent engine over the same tables: the small table set and the odd one
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest
from comparing import duck, rows, same_rows, sql_rows

from registrar.jobs import JOBS, REFERENCE_SQL

NAMES = sorted(REFERENCE_SQL)


@pytest.fixture(scope="module")
def engines(small_dir, odd_dir):
    return {"small": (small_dir, duck(small_dir)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, engines, which, name):
    tables_dir, con = engines[which]
    got = rows(JOBS[name](spark, tables_dir))
    want = sql_rows(con, REFERENCE_SQL[name])
    assert len(got) == len(want)
    assert same_rows(got, want)
