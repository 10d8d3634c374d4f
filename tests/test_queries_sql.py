"""Every packaged job against the DuckDB statement of what it returns.

Runs on the smallest sample and on the odd sample (NULLs, blank texts,
repeated rows, repeated keys), so the edge rules are exercised every time.
"""

from __future__ import annotations

import pytest

import compare
from starmart.plans import jobs
from starmart.plans.reference_sql import reference_sql

STATEMENTS = reference_sql()
JOB_NAMES = sorted(n for n in STATEMENTS if hasattr(jobs, n))


def test_every_statement_has_a_job_or_is_a_helper():
    helpers = {n for n in STATEMENTS if not hasattr(jobs, n)}
    assert helpers == {"exact_distinct_users_by_month", "exact_amount_quantile_ranks_by_brand"}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_statement(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, source)
    problem = compare.diff(compare.spark_rows(result), compare.duckdb_rows(source, STATEMENTS[name]))
    assert problem == "", f"{name} on {folder}: {problem}"
