"""Test every job that can be expressed in plain SQL against its reference query in DuckDB."""

import pytest

from tests.helpers import assert_same_table, run_sql
from tillwright import crosscheck, jobs
from tillwright.session import run_concurrently

STATEMENTS = crosscheck.load_statements()
JOBS = jobs.discover_jobs()


def run_job_on_sources(spark, name, sources):
    return run_concurrently(
        spark, lambda source: JOBS[name](spark, source).toArrow(), sources
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(
    spark, small_shop, hostile_shop, extreme_shop, empty_shop, name
):
    results = run_job_on_sources(
        spark, name, [small_shop, hostile_shop, extreme_shop, empty_shop]
    )
    for source, result in results.items():
        assert_same_table(result, run_sql(source, STATEMENTS[name]))


@pytest.mark.parametrize("name", sorted(JOBS.keys() - STATEMENTS.keys()))
def test_job_without_sql_handles_edge_cases(
    spark, hostile_shop, extreme_shop, empty_shop, name
):
    results = run_job_on_sources(spark, name, [hostile_shop, extreme_shop, empty_shop])
    assert results[hostile_shop].num_rows > 0
    assert (
        len({(*table.schema.names, *table.schema.types) for table in results.values()})
        == 1
    )
