"""Every job with reference SQL must return the same rows as DuckDB over the same tables."""

import os

import pytest

from procura import jobs
from procura.oracle import oracle_queries
from procura.testing import diff, duckdb_over, rows_of_spark, rows_of_sql

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} not present")
    df = getattr(jobs, name)(spark, data_dir)
    con = duckdb_over(data_dir)
    problems = diff(rows_of_spark(df), rows_of_sql(con, oracle_queries()[name], df.columns))
    assert not problems, "\n".join(problems)
