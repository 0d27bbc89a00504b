"""Every job with a SQL statement of its result returns exactly the SQL's rows."""

import os

import pytest

from compare import compare
from vitae.plans import jobs
from vitae.plans.oracles import oracle_queries

STATEMENTS = sorted(oracle_queries().items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", STATEMENTS, ids=[n for n, _ in STATEMENTS])
def test_job_matches_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    ok, spark_only, sql_only, columns = compare(getattr(jobs, f"{name}_job")(spark, data_dir), data_dir, sql)
    assert columns is None, columns
    assert ok, (spark_only, sql_only)
