"""Every job with reference SQL returns the same bag of rows as that SQL.

The SQL states each job's result independently, over the raw tables, and runs
in DuckDB; the job runs on Spark. Both run on the regular tables and on the
small tables seeded with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import data_dir
from helpers import bag, diff_summary, duck_bag
from repairlens import jobs
from repairlens.plans.reference_sql import reference_queries

BATCH_JOBS = sorted(name for name in reference_queries() if hasattr(jobs, name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql(spark, name, folder):
    root = data_dir() / folder
    df = getattr(jobs, name)(spark, str(root))
    cols, expected = duck_bag(reference_queries()[name], root)
    assert df.columns == cols
    got = bag(df.collect())
    assert got == expected, diff_summary(got, expected)
