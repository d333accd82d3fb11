"""Every job that reference SQL can state is compared with it at the 0.01 scale."""

import pytest

from starforge.plans import jobs
from starforge.plans.reference_sql import reference_queries

from comparing import assert_same_rows, duck

QUERIES = sorted(reference_queries())


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    expected = con.execute(reference_queries()[name])
    cols = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same_rows(df.collect(), expected_rows, name)


# Jobs whose results depend most on NULLs, repeats and re-keyed rows, checked on the odd tables too.
ODD_QUERIES = ["dim_date", "fact_sales", "initial_load", "source_cleanse", "merge_duplicates", "staged_customer",
               "verify_orphans", "audit_redundant_rows", "source_audit_report", "nightly_warehouse_build"]


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    expected = duck(odd).execute(reference_queries()[name]).fetchall()
    assert_same_rows(df.collect(), expected, name)
