"""Plan shape: filters and columns reach the scan, no Python UDFs and no pairwise joins."""

import re

import pytest

from starforge.plans import jobs

JOBS = ["spending_by_region", "top_tracks", "olap_query", "star_view", "pivot_cube", "artist_sales",
        "verify_orphans", "audit_foreign_keys", "extract_sales", "source_audit_report"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_or_cartesian(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} uses {bad}"


def test_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.verify_ranges(spark, sf001)
    inv_scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
                if "invoice.parquet" in line]
    assert inv_scan and all("billing_city" not in line for line in inv_scan)


@pytest.mark.parametrize("name", ["top_tracks", "album_sales", "artist_sales", "olap_slice", "olap_dice",
                                  "olap_drill_down", "olap_roll_up", "sales_in_quarter"])
def test_reports_on_one_year_read_only_its_files(spark, sf001, name):
    text = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "fact_sales" in line]
    # The slice also looks through all years for one sale of its genre.
    summed = [line for line in scans if "total_amount" in line] if name == "olap_slice" else scans
    assert summed
    for line in summed:
        assert re.search(r"PartitionFilters: \[[^\]]*sale_year#\d+ (=|>=) 2023", line), line
