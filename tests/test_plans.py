"""Plan checks: analytics stay in the JVM, no unpartitioned windows, scans are pruned."""

import os

import pytest

from bidsight.plans import record_jobs, page_jobs

REPORT_JOBS = [
    record_jobs.anomaly_report_job,
    record_jobs.normalize_evaluations_job,
    record_jobs.vendor_scorecard_job,
    record_jobs.bid_risk_table_job,
    record_jobs.report_long_job,
    record_jobs.integrity_report_job,
    record_jobs.validate_listings_job,
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda j: j.__name__)
def test_analytics_have_no_python_and_no_windows(spark, data_root, job):
    plan = executed_plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan
    assert "Window" not in plan


def test_report_scan_reads_only_needed_columns(spark, data_root):
    df = record_jobs.top_departments_by_bid_count_job(spark, os.path.join(data_root, "sf0.001"))
    scans = [line for line in executed_plan(df).splitlines() if "FileScan" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "item_category" not in schema and "buyer_name" not in schema and "bid_link" not in schema


def test_page_parser_is_the_only_python(spark, data_root):
    plan = executed_plan(page_jobs.evaluate_bids_job(spark, os.path.join(data_root, "sf0.001")))
    assert "MapInPandas" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_evaluations_are_cleaned_once(spark, data_root):
    plan = executed_plan(record_jobs.normalize_evaluations_job(spark, os.path.join(data_root, "sf0.001")))
    assert "FileScan" in plan and "evaluation_records" not in plan and "Normalizer" not in plan
