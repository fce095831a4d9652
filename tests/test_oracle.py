"""Record-table jobs agree with their reference SQL on the stored tables."""

import os

import pytest

from bidsight.plans import record_jobs, record_sql
from tests.oracle import duck_rows, mismatches

JOBS = {
    "extract_bid_ids": record_jobs.extract_bid_ids_job,
    "digits_to_int": record_jobs.digits_to_int_job,
    "clean_int": record_jobs.clean_int_job,
    "clean_amount": record_jobs.clean_amount_job,
    "clean_bool": record_jobs.clean_bool_job,
    "clean_text": record_jobs.clean_text_job,
    "split_items": record_jobs.split_items_job,
    "filter_awarded": record_jobs.filter_awarded_job,
    "dedup_listings": record_jobs.dedup_listings_job,
    "dedup_evaluations": record_jobs.dedup_evaluations_job,
    "flag_anomalies": record_jobs.flag_anomalies_job,
    "bid_pricing": record_jobs.bid_pricing_job,
    "validate_vendor_profiles": record_jobs.validate_vendor_profiles_job,
    "anomaly_report": record_jobs.anomaly_report_job,
    "top_vendors_by_participation": record_jobs.top_vendors_by_participation_job,
    "top_winning_vendors": record_jobs.top_winning_vendors_job,
    "vendor_win_rates": record_jobs.vendor_win_rates_job,
    "vendors_with_anomaly_flags": record_jobs.vendors_with_anomaly_flags_job,
    "competition_intensity": record_jobs.competition_intensity_job,
    "pricing_intelligence": record_jobs.pricing_intelligence_job,
    "average_awarded_value": record_jobs.average_awarded_value_job,
    "top_ministries_by_bid_count": record_jobs.top_ministries_by_bid_count_job,
    "top_departments_by_bid_count": record_jobs.top_departments_by_bid_count_job,
    "top_categories_by_bid_count": record_jobs.top_categories_by_bid_count_job,
    "top_categories_by_total_quantity": record_jobs.top_categories_by_total_quantity_job,
    "ministry_concentration": record_jobs.ministry_concentration_job,
    "summary_statistics": record_jobs.summary_statistics_job,
    "listings_without_results": record_jobs.listings_without_results_job,
    "validate_results": record_jobs.validate_results_job,
    "vendor_scorecard": record_jobs.vendor_scorecard_job,
}

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{root} is missing")
    df = JOBS[name](spark, root)
    got = [r.asDict(recursive=True) for r in df.collect()]
    expected = duck_rows(root, record_sql.QUERIES_SQL[name])
    bad = mismatches(got, expected, df.columns)
    assert not bad, bad[:5]
