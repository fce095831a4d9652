"""Laws of the record-table jobs on the stored tables."""

import os

import pytest
from pyspark.sql import functions as F

from bidsight.plans import record_jobs

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def test_quality_counts_add_up(spark, root):
    for r in record_jobs.quality_report_job(spark, root).collect():
        assert r["input_count"] == r["output_count"] + r["duplicates_removed"] + r["malformed_rows"]


def test_dedup_counts_cover_the_input(spark, root):
    listings = record_jobs.dedup_listings_job(spark, root)
    total = listings.agg(F.sum("duplicates_removed") + F.count(F.lit(1))).collect()[0][0]
    assert total == spark.read.parquet(os.path.join(root, "listing_records.parquet")).count()
    evaluations = record_jobs.dedup_evaluations_job(spark, root)
    total = evaluations.agg(F.sum("duplicates_removed") + F.count(F.lit(1))).collect()[0][0]
    assert total == spark.read.parquet(os.path.join(root, "evaluation_records.parquet")).count()


def test_normalized_keys_are_unique(spark, root):
    listings = record_jobs.normalize_listings_job(spark, root)
    assert listings.count() == listings.select("bid_id").distinct().count()
    evaluations = record_jobs.normalize_evaluations_job(spark, root)
    assert evaluations.count() == evaluations.select("bid_id", "vendor_name").distinct().count()


def test_rejects_and_accepted_partition_the_input(spark, root):
    rejects = record_jobs.split_rejects_job(spark, root)
    per_dataset = {r["dataset"]: r["count"] for r in rejects.groupBy("dataset").count().collect()}
    valid = record_jobs.validate_listings_job(spark, root).where("is_valid").select("_seq")
    raw = spark.read.parquet(os.path.join(root, "listing_records.parquet"))
    accepted = raw.join(valid, "_seq", "left_semi").where(F.col("bid_id").rlike("GEM/[0-9]{4}/[A-Z]/[0-9]+"))
    assert accepted.count() + per_dataset.get("bid_listings", 0) == raw.count()


def test_scorecard_sums_match_summary(spark, root):
    card = record_jobs.vendor_scorecard_job(spark, root).agg(F.sum("evaluation_rows"), F.sum("wins")).collect()[0]
    evaluations = record_jobs.report_inputs(spark, root)[2].where(F.col("vendor_name").isNotNull())
    assert card[0] == evaluations.count()
    assert card[1] == evaluations.where("awarded_flag").count()
