"""Audit reports over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidsight.operators import normalize, oversight, reports
from bidsight.sources.tables import read_table


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_input(normalize.normalize_listings(read_table(spark, root, "listing_records")))


def _evaluations(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_input(normalize.normalize_evaluations(read_table(spark, root, "evaluation_records")))


def price_outlier_quotes_job(spark: SparkSession, root: str) -> DataFrame:
    rows = normalize.clean_evaluations(read_table(spark, root, "evaluation_records"))
    return oversight.price_outlier_quotes(rows, _listings(spark, root))


def ministry_vendor_capture_job(spark: SparkSession, root: str) -> DataFrame:
    return oversight.ministry_vendor_capture(_evaluations(spark, root), _listings(spark, root))


def award_month_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return oversight.award_month_trend(_evaluations(spark, root), _listings(spark, root))


def unqualified_awards_job(spark: SparkSession, root: str) -> DataFrame:
    return oversight.unqualified_awards(_evaluations(spark, root), _listings(spark, root))


def repeat_rivals_job(spark: SparkSession, root: str) -> DataFrame:
    return oversight.repeat_rivals(_evaluations(spark, root))


def refetched_page_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return oversight.refetched_page_changes(read_table(spark, root, "result_fetches"))
