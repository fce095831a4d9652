"""Jobs over the raw record tables of a data folder.

Every function takes a ``SparkSession`` and the folder holding the tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame: cleaner outputs,
the normalized tables, per-tender analytics, validation, quality checks and
the report sections. Nothing is collected to the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsight.functions.dates import empty_date
from bidsight.functions import (
    clean_amount,
    clean_bool,
    clean_datetime,
    clean_int,
    clean_text,
    digits_to_int,
    extract_bid_id,
    items_count,
    split_department,
    split_items,
)
from bidsight.operators import bids, market, normalize, quality, reports, validate
from bidsight.schemas import DATASET_EVALUATIONS, DATASET_LISTINGS, DATASET_RESULTS
from bidsight.operators.incremental import stage
from bidsight.plans import incremental_jobs, pipelines
from bidsight.schemas import CLEAN_LISTINGS
from bidsight.session import work_dir
from bidsight.sources.files import read_clean_csv, write_csv
from bidsight.sources.tables import read_table, table_path

def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_records")


def _results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "result_records")


def _evaluations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "evaluation_records")


# Column cleaners applied to a whole table -------------------------------------------------


def clean_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Vendor names of the evaluation rows, raw and cleaned."""
    return _evaluations(spark, root).select(
        "_seq", F.col("vendor_name").alias("raw"), clean_text("vendor_name").alias("cleaned")
    )


def clean_datetime_job(spark: SparkSession, root: str) -> DataFrame:
    """Listing start and end dates parsed, with a warning flag for unreadable text."""
    entries = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw")) for f in ["start_date", "end_date"]]
    )
    rows = _listings(spark, root).select("_seq", F.inline(entries))
    parsed = rows.withColumn("parsed", clean_datetime("raw"))
    return parsed.withColumn("warned", ~empty_date("raw") & F.col("parsed").isNull())


def clean_amount_job(spark: SparkSession, root: str) -> DataFrame:
    """Quoted prices of the evaluation rows as rounded INR amounts."""
    return _evaluations(spark, root).select(
        "_seq", F.col("quoted_price").alias("raw"), clean_amount("quoted_price").alias("amount")
    )


def clean_int_job(spark: SparkSession, root: str) -> DataFrame:
    """Listing quantities as whole numbers."""
    return _listings(spark, root).select(
        "_seq", F.col("quantity").alias("raw"), clean_int("quantity").alias("quantity")
    )


def clean_bool_job(spark: SparkSession, root: str) -> DataFrame:
    """Both qualification flags of the evaluation rows as booleans."""
    entries = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f).alias("raw"), clean_bool(f).alias("flag"))
            for f in ["technically_qualified", "financially_qualified"]
        ]
    )
    return _evaluations(spark, root).select("_seq", F.inline(entries))


def split_department_job(spark: SparkSession, root: str) -> DataFrame:
    """Ministry, department and buyer unit of every raw listing."""
    ministry, department, buyer = split_department("department")
    return _listings(spark, root).select(
        "_seq", ministry.alias("ministry"), department.alias("department"), buyer.alias("buyer")
    )


def split_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Item list of every raw listing and the size of its stored list."""
    return _listings(spark, root).select(
        "_seq",
        split_items("item_category").alias("items"),
        items_count("items").alias("items_count"),
    )


def digits_to_int_job(spark: SparkSession, root: str) -> DataFrame:
    """Quantities read digit by digit, as a listing card is read."""
    return _listings(spark, root).select(
        "_seq", F.col("quantity").alias("raw"), digits_to_int("quantity").alias("quantity")
    )


def extract_bid_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Canonical tender numbers recovered from noisy result ids."""
    return _results(spark, root).select(
        "_seq", F.col("bid_id").alias("raw"), extract_bid_id("bid_id").alias("bid_id")
    )


def normalization_warnings_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw dates the cleaners could not parse."""
    return quality.normalization_warnings(_listings(spark, root), _results(spark, root))


def filter_awarded_job(spark: SparkSession, root: str, statuses: list[str] | None = None) -> DataFrame:
    """Raw listings whose cleaned status is an awarded status."""
    return normalize.filter_awarded(_listings(spark, root), statuses)


# Per-tender analytics ---------------------------------------------------------------------


def flag_awarded_job(spark: SparkSession, root: str) -> DataFrame:
    return bids.flag_awarded(normalize.clean_evaluations(_evaluations(spark, root)))


def _cleaned_evaluations(spark: SparkSession, root: str, job: str) -> DataFrame:
    """Cleaned seller rows, stored so that each is cleaned once however often it is read."""
    return _staged(spark, normalize.clean_evaluations(_evaluations(spark, root)), job)


def bid_pricing_job(spark: SparkSession, root: str) -> DataFrame:
    return bids.bid_pricing(_cleaned_evaluations(spark, root, "bid_pricing"))


def l1_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return bids.l1_gaps(normalize.clean_evaluations(_evaluations(spark, root)))


def flag_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return bids.flag_anomalies(normalize.clean_evaluations(_evaluations(spark, root)))


# Normalized tables and deduplication ------------------------------------------------------


def normalize_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_listings(_listings(spark, root))


def normalize_results_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_results(_results(spark, root))


def normalize_evaluations_job(spark: SparkSession, root: str) -> DataFrame:
    analysed = normalize.with_analytics(_cleaned_evaluations(spark, root, "normalize_evaluations"))
    return normalize.dedup_first(analysed, ["bid_id", "vendor_name"])


def dedup_listings_job(spark: SparkSession, root: str) -> DataFrame:
    keyed = _listings(spark, root).select(clean_text("bid_id").alias("bid_id"), "_seq")
    return normalize.dedup_counts(keyed, ["bid_id"])


def dedup_evaluations_job(spark: SparkSession, root: str) -> DataFrame:
    keyed = _evaluations(spark, root).select(
        clean_text("bid_id").alias("bid_id"), clean_text("vendor_name").alias("vendor_name"), "_seq"
    )
    return normalize.dedup_counts(keyed, ["bid_id", "vendor_name"])


# Validation -------------------------------------------------------------------------------


def validate_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return validate.validate_listings(_listings(spark, root))


def validate_results_job(spark: SparkSession, root: str) -> DataFrame:
    return validate.validate_results(_results(spark, root))


def validate_evaluations_job(spark: SparkSession, root: str) -> DataFrame:
    return validate.validate_evaluations(_evaluations(spark, root))


def validate_vendor_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return validate.validate_vendor_profiles(read_table(spark, root, "vendor_profiles"))


def split_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected records as stored tables in a fresh folder; returns the rejects."""
    raw = {
        DATASET_LISTINGS: _listings(spark, root),
        DATASET_RESULTS: _results(spark, root),
        DATASET_EVALUATIONS: _evaluations(spark, root),
    }
    return pipelines.split_records(raw, work_dir(spark, "split_rejects"))


# Quality checks ---------------------------------------------------------------------------


def _normalized(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        normalize.normalize_listings(_listings(spark, root)),
        normalize.normalize_results(_results(spark, root)),
        normalize.normalize_evaluations(_evaluations(spark, root)),
    )


def orphan_evaluations_job(spark: SparkSession, root: str) -> DataFrame:
    _, results, evaluations = _normalized(spark, root)
    keys = _staged(spark, evaluations.select("_seq", "bid_id", "vendor_name"), "orphan_evaluations")
    return quality.orphan_evaluations(keys, results)


def inconsistent_winners_job(spark: SparkSession, root: str) -> DataFrame:
    _, results, evaluations = _normalized(spark, root)
    return quality.inconsistent_winners(evaluations, results)


def listings_without_results_job(spark: SparkSession, root: str) -> DataFrame:
    listings, results, _ = _normalized(spark, root)
    return quality.listings_without_results(listings, results)


def missing_field_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_field_counts(
        {
            DATASET_LISTINGS: normalize.clean_listings(_listings(spark, root)),
            DATASET_RESULTS: normalize.clean_results(_results(spark, root)),
            DATASET_EVALUATIONS: normalize.evaluations_with_analytics(_evaluations(spark, root)),
        }
    )


def table_check_job(spark: SparkSession, root: str) -> DataFrame:
    listings, results, evaluations = _normalized(spark, root)
    return quality.table_check(
        {DATASET_LISTINGS: listings, DATASET_RESULTS: results, DATASET_EVALUATIONS: evaluations}
    )


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    raw_l, raw_r, raw_e = _listings(spark, root), _results(spark, root), _evaluations(spark, root)
    return quality.quality_report(
        {
            DATASET_LISTINGS: (raw_l, normalize.normalize_listings(raw_l)),
            DATASET_RESULTS: (raw_r, normalize.normalize_results(raw_r)),
            DATASET_EVALUATIONS: (raw_e, normalize.normalize_evaluations(raw_e)),
        }
    )


def integrity_report_job(spark: SparkSession, root: str) -> DataFrame:
    listings, results, evaluations = _normalized(spark, root)
    return quality.integrity_report(
        listings, _staged(spark, results, "integrity_report"), _staged(spark, evaluations, "integrity_report")
    )


# Reports ----------------------------------------------------------------------------------


def report_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned listings, results and evaluations as the reports read them."""
    listings, results, evaluations = _normalized(spark, root)
    return (
        reports.report_input(listings),
        reports.report_input(results),
        reports.report_input(evaluations),
    )


def summary_statistics_job(spark: SparkSession, root: str) -> DataFrame:
    listings, results, evaluations = report_inputs(spark, root)
    return reports.summary_statistics(listings, results, evaluations)


def _report_evaluations(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_input(normalize.normalize_evaluations(_evaluations(spark, root)))


def _report_listings(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_input(normalize.normalize_listings(_listings(spark, root)))


def vendor_win_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.vendor_win_rates(_report_evaluations(spark, root))


def average_awarded_value_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.average_awarded_value(_report_evaluations(spark, root))


def competition_intensity_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.competition_intensity(_report_evaluations(spark, root))


def ministry_concentration_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.ministry_concentration(_report_listings(spark, root))


def pricing_intelligence_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.pricing_intelligence(_report_evaluations(spark, root))


def anomaly_report_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.anomaly_report(_report_evaluations(spark, root))


def top_vendors_by_participation_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_vendors_by_participation(_report_evaluations(spark, root))


def top_winning_vendors_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_winning_vendors(_report_evaluations(spark, root))


def vendors_with_anomaly_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.vendors_with_anomaly_flags(_report_evaluations(spark, root))


def top_ministries_by_bid_count_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_ministries_by_bid_count(_report_listings(spark, root))


def top_departments_by_bid_count_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_departments_by_bid_count(_report_listings(spark, root))


def top_categories_by_bid_count_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_categories_by_bid_count(_report_listings(spark, root))


def top_categories_by_total_quantity_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_categories_by_total_quantity(_report_listings(spark, root))


def _staged(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as a table under the checkpoint folder and read back.

    Jobs with many sections read the same cleaned input in every section. The
    text cleaner's JVM normalization call is marked nondeterministic, so
    Spark would not share that work between sections; a written table makes
    every section read the stored rows instead of recleaning them.
    """
    return stage(df, work_dir(spark, job))


def report_long_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_long(
        _staged(spark, _report_listings(spark, root), "report_long"),
        _staged(spark, _report_evaluations(spark, root), "report_long"),
    )


def executive_findings_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.executive_findings(
        _staged(spark, _report_listings(spark, root), "executive_findings"),
        _staged(spark, _report_evaluations(spark, root), "executive_findings"),
    )


def vendor_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.vendor_scorecard(_report_evaluations(spark, root))


def ministry_competition_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.ministry_competition(_report_listings(spark, root), _report_evaluations(spark, root))


def bid_risk_table_job(spark: SparkSession, root: str) -> DataFrame:
    listings, results, evaluations = _normalized(spark, root)
    results = _staged(spark, results, "bid_risk_table")
    evaluations = _staged(spark, evaluations, "bid_risk_table")
    mismatched = quality.inconsistent_winners(evaluations, results)
    return reports.bid_risk_table(
        reports.report_input(listings),
        reports.report_input(results),
        reports.report_input(evaluations),
        mismatched,
    )


def valid_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ``name`` and trimmed ``id`` of the valid rows of the vendor master."""
    checked = validate.validate_vendor_profiles(read_table(spark, root, "vendor_profiles")).where("is_valid")
    return checked.select(
        clean_text("vendor_name").alias("name"),
        F.regexp_replace("vendor_id", r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", "").alias("id"),
    )


def vendor_profile_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.vendor_profile_coverage(_report_evaluations(spark, root), valid_profiles(spark, root))


def item_price_benchmark_job(spark: SparkSession, root: str) -> DataFrame:
    return market.item_price_benchmark(_results(spark, root), _report_listings(spark, root))


def consolidated_vendors_job(spark: SparkSession, root: str) -> DataFrame:
    return market.consolidated_vendors(
        _staged(spark, _report_evaluations(spark, root), "consolidated_vendors"), valid_profiles(spark, root)
    )


def listing_history_job(spark: SparkSession, root: str) -> DataFrame:
    return market.listing_history(_listings(spark, root))


def approx_distinct_vendors_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_vendors(_report_evaluations(spark, root))


def approx_top_vendors_job(spark: SparkSession, root: str) -> DataFrame:
    names = _staged(spark, _report_evaluations(spark, root).select("vendor_name"), "approx_top_vendors")
    return reports.approx_top_vendors(names)


# Pipelines and incremental writes ---------------------------------------------------------


def _raw_paths(root: str) -> dict[str, str]:
    return {
        DATASET_LISTINGS: table_path(root, "listing_records"),
        DATASET_RESULTS: table_path(root, "result_records"),
        DATASET_EVALUATIONS: table_path(root, "evaluation_records"),
    }


def normalize_all_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw record tables to cleaned exports and the quality report, in a fresh folder."""
    return pipelines.normalize_all(spark, _raw_paths(root), work_dir(spark, "normalize_all"))


def run_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Normalize into a fresh folder, then build every report from its CSV exports."""
    out = work_dir(spark, "run_reports")
    pipelines.normalize_all(spark, _raw_paths(root), out)
    return pipelines.run_reports(spark, os.path.join(out, "cleaned"), os.path.join(out, "reports"))


def append_new_evaluations_job(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation files applied in file order to an empty target."""
    target = os.path.join(work_dir(spark, "append_new_evaluations"), "vendor_evaluations")
    return incremental_jobs.append_evaluation_files(spark, _evaluations(spark, root), target)


def read_clean_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned listings exported as CSV (header, byte-order mark) and read back."""
    path = os.path.join(work_dir(spark, "read_clean_csv"), "cleaned_bid_listings_csv")
    write_csv(normalize.normalize_listings(_listings(spark, root)).drop("_seq"), path)
    return read_clean_csv(spark, path, CLEAN_LISTINGS)
