"""Declared schemas of the raw, stored and cleaned tables.

Raw scalars are read as text so that dirty values reach the cleaners; the
cleaned tables have fixed column orders.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TENDER_PAGES = _schema(
    ("page_id", L),
    ("url", S),
    ("page_kind", S),
    ("html", S),
    ("fetched_at", TS),
    ("batch_no", I),
    ("_seq", L),
)

RESULT_FETCHES = _schema(
    ("page_id", L),
    ("url", S),
    ("html", S),
    ("fetched_at", TS),
    ("_seq", L),
)

TECHNICAL_SELLER = _schema(
    ("s_no", I),
    ("seller_name", S),
    ("participated_on", S),
    ("mse_mii_status", S),
    ("status", S),
)

FINANCIAL_SELLER = _schema(
    ("s_no", I),
    ("seller_name", S),
    ("offered_item", S),
    ("total_price", D),
    ("rank", S),
)

LISTING_RECORDS = _schema(
    ("_seq", L),
    ("source_file", S),
    ("bid_id", S),
    ("bid_number", S),
    ("item_category", S),
    ("department", S),
    ("buyer_name", S),
    ("quantity", S),
    ("bid_value", S),
    ("start_date", S),
    ("end_date", S),
    ("bid_status", S),
    ("bid_link", S),
    ("items", T.ArrayType(S)),
)

RESULT_RECORDS = _schema(
    ("_seq", L),
    ("source_file", S),
    ("bid_id", S),
    ("bid_number", S),
    ("bid_status", S),
    ("bid_validity", S),
    ("start_date", S),
    ("end_date", S),
    ("opening_date", S),
    ("contract_duration", S),
    ("ministry", S),
    ("department", S),
    ("organisation", S),
    ("office", S),
    ("technical_sellers", T.ArrayType(TECHNICAL_SELLER)),
    ("financial_sellers", T.ArrayType(FINANCIAL_SELLER)),
    ("winner_name", S),
    ("awarded_value", S),
)

EVALUATION_RECORDS = _schema(
    ("_seq", L),
    ("source_file", S),
    ("source_page", L),
    ("row_no", I),
    ("bid_id", S),
    ("vendor_name", S),
    ("vendor_rank", S),
    ("quoted_price", S),
    ("technically_qualified", S),
    ("financially_qualified", S),
    ("bid_status", S),
    ("remarks", S),
    ("evaluation_round", S),
)

VENDOR_PROFILES = _schema(
    ("vendor_id", S),
    ("vendor_name", S),
    ("contact_email", S),
)

CLEAN_LISTINGS = _schema(
    ("bid_id", S),
    ("bid_number", S),
    ("item_category", S),
    ("items_count", L),
    ("department", S),
    ("ministry", S),
    ("buyer_name", S),
    ("quantity", L),
    ("bid_value", D),
    ("bid_status", S),
    ("start_date", NTZ),
    ("end_date", NTZ),
    ("bid_link", S),
)

STORED_LISTINGS = CLEAN_LISTINGS

CRAWL_CHECKPOINTS = _schema(
    ("run_id", L),
    ("saved_at", TS),
    ("last_completed_page", L),
    ("completed_bid_ids", T.ArrayType(S)),
)

CLEAN_RESULTS = _schema(
    ("bid_id", S),
    ("bid_number", S),
    ("bid_status", S),
    ("bid_validity", S),
    ("start_date", NTZ),
    ("end_date", NTZ),
    ("opening_date", NTZ),
    ("contract_duration", S),
    ("ministry", S),
    ("department", S),
    ("organisation", S),
    ("office", S),
    ("winner_name", S),
    ("awarded_value", D),
    ("technical_sellers_count", L),
    ("financial_sellers_count", L),
)

ANOMALY_FLAGS = [
    "anomaly_single_vendor",
    "anomaly_duplicate_price",
    "anomaly_missing_rank",
    "anomaly_abnormal_spread",
    "anomaly_low_participation",
]

CLEAN_EVALUATIONS = _schema(
    ("bid_id", S),
    ("vendor_name", S),
    ("vendor_rank", S),
    ("quoted_price", D),
    ("technically_qualified", B),
    ("financially_qualified", B),
    ("bid_status", S),
    ("remarks", S),
    ("evaluation_round", S),
    ("awarded_flag", B),
    ("l1_price", D),
    ("l1_vs_vendor_diff", D),
    ("l1_vs_vendor_pct", D),
    ("avg_quote", D),
    ("price_spread_pct", D),
    *[(flag, B) for flag in ANOMALY_FLAGS],
)

# Dataset names used in quality reports, keyed by the cleaned table.
DATASET_LISTINGS = "bid_listings"
DATASET_RESULTS = "bid_results"
DATASET_EVALUATIONS = "vendor_evaluations"

RAW_SCHEMAS = {
    "tender_pages": TENDER_PAGES,
    "result_fetches": RESULT_FETCHES,
    "listing_records": LISTING_RECORDS,
    "result_records": RESULT_RECORDS,
    "evaluation_records": EVALUATION_RECORDS,
    "vendor_profiles": VENDOR_PROFILES,
    "stored_listings": STORED_LISTINGS,
    "crawl_checkpoints": CRAWL_CHECKPOINTS,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
