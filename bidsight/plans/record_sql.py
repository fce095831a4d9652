"""Reference SQL (DuckDB dialect) for record-table jobs of :mod:`record_jobs`.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same name returns; the tests compare the
Spark jobs with them. DuckDB has no NFKC function, so the text cleaner here
folds the full-width forms, the ideographic space and the no-break space
(the compatibility characters that occur in portal text) explicitly.
"""

from __future__ import annotations

# Full-width ASCII (U+FF01..U+FF5E) and the two compatibility spaces, with
# their NFKC images.
_FOLD_FROM = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "\u3000\u00a0"
_FOLD_TO = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)) + "  "

# Unicode white space as Python's str.isspace sees it.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# A plain decimal number, as the amount and quantity cleaners accept it.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def strip_sql(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def clean_text_sql(e: str) -> str:
    folded = f"translate({e}, {_lit(_FOLD_FROM)}, {_lit(_FOLD_TO)})"
    spaced = f"regexp_replace({folded}, '[ \\t]+', ' ', 'g')"
    first = strip_sql(f"split_part({strip_sql(spaced)}, chr(10), 1)")
    return f"(CASE WHEN {first} IN ('', 'N/A', 'null', 'None', 'na', 'NA') THEN NULL ELSE {first} END)"


def clean_amount_sql(e: str) -> str:
    removed = f"replace(replace(regexp_replace({e}, '[₹`$£€,]|{_WS}', '', 'g'), 'Rs.', ''), 'INR', '')"
    value = f"(CASE WHEN regexp_matches({removed}, '{_NUMBER}') THEN try_cast({removed} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({value}) THEN round({value}, 2) END)"


def clean_bool_sql(e: str) -> str:
    t = f"lower({strip_sql(e)})"
    return (
        f"(CASE WHEN {t} IN ('true', 'yes', '1', 'qualified') THEN true "
        f"WHEN {t} IN ('false', 'no', '0', 'disqualified', 'n/a', '') THEN false END)"
    )


EXTRACT_BID_IDS_SQL = """
SELECT _seq, bid_id AS raw,
       nullif(regexp_extract(bid_id, 'GEM/[0-9]{4}/[A-Z]/[0-9]+'), '') AS bid_id
FROM result_records
"""

DIGITS_TO_INT_SQL = """
SELECT _seq, quantity AS raw,
       CASE WHEN regexp_replace(coalesce(quantity, ''), '[^0-9]', '', 'g') = '' THEN 0
            ELSE try_cast(regexp_replace(quantity, '[^0-9]', '', 'g') AS BIGINT) END AS quantity
FROM listing_records
"""

def clean_int_sql(e: str) -> str:
    q = strip_sql(f"replace({e}, ',', '')")
    return (
        f"(CASE WHEN regexp_matches({q}, '^[+-]?[0-9]+$') THEN try_cast({q} AS BIGINT) "
        f"WHEN regexp_matches({q}, '{_NUMBER}') AND isfinite(try_cast({q} AS DOUBLE)) "
        f"AND abs(try_cast({q} AS DOUBLE)) < 9.223372036854775807e18 "
        f"THEN try_cast(trunc(try_cast({q} AS DOUBLE)) AS BIGINT) END)"
    )


CLEAN_INT_SQL = f"""
SELECT _seq, quantity AS raw, {clean_int_sql('quantity')} AS quantity
FROM listing_records
"""

CLEAN_AMOUNT_SQL = f"""
SELECT _seq, quoted_price AS raw, {clean_amount_sql('quoted_price')} AS amount
FROM evaluation_records
"""

CLEAN_BOOL_SQL = f"""
SELECT _seq, 'technically_qualified' AS field, technically_qualified AS raw,
       {clean_bool_sql('technically_qualified')} AS flag
FROM evaluation_records
UNION ALL
SELECT _seq, 'financially_qualified', financially_qualified, {clean_bool_sql('financially_qualified')}
FROM evaluation_records
"""

CLEAN_TEXT_SQL = f"""
SELECT _seq, vendor_name AS raw, {clean_text_sql('vendor_name')} AS cleaned
FROM evaluation_records
"""

SPLIT_ITEMS_SQL = f"""
SELECT _seq,
       list_filter(list_transform(string_split(item_category, ','), lambda x: {strip_sql('x')}),
                   lambda x: x <> '') AS items,
       coalesce(len(items), 0)::BIGINT AS items_count
FROM listing_records
"""

FILTER_AWARDED_SQL = f"""
SELECT _seq, {clean_text_sql('bid_id')} AS bid_id, {clean_text_sql('bid_status')} AS bid_status
FROM listing_records
WHERE {clean_text_sql('bid_status')} IN ('Bid Award')
"""

DEDUP_LISTINGS_SQL = f"""
SELECT bid_id, min(_seq) AS kept_seq, count(*) - 1 AS duplicates_removed
FROM (SELECT {clean_text_sql('bid_id')} AS bid_id, _seq FROM listing_records)
GROUP BY bid_id
"""

DEDUP_EVALUATIONS_SQL = f"""
SELECT bid_id, vendor_name, min(_seq) AS kept_seq, count(*) - 1 AS duplicates_removed
FROM (SELECT {clean_text_sql('bid_id')} AS bid_id, {clean_text_sql('vendor_name')} AS vendor_name, _seq
      FROM evaluation_records)
GROUP BY bid_id, vendor_name
"""

_CLEAN_EVALUATIONS = f"""
SELECT _seq, source_page, row_no,
       {clean_text_sql('bid_id')} AS bid_id,
       {clean_text_sql('vendor_name')} AS vendor_name,
       {clean_text_sql('vendor_rank')} AS vendor_rank,
       {clean_amount_sql('quoted_price')} AS quoted_price,
       {clean_bool_sql('financially_qualified')} AS financially_qualified,
       {clean_text_sql('evaluation_round')} AS evaluation_round
FROM evaluation_records
"""

_PAGE_STATS = f"""
WITH e AS ({_CLEAN_EVALUATIONS}),
p AS (SELECT *, CASE WHEN financially_qualified AND quoted_price > 0 THEN quoted_price END AS price FROM e)
SELECT source_page,
       min(price) AS l1, max(price) AS pmax, avg(price) AS mean, count(price) AS n,
       count(DISTINCT price) AS nd,
       bool_or(coalesce(vendor_rank = 'L1', false)) AS has_l1,
       arg_min_null(bid_id, _seq) AS bid_id
FROM p GROUP BY source_page
"""

FLAG_ANOMALIES_SQL = f"""
WITH s AS ({_PAGE_STATS})
SELECT source_page,
       n = 1 AS anomaly_single_vendor,
       n > 0 AND n < 3 AS anomaly_low_participation,
       nd < n AS anomaly_duplicate_price,
       n > 0 AND NOT has_l1 AS anomaly_missing_rank,
       coalesce(round((pmax - l1) / l1 * 100, 2) > 100, false) AS anomaly_abnormal_spread
FROM s
"""

BID_PRICING_SQL = f"""
WITH e AS ({_CLEAN_EVALUATIONS}),
p AS (SELECT source_page, quoted_price AS price FROM e WHERE financially_qualified AND quoted_price > 0),
ranked AS (SELECT source_page, price, row_number() OVER (PARTITION BY source_page ORDER BY price) AS k FROM p),
second AS (SELECT source_page, max(CASE WHEN k = 1 THEN price END) AS p1,
                  coalesce(max(CASE WHEN k = 2 THEN price END), max(CASE WHEN k = 1 THEN price END)) AS p2
           FROM ranked GROUP BY source_page),
s AS ({_PAGE_STATS})
SELECT s.source_page, s.bid_id,
       CASE WHEN n > 0 THEN round(l1, 2) ELSE 0.0 END AS l1_price,
       CASE WHEN n > 0 THEN round(p2, 2) ELSE 0.0 END AS l2_price,
       CASE WHEN n > 0 THEN round(p2 - l1, 2) ELSE 0.0 END AS l1_vs_l2_diff,
       CASE WHEN n > 0 THEN round((p2 - l1) / l1 * 100, 2) ELSE 0.0 END AS l1_vs_l2_pct,
       CASE WHEN n > 0 THEN round(mean, 2) ELSE 0.0 END AS avg_quote,
       CASE WHEN n > 0 THEN round((pmax - l1) / l1 * 100, 2) ELSE 0.0 END AS price_spread_pct,
       CASE WHEN n > 0 THEN round(pmax, 2) ELSE 0.0 END AS max_quote,
       CASE WHEN n > 0 THEN round(l1, 2) ELSE 0.0 END AS min_quote,
       n AS vendor_count
FROM s LEFT JOIN second USING (source_page)
"""

VALIDATE_VENDOR_PROFILES_SQL = f"""
WITH c AS (
  SELECT vendor_id, vendor_name, contact_email,
         list_filter([CASE WHEN vendor_id IS NULL OR {strip_sql('vendor_id')} = '' THEN 'missing_vendor_id' END,
                      CASE WHEN vendor_name IS NULL OR {strip_sql('vendor_name')} = '' THEN 'missing_vendor_name' END],
                     lambda x: x IS NOT NULL) AS errors
  FROM vendor_profiles)
SELECT vendor_id, vendor_name, contact_email, len(errors) = 0 AS is_valid, errors,
       CASE WHEN len(errors) = 0 AND contact_email IS NOT NULL AND contact_email <> ''
                 AND NOT regexp_matches(contact_email, '^[^@]+@[^@]+\\.[^@]')
            THEN ['bad_email'] ELSE [] END::VARCHAR[] AS warnings
FROM c
"""

_NA_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def _report_text(c: str) -> str:
    return f"CASE WHEN {c} IN ({_NA_TOKENS}) THEN NULL ELSE {c} END AS {c}"


# Cleaned evaluations with per-page analytics, first row per (tender, vendor),
# as the reports read them (missing-value tokens to null).
REPORT_EVALUATIONS = f"""
WITH e AS (
  SELECT _seq, source_page, row_no,
         {clean_text_sql('bid_id')} AS bid_id,
         {clean_text_sql('vendor_name')} AS vendor_name,
         {clean_text_sql('vendor_rank')} AS vendor_rank,
         {clean_amount_sql('quoted_price')} AS quoted_price,
         {clean_bool_sql('financially_qualified')} AS financially_qualified,
         {clean_text_sql('evaluation_round')} AS evaluation_round
  FROM evaluation_records),
f AS (SELECT *, coalesce(evaluation_round IN ('Both', 'Financial'), false) AS fin,
             CASE WHEN financially_qualified AND quoted_price > 0 THEN quoted_price END AS price FROM e),
s AS (
  SELECT source_page, min(price) AS l1, max(price) AS pmax, avg(price) AS mean, count(price) AS n,
         count(DISTINCT price) AS nd, bool_or(coalesce(vendor_rank = 'L1', false)) AS has_l1,
         arg_min_null(lower(vendor_name), (row_no, _seq)) FILTER (WHERE fin AND vendor_rank = 'L1') AS award
  FROM f GROUP BY source_page),
a AS (
  SELECT f.*,
         coalesce(f.fin AND lower(f.vendor_name) = s.award, false) AS awarded_flag,
         CASE WHEN n > 0 THEN round(l1, 2) ELSE 0.0 END AS l1_price,
         CASE WHEN n > 0 THEN round((pmax - l1) / l1 * 100, 2) ELSE 0.0 END AS price_spread_pct,
         CASE WHEN f.quoted_price > 0 AND n > 0 THEN round((f.quoted_price - l1) / l1 * 100, 2) ELSE 0.0 END
           AS l1_vs_vendor_pct,
         n = 1 AS anomaly_single_vendor,
         n > 0 AND n < 3 AS anomaly_low_participation,
         nd < n AS anomaly_duplicate_price,
         n > 0 AND NOT has_l1 AS anomaly_missing_rank,
         coalesce(round((pmax - l1) / l1 * 100, 2) > 100, false) AS anomaly_abnormal_spread
  FROM f JOIN s USING (source_page)),
d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bid_id, vendor_name ORDER BY _seq) AS k FROM a)
  WHERE k = 1)
SELECT _seq, {_report_text('bid_id')}, {_report_text('vendor_name')}, {_report_text('vendor_rank')},
       quoted_price, coalesce(financially_qualified, false) AS financially_qualified,
       awarded_flag, l1_price, price_spread_pct, l1_vs_vendor_pct,
       anomaly_single_vendor, anomaly_low_participation, anomaly_duplicate_price,
       anomaly_missing_rank, anomaly_abnormal_spread
FROM d
"""

ANOMALY_REPORT_SQL = f"""
WITH e AS ({REPORT_EVALUATIONS}),
b AS (
  SELECT bid_id, bool_or(anomaly_single_vendor) AS sv, bool_or(anomaly_abnormal_spread) AS ab,
         bool_or(anomaly_missing_rank) AS mr, bool_or(anomaly_duplicate_price) AS dp,
         bool_or(anomaly_low_participation) AS lp
  FROM e WHERE bid_id IS NOT NULL GROUP BY bid_id),
c AS (
  SELECT count(*) FILTER (WHERE sv) AS single_vendor_bids, count(*) FILTER (WHERE ab) AS abnormal_price_spreads,
         count(*) FILTER (WHERE mr) AS missing_l1_mappings, count(*) FILTER (WHERE dp) AS duplicate_quoted_prices,
         count(*) FILTER (WHERE lp) AS low_participation_bids
  FROM b)
SELECT *, single_vendor_bids + abnormal_price_spreads + missing_l1_mappings + duplicate_quoted_prices
          + low_participation_bids AS total_anomaly_flags,
       CASE WHEN total_anomaly_flags > 5 THEN 'HIGH' WHEN total_anomaly_flags > 1 THEN 'MEDIUM' ELSE 'LOW' END
         AS anomaly_risk_level
FROM c
"""

TOP_VENDORS_BY_PARTICIPATION_SQL = f"""
WITH e AS ({REPORT_EVALUATIONS})
SELECT vendor_name AS label, count(*) AS value FROM e WHERE vendor_name IS NOT NULL
GROUP BY vendor_name ORDER BY value DESC, label LIMIT 15
"""

TOP_WINNING_VENDORS_SQL = f"""
WITH e AS ({REPORT_EVALUATIONS})
SELECT vendor_name AS label, count(*) AS value FROM e WHERE vendor_name IS NOT NULL AND awarded_flag
GROUP BY vendor_name ORDER BY value DESC, label LIMIT 15
"""

VENDOR_WIN_RATES_SQL = f"""
WITH e AS ({REPORT_EVALUATIONS})
SELECT vendor_name, count(*) FILTER (WHERE awarded_flag) AS wins, count(*) AS evaluation_rows,
       round(wins / evaluation_rows * 100, 1) AS win_rate_pct
FROM e WHERE vendor_name IS NOT NULL GROUP BY vendor_name HAVING wins > 0
"""

VENDORS_WITH_ANOMALY_FLAGS_SQL = f"""
WITH e AS ({REPORT_EVALUATIONS})
SELECT vendor_name AS label,
       sum(anomaly_single_vendor::INT + anomaly_low_participation::INT + anomaly_duplicate_price::INT
           + anomaly_missing_rank::INT + anomaly_abnormal_spread::INT) AS value
FROM e WHERE vendor_name IS NOT NULL GROUP BY vendor_name HAVING value > 0
ORDER BY value DESC, label LIMIT 10
"""

COMPETITION_INTENSITY_SQL = f"""
WITH e AS ({REPORT_EVALUATIONS}),
b AS (SELECT bid_id, count(vendor_name) AS c FROM e WHERE financially_qualified AND bid_id IS NOT NULL GROUP BY bid_id)
SELECT round(avg(c), 2) AS avg_competition_per_bid, max(c) AS max_competition_per_bid,
       min(c) AS min_competition_per_bid
FROM b
"""

PRICING_INTELLIGENCE_SQL = f"""
WITH e AS ({REPORT_EVALUATIONS}),
p AS (SELECT *, CASE WHEN financially_qualified AND quoted_price > 0 THEN quoted_price END AS price FROM e)
SELECT round(avg(price), 2) AS avg_quoted_price_inr, round(max(price), 2) AS max_quoted_price_inr,
       round(min(price), 2) AS min_quoted_price_inr,
       coalesce(round(avg(price_spread_pct), 2), 0.0) AS avg_price_spread_pct,
       coalesce(round(avg(l1_vs_vendor_pct) FILTER (WHERE vendor_rank = 'L2'), 2), 0.0) AS avg_l1_vs_l2_gap_pct,
       count(*) FILTER (WHERE anomaly_abnormal_spread) AS bids_with_abnormal_spread
FROM p
"""

AVERAGE_AWARDED_VALUE_SQL = f"""
WITH e AS ({REPORT_EVALUATIONS})
SELECT round(avg(quoted_price) FILTER (WHERE awarded_flag), 2) AS average_awarded_value_inr FROM e
"""

# Cleaned listings, first record per tender id, as the reports read them.
REPORT_LISTINGS = f"""
WITH c AS (
  SELECT _seq, {clean_text_sql('bid_id')} AS bid_id, {clean_text_sql('item_category')} AS item_category,
         {clean_text_sql('department')} AS d, {clean_int_sql('quantity')} AS quantity
  FROM listing_records),
s AS (
  SELECT *,
         CASE WHEN contains(d, '/') THEN {strip_sql("split_part(d, '/', 1)")} END AS ministry,
         CASE WHEN contains(d, '/') THEN {strip_sql("substr(d, instr(d, '/') + 1)")} ELSE d END AS department
  FROM c),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bid_id ORDER BY _seq) AS r FROM s) WHERE r = 1)
SELECT _seq, {_report_text('bid_id')}, {_report_text('item_category')}, {_report_text('ministry')},
       {_report_text('department')}, quantity
FROM k
"""


def _top_listing_sql(label: str, k: int = 10) -> str:
    return f"""
WITH l AS ({REPORT_LISTINGS})
SELECT {label} AS label, count(*) AS value FROM l WHERE {label} IS NOT NULL
GROUP BY label ORDER BY value DESC, label LIMIT {k}
"""


TOP_MINISTRIES_BY_BID_COUNT_SQL = _top_listing_sql("ministry")
TOP_DEPARTMENTS_BY_BID_COUNT_SQL = _top_listing_sql("department")
TOP_CATEGORIES_BY_BID_COUNT_SQL = _top_listing_sql("substring(item_category, 1, 60)")

TOP_CATEGORIES_BY_TOTAL_QUANTITY_SQL = f"""
WITH l AS ({REPORT_LISTINGS})
SELECT substring(item_category, 1, 60) AS label, coalesce(sum(quantity), 0)::BIGINT AS value
FROM l WHERE item_category IS NOT NULL
GROUP BY label ORDER BY value DESC, label LIMIT 10
"""

MINISTRY_CONCENTRATION_SQL = f"""
WITH l AS ({REPORT_LISTINGS}),
m AS (SELECT ministry, count(*) AS n FROM l WHERE ministry IS NOT NULL GROUP BY ministry)
SELECT round(max(n) / sum(n) * 100, 1) AS top_ministry_concentration_pct FROM m
"""

SUMMARY_STATISTICS_SQL = f"""
WITH l AS ({REPORT_LISTINGS}),
r AS (SELECT DISTINCT {clean_text_sql('bid_id')} AS bid_id FROM result_records),
e AS ({REPORT_EVALUATIONS})
SELECT (SELECT count(*) FROM l) AS total_bids_analyzed,
       (SELECT count(*) FROM r) AS total_results_available,
       (SELECT count(DISTINCT vendor_name) FROM e) AS total_unique_vendors,
       (SELECT count(*) FROM e) AS total_vendor_evaluation_rows,
       (SELECT count(*) FROM e WHERE awarded_flag) AS total_awarded_contracts
"""

LISTINGS_WITHOUT_RESULTS_SQL = f"""
SELECT DISTINCT {clean_text_sql('bid_id')} AS bid_id FROM listing_records
WHERE {clean_text_sql('bid_id')} IS NOT NULL
EXCEPT
SELECT DISTINCT {clean_text_sql('bid_id')} FROM result_records
"""

_AWARD = clean_amount_sql("awarded_value")
VALIDATE_RESULTS_SQL = f"""
WITH c AS (
  SELECT _seq, awarded_value,
         list_filter([CASE WHEN bid_number IS NULL OR {strip_sql('bid_number')} = '' THEN 'missing_bid_number' END,
                      CASE WHEN winner_name IS NULL OR {strip_sql('winner_name')} = '' THEN 'missing_winner_name' END,
                      CASE WHEN awarded_value IS NULL OR {strip_sql('awarded_value')} = ''
                           THEN 'missing_awarded_value' END],
                     lambda x: x IS NOT NULL) AS missing
  FROM result_records),
e AS (
  SELECT _seq,
         CASE WHEN len(missing) > 0 THEN missing
              WHEN {_AWARD} IS NULL THEN ['malformed_value']
              WHEN {_AWARD} <= 0 THEN ['non_positive_value']
              ELSE [] END::VARCHAR[] AS errors
  FROM c)
SELECT _seq, len(errors) = 0 AS is_valid, errors, []::VARCHAR[] AS warnings FROM e
"""

VENDOR_SCORECARD_SQL = f"""
WITH e AS ({REPORT_EVALUATIONS})
SELECT vendor_name, count(*) AS evaluation_rows, count(DISTINCT bid_id) AS tenders,
       count(*) FILTER (WHERE awarded_flag) AS wins,
       round(wins / evaluation_rows * 100, 1) AS win_rate_pct,
       sum(anomaly_single_vendor::INT + anomaly_low_participation::INT + anomaly_duplicate_price::INT
           + anomaly_missing_rank::INT + anomaly_abnormal_spread::INT) AS anomaly_flags,
       count(*) FILTER (WHERE financially_qualified AND quoted_price > 0) AS priced_rows,
       round(avg(l1_vs_vendor_pct) FILTER (WHERE financially_qualified AND quoted_price > 0), 2) AS avg_gap_pct
FROM e WHERE vendor_name IS NOT NULL GROUP BY vendor_name
"""

QUERIES_SQL = {
    "extract_bid_ids": EXTRACT_BID_IDS_SQL,
    "digits_to_int": DIGITS_TO_INT_SQL,
    "clean_int": CLEAN_INT_SQL,
    "clean_amount": CLEAN_AMOUNT_SQL,
    "clean_bool": CLEAN_BOOL_SQL,
    "clean_text": CLEAN_TEXT_SQL,
    "split_items": SPLIT_ITEMS_SQL,
    "filter_awarded": FILTER_AWARDED_SQL,
    "dedup_listings": DEDUP_LISTINGS_SQL,
    "dedup_evaluations": DEDUP_EVALUATIONS_SQL,
    "flag_anomalies": FLAG_ANOMALIES_SQL,
    "bid_pricing": BID_PRICING_SQL,
    "validate_vendor_profiles": VALIDATE_VENDOR_PROFILES_SQL,
    "anomaly_report": ANOMALY_REPORT_SQL,
    "top_vendors_by_participation": TOP_VENDORS_BY_PARTICIPATION_SQL,
    "top_winning_vendors": TOP_WINNING_VENDORS_SQL,
    "vendor_win_rates": VENDOR_WIN_RATES_SQL,
    "vendors_with_anomaly_flags": VENDORS_WITH_ANOMALY_FLAGS_SQL,
    "competition_intensity": COMPETITION_INTENSITY_SQL,
    "pricing_intelligence": PRICING_INTELLIGENCE_SQL,
    "average_awarded_value": AVERAGE_AWARDED_VALUE_SQL,
    "top_ministries_by_bid_count": TOP_MINISTRIES_BY_BID_COUNT_SQL,
    "top_departments_by_bid_count": TOP_DEPARTMENTS_BY_BID_COUNT_SQL,
    "top_categories_by_bid_count": TOP_CATEGORIES_BY_BID_COUNT_SQL,
    "top_categories_by_total_quantity": TOP_CATEGORIES_BY_TOTAL_QUANTITY_SQL,
    "ministry_concentration": MINISTRY_CONCENTRATION_SQL,
    "summary_statistics": SUMMARY_STATISTICS_SQL,
    "listings_without_results": LISTINGS_WITHOUT_RESULTS_SQL,
    "validate_results": VALIDATE_RESULTS_SQL,
    "vendor_scorecard": VENDOR_SCORECARD_SQL,
}
