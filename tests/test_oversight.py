"""Audit reports on rows made up for the tests, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bidsight.operators import oversight
from bidsight.schemas import RESULT_FETCHES
from tests.test_page_stream import URL, page
from tests.test_reports import evaluations, listings


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def buyers(spark):
    return listings(spark, [
        {"bid_id": "A", "ministry": "Rail", "department": "Track", "end_date": dt.datetime(2026, 3, 31, 23)},
        {"bid_id": "B", "ministry": "Rail", "end_date": dt.datetime(2026, 3, 1)},
        {"bid_id": "C"},
        {"bid_id": None, "ministry": "Rail"},
    ])


def test_price_outliers(spark, buyers):
    prices = [(1, "A", 100.0), (1, "A", 110.0), (1, "A", 120.0), (1, "A", 300.0),
              (2, "X", 10.0), (2, "X", 10.0), (2, "X", 20.0), (3, "X", 1.0), (3, "X", 9.0)]
    rows = evaluations(spark, [{"bid_id": b, "quoted_price": p, "vendor_name": "v"} for _, b, p in prices])
    pages = F.element_at(F.array(*[F.lit(p) for p, _, _ in prices]), F.col("_seq").cast("int") + 1)
    out = oversight.price_outlier_quotes(rows.withColumn("source_page", pages), buyers).collect()
    assert [(r["_seq"], r["ministry"], r["median_quote"], round(r["multiple"], 4)) for r in out] == [(3, "Rail", 115.0, 2.6087)]


def test_awards(spark, buyers):
    e = evaluations(spark, [
        {"bid_id": "A", "vendor_name": "w", "awarded_flag": True, "quoted_price": 0.0, "technically_qualified": True},
        {"bid_id": "A", "vendor_name": "v", "awarded_flag": True, "quoted_price": 5.5},
        {"bid_id": "B", "vendor_name": "v", "awarded_flag": True, "quoted_price": 7.25, "technically_qualified": True},
        {"bid_id": "B", "vendor_name": "w", "quoted_price": 1.0},
        {"bid_id": "C", "vendor_name": "w", "awarded_flag": True, "quoted_price": None, "technically_qualified": True},
        {"bid_id": None, "vendor_name": "w", "awarded_flag": True, "technically_qualified": False},
    ])
    assert rows_of(oversight.ministry_vendor_capture(e, buyers)) == [("Rail", 3, "v", 2, 2 / 3 * 100)]
    assert rows_of(oversight.award_month_trend(e, buyers)) == [("Rail", dt.date(2026, 3, 1), 2, 12.75), (None, None, 1, 0.0)]
    suspect = oversight.unqualified_awards(e, buyers)
    assert rows_of(suspect.select("_seq", "bid_id", "department")) == [(1, "A", "Track"), (5, None, None)]


def test_rivals_meet_three_times(spark):
    rows = [{"bid_id": f"T{i}", "vendor_name": n, "quoted_price": p, "awarded_flag": w}
            for i in range(3) for n, p, w in [("Acme", 10.0, i == 0), ("beta", 10.0 + i, i > 0), ("ACME", 11.0, False)]]
    rows += [{"bid_id": f"T{i}", "vendor_name": "once", "quoted_price": 1.0} for i in range(2)]
    assert rows_of(oversight.repeat_rivals(evaluations(spark, rows))) == [("acme", "beta", 3, 1, 2, 2)]


def test_changes_between_fetches(spark):
    fetched = [
        page("T", ("Acme", "100", "L1"), ("Beta", "120", "L2")),
        "<h1>Service Unavailable</h1>",
        page("T", ("ACME", "Rs. 100.00", "L1"), ("Beta", "120", "L2")),
        page("T", ("Acme", "130", "L2"), ("Gamma", "120", "L1")),
    ]
    rows = [(i, URL.format(1), h, dt.datetime(2026, 1, 1 + i), i) for i, h in enumerate(fetched)]
    out = oversight.refetched_page_changes(spark.createDataFrame(rows, RESULT_FETCHES)).drop("url", "fetched_at")
    assert rows_of(out) == [(3, 2, 1, 1, 1, 1)]
