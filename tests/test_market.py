"""Market reports and header layouts on rows made up for the tests, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bidsight.operators import extract, market
from bidsight.operators.ordering import numbered
from bidsight.schemas import LISTING_RECORDS, RESULT_RECORDS
from tests.test_reports import evaluations, listings


def records(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_item_prices(spark):
    quote = lambda item, price: (1, "any", item, price, "L1")
    raw = records(spark, RESULT_RECORDS, [
        {"_seq": 0, "source_file": "f", "bid_id": "A", "financial_sellers": [
            quote("bolt", 100.0), quote(" bolt\nnew", 50.0), quote("bolt", 0.0), quote("bolt", float("nan")), quote("N/A", 5.0)]},
        {"_seq": 1, "source_file": "f", "bid_id": "A", "financial_sellers": [quote("bolt", 9.0)]},
        {"_seq": 2, "source_file": "f", "bid_id": "B", "financial_sellers": [quote("bolt", 3.0), quote("Bolt", 4.0)]},
        {"_seq": 3, "source_file": "f", "bid_id": "C", "financial_sellers": [quote("bolt", 1.0)]},
        {"_seq": 4, "source_file": "f", "bid_id": "D", "financial_sellers": None},
        {"_seq": 5, "source_file": "f", "bid_id": None, "financial_sellers": [quote("bolt", 1.0)]},
        {"_seq": 6, "source_file": "f", "bid_id": "E", "financial_sellers": [quote("bolt", 8.0)]},
    ])
    stored = listings(spark, [{"bid_id": "A", "quantity": 10}, {"bid_id": "B", "quantity": 1}, {"bid_id": "C", "quantity": 0},
                              {"bid_id": "E", "quantity": 2}, {"bid_id": None, "quantity": 1}])
    got = {r[0]: tuple(r[1:]) for r in market.item_price_benchmark(raw, stored).collect()}
    assert got == {"bolt": (3, 4, 3.0, 4.5, 10.0), "Bolt": (1, 1, 4.0, 4.0, 4.0)}


def test_spellings_of_a_seller_are_one_profile(spark):
    names = ["ACME Pvt. Ltd.", "Acme Private Limited", "Acme Private Limited", "acme-pvt ltd", "***", "Pvtech", None]
    rows = evaluations(spark, [
        {"vendor_name": n, "bid_id": b, "awarded_flag": a} for n, b, a in
        zip(names, ["1", "1", None, "2", "3", "3", "4"], [True, False, True, False, False, True, True])
    ])
    profiles = spark.createDataFrame([("Acme Pvt Ltd", "V2"), ("ACME", "V9"), ("acme private limited", "V1"),
                                      ("acme private limited", "V1"), (None, "V3")], "name string, id string")
    got = {r[0]: tuple(r[1:]) for r in market.consolidated_vendors(rows, profiles).collect()}
    assert got == {
        "acme private limited": ("Acme Private Limited", 3, 4, 2, 1, ["V1", "V2"]),
        "***": ("***", 1, 1, 1, 0, []),
        "pvtech": ("Pvtech", 1, 1, 1, 1, []),
    }


def test_listing_versions(spark):
    rows = [("A", "5", "Open"), ("B", "1", "Open"), ("A", " 5", "Open "), ("A", "6", "Open"), ("A", "6", None), ("A", "5", "Open"),
            (None, "1", "x"), ("B", "1", "Open")]
    raw = records(spark, LISTING_RECORDS, [
        {"_seq": i, "source_file": f"f{i // 3}", "bid_id": b, "quantity": q, "bid_status": s} for i, (b, q, s) in enumerate(rows)
    ])
    got = sorted(tuple(r)[:9] for r in market.listing_history(raw).collect())
    assert got == [
        ("A", 1, 0, 2, "f0", [], False, 5, "Open"),
        ("A", 2, 3, 3, "f1", ["quantity"], False, 6, "Open"),
        ("A", 3, 4, 4, "f1", ["bid_status"], False, 6, None),
        ("A", 4, 5, 5, "f1", ["quantity", "bid_status"], True, 5, "Open"),
        ("B", 1, 1, 7, "f0", [], True, 1, "Open"),
    ]
    assert market.listing_history(raw.limit(0)).count() == 0


def test_numbers_follow_the_order_over_all_ranges(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("x"), F.lit("hot").alias("key")).repartition(7)
    assert all(r.x == r.number for r in numbered(rows, "key", "x").collect())


@pytest.mark.parametrize("more, missing", [([], ["participated_on", "mse_mii_status"]), (["notes"], ["participated_on"])])
def test_header_layouts(spark, more, missing):
    headers = ["result", "bidder", "notes", "sr"]
    day = lambda n: dt.datetime(2026, 1, n)
    tables = spark.createDataFrame(
        [(1, "technical", headers), (2, "technical", headers), (2, "financial", [])], "page_id long, panel string, headers array<string>"
    )
    pages = spark.createDataFrame([(1, day(5)), (2, day(3))], "page_id long, fetched_at timestamp")
    technical = [(f, s + more if f == "mse_mii_status" else s) for f, s in extract.TECHNICAL_FIELDS]
    found = extract.header_drift(tables, pages, extract.PANEL_FIELDS | {"technical": technical}).orderBy("panel").collect()
    assert [tuple(r) for r in found] == [
        ("financial", [], 1, day(3), day(3), [], [f for f, _ in extract.FINANCIAL_FIELDS]),
        ("technical", headers, 2, day(3), day(5), [] if more else ["notes"], missing),
    ]
