"""Whole pipelines on portal pages and records made up for the tests."""

import glob
import gzip
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bidsight.operators import normalize
from bidsight.operators.incremental import stage
from bidsight.plans import pipelines
from bidsight.schemas import (
    DATASET_EVALUATIONS, DATASET_LISTINGS, DATASET_RESULTS, EVALUATION_RECORDS, LISTING_RECORDS, RESULT_RECORDS, TENDER_PAGES,
)
from tests.test_market import records
from tests.test_page_stream import URL, page

LISTING_URL = "https://portal.example/all-bids?page={}"


def card(tender: str, result: int | None, quantity: int = 5) -> str:
    link = f'<a href="{URL.format(result)}">View</a>' if result is not None else ""
    return (
        f'<div class="card"><a class="bid_no_hover" href="/showbidDocument/1">{tender}</a>'
        f'<div><strong>Items:</strong> <a data-content="bolt">bolt</a></div><div><strong>Quantity:</strong> {quantity}</div>'
        f'<div><strong>Department Name And Address:</strong></div><div>Rail / Track</div>{link}</div>'
    )


def portal(spark):
    a, b, c = (f"GEM/2026/B/{n}" for n in (1, 2, 3))
    htmls = [
        (LISTING_URL.format(1), card(a, 1) + card(b, 2, 7) + card("unreadable", 3) + card(c, None) + card(a, 2)),
        (URL.format(1), page(a, ("Acme", "100", "L1"), ("Beta", "300", "L2"), ("Acme", "900", "L3"))),
        (URL.format(2), page(b, ("Beta", "50", "L1"))),
        (URL.format(3), page(b, ("Never linked", "1", "L1"))),
    ]
    return spark.createDataFrame([(i, u, None, h, None, 0, i) for i, (u, h) in enumerate(htmls)], TENDER_PAGES)


def values(rows):
    return {(r["metric"], r["label"]): r["value"] for r in rows}


def test_pages_to_reports(spark, scratch):
    rows = pipelines.pages_to_reports(spark, portal(spark), scratch).collect()
    found = values(rows)
    assert found["top_vendors_by_participation", "Acme"] == 1 and found["top_vendors_by_participation", "Beta"] == 2
    assert found["top_winning_vendors", "Acme"] == found["top_winning_vendors", "Beta"] == 1
    assert ("top_vendors_by_participation", "Never linked") not in found
    assert found["average_awarded_value_inr", ""] == 75.0
    assert found["top_ministries_by_bid_count", "Rail"] == 3
    assert found["top_categories_by_total_quantity", "bolt"] == 17
    # The spread of the first tender counts the repeated seller: (900 - 100) / 100, on two rows; the other has none.
    assert found["avg_price_spread_pct", ""] == 533.33
    run = pipelines.current_reports(spark, scratch)
    counts = {r["dataset"]: r for r in spark.read.json(os.path.join(run, "data_quality_report", "quality_counts")).collect()}
    assert (counts[DATASET_EVALUATIONS]["input_count"], counts[DATASET_EVALUATIONS]["duplicates_removed"]) == (4, 1)
    assert spark.read.parquet(os.path.join(run, "ingest", "rejects", "bid_listings")).count() == 1
    (summary,) = spark.read.json(os.path.join(run, "summary_statistics_json")).collect()
    assert summary["total_bids_analyzed"] == 3 and summary["generated_at"] is not None
    # The same pages over other files give the same rows.
    again = pipelines.pages_to_reports(spark, portal(spark).repartition(3), scratch).collect()
    assert values(again) == found and pipelines.current_reports(spark, scratch) != run


def raw_records(spark, vendor: str, folder: str) -> dict[str, str]:
    tender = "GEM/2026/B/1"
    base = {"_seq": 0, "source_file": "f", "bid_id": tender, "bid_number": tender}
    seller = {"vendor_rank": "L1", "quoted_price": "10", "evaluation_round": "Both", "source_page": 1, "row_no": 0,
              "financially_qualified": "yes"}
    tables = {
        DATASET_LISTINGS: records(spark, LISTING_RECORDS, [base | {"start_date": "soon", "end_date": "2026-01-02", "items": ["x"]}]),
        DATASET_RESULTS: records(spark, RESULT_RECORDS, [base | {"winner_name": vendor, "awarded_value": "10"}]),
        DATASET_EVALUATIONS: records(spark, EVALUATION_RECORDS, [
            base | seller | {"vendor_name": vendor}, base | seller | {"_seq": 1, "row_no": 1, "vendor_name": vendor},
            base | seller | {"_seq": 2, "row_no": 2, "vendor_name": "Other", "bid_id": "misspelt"},
            base | seller | {"_seq": 3, "row_no": 3, "vendor_name": None},
        ]),
    }
    paths = {name: os.path.join(folder, name) for name in tables}
    for name, df in tables.items():
        df.write.parquet(paths[name])
    return paths


def test_normalize_then_later_reports_replace_earlier_ones(spark, scratch):
    reports_dir = os.path.join(scratch, "reports")
    assert pipelines.current_reports(spark, reports_dir) is None
    shown = []
    for vendor in ("Acme", "Beta"):
        out = os.path.join(scratch, vendor)
        counts = pipelines.normalize_all(spark, raw_records(spark, vendor, os.path.join(scratch, f"raw_{vendor}")), out)
        assert {r["dataset"]: (r["input_count"], r["output_count"]) for r in counts.collect()} == {
            DATASET_LISTINGS: (1, 1), DATASET_RESULTS: (1, 1), DATASET_EVALUATIONS: (4, 3)
        }
        warned = spark.read.json(os.path.join(out, "data_quality_report", "normalization_warnings")).collect()
        assert [(r["dataset"], r["field"]) for r in warned] == [(DATASET_LISTINGS, "start_date")]
        pipelines.run_reports(spark, os.path.join(out, "cleaned"), reports_dir)
        shown.append(pipelines.current_reports(spark, reports_dir))
        long_rows = spark.read.json(os.path.join(shown[-1], "vendor_intelligence_json"))
        winners = long_rows.where(F.col("metric") == "top_winning_vendors").collect()
        assert vendor in {r["label"] for r in winners} and len({r["generated_at"] for r in winners}) == 1
    assert shown[0] != shown[1] and os.path.isdir(shown[0])


def test_records_are_accepted_or_rejected(spark, scratch):
    paths = raw_records(spark, "Acme", os.path.join(scratch, "raw"))
    raw = {name: spark.read.parquet(path) for name, path in paths.items()}
    out = os.path.join(scratch, "split")
    rejects = {(r["dataset"], r["_seq"]): r["reasons"] for r in pipelines.split_records(raw, out).collect()}
    assert rejects == {(DATASET_EVALUATIONS, 2): ["unknown_bid_id"], (DATASET_EVALUATIONS, 3): ["missing_vendor_name"]}
    for name, df in raw.items():
        stored = spark.read.parquet(os.path.join(out, name))
        assert stored.count() == df.count() and set(df.columns) < set(stored.columns)
        assert stored.where(~F.col("accepted")).count() == sum(dataset == name for dataset, _ in rejects)


def test_cleaned_tables_are_exported_compressed(spark, scratch):
    pipelines.normalize_all(spark, raw_records(spark, "Acme", os.path.join(scratch, "raw")), os.path.join(scratch, "out"))
    for kind in ("csv", "json"):
        parts = glob.glob(os.path.join(scratch, "out", "cleaned", f"cleaned_{DATASET_EVALUATIONS}_{kind}", "part-*"))
        assert parts and all(p.endswith(".gz") for p in parts)
        assert "Acme" in "".join(gzip.open(p, "rt", encoding="utf-8").read() for p in parts)


@pytest.mark.parametrize("sent", [normalize.SENT_REPEATS, 1])
def test_first_rows_are_stored_without_being_moved(spark, scratch, monkeypatch, sent):
    monkeypatch.setattr(normalize, "SENT_REPEATS", sent)
    rows = [("a", "x", 3), ("a", "x", 1), ("a", "x", 1), ("a", None, 2), (None, "a", 2), (None, "a", 0), (None, None, 5),
            (None, None, 4), ("b", "x", None), ("b", "y", None), ("b", "y", 6), ("c", "x", 3)]
    df = spark.createDataFrame(rows, "bid_id string, vendor_name string, _seq long")
    keys = ["bid_id", "vendor_name"]
    plans = []
    monkeypatch.setattr(normalize, "stage", lambda df, folder: plans.append(df) or stage(df, folder))
    found = normalize.store_first(df, keys, scratch)
    expected = [("a", "x", 1), ("a", "x", 1), ("a", None, 2), (None, "a", 0), (None, None, 4), ("b", "y", 6), ("c", "x", 3)]
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert Counter(map(tuple, normalize.dedup_first(df, keys).collect())) == Counter(expected)
    plan = plans[-1]._jdf.queryExecution().optimizedPlan().toString()
    assert ("LeftAnti" in plan and "strategy=broadcast" in plan) == (sent > 1)
