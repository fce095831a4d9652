"""Report sections and quality checks on small made-up cleaned tables."""

from pyspark.sql import functions as F

from bidsight.operators import reports
from bidsight.plans.pipelines import with_seq
from bidsight.schemas import ANOMALY_FLAGS, CLEAN_EVALUATIONS, CLEAN_LISTINGS, CLEAN_RESULTS

EVAL_COLS = [f.name for f in CLEAN_EVALUATIONS.fields]


def evaluations(spark, rows):
    """rows: dicts with a subset of the cleaned evaluation columns (plus _seq)."""
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in EVAL_COLS}
        base.update({f: False for f in ANOMALY_FLAGS})
        base.update({"awarded_flag": False, "financially_qualified": True, "quoted_price": 100.0,
                     "l1_price": 100.0, "l1_vs_vendor_diff": 0.0, "l1_vs_vendor_pct": 0.0,
                     "avg_quote": 100.0, "price_spread_pct": 0.0, "evaluation_round": "Both"})
        base.update(r)
        full.append(tuple(base[c] for c in EVAL_COLS) + (i,))
    return spark.createDataFrame(full, with_seq(CLEAN_EVALUATIONS))


def listings(spark, rows):
    cols = [f.name for f in CLEAN_LISTINGS.fields]
    full = [tuple(r.get(c) for c in cols) + (i,) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, with_seq(CLEAN_LISTINGS))


def results(spark, rows):
    cols = [f.name for f in CLEAN_RESULTS.fields]
    full = [tuple(r.get(c) for c in cols) + (i,) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, with_seq(CLEAN_RESULTS))


def test_report_input_nulls_tokens_and_flags(spark):
    e = evaluations(spark, [{"vendor_name": "NA", "awarded_flag": None}, {"vendor_name": "n/a"},
                            {"vendor_name": "Acme"}, {"vendor_name": ""}])
    out = reports.report_input(e).orderBy("_seq").collect()
    assert [r["vendor_name"] for r in out] == [None, None, "Acme", None]
    assert out[0]["awarded_flag"] is False


def test_anomaly_risk_levels(spark):
    def level(n_single):
        rows = [{"bid_id": f"B{i}", "anomaly_single_vendor": True} for i in range(n_single)]
        rows.append({"bid_id": None, "anomaly_missing_rank": True})
        return reports.anomaly_report(evaluations(spark, rows)).collect()[0]

    assert level(1)["anomaly_risk_level"] == "LOW" and level(1)["total_anomaly_flags"] == 1
    assert level(2)["anomaly_risk_level"] == "MEDIUM"
    assert level(5)["anomaly_risk_level"] == "MEDIUM"
    assert level(6)["anomaly_risk_level"] == "HIGH"
    empty = reports.anomaly_report(evaluations(spark, []).limit(0)).collect()[0]
    assert empty["total_anomaly_flags"] == 0 and empty["anomaly_risk_level"] == "LOW"


def test_anomaly_counts_tenders_once(spark):
    rows = [{"bid_id": "B1", "anomaly_single_vendor": True, "anomaly_low_participation": True}] * 3
    out = reports.anomaly_report(evaluations(spark, rows)).collect()[0]
    assert out["single_vendor_bids"] == 1 and out["low_participation_bids"] == 1
    assert out["total_anomaly_flags"] == 2


def test_top_counts_break_ties_by_label(spark):
    names = ["b", "a", "c", "a", "b", None, None, None]
    e = evaluations(spark, [{"vendor_name": n} for n in names])
    top = [(r["label"], r["value"]) for r in reports.top_vendors_by_participation(e, 2).collect()]
    assert top == [("a", 2), ("b", 2)]


def test_win_rates_and_average_awarded(spark):
    e = evaluations(spark, [
        {"vendor_name": "A", "awarded_flag": True, "quoted_price": 0.0},
        {"vendor_name": "A", "awarded_flag": False},
        {"vendor_name": "A", "awarded_flag": False, "evaluation_round": "Technical"},
        {"vendor_name": "B", "awarded_flag": True, "quoted_price": 101.0},
        {"vendor_name": "C"},
    ])
    rates = {r["vendor_name"]: r for r in reports.vendor_win_rates(e).collect()}
    assert set(rates) == {"A", "B"}
    assert rates["A"]["wins"] == 1 and rates["A"]["evaluation_rows"] == 3 and rates["A"]["win_rate_pct"] == 33.3
    assert reports.average_awarded_value(e).collect()[0][0] == 50.5


def test_ministry_concentration_ignores_missing(spark):
    rows = [{"bid_id": f"B{i}", "ministry": "M1"} for i in range(33)]
    rows += [{"bid_id": f"C{i}", "ministry": f"M{i % 6 + 2}"} for i in range(7)]
    rows += [{"bid_id": f"D{i}", "ministry": None} for i in range(19)]
    out = reports.ministry_concentration(listings(spark, rows)).collect()[0][0]
    assert out == 82.5


def test_pricing_intelligence(spark):
    e = evaluations(spark, [
        {"quoted_price": 100.0, "price_spread_pct": 10.0, "vendor_rank": "L1"},
        {"quoted_price": 150.0, "price_spread_pct": 10.0, "vendor_rank": "L2", "l1_vs_vendor_pct": 50.0},
        {"quoted_price": 0.0, "price_spread_pct": 200.0, "anomaly_abnormal_spread": True},
        {"quoted_price": 500.0, "financially_qualified": False, "price_spread_pct": None},
    ])
    out = reports.pricing_intelligence(e).collect()[0]
    assert out["avg_quoted_price_inr"] == 125.0 and out["max_quoted_price_inr"] == 150.0
    assert out["min_quoted_price_inr"] == 100.0
    assert out["avg_price_spread_pct"] == 73.33 and out["avg_l1_vs_l2_gap_pct"] == 50.0
    assert out["bids_with_abnormal_spread"] == 1


def test_competition_intensity(spark):
    e = evaluations(spark, [
        {"bid_id": "B1", "vendor_name": "A"}, {"bid_id": "B1", "vendor_name": "B"},
        {"bid_id": "B1", "vendor_name": None}, {"bid_id": "B2", "vendor_name": "A"},
        {"bid_id": "B3", "vendor_name": "A", "financially_qualified": False},
        {"bid_id": None, "vendor_name": "Z"},
    ])
    out = reports.competition_intensity(e).collect()[0]
    assert (out[0], out[1], out[2]) == (1.5, 2, 1)


def test_executive_findings_verdicts(spark):
    e = evaluations(spark, [
        {"bid_id": "B1", "vendor_name": "A", "awarded_flag": True, "price_spread_pct": 60.0},
        {"bid_id": "B1", "vendor_name": "B", "price_spread_pct": 60.0},
    ])
    lst = listings(spark, [{"bid_id": "B1", "ministry": "M"}])
    row = reports.executive_findings(lst, e).collect()[0]
    assert row["top_winners"] == ["A"] and row["top_participants"] == ["A", "B"]
    assert row["top_ministry"] == "M" and row["top_ministry_bids"] == 1
    assert row["competition_healthy"] is False and row["pricing_competitive"] is False
    empty = reports.executive_findings(lst.limit(0), e.limit(0)).collect()[0]
    assert empty["top_ministry"] == "N/A" and empty["top_ministry_bids"] == 0 and empty["top_winners"] == []
    assert empty["competition_healthy"] is False


def test_report_long_shape(spark):
    e = evaluations(spark, [{"bid_id": "B1", "vendor_name": "A", "awarded_flag": True}])
    lst = listings(spark, [{"bid_id": "B1", "ministry": "M", "department": "D", "item_category": "x" * 70,
                            "quantity": 5}])
    rows = reports.report_long(lst, e).collect()
    keys = {(r["section"], r["metric"], r["label"]) for r in rows}
    assert ("vendor_intelligence", "vendor_win_rates_pct", "A") in keys
    assert ("pricing_intelligence", "bids_with_abnormal_spread", "") in keys
    assert ("category_intelligence", "top_categories_by_total_quantity", "x" * 60) in keys
    assert len(keys) == len(rows)
    assert all(r["label"] is not None for r in rows)


def test_vendor_scorecard_sums_match_summary(spark):
    e = evaluations(spark, [
        {"bid_id": "B1", "vendor_name": "A", "awarded_flag": True, "anomaly_single_vendor": True},
        {"bid_id": "B2", "vendor_name": "A", "l1_vs_vendor_pct": 10.0},
        {"bid_id": "B2", "vendor_name": "B", "quoted_price": 0.0},
        {"bid_id": "B3", "vendor_name": None, "awarded_flag": True},
    ])
    card = {r["vendor_name"]: r for r in reports.vendor_scorecard(e).collect()}
    assert card["A"]["tenders"] == 2 and card["A"]["wins"] == 1 and card["A"]["win_rate_pct"] == 50.0
    assert card["A"]["anomaly_flags"] == 1 and card["A"]["avg_gap_pct"] == 5.0
    assert card["B"]["priced_rows"] == 0 and card["B"]["avg_gap_pct"] is None
    totals = reports.summary_statistics(e.limit(0), None, e).collect()[0]
    assert sum(r["evaluation_rows"] for r in card.values()) == totals["total_vendor_evaluation_rows"] - 1


def test_approximate_vendor_queries(spark):
    names = ["hot"] * 50 + [f"v{i}" for i in range(150)] + ["mid"] * 2
    e = evaluations(spark, [{"vendor_name": n} for n in names])
    exact = e.select(F.count_distinct("vendor_name")).collect()[0][0]
    approx = reports.approx_distinct_vendors(e).collect()[0][0]
    assert abs(approx - exact) <= 0.05 * exact
    top = {r["vendor_name"]: r["approx_rows"] for r in reports.approx_top_vendors(e).collect()}
    assert top["hot"] == 50 and "v1" not in top


def test_conform_schema_orders_adds_and_keeps_extras(spark):
    from pyspark.sql import types as T

    from bidsight.operators.normalize import conform_schema

    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])
    df = spark.createDataFrame([("x", 1)], "extra string, a string")
    out = conform_schema(df, schema)
    assert out.columns == ["a", "b", "extra"]
    assert out.collect()[0].asDict() == {"a": "1", "b": None, "extra": "x"}
