"""Per-tender analytics on small made-up evaluation rows."""

from bidsight.operators import bids, normalize

RAW_COLUMNS = (
    "_seq long, source_file string, source_page long, row_no int, bid_id string, vendor_name string, "
    "vendor_rank string, quoted_price string, technically_qualified string, financially_qualified string, "
    "bid_status string, remarks string, evaluation_round string"
)


def raw_rows(spark, rows):
    """rows: (page, row_no, vendor, rank, price, fin_qualified[, round[, bid]])."""
    out = []
    for i, r in enumerate(rows):
        page, row_no, vendor, rank, price, fq = r[:6]
        rnd = r[6] if len(r) > 6 else "Both"
        bid = r[7] if len(r) > 7 else f"GEM/2026/B/{page}"
        out.append((i, "f0", page, row_no, bid, vendor, rank, price, "True", fq, "Bid Award", "Qualified", rnd))
    return spark.createDataFrame(out, RAW_COLUMNS)


def by_seq(df):
    return {r["_seq"]: r.asDict() for r in df.collect()}


def test_golden_three_quotes(spark):
    raw = raw_rows(spark, [(1, 0, "A", "L1", "23482.00", "True"), (1, 1, "B", "L2", "25300", "True"),
                           (1, 2, "C", "L3", "₹ 27,800.00", "True")])
    rows = by_seq(normalize.evaluations_with_analytics(raw))
    assert [rows[i]["awarded_flag"] for i in range(3)] == [True, False, False]
    assert [rows[i]["l1_vs_vendor_pct"] for i in range(3)] == [0.0, 7.74, 18.39]
    assert [rows[i]["l1_vs_vendor_diff"] for i in range(3)] == [0.0, 1818.0, 4318.0]
    assert rows[0]["l1_price"] == 23482.0 and rows[0]["avg_quote"] == 25527.33
    assert rows[0]["price_spread_pct"] == 18.39
    assert not any(rows[0][f] for f in ["anomaly_single_vendor", "anomaly_low_participation",
                                        "anomaly_duplicate_price", "anomaly_missing_rank",
                                        "anomaly_abnormal_spread"])


def pricing(spark, prices, ranks=None):
    ranks = ranks or ["L1"] + [f"L{i + 2}" for i in range(len(prices) - 1)]
    raw = raw_rows(spark, [(7, i, f"V{i}", r, p, "True") for i, (p, r) in enumerate(zip(prices, ranks))])
    cleaned = normalize.clean_evaluations(raw)
    price = bids.bid_pricing(cleaned).collect()[0].asDict()
    flags = bids.flag_anomalies(cleaned).collect()[0].asDict()
    return price, flags


def test_single_quote(spark):
    price, flags = pricing(spark, ["100"])
    assert price["l2_price"] == 100.0 and price["vendor_count"] == 1
    assert flags["anomaly_single_vendor"] and flags["anomaly_low_participation"]


def test_second_price_keeps_ties(spark):
    price, flags = pricing(spark, ["100", "100", "150"])
    assert price["l1_price"] == 100.0 and price["l2_price"] == 100.0 and price["l1_vs_l2_diff"] == 0.0
    assert flags["anomaly_duplicate_price"] and not flags["anomaly_low_participation"]


def test_spread_threshold(spark):
    _, flags = pricing(spark, ["100", "150", "200"])
    assert not any(flags[k] for k in flags if k.startswith("anomaly"))
    price, flags = pricing(spark, ["100", "150", "200.01"])
    assert flags["anomaly_abnormal_spread"] and price["price_spread_pct"] == 100.01
    assert price["l2_price"] == 150.0 and price["l1_vs_l2_pct"] == 50.0 and price["avg_quote"] == 150.0


def test_zero_price_only(spark):
    price, flags = pricing(spark, ["0"])
    assert price["vendor_count"] == 0 and price["l1_price"] == 0.0 and price["avg_quote"] == 0.0
    assert not any(flags[k] for k in flags if k.startswith("anomaly"))


def test_missing_rank(spark):
    _, flags = pricing(spark, ["100", "120"], ranks=["N/A", "L 1"])
    assert flags["anomaly_missing_rank"]
    _, flags = pricing(spark, ["100", "120"], ranks=["L2", "L1"])
    assert not flags["anomaly_missing_rank"]


def test_two_l1_names_only_the_first(spark):
    raw = raw_rows(spark, [(3, 1, "B", "L1", "120", "True"), (3, 0, "A", "L1", "100", "True"),
                           (3, 2, "a", "L3", "130", "True"), (3, 3, "A", "N/A", "0", "False", "Technical")])
    flags = {r["_seq"]: r["awarded_flag"] for r in bids.flag_awarded(normalize.clean_evaluations(raw)).collect()}
    # Row 0 is B (row_no 1); row 1 is A (row_no 0, the first L1); "a" matches A case-insensitively;
    # the technical-only row is never awarded.
    assert flags == {0: False, 1: True, 2: True, 3: False}


def test_no_exact_l1_awards_nothing(spark):
    raw = raw_rows(spark, [(4, 0, "A", "l1", "100", "True"), (4, 1, None, "L1", "120", "True")])
    flags = [r["awarded_flag"] for r in bids.flag_awarded(normalize.clean_evaluations(raw)).collect()]
    assert flags == [False, False]


def test_gap_for_unqualified_positive_price(spark):
    raw = raw_rows(spark, [(5, 0, "A", "L1", "100", "True"), (5, 1, "B", "L2", "150", "False")])
    gaps = {r["_seq"]: r for r in bids.l1_gaps(normalize.clean_evaluations(raw)).collect()}
    assert gaps[1]["l1_vs_vendor_diff"] == 50.0 and gaps[1]["l1_vs_vendor_pct"] == 50.0


def test_dedup_keeps_first_and_null_keys_are_one_key(spark):
    raw = raw_rows(spark, [(6, 0, "A", "L1", "100", "True", "Both", None),
                           (6, 1, "A", "L2", "110", "True", "Both", "N/A"),
                           (6, 2, "B", "L3", "120", "True", "Both", "GEM/2026/B/6"),
                           (6, 3, "B", "L4", "130", "True", "Both", "GEM/2026/B/6")])
    out = normalize.normalize_evaluations(raw).orderBy("_seq").collect()
    assert [(r["bid_id"], r["vendor_name"], r["_seq"]) for r in out] == [
        (None, "A", 0), ("GEM/2026/B/6", "B", 2)]
    # Analytics were computed before deduplication: four priced rows.
    assert out[0]["avg_quote"] == 115.0


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(p, i, f"V{(p * 7 + i) % 5}", f"L{i + 1}", str(100 + (p * 13 + i * 17) % 50), "True")
            for p in range(30) for i in range(4)]
    raw = raw_rows(spark, rows)
    one = sorted(map(tuple, normalize.normalize_evaluations(raw.coalesce(1)).collect()))
    many = sorted(map(tuple, normalize.normalize_evaluations(raw.repartition(7)).collect()))
    assert one == many


def test_hot_keys_keep_exactly_the_first_row(spark):
    # Most rows share one (tender, vendor) key or a null tender id, spread over many partitions.
    rows = [(p % 40, i, "Hot Vendor", "L1", str(100 + i), "True", "Both",
             None if i % 3 == 0 else "GEM/2026/B/1") for p in range(40) for i in range(30)]
    rows += [(100, 0, "Other", "L1", "50", "True", "Both", "GEM/2026/B/2")]
    raw = raw_rows(spark, rows).repartition(16)
    out = normalize.normalize_evaluations(raw).collect()
    keys = sorted((r["bid_id"] or "", r["vendor_name"], r["_seq"]) for r in out)
    seqs = {(bid or None): seq for bid, _, seq in keys}
    assert len(out) == 3
    assert seqs[None] == 0 and seqs["GEM/2026/B/1"] == 1 and seqs["GEM/2026/B/2"] == len(rows) - 1
