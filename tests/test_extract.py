"""Field rules over small made-up portal pages, including awkward markup."""

import datetime as dt

from bidsight.operators import extract
from bidsight.schemas import TENDER_PAGES

BASE = "https://portal.example/"

# Made-up listing page: four cards exercising the selector fallbacks.
LISTING_PAGE = """<html><body><div id="bidCard">
<div class="card">
  <a class="bid_no_hover" href="/showbidDocument/1">GEM/2026/B/7000001</a>
  <p class="pull-right text-muted">Status: Bid Award</p>
  <div><strong>Items:</strong> <a data-content="bolt,gear">bolt,...</a></div>
  <div><strong>Quantity:</strong> 1,200</div>
  <div class="col-md-5"><div><strong>Department Name And Address:</strong></div><div>Ministry A<br>Department B</div></div>
  <span class="start_date">19-05-2026 4:14 PM</span> <span class="end_date">23-05-2026 4:00 PM</span>
  <a href="/bidding/getBidResultView/1">Result</a>
</div>
<div class="card">
  <a href="/showBidDocument/2" target="_blank"> GEM/2026/B/7000002 </a>
  <span class="text-success">Bid Award</span>
  <div><strong>Items:</strong> Steel Cot &amp; Bed</div>
  <div><strong>Quantity:</strong> 1.5</div>
  <div class="col-md-5"><strong>Department Name And Address:</strong> Ministry C<br>Dept D<br>Office E</div>
  <span class="bid_start_date">01-06-2026</span>
</div>
<div class="card">
  <a class="x">no id</a>
  <div><strong>Items:</strong> <a data-content="">Helmet</a></div>
</div>
<div class="card">
  <a href="https://other.example/showbidDocument/4">GEM/2026/B/7000004</a>
  <a href="/bidding/getSinglePacketResultView/4">Result</a>
</div>
</div></body></html>"""

# Made-up result page: header in td cells, no tbody, badge lines, a short row, an empty row.
RESULT_PAGE = """<html><body>
<div class="block_bid_no"><span><b>GEM/2026/B/7000001</b></span></div>
<div id="collapseOne"><p><strong>Bid Status:</strong> <span>Bid Award</span></p>
<p><strong>Ministry:</strong> <span>N/A</span></p><p><strong>Office:</strong> <span> Zone 1 </span></p></div>
<div id="collapseTwo"><table><thead><tr><td>Result</td><td>Bidder</td><td>Notes</td><td>Sr</td></tr></thead>
<tr><td>Qualified</td><td>Acme<br>Under PMA</td><td>x</td><td>1</td></tr>
<tr><td>Disqualified</td><td>Beta</td><td>y</td><td>2</td></tr>
<tr><td></td><td></td><td></td><td></td></tr>
<tr><td>Not Qualified</td><td>Gamma</td></tr>
</table></div>
<div id="collapseThree"><table><thead><tr><th>S.No.</th><th>Seller Name</th><th>Offered Item</th><th>Total Price</th><th>Rank</th></tr></thead>
<tbody><tr><td>1</td><td>ACME</td><td>bolt</td><td>Rs. 23,482.00</td><td>L1<br>(Winner)</td></tr>
<tr><td>2</td><td>Delta</td><td>bolt</td><td>Not Quoted</td><td>L2</td></tr>
<tr><td>x</td><td>Beta</td><td>bolt</td><td>₹ 24,000</td><td>L3</td></tr></tbody></table></div>
</body></html>"""

# Made-up result page without a tender number, without panels.
ERROR_PAGE = "<html><body><h1>Service Unavailable</h1></body></html>"

# Made-up result page whose heading anchor holds the number and whose financial panel is missing.
HEADING_PAGE = """<html><body><h4 class="panel-title"><a href="#collapseOne">1. BID DETAILS</a></h4>
<div class="x"><a href="#other">GEM/2026/B/7000009</a></div>
<div id="collapseTwo"><table><tr><th>S No</th><th>Firm Name</th><th>EMD Status</th><th>Status</th></tr>
<tr><td>1</td><td>Omega</td><td>Exempted</td><td>Qualified</td></tr></table></div>
</body></html>"""


def pages(spark):
    t = dt.datetime(2026, 6, 1)
    rows = [
        (1, BASE + "all-bids?page=3", "listing", LISTING_PAGE, t, 0, 1),
        (10, BASE + "bidding/getBidResultView/1", "result", RESULT_PAGE, t, 0, 2),
        (11, BASE + "bidding/getBidResultView/1", "result", RESULT_PAGE, t + dt.timedelta(days=1), 1, 3),
        (12, BASE + "bidding/getSinglePacketResultView/4", None, ERROR_PAGE, t, 1, 4),
        (13, BASE + "bidding/getBidResultView/9", "result", HEADING_PAGE, t, 1, 5),
    ]
    return spark.createDataFrame(rows, TENDER_PAGES)


def test_extract_listings(spark):
    cards = extract.extract_listings(extract.parsed_cards(pages(spark))).orderBy("card_no").collect()
    first, second, third, fourth = [c.asDict() for c in cards]
    assert first["bid_id"] == "GEM/2026/B/7000001"
    assert first["bid_link"] == "https://portal.example/showbidDocument/1"
    assert first["item_category"] == "bolt,gear" and first["quantity"] == 1200
    assert first["department"] == "Ministry A / Department B" and first["buyer_name"] == "Department B"
    assert first["start_date"] == "19-05-2026 4:14 PM" and first["bid_status"] == "Bid Award"
    assert second["bid_id"] == "GEM/2026/B/7000002" and second["item_category"] == "Steel Cot & Bed"
    assert second["quantity"] == 15 and second["bid_status"] == "Bid Award"
    assert second["department"] == "Ministry C / Dept D / Office E" and second["buyer_name"] == "Office E"
    assert second["start_date"] == "01-06-2026" and second["end_date"] == "N/A"
    assert third["bid_id"] == "N/A" and third["bid_link"] == "N/A" and third["item_category"] == "Helmet"
    assert third["quantity"] == 0 and third["department"] == "N/A" and third["buyer_name"] == "N/A"
    assert fourth["bid_link"] == "https://other.example/showbidDocument/4" and fourth["bid_value"] == 0.0


def test_link_result_pages_takes_latest_fetch(spark):
    p = pages(spark)
    links = {r["card_no"]: r for r in extract.link_result_pages(extract.parsed_cards(p), p).collect()}
    assert links[1]["result_page_id"] == 11
    assert links[2]["result_url"] is None and links[2]["result_page_id"] is None
    assert links[4]["result_page_id"] == 12


def test_bid_details(spark):
    details = {r["page_id"]: r for r in extract.extract_bid_details(extract.parsed_results(pages(spark))).collect()}
    assert details[10]["bid_id"] == "GEM/2026/B/7000001" and details[10]["bid_status"] == "Bid Award"
    assert details[10]["ministry"] == "N/A" and details[10]["office"] == "Zone 1"
    assert details[10]["bid_validity"] == "N/A"
    assert details[12]["bid_id"] == "N/A"
    assert details[13]["bid_id"] == "1. BID DETAILS"


def test_tables_and_mapping(spark):
    parsed = extract.parsed_results(pages(spark))
    tables = {(r["page_id"], r["panel"]): r for r in extract.extract_tables(parsed).collect()}
    tech = tables[(10, "technical")]
    assert tech["headers"] == ["result", "bidder", "notes", "sr"]
    assert len(tech["rows"]) == 3 and tech["rows"][2] == ["Not Qualified", "Gamma"]
    assert (13, "financial") not in tables and (12, "technical") not in tables
    mapping = {(r["page_id"], r["panel"], r["field"]): r["col_index"] for r in extract.map_columns(
        extract.extract_tables(parsed)).collect()}
    assert mapping[(10, "technical", "tech_status")] == 0
    assert mapping[(10, "technical", "seller_name")] == 1
    assert mapping[(10, "technical", "s_no")] == 3
    assert mapping[(13, "technical", "tech_status")] == 2  # 'EMD Status' comes before 'Status'


def test_technical_and_financial_records(spark):
    parsed = extract.parsed_results(pages(spark))
    tech = {r["row_no"]: r for r in extract.technical_records(parsed).where("page_id = 10").collect()}
    assert tech[0]["seller_name"] == "Acme" and tech[0]["technically_qualified"]
    assert tech[1]["tech_status_raw"] == "Disqualified" and not tech[1]["technically_qualified"]
    assert tech[2]["seller_name"] == "Gamma" and tech[2]["participated_on"] == "N/A"
    assert not tech[2]["technically_qualified"]
    fin = {r["row_no"]: r for r in extract.financial_records(parsed).where("page_id = 10").collect()}
    assert fin[0]["quoted_price"] == 23482.0 and fin[0]["rank"] == "L1"
    assert fin[1]["quoted_price"] == 0.0
    assert fin[2]["quoted_price"] == 24000.0


def test_merge_and_evaluate(spark):
    parsed = extract.parsed_results(pages(spark))
    rows = extract.evaluate_bids(parsed).where("page_id = 10").collect()
    by_key = {(r["evaluation_round"], r["row_no"]): r for r in rows}
    acme = by_key[("Both", 0)]
    assert acme["vendor_name"] == "ACME" and acme["technically_qualified"] and acme["remarks"] == "Qualified"
    assert acme["awarded_flag"] and acme["bid_id"] == "GEM/2026/B/7000001"
    assert by_key[("Financial", 1)]["vendor_name"] == "Delta"
    assert by_key[("Both", 2)]["remarks"] == "Disqualified"
    gamma = by_key[("Technical", 2)]
    assert gamma["vendor_rank"] == "N/A" and gamma["quoted_price"] == 0.0 and not gamma["financially_qualified"]
    assert len(rows) == 4
    # Two priced quotes (Delta's is zero): low participation, spread 2.21 percent.
    assert acme["anomaly_low_participation"] and acme["price_spread_pct"] == 2.21
    heading = extract.merge_evaluations(parsed).where("page_id = 13").collect()
    assert [r["bid_id"] for r in heading] == ["N/A"]


def test_positional_sellers_and_winner(spark):
    parsed = extract.parsed_results(pages(spark))
    sellers = {r["page_id"]: r for r in extract.positional_sellers(parsed).collect()}
    fin = sellers[10]["financial_sellers"]
    assert [s["s_no"] for s in fin] == [1, 2, 0]
    assert fin[0]["rank"] == "L1" and fin[0]["total_price"] == 23482.0 and fin[1]["total_price"] == 0.0
    tech = sellers[10]["technical_sellers"]
    assert len(tech) == 3 and tech[0]["seller_name"] == "Acme" and tech[0]["status"] == "N/A"
    assert sellers[12]["financial_sellers"] == [] and sellers[13]["financial_sellers"] == []
    winners = {r["page_id"]: r for r in extract.resolve_winner(extract.positional_sellers(parsed)).collect()}
    assert winners[10]["winner_name"] == "ACME" and winners[10]["awarded_value"] == 23482.0
    assert winners[12]["winner_name"] == "" and winners[12]["awarded_value"] == 0.0


def test_workers_get_a_bounded_number_of_pages_at_once(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield batch[["page_id", "url", "batch_no", "_seq"]].head(1).assign(
                _seq=len(batch), block_bid_text=None, collapse_anchor_text=None, heading_anchor_text=None,
                details=None, technical=None, financial=None,
            )

    monkeypatch.setattr(extract, "parse_result_pages", sizes)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    stored = spark.range(0, 5000, 1, 1).selectExpr(
        "id as page_id", f"'{BASE}bidding/getBidResultView/1' as url", "0 as batch_no", "id as _seq", "'<p>x</p>' as html"
    )
    found = [r["_seq"] for r in extract.parsed_results(stored).collect()]
    assert sum(found) == 5000 and max(found) <= 2000


def test_winner_rules(spark):
    from pyspark.sql import functions as F

    def winner(ranks):
        entries = [(i, f"S{i}", "x", float(i), r) for i, r in enumerate(ranks)]
        df = spark.createDataFrame([(1, entries)], "page_id long, financial_sellers array<struct<s_no:int,"
                                   "seller_name:string,offered_item:string,total_price:double,rank:string>>")
        return extract.resolve_winner(df.withColumn("technical_sellers", F.array())).collect()[0]["winner_name"]

    assert winner(["L2", "L10"]) == "S1"
    assert winner(["N/A", "N/A"]) == "S0"
    assert winner(["L1", "L1", "L2"]) == "S1"
    assert winner(["l1", "L3"]) == "S0"
