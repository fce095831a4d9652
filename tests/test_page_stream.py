"""Awkward markup and late pages, on portal pages made up for the tests."""

import gc
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bidsight.operators import extract
from bidsight.schemas import TENDER_PAGES
from bidsight.sources import pages as parser
from bidsight.sources.pages import (
    PAGES_AT_ONCE,
    Element,
    card_fields,
    parse_html,
    parse_listing_pages,
    parse_result_pages,
    result_fields,
    text_of,
)
from bidsight.streaming.pages import ingest_page_batch, ingest_page_stream, stream_metrics

URL = "https://portal.example/bidding/getBidResultView/{}"
HEAD = "<tr><th>S.No.</th><th>Seller Name</th><th>Offered Item</th><th>Total Price</th><th>Rank</th></tr>"


def page(tender: str, *sellers: tuple[str, str, str]) -> str:
    rows = "".join(f"<tr><td>{i}</td><td>{n}</td><td>bolt</td><td>{p}</td><td>{r}</td></tr>" for i, (n, p, r) in enumerate(sellers))
    return (
        f'<div class="block_bid_no"><span><b>{tender}</b></span></div>'
        f'<div id="collapseThree"><table><thead>{HEAD}</thead><tbody>{rows}</tbody></table></div>'
    )


def stored(spark, *htmls: str, batch: int = 0):
    rows = [(batch * 100 + i, URL.format(i), "result", h, None, batch, batch * 100 + i) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, TENDER_PAGES)


def sellers(spark, out: str) -> list[tuple]:
    table = spark.read.parquet(os.path.join(out, "vendor_evaluations"))
    return sorted(map(tuple, table.select("bid_id", "vendor_name", "quoted_price").collect()))


def test_rows_without_end_tags_stay_apart():
    html = '<div id="collapseTwo"><table><tbody><tr><td>1<td>Acme<tr><td>2<td>Beta</table></div>'
    assert result_fields(html)["technical"]["rows"] == [["1", "Acme"], ["2", "Beta"]]


def test_nested_table_is_read_once():
    html = (
        '<div id="collapseTwo"><table><tr><td>1</td><td>Acme<table><tr><td>inner</td></tr></table></td>'
        "<td>x</td></tr></table></div>"
    )
    assert result_fields(html)["technical"]["rows"] == [["1", "Acme\ninner", "x"], ["inner"]]


def test_deep_and_broken_pages_are_read():
    assert text_of(parse_html("<div>" * 5000 + "deep")) == "deep"
    card = parse_html('<div class="card"><a class="bid_no_hover" href="http://[x">GEM/2026/B/1</a></div>')
    assert card_fields(card, "https://portal.example/")["bid_no_href"] == "http://[x"
    assert text_of(parse_html("<p>before</p><![unknown[x]]>")) is not None


def test_later_pages_add_missing_sellers(spark, scratch):
    tender = "GEM/2026/B/7000001"
    empty = page(tender)
    first = page(tender, ("Acme", "100", "L1"))
    later = page(tender, ("Acme", "90", "L1"), ("Beta", "120", "L2"))
    steps, whole = os.path.join(scratch, "steps"), os.path.join(scratch, "whole")
    for i, html in enumerate([empty, first, later, later]):
        ingest_page_batch(stored(spark, html, batch=i), steps, i)
    ingest_page_batch(stored(spark, html, batch=3), steps, 3)  # the last batch again
    ingest_page_batch(stored(spark, empty, first, later, later), whole, 0)
    assert sellers(spark, steps) == sellers(spark, whole) == [(tender, "Acme", 100.0), (tender, "Beta", 120.0)]


def test_stream_counters(spark, scratch):
    good = page("GEM/2026/B/7000001", ("Acme", "100", "L1"), ("Beta", "120", ""))
    error = "<h1>Service Unavailable</h1>"
    first = stored(spark, good, error)
    ingest_page_batch(first, scratch, 0)
    ingest_page_batch(first, scratch, 0)
    ingest_page_batch(stored(spark, good, batch=1), scratch, 1)
    m = stream_metrics(spark, scratch).collect()[0].asDict()
    assert (m["batches"], m["pages_processed"], m["result_pages"]) == (2, 3, 3)
    assert (m["bids_processed"], m["duplicates_skipped"], m["failures"]) == (1, 1, 1)
    assert m["vendor_rows"] + m["malformed_rows"] == 2
    assert m["success_rate_pct"] == 50.0


def test_no_exchange_follows_the_parser(spark):
    plan = extract.extract_tables(extract.parsed_results(stored(spark, page("x"))))
    assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()
    assert plan.where(F.col("panel") == "financial").count() == 1


def test_arrivals_in_one_batch_are_counted_apart(spark, scratch):
    good = page("GEM/2026/B/7000001", ("Acme", "100", "L1"), ("Beta", "120", "L2"))
    more = page("GEM/2026/B/7000001", ("Acme", "90", "L1"), ("Gamma", "130", "L2"))
    error = "<h1>Service Unavailable</h1>"
    arrivals = [[good, error, error], [good, more, error], [more, page("GEM/2026/B/7000002", ("Beta", "5", "L1"))]]
    pages = [stored(spark, *htmls, batch=i) for i, htmls in enumerate(arrivals)]
    landing = os.path.join(scratch, "landing")
    for i, df in enumerate(pages):
        df.coalesce(1).write.parquet(os.path.join(landing, str(i)))
        for name in os.listdir(os.path.join(landing, str(i))):
            os.utime(os.path.join(landing, str(i), name), (1000 + i, 1000 + i))
    apart, together = os.path.join(scratch, "apart"), os.path.join(scratch, "together")
    for i, df in enumerate(pages):
        ingest_page_batch(df, apart, i)
    ingest_page_stream(spark, os.path.join(landing, "*", "*.parquet"), together, os.path.join(scratch, "ckpt"))
    assert os.listdir(os.path.join(scratch, "ckpt", "offsets")).count("1") == 0
    assert sellers(spark, together) == sellers(spark, apart)
    counters = stream_metrics(spark, together).collect()
    assert counters == stream_metrics(spark, apart).collect()
    assert (counters[0].batches, counters[0].failures, counters[0].bids_processed) == (3, 2, 2)


@pytest.mark.parametrize("parse", [parse_listing_pages, parse_result_pages])
def test_large_batches_are_parsed_a_few_pages_at_a_time(parse):
    n = 2 * PAGES_AT_ONCE + 1
    pages = pd.DataFrame({"page_id": range(n), "url": URL, "batch_no": 0, "_seq": range(n), "html": page("x")})
    parsed = list(parse(iter([pages, pages[:0]])))
    assert [len(frame) for frame in parsed] == [PAGES_AT_ONCE, PAGES_AT_ONCE, 1]
    assert [i for frame in parsed for i in frame["page_id"]] == list(range(n))


@pytest.mark.parametrize("parse", [parse_listing_pages, parse_result_pages])
def test_trees_of_read_pages_are_freed_at_once(parse):
    card = '<div class="card"><a class="bid_no_hover">x</a></div>'
    pages = pd.DataFrame({"page_id": range(3), "url": URL, "batch_no": 0, "_seq": range(3), "html": card + page("x")})
    gc.collect()
    gc.disable()
    try:
        parsed = list(parse(iter([pages])))
        assert len(parsed[0]) == 3 and not any(isinstance(o, Element) for o in gc.get_objects())
    finally:
        gc.enable()


def tree(element):
    return element.tag, element.attrs, [c if isinstance(c, str) else tree(c) for c in element.children]


@pytest.mark.parametrize("html", [
    page("x", ("A &amp; B", "1", "L1")),
    "<!DOCTYPE html><!-- a --> <TABLE CLASS=\"T\"><tr><td>1<td>2</table>&lt",
    "<title>a</title><style>p</style><p id=\"a\" id=\"b\">x<p>y<br>z",
])
def test_plain_pages_give_the_tree_of_the_full_parser(html, monkeypatch):
    quick = parser._plain_tree(html)
    monkeypatch.setattr(parser, "_plain_tree", lambda html: None)
    assert tree(quick) == tree(parse_html(html))


@pytest.mark.parametrize("html", [
    "<script>a<b></script>", "<title>a<b></title>", "<script>a &amp; b</script>", "<a href='x'>y</a>", "<p", "a < b", "<br/>", "text",
])
def test_other_pages_are_left_to_the_full_parser(html):
    assert parser._plain_tree(html) is None


@pytest.mark.parametrize("read", [extract.merge_evaluations, extract.evaluate_bids])
def test_sellers_of_a_page_are_merged_once(spark, read):
    rows = read(extract.parsed_results(stored(spark, page("x", ("Acme", "1", "L1")), page("x"))))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "lambda" in line]
    assert [r["vendor_name"] for r in rows.collect()] == ["Acme"]
