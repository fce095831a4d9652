"""Field rules over stored pages: listings, result details, seller tables.

The page parser (:mod:`bidsight.sources.pages`) yields raw candidate values;
the selector fallbacks, defaults, header-synonym mapping, cell lookups, the
merge of the two evaluation rounds and the per-page analytics are all
column expressions and joins here. Pages are filtered by URL before parsing
and only the needed columns reach Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsight.functions import (
    buyer_from_department,
    clean_amount,
    digits_to_int,
    extract_bid_id,
    first_line,
    qualified_status,
    strip_ws,
)
from bidsight.functions.numbers import cents
from bidsight.functions.text import let
from bidsight.operators.bids import FINANCIAL_ROUNDS, page_metric_columns, with_row_metrics
from bidsight.schemas import ANOMALY_FLAGS
from bidsight.session import prepare_workers
from bidsight.sources.pages import (
    DETAIL_LABELS,
    LISTING_PAGE_SCHEMA,
    RESULT_LINK_FRAGMENTS,
    RESULT_PAGE_SCHEMA,
    parse_listing_pages,
    parse_result_pages,
)

NA = "N/A"
LISTING_URL_FRAGMENT = "all-bids"
# Prefix of the details panel heading that precedes the tender number.
DETAILS_HEADING_PREFIX = "1. BID DETAILS -"

# Header synonyms per canonical field, matched as substrings of the
# lower-cased header; fields are tried in this order.
COMMON_FIELDS = [
    ("s_no", ["s.no", "s no", "sr", "serial", "#"]),
    ("seller_name", ["seller", "vendor", "firm", "company", "bidder", "name"]),
]
TECHNICAL_FIELDS = COMMON_FIELDS + [
    ("participated_on", ["participated", "date", "bid date", "submission"]),
    ("mse_mii_status", ["mse", "mii", "msme", "make in india", "startup"]),
    ("tech_status", ["status", "result", "qualified", "evaluation"]),
]
FINANCIAL_FIELDS = COMMON_FIELDS + [
    ("offered_item", ["item", "offered", "product", "description", "category"]),
    ("quoted_price", ["price", "amount", "total", "value", "quote", "bid price"]),
    ("rank", ["rank", "l1", "position", "order"]),
]

PANEL_FIELDS = {"technical": TECHNICAL_FIELDS, "financial": FINANCIAL_FIELDS}

EVALUATION_COLUMNS = [
    "page_id",
    "row_no",
    "bid_id",
    "vendor_name",
    "vendor_rank",
    "quoted_price",
    "technically_qualified",
    "financially_qualified",
    "bid_status",
    "remarks",
    "evaluation_round",
]
EVALUATED_COLUMNS = EVALUATION_COLUMNS + [
    "awarded_flag",
    "l1_price",
    "l1_vs_vendor_diff",
    "l1_vs_vendor_pct",
    "avg_quote",
    "price_spread_pct",
    *ANOMALY_FLAGS,
]


# Pages ------------------------------------------------------------------------------------


def listing_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("url").contains(LISTING_URL_FRAGMENT))


def result_pages(pages: DataFrame) -> DataFrame:
    is_result = F.lit(False)
    for fragment in RESULT_LINK_FRAGMENTS:
        is_result = is_result | F.col("url").contains(fragment)
    return pages.where(is_result)


def parsed_cards(pages: DataFrame) -> DataFrame:
    """One row per card of every listing page, with its raw candidate fields."""
    prepare_workers(pages.sparkSession)
    parsed = (
        listing_pages(pages)
        .select("page_id", "url", "batch_no", "_seq", "html")
        .mapInPandas(parse_listing_pages, LISTING_PAGE_SCHEMA)
    )
    return parsed.select("page_id", "url", "batch_no", "_seq", F.posexplode("cards").alias("pos", "c")).select(
        "page_id", "url", "batch_no", "_seq", (F.col("pos") + 1).cast("int").alias("card_no"), "c.*"
    )


def parsed_results(pages: DataFrame) -> DataFrame:
    """One row per result page with its raw details and evaluation tables.

    What follows works within these rows. A job with several branches over them
    stages them first, so that each page is parsed once.
    """
    prepare_workers(pages.sparkSession)
    return (
        result_pages(pages)
        .select("page_id", "url", "batch_no", "_seq", "html")
        .mapInPandas(parse_result_pages, RESULT_PAGE_SCHEMA)
    )


# Listing cards ----------------------------------------------------------------------------


def _first_of(*pairs: tuple[Column, Column], default: Column | str = NA) -> Column:
    """The value of the first pair whose element exists (its text is not null)."""
    out = None
    for exists, value in pairs:
        out = F.when(exists.isNotNull(), value) if out is None else out.when(exists.isNotNull(), value)
    return out.otherwise(F.lit(default) if isinstance(default, str) else default)


def _less(text: Column, label: str) -> Column:
    return strip_ws(F.replace(text, F.lit(label), F.lit("")))


def card_bid_id() -> Column:
    return _first_of(
        (F.col("bid_no_text"), strip_ws("bid_no_text")),
        (F.col("show_text"), strip_ws("show_text")),
    )


def listing_columns() -> dict[str, Column]:
    """The ten listing fields of a parsed card, with fallbacks and defaults."""
    data_content = F.col("items_data_content")
    item_category = (
        F.when(~F.col("items_found"), F.lit(NA))
        .when(F.col("items_anchor_text").isNotNull() & data_content.isNotNull() & (data_content != ""),
              strip_ws(data_content))
        .when(F.col("items_anchor_text").isNotNull(), strip_ws("items_anchor_text"))
        .otherwise(_less(F.col("items_parent_text"), "Items:"))
    )
    department = _first_of(
        (F.col("department_sibling_text"), F.replace(strip_ws("department_sibling_text"), F.lit("\n"), F.lit(" / "))),
        (
            F.col("department_block_text"),
            F.replace(_less(F.col("department_block_text"), "Department Name And Address:"), F.lit("\n"), F.lit(" / ")),
        ),
    )
    buyer = F.when(
        department.isin("", NA), F.lit(NA)
    ).otherwise(F.coalesce(buyer_from_department(department), F.lit(NA)))
    return {
        "bid_id": card_bid_id(),
        "bid_link": _first_of((F.col("bid_no_text"), F.col("bid_no_href")), (F.col("show_text"), F.col("show_href"))),
        "item_category": item_category,
        "quantity": digits_to_int("quantity_text"),
        "department": department,
        "buyer_name": buyer,
        "start_date": F.coalesce(strip_ws("start_primary"), strip_ws("start_fallback"), F.lit(NA)),
        "end_date": F.coalesce(strip_ws("end_primary"), strip_ws("end_fallback"), F.lit(NA)),
        "bid_status": _first_of(
            (F.col("status_text"), _less(F.col("status_text"), "Status:")),
            (F.col("status_badge_text"), strip_ws("status_badge_text")),
        ),
        "bid_value": F.lit(0.0),
    }


def extract_listings(cards: DataFrame) -> DataFrame:
    """Ten listing fields per card of :func:`parsed_cards`."""
    cols = listing_columns()
    return cards.select("page_id", "card_no", *[c.alias(name) for name, c in cols.items()])


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """For each URL, the page fetched last (then the largest page id)."""
    return pages.groupBy("url").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("result_page_id")
    )


def link_result_pages(cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Each card with its result link and the stored page that link points to."""
    links = cards.select("page_id", "card_no", F.col("result_href").alias("result_url"))
    latest = latest_page_per_url(pages).withColumnRenamed("url", "result_url")
    return links.join(latest, "result_url", "left").select("page_id", "card_no", "result_url", "result_page_id")


# Result pages -----------------------------------------------------------------------------


def details_bid_id() -> Column:
    """Tender number of a result page as its result record reads it."""
    anchor = F.col("collapse_anchor_text")
    return F.coalesce(
        extract_bid_id("block_bid_text"),
        extract_bid_id(anchor),
        F.when(anchor.isNotNull(), _less(anchor, DETAILS_HEADING_PREFIX)),
        F.lit(NA),
    )


def evaluation_bid_id() -> Column:
    """Tender number of a result page as its evaluation rows read it."""
    return F.coalesce(
        extract_bid_id("block_bid_text"),
        extract_bid_id("collapse_anchor_text"),
        extract_bid_id("heading_anchor_text"),
        F.lit(NA),
    )


DETAIL_COLUMNS = [
    "bid_status",
    "bid_validity",
    "start_date",
    "end_date",
    "opening_date",
    "contract_duration",
    "ministry",
    "department",
    "organisation",
    "office",
]


def _detail(i: int) -> Column:
    return F.coalesce(strip_ws(F.get(F.col("details"), i)), F.lit(NA))


def detail_columns() -> list[Column]:
    """Tender number and the ten labelled detail fields of a parsed result page."""
    assert len(DETAIL_COLUMNS) == len(DETAIL_LABELS)
    return [details_bid_id().alias("bid_id"), *[_detail(i).alias(name) for i, name in enumerate(DETAIL_COLUMNS)]]


def extract_bid_details(parsed: DataFrame) -> DataFrame:
    """Tender number and the ten labelled detail fields of every result page."""
    return parsed.select("page_id", *detail_columns())


def _strip_cells(rows: Column) -> Column:
    return F.transform(rows, lambda r: F.transform(r, lambda c: strip_ws(c)))


def _non_empty(rows: Column) -> Column:
    return F.filter(rows, lambda r: F.exists(r, lambda c: c != ""))


def _panel_struct(name: str) -> Column:
    return F.struct(
        F.lit(name).alias("panel"),
        F.transform(F.col(f"{name}.headers"), lambda h: F.lower(strip_ws(h))).alias("headers"),
        _non_empty(_strip_cells(F.col(f"{name}.rows"))).alias("rows"),
    )


def extract_tables(parsed: DataFrame) -> DataFrame:
    """Headers and non-empty body rows of each evaluation panel that exists."""
    panels = F.array(*[F.when(F.col(name).isNotNull(), _panel_struct(name)) for name in ["technical", "financial"]])
    return parsed.select("page_id", F.inline(F.array_compact(panels))).select("page_id", "panel", "headers", "rows")


def _field_spec(fields: list[tuple[str, list[str]]]) -> Column:
    return F.array(
        *[
            F.struct(F.lit(name).alias("field"), F.array(*[F.lit(s) for s in synonyms]).alias("synonyms"))
            for name, synonyms in fields
        ]
    )


def header_mapping(headers: Column, panel: Column, fields: dict[str, list] = PANEL_FIELDS) -> Column:
    """Greedy header-to-field mapping as ``array<struct<field, col_index>>``.

    Headers are taken left to right; each takes the first field, in field
    order, that is still unmapped and has a synonym inside the header.
    """
    spec = F.when(panel == "technical", _field_spec(fields["technical"])).otherwise(_field_spec(fields["financial"]))
    indexed = F.transform(headers, lambda h, i: F.named_struct(F.lit("h"), h, F.lit("i"), i))
    start = F.array().cast("array<struct<field:string,col_index:int>>")

    def step(acc: Column, x: Column) -> Column:
        free = F.filter(
            spec,
            lambda f: ~F.exists(acc, lambda a: a["field"] == f["field"])
            & F.exists(f["synonyms"], lambda s: x["h"].contains(s)),
        )
        taken = F.named_struct(F.lit("field"), F.get(free, 0)["field"], F.lit("col_index"), x["i"])
        return F.when(F.size(free) > 0, F.concat(acc, F.array(taken))).otherwise(acc)

    return F.aggregate(indexed, start, step)


def map_columns(tables: DataFrame, fields: dict[str, list] = PANEL_FIELDS) -> DataFrame:
    """Column position of every canonical field found in each panel's headers.

    ``fields`` lists the fields of each panel with the synonyms to look for.
    """
    mapping = header_mapping(F.col("headers"), F.col("panel"), fields)
    return tables.select("page_id", "panel", F.explode(mapping).alias("m")).select("page_id", "panel", "m.field", "m.col_index")


def header_drift(tables: DataFrame, pages: DataFrame, fields: dict[str, list] = PANEL_FIELDS) -> DataFrame:
    """The header layouts of each panel, when they were seen, and what the synonyms leave open."""
    layouts = tables.select("page_id", "panel", "headers").join(pages.select("page_id", "fetched_at"), "page_id").groupBy(
        "panel", "headers"
    ).agg(F.count("*").alias("pages"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    mapped = layouts.withColumn("m", header_mapping(F.col("headers"), F.col("panel"), fields))
    names = {panel: F.array(*[F.lit(name) for name, _ in own]) for panel, own in fields.items()}
    own = F.when(F.col("panel") == "technical", names["technical"]).otherwise(names["financial"])
    return mapped.select(
        "panel", "headers", "pages", "first_seen", "last_seen",
        F.filter("headers", lambda _, i: ~F.array_contains(F.col("m.col_index"), i)).alias("unmapped_headers"),
        F.filter(own, lambda f: ~F.array_contains(F.col("m.field"), f)).alias("missing_fields"),
    )


def _lookup(cols: Column, cells: Column, field: str, default: str = NA) -> Column:
    """The cell of ``field``, of cells already trimmed; ``default`` when unmapped, out of range or blank."""
    cell = F.get(cells, F.try_element_at(cols, F.lit(field)))
    return F.when(cell.isNull() | (cell == ""), F.lit(default)).otherwise(cell)


def _records(panel: str, build) -> Column:
    """The panel's non-empty rows as records, rows without a seller dropped.

    ``build(cols, cells, row_no)`` returns the record's field/value pairs.
    A stored page is one input row whose size its HTML bounds, so the whole
    table is handled inside that row with array functions.
    """
    table = _panel_struct(panel)
    cols = F.map_from_entries(header_mapping(table["headers"], F.lit(panel)))

    def per_table(t: Column) -> Column:
        indexed = F.transform(t["rows"], lambda r, i: F.named_struct(F.lit("cells"), r, F.lit("row_no"), i))
        kept = F.filter(indexed, lambda x: _lookup(t["cols"], x["cells"], "seller_name") != NA)
        return F.transform(kept, lambda x: F.named_struct(*build(t["cols"], x["cells"], x["row_no"])))

    bound = F.named_struct(F.lit("rows"), table["rows"], F.lit("cols"), cols)
    return F.when(F.col(panel).isNotNull(), let(bound, per_table)).otherwise(F.array())


def _technical(cols: Column, cells: Column, row_no: Column) -> list[Column]:
    status = _lookup(cols, cells, "tech_status")
    return [
        F.lit("row_no"), row_no,
        F.lit("seller_name"), first_line(_lookup(cols, cells, "seller_name")),
        F.lit("participated_on"), _lookup(cols, cells, "participated_on"),
        F.lit("mse_mii_status"), _lookup(cols, cells, "mse_mii_status"),
        F.lit("tech_status_raw"), status,
        F.lit("technically_qualified"), qualified_status(status),
    ]


def _financial(cols: Column, cells: Column, row_no: Column) -> list[Column]:
    return [
        F.lit("row_no"), row_no,
        F.lit("seller_name"), first_line(_lookup(cols, cells, "seller_name")),
        F.lit("offered_item"), _lookup(cols, cells, "offered_item"),
        F.lit("quoted_price"), F.coalesce(clean_amount(_lookup(cols, cells, "quoted_price", "0")), F.lit(0.0)),
        F.lit("rank"), first_line(_lookup(cols, cells, "rank")),
    ]


def technical_records(parsed: DataFrame) -> DataFrame:
    """Seller records of every technical table; rows without a seller are dropped."""
    return parsed.select("page_id", F.inline(_records("technical", _technical))).select(
        "page_id", "row_no", "seller_name", "participated_on", "mse_mii_status", "tech_status_raw",
        "technically_qualified",
    )


def financial_records(parsed: DataFrame) -> DataFrame:
    """Seller quotes of every financial table; unreadable prices give 0.0."""
    return parsed.select("page_id", F.inline(_records("financial", _financial))).select(
        "page_id", "row_no", "seller_name", "offered_item", "quoted_price", "rank"
    )


def _merged(tech: Column, fin: Column) -> Column:
    """Both rounds of one page merged on the lower-cased seller name.

    A financial row takes the last technical row of the same name; technical
    rows whose name no financial row carries follow on their own. Repeated
    financial rows and repeated technical-only rows all stay.
    """

    def financial_row(f: Column) -> Column:
        same = F.filter(tech, lambda t: F.lower(t["seller_name"]) == F.lower(f["seller_name"]))
        return let(F.try_element_at(same, F.lit(-1)), lambda m: F.named_struct(
            F.lit("row_no"), f["row_no"],
            F.lit("vendor_name"), f["seller_name"],
            F.lit("vendor_rank"), f["rank"],
            F.lit("quoted_price"), f["quoted_price"],
            F.lit("technically_qualified"), F.coalesce(m["technically_qualified"], F.lit(False)),
            F.lit("financially_qualified"), F.lit(True),
            F.lit("remarks"), F.coalesce(m["tech_status_raw"], F.lit(NA)),
            F.lit("evaluation_round"), F.when(m.isNull(), F.lit("Financial")).otherwise(F.lit("Both")),
        ))

    def technical_row(t: Column) -> Column:
        return F.named_struct(
            F.lit("row_no"), t["row_no"],
            F.lit("vendor_name"), t["seller_name"],
            F.lit("vendor_rank"), F.lit(NA),
            F.lit("quoted_price"), F.lit(0.0),
            F.lit("technically_qualified"), t["technically_qualified"],
            F.lit("financially_qualified"), F.lit(False),
            F.lit("remarks"), t["tech_status_raw"],
            F.lit("evaluation_round"), F.lit("Technical"),
        )

    alone = F.filter(
        tech, lambda t: ~F.exists(fin, lambda f: F.lower(f["seller_name"]) == F.lower(t["seller_name"]))
    )
    return F.concat(F.transform(fin, financial_row), F.transform(alone, technical_row))


def merged_pages(parsed: DataFrame) -> DataFrame:
    """One row per result page: tender number, status and the merged seller rows.

    The records of both rounds are bound first: the merge looks into them again for every row.
    """
    rounds = F.named_struct(
        F.lit("technical"), _records("technical", _technical), F.lit("financial"), _records("financial", _financial)
    )
    return parsed.select(
        "page_id",
        evaluation_bid_id().alias("bid_id"),
        _detail(0).alias("bid_status"),
        let(rounds, lambda r: _merged(r["technical"], r["financial"])).alias("merged"),
    )


def _seller_rows(pages: DataFrame) -> DataFrame:
    """One row per merged seller row of each page.

    A plain ``inline`` lets Spark test beforehand that the array is not empty, for which it
    would build the array a second and a third time. Pages without sellers are dropped after it.
    """
    return pages.select("*", F.inline_outer("merged")).where(F.col("row_no").isNotNull()).drop("merged")


def merge_evaluations(parsed: DataFrame) -> DataFrame:
    """Financial and technical rows of each page merged on the lower-cased seller."""
    return _seller_rows(merged_pages(parsed)).select(*EVALUATION_COLUMNS)


def _page_statistics(merged: Column) -> Column:
    """The statistics of :func:`bidsight.operators.bids.page_stats` over one page's rows."""
    priced = F.filter(merged, lambda x: x["financially_qualified"] & (x["quoted_price"] > 0))
    prices = F.transform(priced, lambda x: x["quoted_price"])
    first_l1 = F.get(
        F.filter(merged, lambda x: x["evaluation_round"].isin(FINANCIAL_ROUNDS) & (x["vendor_rank"] == "L1")), 0
    )
    return let(prices, lambda p: F.named_struct(
        F.lit("_l1"), F.array_min(p),
        F.lit("_pmax"), F.array_max(p),
        F.lit("_cents"), F.aggregate(p, F.lit(0).cast("long"), lambda acc, x: acc + cents(x)),
        F.lit("_n"), F.size(p).cast("long"),
        F.lit("_nd"), F.size(F.array_distinct(p)).cast("long"),
        F.lit("_has_l1"), F.exists(merged, lambda x: F.coalesce(x["vendor_rank"] == "L1", F.lit(False))),
        F.lit("_award"), F.lower(first_l1["vendor_name"]),
    ))


def evaluate_bids(parsed: DataFrame, **thresholds) -> DataFrame:
    """Merged rows with award flag, gaps to L1 and the five anomaly flags per page.

    Everything is computed inside each page's row (its tables are bounded by
    the page size), so no shuffle follows the parse.
    """
    pages = merged_pages(parsed).select("*", _page_statistics(F.col("merged")).alias("s")).select(
        "page_id", "bid_id", "bid_status", "merged", "s.*"
    )
    metrics = page_metric_columns(**thresholds)
    per_page = pages.select(
        "page_id", "bid_id", "bid_status", "merged", "_award",
        *[metrics[k].alias(k) for k in ["l1_price", "avg_quote", "price_spread_pct", *ANOMALY_FLAGS]],
    )
    return with_row_metrics(_seller_rows(per_page)).select(*EVALUATED_COLUMNS)


def _position_number(c: Column) -> Column:
    return F.when(c.rlike("^[0-9]+$"), F.coalesce(c.try_cast("int"), F.lit(0))).otherwise(F.lit(0))


def seller_lists() -> list[Column]:
    """Both seller lists of a parsed result page, read by cell position."""

    def usable(panel: str) -> Column:
        rows = F.coalesce(_strip_cells(F.col(f"{panel}.rows")), F.array().cast("array<array<string>>"))
        return F.filter(rows, lambda r: F.size(r) >= 4)

    technical = F.transform(
        usable("technical"),
        lambda r: F.struct(
            _position_number(r[0]).alias("s_no"),
            first_line(r[1]).alias("seller_name"),
            r[2].alias("participated_on"),
            r[3].alias("mse_mii_status"),
            F.coalesce(F.get(r, 4), F.lit(NA)).alias("status"),
        ),
    )
    financial = F.transform(
        usable("financial"),
        lambda r: F.struct(
            _position_number(r[0]).alias("s_no"),
            first_line(r[1]).alias("seller_name"),
            r[2].alias("offered_item"),
            F.coalesce(clean_amount(r[3]), F.lit(0.0)).alias("total_price"),
            F.coalesce(first_line(F.get(r, 4)), F.lit(NA)).alias("rank"),
        ),
    )
    return [technical.alias("technical_sellers"), financial.alias("financial_sellers")]


def positional_sellers(parsed: DataFrame) -> DataFrame:
    """Both seller lists of each result page read by cell position."""
    return parsed.select("page_id", *seller_lists())


def winner_entry(sellers: Column) -> Column:
    """Last exact ``L1``; else first rank containing ``L1``; else the first entry."""
    exact = F.filter(sellers, lambda x: x["rank"] == "L1")
    loose = F.filter(sellers, lambda x: x["rank"].contains("L1"))
    return (
        F.when(F.size(exact) > 0, F.element_at(exact, -1))
        .when(F.size(loose) > 0, F.get(loose, 0))
        .otherwise(F.get(sellers, 0))
    )


def winner_columns() -> list[Column]:
    """Winner and awarded value of a page, given its ``financial_sellers``."""
    w = winner_entry(F.col("financial_sellers"))
    return [
        F.when(w.isNull(), F.lit("")).otherwise(w["seller_name"]).alias("winner_name"),
        F.when(w.isNull(), F.lit(0.0)).otherwise(w["total_price"]).alias("awarded_value"),
    ]


def resolve_winner(positional: DataFrame) -> DataFrame:
    """Winner and awarded value of each page, as the portal's result record gives them."""
    return positional.select("page_id", *winner_columns())
