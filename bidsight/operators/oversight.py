"""Reports for buyers' auditors: inflated quotes, captured buyers, rivals that keep meeting.

``evaluations`` and ``listings`` are the cleaned tables as the reports read them
(:func:`bidsight.operators.reports.report_input`), with one listing per tender id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidsight.functions.numbers import cents
from bidsight.operators import extract
from bidsight.operators.bids import is_priced


def _buyers(listings: DataFrame, *columns: str) -> DataFrame:
    return listings.where(F.col("bid_id").isNotNull()).select("bid_id", *columns)


def price_outlier_quotes(rows: DataFrame, listings: DataFrame, above: float = 2.0) -> DataFrame:
    """Priced quotes of more than ``above`` times the median quote of their page.

    ``rows`` are cleaned seller rows before deduplication. Unlike the spread flag, this
    finds the seller that inflates, and pages where several do. Tenders without a listing
    have a null ministry.
    """
    priced = rows.where(is_priced())
    medians = priced.groupBy("source_page").agg(F.median("quoted_price").alias("median_quote"))
    outliers = priced.join(medians, "source_page").where(F.col("quoted_price") > above * F.col("median_quote"))
    return outliers.join(_buyers(listings, "ministry"), "bid_id", "left").select(
        "_seq", "source_page", "bid_id", "vendor_name", "ministry", "quoted_price", "median_quote",
        (F.col("quoted_price") / F.col("median_quote")).alias("multiple"),
    )


def ministry_vendor_capture(evaluations: DataFrame, listings: DataFrame) -> DataFrame:
    """Share of each ministry's awarded rows that its most frequent winner has.

    Of equally frequent winners the first by name is taken.
    """
    awarded = evaluations.where(F.col("awarded_flag") & F.col("vendor_name").isNotNull()).groupBy("bid_id", "vendor_name").count()
    wins = (
        awarded.join(_buyers(listings, "ministry").where("ministry is not null"), "bid_id")
        .groupBy("ministry", "vendor_name").agg(F.sum("count").alias("wins"))
    )
    top = F.min(F.struct((-F.col("wins")).alias("order"), "vendor_name", "wins")).alias("top")
    return wins.groupBy("ministry").agg(F.sum("wins").alias("awarded_rows"), top).select(
        "ministry", "awarded_rows", F.col("top.vendor_name").alias("top_vendor"), F.col("top.wins").alias("top_vendor_rows"),
        (F.col("top.wins") / F.col("awarded_rows") * 100).alias("top_vendor_share_pct"),
    )


def award_month_trend(evaluations: DataFrame, listings: DataFrame) -> DataFrame:
    """Awarded tenders and their total value per ministry and month of the listing's end.

    A tender counts with the first priced of its awarded rows, else with 0. Unknown
    ministries and months form groups of their own.
    """
    paid = F.when(F.col("quoted_price") > 0, F.col("_seq"))
    tenders = evaluations.where("awarded_flag").groupBy("bid_id").agg(F.min_by("quoted_price", paid).alias("value"))
    month = F.trunc(F.col("end_date").cast("date"), "month")
    return (
        tenders.join(_buyers(listings, "ministry", month.alias("month")), "bid_id")
        .groupBy("ministry", "month")
        .agg(
            F.count(F.lit(1)).alias("awarded_tenders"),
            (F.coalesce(F.sum(cents(F.col("value"))), F.lit(0)) / 100.0).alias("total_awarded_value"),
        )
    )


def unqualified_awards(evaluations: DataFrame, listings: DataFrame) -> DataFrame:
    """Awarded rows of sellers that failed the technical round or never took part in it."""
    suspect = evaluations.where(F.col("awarded_flag") & ~F.coalesce("technically_qualified", F.lit(False)))
    return suspect.select("_seq", "bid_id", "vendor_name", "evaluation_round", "remarks", "quoted_price").join(
        _buyers(listings, "ministry", "department"), "bid_id", "left"
    ).select("_seq", "bid_id", "vendor_name", "evaluation_round", "remarks", "quoted_price", "ministry", "department")


def repeat_rivals(evaluations: DataFrame, min_tenders: int = 3) -> DataFrame:
    """Pairs of sellers that meet in ``min_tenders`` tenders or more, with wins and equal prices.

    Names are compared in lower case. Sellers with fewer tenders than that cannot be in a
    pair and are dropped before sellers are paired within their tenders.
    """
    entries = (
        evaluations.where(is_priced() & F.col("bid_id").isNotNull() & F.col("vendor_name").isNotNull())
        .groupBy("bid_id", F.lower("vendor_name").alias("seller"))
        .agg(F.max("awarded_flag").alias("won"), F.collect_set("quoted_price").alias("prices"))
    )
    regulars = entries.groupBy("seller").count().where(F.col("count") >= min_tenders).select("seller")
    entries = entries.join(regulars, "seller", "left_semi")
    a = entries.select("bid_id", F.col("seller").alias("seller_a"), F.col("won").alias("won_a"), F.col("prices").alias("prices_a"))
    b = entries.select("bid_id", F.col("seller").alias("seller_b"), F.col("won").alias("won_b"), F.col("prices").alias("prices_b"))
    return (
        a.join(b, "bid_id").where("seller_a < seller_b")
        .groupBy("seller_a", "seller_b")
        .agg(
            F.count(F.lit(1)).alias("shared_tenders"),
            F.count_if("won_a").alias("wins_a"),
            F.count_if("won_b").alias("wins_b"),
            F.count_if(F.arrays_overlap("prices_a", "prices_b")).alias("same_price_tenders"),
        )
        .where(F.col("shared_tenders") >= min_tenders)
    )


def _changed(values: str) -> Column:
    """Sellers of both fetches for which the set of ``values`` differs."""

    def of(rows: str, seller: Column) -> Column:
        own = F.filter(F.col(rows), lambda r: r["seller"] == seller)
        return F.array_sort(F.array_distinct(F.transform(own, lambda r: r[values])))

    both = F.array_intersect("sellers", "previous.sellers")
    return F.size(F.filter(both, lambda s: of("offers", s) != of("previous.offers", s))).cast("long")


def refetched_page_changes(fetches: DataFrame) -> DataFrame:
    """Fetches of a result page whose sellers, prices or ranks differ from the fetch before.

    Fetches without any seller, such as error pages, are passed over.
    """
    parsed = extract.parsed_results(fetches.withColumn("batch_no", F.lit(0)))
    offers = F.transform(
        "merged",
        lambda m: F.struct(
            F.lower(m["vendor_name"]).alias("seller"), m["quoted_price"].alias("price"), m["vendor_rank"].alias("rank")
        ),
    )
    listed = extract.merged_pages(parsed).where(F.size("merged") > 0).select("page_id", offers.alias("offers"))
    pages = fetches.select("page_id", "url", "fetched_at", "_seq").join(
        listed.select("page_id", "offers", F.array_distinct(F.col("offers.seller")).alias("sellers")), "page_id"
    )
    in_order = Window.partitionBy("url").orderBy("fetched_at", "_seq", "page_id")
    pairs = pages.withColumn("previous", F.lag(F.struct("page_id", "offers", "sellers")).over(in_order)).where("previous is not null")
    counts = pairs.select(
        "page_id", "url", "fetched_at", F.col("previous.page_id").alias("previous_page_id"),
        F.size(F.array_except("sellers", "previous.sellers")).cast("long").alias("sellers_added"),
        F.size(F.array_except("previous.sellers", "sellers")).cast("long").alias("sellers_removed"),
        _changed("price").alias("prices_changed"),
        _changed("rank").alias("ranks_changed"),
    )
    return counts.where("sellers_added + sellers_removed + prices_changed + ranks_changed > 0")
