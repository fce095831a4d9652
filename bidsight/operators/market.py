"""Market reports: usual prices of items, sellers under one name, and how tenders change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsight.functions import clean_text
from bidsight.operators.normalize import clean_listings, dedup_first
from bidsight.operators.ordering import numbered
from bidsight.schemas import CLEAN_LISTINGS


def item_price_benchmark(raw_results: DataFrame, listings: DataFrame) -> DataFrame:
    """The usual price per piece of every offered item, from all quotes in past results.

    A quote counts if it has a price above 0 and its tender a quantity above 0; its seller,
    rank and award do not matter. ``listings`` are cleaned report inputs.
    """
    results = dedup_first(
        raw_results.select(clean_text("bid_id").alias("bid_id"), "_seq", "financial_sellers"), ["bid_id"]
    )
    quotes = results.where(F.col("bid_id").isNotNull()).select("bid_id", F.explode("financial_sellers").alias("q"))
    price = F.col("total_price")
    # NaN counts as the largest number in Spark, so one bound excludes it with infinity.
    priced = quotes.select("bid_id", clean_text("q.offered_item").alias("offered_item"), "q.total_price").where(
        F.col("offered_item").isNotNull() & (price > 0) & (price < float("inf"))
    )
    quantities = listings.where("quantity > 0").select("bid_id", "quantity")
    units = numbered(
        priced.join(quantities, "bid_id").select("offered_item", "bid_id", (price / F.col("quantity")).alias("unit_price")),
        "offered_item", "unit_price",
    )
    items = units.groupBy("offered_item").agg(
        F.count_distinct("bid_id").alias("tenders"),
        F.count("*").alias("quotes"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.min("number").alias("first"),
    )
    middle = F.array(F.expr("first + (quotes - 1) div 2"), F.expr("first + quotes div 2"))
    medians = (
        items.select("offered_item", F.explode(middle).alias("number"))
        .join(units.select("number", "unit_price"), "number")
        .groupBy("offered_item").agg((F.sum("unit_price") / 2).alias("median_unit_price"))
    )
    return items.join(medians, "offered_item").select(
        "offered_item", "tenders", "quotes", "min_unit_price", "median_unit_price", "max_unit_price"
    )


def seller_key(name: Column) -> Column:
    """A seller's name without case, punctuation and the usual short forms; the name itself if nothing is left."""
    words = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{N}]+", " "))
    for short, full in {"pvt": "private", "ltd": "limited"}.items():
        words = F.regexp_replace(words, rf"(?<![^ ]){short}(?![^ ])", full)
    return F.when(words == "", name).otherwise(words)


def consolidated_vendors(evaluations: DataFrame, profiles: DataFrame) -> DataFrame:
    """One profile for all spellings of a seller's name, with tenders, wins and vendor-master ids.

    ``evaluations`` are cleaned report inputs, ``profiles`` the valid rows (``name``, ``id``)
    of the vendor master.
    """
    rows = evaluations.where(F.col("vendor_name").isNotNull()).withColumn("seller_key", seller_key(F.col("vendor_name")))
    names = rows.groupBy("seller_key", "vendor_name").count()
    spelled = names.groupBy("seller_key").agg(
        F.min(F.struct(-F.col("count"), "vendor_name"))["vendor_name"].alias("vendor_name"),
        F.count("*").alias("spellings"),
        F.sum("count").alias("evaluation_rows"),
    )
    per_tender = rows.where(F.col("bid_id").isNotNull()).groupBy("seller_key", "bid_id").agg(F.bool_or("awarded_flag").alias("won"))
    tenders = per_tender.groupBy("seller_key").agg(F.count("*").alias("tenders"), F.count_if("won").alias("wins"))
    known = profiles.where(F.col("name").isNotNull()).select(seller_key(F.col("name")).alias("seller_key"), "id").distinct()
    ids = known.groupBy("seller_key").agg(F.sort_array(F.collect_list("id")).alias("vendor_ids"))
    return spelled.join(tenders, "seller_key", "left").join(ids, "seller_key", "left").select(
        "seller_key",
        "vendor_name",
        "spellings",
        "evaluation_rows",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ["tenders", "wins"]],
        F.coalesce("vendor_ids", F.array().cast("array<string>")).alias("vendor_ids"),
    )


def listing_history(raw_listings: DataFrame) -> DataFrame:
    """Every version of each tender's listing, as later records revise it.

    A version starts where a cleaned field differs from the record before. All records are
    numbered by tender and arrival; each then looks up the one before it by number, so a
    tender with very many records is compared in many tasks.
    """
    compared = [c for c in CLEAN_LISTINGS.names if c != "bid_id"]
    rows = numbered(clean_listings(raw_listings, "source_file").where(F.col("bid_id").isNotNull()), "bid_id", "_seq")
    before = rows.select((F.col("number") + 1).alias("number"), F.struct("bid_id", "_seq", *compared).alias("before"))
    same_tender = F.coalesce(F.col("before.bid_id") == F.col("bid_id"), F.lit(False))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), c) for c in compared]))
    starts = numbered(
        rows.join(before, "number", "left")
        .withColumn("changed", F.when(same_tender, differing).otherwise(F.array().cast("array<string>")))
        .where(~same_tender | (F.size("changed") > 0))
        .withColumnRenamed("number", "at").withColumn("before_seq", F.col("before._seq")).drop("before"),
        "at",
    )
    # The record before the next start is the last of this version.
    following = starts.select((F.col("number") - 1).alias("number"), F.col("before_seq").alias("last_seq"))
    very_last = rows.agg(F.max_by("_seq", "number")).first()[0]
    tenders = starts.groupBy("bid_id").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    return starts.join(following, "number", "left").join(tenders, "bid_id").select(
        "bid_id",
        (F.col("number") - F.col("first") + 1).cast("int").alias("version"),
        F.col("_seq").alias("first_seq"),
        F.coalesce("last_seq", F.lit(very_last)).alias("last_seq"),
        "source_file",
        "changed",
        (F.col("number") == F.col("last")).alias("is_current"),
        "quantity",
        "bid_status",
        "end_date",
    )
