"""Streaming page ingest: stored pages arrive in batches and keep the tables current.

Each micro-batch of pages is parsed once; it may hold several arrivals, told apart
by ``batch_no``. Result pages whose text an earlier arrival has brought are skipped
before they are parsed; the rest are evaluated
per page (merged rounds, award flag, gaps, anomaly flags). For each key, the row
of the earliest page in stream order, then the first in merge order (financial
rows, then technical rows, by row number), is appended if the key is new, so a
later page of a stored tender adds the sellers that were missing and changes
nothing else. Rows with an unreadable tender number go to a reject table.
Evaluations and results are written first, listings last. The counters of each
arrival follow, and then the tenders and page texts it has completed, so that a
batch replayed after a failure derives the same rows and counters again.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsight.functions import has_bid_id
from bidsight.operators import extract
from bidsight.operators.incremental import append_new_keys, new_rows, read_target, stage
from bidsight.operators.reports import flag_count
from bidsight.plans.ingest import (
    METRIC_COLUMNS,
    accepted_evaluations,
    card_listings,
    raw_listing_rows,
    result_rows,
    success_rate,
)
from bidsight.schemas import TENDER_PAGES
from bidsight.streaming.appends import run_file_stream

NA = extract.NA
TEXT_HASH = "text_hash string"


def _first_per_key(df: DataFrame, keys: list[str], order) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*others), order).alias("_first"))
    return first.select(*keys, "_first.*")


def ingest_page_batch(pages: DataFrame, out_dir: str, batch_id: int) -> None:
    """Apply one batch of stored pages to the tables under ``out_dir``."""
    spark = pages.sparkSession
    paths = {name: os.path.join(out_dir, name) for name in [
        "vendor_evaluations", "bid_results", "bid_listings", "rejects", "metrics", "completed", "page_texts"
    ]}
    staging = os.path.join(out_dir, "_staging", f"batch_{batch_id}")
    result_pages = extract.result_pages(pages).withColumn("text_hash", F.sha2("html", 256))
    processed = read_target(spark, paths["page_texts"], TEXT_HASH)
    new_texts = result_pages.groupBy("text_hash").agg(F.min("batch_no").alias("batch_no")).join(
        processed, "text_hash", "left_anti"
    )
    changed = result_pages.join(new_texts, ["text_hash", "batch_no"], "left_semi")
    parsed = stage(extract.parsed_results(changed), os.path.join(staging, "parsed_results"))
    tender = parsed.select("page_id", "batch_no", "_seq", extract.evaluation_bid_id().alias("tender"))
    known = tender.where(F.col("tender") != NA)
    readable = parsed.where(extract.evaluation_bid_id() != NA)

    order_cols = known.select("page_id", "batch_no", "_seq")
    evaluated = stage(
        extract.evaluate_bids(readable).join(order_cols, "page_id"), os.path.join(staging, "evaluated")
    )
    merge_order = F.struct(
        "batch_no", "_seq", (F.col("evaluation_round") == "Technical").alias("_tech"), "row_no"
    )
    first_rows = _first_per_key(evaluated, ["bid_id", "vendor_name"], merge_order).select(
        *extract.EVALUATED_COLUMNS
    )
    append_new_keys(spark, first_rows, paths["vendor_evaluations"], ["bid_id", "vendor_name"])

    results = result_rows(readable).join(order_cols, "page_id")
    first_results = _first_per_key(results, ["bid_id"], F.struct("batch_no", "_seq")).drop("batch_no", "_seq")
    append_new_keys(spark, first_results, paths["bid_results"], ["bid_id"])

    listings = card_listings(pages).where(has_bid_id(F.col("bid_id")))
    first_cards = _first_per_key(listings, ["bid_id"], F.struct("batch_no", "_seq", "card_no"))
    append_new_keys(spark, raw_listing_rows(first_cards), paths["bid_listings"], ["bid_id"])

    rejected = tender.where(F.col("tender") == NA).select(
        "page_id", F.lit("unknown_bid_id").alias("reason")
    )
    append_new_keys(spark, rejected, paths["rejects"], ["page_id"])

    tenders = known.groupBy(F.col("tender").alias("bid_id")).agg(F.min("batch_no").alias("batch_no"))
    new_tenders = new_rows(tenders, paths["completed"], ["bid_id"])
    accepted, malformed = accepted_evaluations(evaluated)
    per_bid_flags = evaluated.groupBy("batch_no", "bid_id").agg(F.max(flag_count()).alias("_flags"))
    rows = F.count(F.lit(1))
    counted = [
        (pages, [rows.alias("pages_processed"),
                 F.count_if(F.col("url").contains(extract.LISTING_URL_FRAGMENT)).alias("listing_pages")]),
        (result_pages, [rows.alias("result_pages")]),
        (new_tenders, [rows.alias("bids_processed")]),
        (tender.where(F.col("tender") == NA), [rows.alias("failures")]),
        (accepted, [rows.alias("vendor_rows")]),
        (malformed, [rows.alias("malformed_rows")]),
        (per_bid_flags, [F.sum("_flags").alias("anomaly_flags")]),
    ]
    counters = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [df.groupBy("batch_no").agg(*counts) for df, counts in counted],
    )
    row = counters.groupBy("batch_no").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counters.columns if c != "batch_no"]
    )
    metrics = row.select(
        F.lit(batch_id).cast("long").alias("batch_id"),
        "batch_no",
        "pages_processed",
        "listing_pages",
        "result_pages",
        "bids_processed",
        (F.col("result_pages") - F.col("failures") - F.col("bids_processed")).alias("duplicates_skipped"),
        "failures",
        "vendor_rows",
        "malformed_rows",
        "anomaly_flags",
    )
    append_new_keys(spark, metrics, paths["metrics"], ["batch_id"])
    append_new_keys(spark, tenders.select("bid_id"), paths["completed"], ["bid_id"])
    append_new_keys(spark, new_texts.select("text_hash"), paths["page_texts"], ["text_hash"], by_key=False)


def ingest_page_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Run the page stream over every available file; return the evaluations table."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        ingest_page_batch(batch, out_dir, epoch_id)

    run_file_stream(spark, source, TENDER_PAGES, handle, checkpoint_dir, files_per_trigger)
    return read_target(spark, os.path.join(out_dir, "vendor_evaluations"), _evaluated_schema(spark))


def _evaluated_schema(spark: SparkSession):
    """Schema of the evaluations table, from an empty evaluation of no pages."""
    empty = spark.createDataFrame([], TENDER_PAGES)
    return extract.evaluate_bids(extract.parsed_results(empty)).schema


def stream_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """Run counters accumulated over every processed arrival batch."""
    metrics = spark.read.parquet(os.path.join(out_dir, "metrics"))
    totals = metrics.agg(*[F.sum(c).cast("long").alias(c) for c in METRIC_COLUMNS], F.count(F.lit(1)).alias("batches"))
    return totals.select(
        "batches",
        *METRIC_COLUMNS,
        success_rate(F.col("bids_processed"), F.col("failures")).alias("success_rate_pct"),
    )
