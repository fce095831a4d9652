"""Jobs over the stored portal pages of a data folder.

Pages are filtered by URL and pruned to the columns the parser needs before
the single Python pass (``mapInPandas``); everything else is DataFrame work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsight.functions import has_bid_id, strip_ws
from bidsight.operators import extract
from bidsight.plans.ingest import completed_ids, scrape_pages_to_raw
from bidsight.plans.pipelines import pages_to_reports
from bidsight.session import work_dir
from bidsight.sources.tables import read_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tender_pages")


def extract_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_listings(extract.parsed_cards(_pages(spark, root)))


def link_result_pages_job(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    return extract.link_result_pages(extract.parsed_cards(pages), pages)


def extract_bid_details_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_bid_details(extract.parsed_results(_pages(spark, root)))


def extract_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_tables(extract.parsed_results(_pages(spark, root)))


def positional_sellers_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.positional_sellers(extract.parsed_results(_pages(spark, root)))


def map_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.map_columns(extract.extract_tables(extract.parsed_results(_pages(spark, root))))


def technical_records_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.technical_records(extract.parsed_results(_pages(spark, root)))


def financial_records_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.financial_records(extract.parsed_results(_pages(spark, root)))


def resolve_winner_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.resolve_winner(extract.positional_sellers(extract.parsed_results(_pages(spark, root))))


def merge_evaluations_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.merge_evaluations(extract.parsed_results(_pages(spark, root)))


def evaluate_bids_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.evaluate_bids(extract.parsed_results(_pages(spark, root)))


def skip_completed_bids(parsed: DataFrame, completed: DataFrame) -> DataFrame:
    """Result pages still to parse: first page per tender, not yet completed.

    The first page per tender is a partial ``min_by`` aggregate, and the
    completed ids are removed with an anti-join, so neither a much-repeated
    tender nor a large checkpoint gathers in one task.
    """
    candidates = parsed.select(
        "page_id", extract.details_bid_id().alias("bid_id"), "batch_no", "_seq"
    ).where(F.col("bid_id") != extract.NA)
    first = candidates.groupBy("bid_id").agg(
        F.min_by("page_id", F.struct("batch_no", "_seq")).alias("page_id")
    )
    return first.join(completed, "bid_id", "left_anti").select("page_id", "bid_id")


def skip_completed_bids_job(spark: SparkSession, root: str) -> DataFrame:
    parsed = extract.parsed_results(_pages(spark, root))
    return skip_completed_bids(parsed, completed_ids(read_table(spark, root, "crawl_checkpoints")))


def resume_pending_pages(cards: DataFrame, completed: DataFrame) -> DataFrame:
    """Listing pages holding at least one readable, not yet completed tender."""
    ids = cards.select(
        "page_id", "url", strip_ws("show_text").alias("bid_id")
    ).where(has_bid_id(F.col("bid_id")))
    open_cards = ids.join(completed, "bid_id", "left_anti")
    return open_cards.groupBy("page_id", "url").agg(F.count(F.lit(1)).alias("open_cards")).select(
        "page_id",
        F.regexp_extract("url", r"page=([0-9]+)", 1).try_cast("long").alias("page_no"),
        "open_cards",
    )


def resume_pending_pages_job(spark: SparkSession, root: str) -> DataFrame:
    cards = extract.parsed_cards(_pages(spark, root))
    return resume_pending_pages(cards, completed_ids(read_table(spark, root, "crawl_checkpoints")))


def scrape_pages_to_raw_job(spark: SparkSession, root: str) -> DataFrame:
    """One ingest run over the stored pages into a fresh output folder."""
    return scrape_pages_to_raw(
        spark,
        _pages(spark, root),
        read_table(spark, root, "crawl_checkpoints"),
        work_dir(spark, "scrape_pages_to_raw"),
    )


def ingest_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Run counters of one ingest run over the stored pages."""
    out = work_dir(spark, "ingest_metrics")
    scrape_pages_to_raw(spark, _pages(spark, root), read_table(spark, root, "crawl_checkpoints"), out)
    return spark.read.parquet(os.path.join(out, "metrics"))


def pages_to_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """All reports from the stored pages, in a fresh folder."""
    return pages_to_reports(spark, _pages(spark, root), work_dir(spark, "pages_to_reports"))


def header_drift_job(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    return extract.header_drift(extract.extract_tables(extract.parsed_results(pages)), pages)
