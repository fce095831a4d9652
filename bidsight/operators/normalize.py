"""Cleaning of the three raw record tables and keep-first deduplication.

Each ``clean_*`` function is one projection of column cleaners, so Catalyst
fuses it into the scan's whole-stage-codegen stage. Deduplication keeps the
row with the smallest ``_seq`` per key: the minimum is a grouped aggregate
that Spark combines on the map side, so a key shared by a large part of the
input (all null ids, say) never gathers its rows in one task, and the rows
are then selected with a semi-join on the unique ``(key, _seq)`` pair.
Null keys form one group, as they should.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidsight.functions import (
    clean_amount,
    clean_bool,
    clean_datetime,
    clean_int,
    clean_text,
    items_count,
    split_department,
)
from bidsight.operators.bids import annotate_rows
from bidsight.operators.incremental import stage
from bidsight.schemas import (
    CLEAN_EVALUATIONS,
    CLEAN_LISTINGS,
    CLEAN_RESULTS,
    column_names,
)

LISTING_COLUMNS = column_names(CLEAN_LISTINGS)
RESULT_COLUMNS = column_names(CLEAN_RESULTS)
EVALUATION_COLUMNS = column_names(CLEAN_EVALUATIONS)


def _text(name: str):
    return clean_text(name).alias(name)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in order (missing ones as typed nulls), extras last."""
    present = set(df.columns)
    declared = [f.name for f in schema.fields]
    cols = [
        F.col(f.name).cast(f.dataType).alias(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols, *[F.col(c) for c in df.columns if c not in declared])


def dedup_first(df: DataFrame, keys: list[str], order: str = "_seq") -> DataFrame:
    """Keep the first row per key by ``order`` (unique per row); null keys are one key.

    The smallest ``order`` per key is a partial aggregate over just the key
    and ``order`` columns; the kept rows are then a semi-join on
    ``(key, order)``. That join key is unique, so a key shared by many rows
    spreads over all tasks, and the projection of a later query reaches the
    scan: a report that needs two columns reads only those. Unlike
    ``dropDuplicates``, which keeps an arbitrary row, the kept row is
    deterministic.
    """
    firsts = df.groupBy(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)]).agg(
        F.min(order).alias("_first")
    )
    rows = df.alias("_rows")
    condition = [F.col(f"_rows.{k}").eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)]
    condition.append(F.col(f"_rows.{order}") == F.col("_first"))
    return rows.join(firsts, condition, "left_semi").select(*[F.col(f"_rows.{c}").alias(c) for c in df.columns])


# So many repeats, at two numbers each, fit into the memory of every executor.
SENT_REPEATS = 4_000_000


def store_first(df: DataFrame, keys: list[str], folder: str, order: str = "_seq") -> DataFrame:
    """Store the rows of :func:`dedup_first` under ``folder``, without moving those that stay.

    Repeats are few, as a rule. They are found from the ``keys`` and ``order`` columns alone and
    sent to all executors, which leave them out while they copy the rows. Where there are more
    than ``SENT_REPEATS``, the rows are joined instead. ``df`` is read several times, so pass a
    stored table.
    """
    firsts = df.groupBy(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)]).agg(
        F.min(order).alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    repeated = stage(firsts.where(F.col("_rows") > 1), folder)
    if (repeated.agg(F.sum(F.col("_rows") - 1)).first()[0] or 0) > SENT_REPEATS:
        return stage(dedup_first(df, keys, order), folder)
    # Nulls do not count in a hash, so it also takes in where they are.
    key = F.xxhash64(*[F.col(k).isNull() for k in keys], *keys)
    later = [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)] + [F.col(order) > F.col("_first")]
    repeats = df.select(*keys, order).join(repeated, later).select(F.col(order).alias("_order"), key.alias("_key"))
    kept = df.where(F.col(order).isNotNull()).join(
        F.broadcast(repeats), (F.col(order) == F.col("_order")) & (key == F.col("_key")), "left_anti"
    )
    return stage(kept, folder)


def dedup_counts(df: DataFrame, keys: list[str], order: str = "_seq") -> DataFrame:
    """Per key: the kept row's ``order`` value and how many repeats are removed."""
    return df.groupBy(*keys).agg(
        F.min(order).alias("kept_seq"),
        (F.count(F.lit(1)) - 1).alias("duplicates_removed"),
    )


def clean_listings(raw: DataFrame, *keep: str) -> DataFrame:
    """Raw listing records to the 13 cleaned columns plus ``_seq`` and ``keep``, every row kept."""
    ministry, department, _ = split_department("department")
    return raw.select(
        clean_text("bid_id").alias("bid_id"),
        clean_text("bid_number").alias("bid_number"),
        clean_text("item_category").alias("item_category"),
        items_count("items").alias("items_count"),
        department.alias("department"),
        ministry.alias("ministry"),
        clean_text("buyer_name").alias("buyer_name"),
        clean_int("quantity").alias("quantity"),
        clean_amount("bid_value").alias("bid_value"),
        clean_text("bid_status").alias("bid_status"),
        clean_datetime("start_date").alias("start_date"),
        clean_datetime("end_date").alias("end_date"),
        clean_text("bid_link").alias("bid_link"),
        F.col("_seq"),
        *keep,
    )


def clean_results(raw: DataFrame) -> DataFrame:
    """Raw result records to the 16 cleaned columns plus ``_seq``; lists become counts."""
    return raw.select(
        _text("bid_id"),
        _text("bid_number"),
        _text("bid_status"),
        _text("bid_validity"),
        clean_datetime("start_date").alias("start_date"),
        clean_datetime("end_date").alias("end_date"),
        clean_datetime("opening_date").alias("opening_date"),
        _text("contract_duration"),
        _text("ministry"),
        _text("department"),
        _text("organisation"),
        _text("office"),
        _text("winner_name"),
        clean_amount("awarded_value").alias("awarded_value"),
        items_count("technical_sellers").alias("technical_sellers_count"),
        items_count("financial_sellers").alias("financial_sellers_count"),
        F.col("_seq"),
    )


def clean_evaluations(raw: DataFrame) -> DataFrame:
    """Raw seller rows with cleaned fields; page, position and ingest order kept."""
    return raw.select(
        _text("bid_id"),
        _text("vendor_name"),
        _text("vendor_rank"),
        clean_amount("quoted_price").alias("quoted_price"),
        clean_bool("technically_qualified").alias("technically_qualified"),
        clean_bool("financially_qualified").alias("financially_qualified"),
        _text("bid_status"),
        _text("remarks"),
        _text("evaluation_round"),
        F.col("source_page"),
        F.col("row_no"),
        F.col("_seq"),
    )


def evaluations_with_analytics(raw: DataFrame, **thresholds) -> DataFrame:
    """Cleaned seller rows with award flag, gaps and flags, before deduplication."""
    return with_analytics(clean_evaluations(raw), **thresholds)


def with_analytics(cleaned: DataFrame, **thresholds) -> DataFrame:
    """Award flag, gaps and flags for the rows of :func:`clean_evaluations`.

    The rows are read several times; where that costs more than writing them once, pass
    them as a stored table.
    """
    return annotate_rows(cleaned, "source_page", **thresholds).select(*EVALUATION_COLUMNS, "_seq")


def normalize_listings(raw: DataFrame) -> DataFrame:
    """Cleaned listings, first record per tender id."""
    return dedup_first(clean_listings(raw), ["bid_id"])


def normalize_results(raw: DataFrame) -> DataFrame:
    """Cleaned results, first record per tender id."""
    return dedup_first(clean_results(raw), ["bid_id"])


def normalize_evaluations(raw: DataFrame, **thresholds) -> DataFrame:
    """Cleaned evaluations with analytics, first row per (tender, vendor)."""
    return dedup_first(evaluations_with_analytics(raw, **thresholds), ["bid_id", "vendor_name"])


# Tender statuses kept by the portal's status and outcome filters.
AWARDED_STATUSES = ["Bid Award"]


def filter_awarded(raw: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """Raw listings whose cleaned status is one of ``statuses`` (exact, case-sensitive)."""
    return raw.select(
        "_seq", clean_text("bid_id").alias("bid_id"), clean_text("bid_status").alias("bid_status")
    ).where(F.col("bid_status").isin(statuses or AWARDED_STATUSES))
