"""Per-tender analytics: award flag, pricing, gaps to L1 and anomaly flags.

A tender is evaluated on one result page, so every metric is grouped by the
page key (``source_page`` of stored evaluation rows). Those rows arrive as
separate records, so the metrics are partial aggregates per page joined back
to the rows, not windows: a page that holds an unusually large share of rows
is pre-aggregated on the map side and split by AQE's skew-join handling
instead of landing whole in one task. Rows parsed from a stored page are
still inside that page's single input row, whose size the HTML bounds; there
the same statistics are computed in the row
(:func:`bidsight.operators.extract.evaluate_bids`) with no shuffle at all.

All metrics count repeated rows and run before any deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsight.functions.numbers import cents, mean_of_cents, round2
from bidsight.schemas import ANOMALY_FLAGS

# Rounds whose rows carry a financial quote.
FINANCIAL_ROUNDS = ["Both", "Financial"]

# Default anomaly thresholds: one vendor is a single-vendor tender, fewer
# than three is low participation, a spread above 100 percent is abnormal.
SINGLE_VENDOR = 1
LOW_PARTICIPATION = 3
ABNORMAL_SPREAD_PCT = 100.0

PRICING_COLUMNS = [
    "l1_price",
    "l2_price",
    "l1_vs_l2_diff",
    "l1_vs_l2_pct",
    "avg_quote",
    "price_spread_pct",
    "max_quote",
    "min_quote",
    "vendor_count",
]


def is_priced(price: str = "quoted_price", qualified: str = "financially_qualified") -> Column:
    """A financially qualified row with a positive quote."""
    return F.coalesce(F.col(qualified), F.lit(False)) & F.coalesce(F.col(price) > 0, F.lit(False))


def is_financial(round_col: str = "evaluation_round") -> Column:
    return F.coalesce(F.col(round_col).isin(FINANCIAL_ROUNDS), F.lit(False))


def page_stats(
    rows: DataFrame,
    page_col: str,
    order_cols: tuple[str, ...] = ("row_no", "_seq"),
    with_bid_id: bool = False,
) -> DataFrame:
    """One row per page with the algebraic statistics behind every metric.

    ``_l1``/``_pmax``/``_cents``/``_n``/``_nd`` are the minimum, maximum,
    sum in cents, count and distinct count of priced quotes; ``_has_l1``
    tells whether any row is ranked exactly ``L1``; ``_award`` is the
    lower-cased name of the financial ``L1`` row that comes first by
    ``order_cols``.
    """
    price = F.when(is_priced(), F.col("quoted_price"))
    l1_order = F.when(is_financial() & (F.col("vendor_rank") == "L1"), F.struct(*order_cols))
    aggs = [
        F.min(price).alias("_l1"),
        F.max(price).alias("_pmax"),
        F.sum(cents(price)).alias("_cents"),
        F.count(price).alias("_n"),
        F.count_distinct(price).alias("_nd"),
        F.bool_or(F.coalesce(F.col("vendor_rank") == "L1", F.lit(False))).alias("_has_l1"),
        F.min_by(F.lower("vendor_name"), l1_order).alias("_award"),
    ]
    if with_bid_id:
        aggs.append(F.min_by("bid_id", F.col("_seq")).alias("bid_id"))
    return rows.groupBy(page_col).agg(*aggs)


def _spread(stats_l1: Column, stats_max: Column) -> Column:
    return round2((stats_max - stats_l1) / stats_l1 * 100.0)


def page_metric_columns(
    single_vendor: int = SINGLE_VENDOR,
    low_participation: int = LOW_PARTICIPATION,
    abnormal_spread_pct: float = ABNORMAL_SPREAD_PCT,
) -> dict[str, Column]:
    """Bid-level metrics and flags as expressions over :func:`page_stats`."""
    n = F.col("_n")
    has = n > 0
    zero = F.lit(0.0)
    spread = F.when(has, _spread(F.col("_l1"), F.col("_pmax"))).otherwise(zero)
    return {
        "l1_price": F.when(has, round2(F.col("_l1"))).otherwise(zero),
        "avg_quote": F.when(has, mean_of_cents(F.col("_cents"), n)).otherwise(zero),
        "price_spread_pct": spread,
        "max_quote": F.when(has, round2(F.col("_pmax"))).otherwise(zero),
        "vendor_count": n,
        "anomaly_single_vendor": n == single_vendor,
        "anomaly_duplicate_price": F.col("_nd") < n,
        "anomaly_missing_rank": has & ~F.col("_has_l1"),
        "anomaly_abnormal_spread": spread > abnormal_spread_pct,
        "anomaly_low_participation": (n > 0) & (n < low_participation),
    }


def annotate_rows(
    rows: DataFrame,
    page_col: str,
    order_cols: tuple[str, ...] = ("row_no", "_seq"),
    **thresholds,
) -> DataFrame:
    """Add the award flag, L1 gaps, bid metrics and the five flags to each row."""
    metrics = page_metric_columns(**thresholds)
    stats = page_stats(rows, page_col, order_cols).select(
        page_col,
        "_award",
        *[metrics[k].alias(k) for k in ["l1_price", "avg_quote", "price_spread_pct", *ANOMALY_FLAGS]],
    )
    return with_row_metrics(rows.join(stats, page_col, "left"))


def with_row_metrics(rows: DataFrame) -> DataFrame:
    """Award flag and gaps of each row, given its page's ``l1_price`` and ``_award``."""
    p = F.col("quoted_price")
    l1 = F.col("l1_price")
    gap_ok = F.coalesce((p > 0) & (l1 > 0), F.lit(False))
    awarded = is_financial() & F.coalesce(F.lower("vendor_name") == F.col("_award"), F.lit(False))
    return (
        rows.withColumn("awarded_flag", awarded)
        .withColumn("l1_vs_vendor_diff", F.when(gap_ok, round2(p - l1)).otherwise(F.lit(0.0)))
        .withColumn("l1_vs_vendor_pct", F.when(gap_ok, round2((p - l1) / l1 * 100.0)).otherwise(F.lit(0.0)))
        .drop("_award")
    )


def flag_awarded(rows: DataFrame, page_col: str = "source_page") -> DataFrame:
    """Each row with ``awarded_flag``: a financial row of the first exact-L1 seller."""
    return annotate_rows(rows, page_col).select("_seq", page_col, "awarded_flag")


def l1_gaps(rows: DataFrame, page_col: str = "source_page") -> DataFrame:
    """Each row with its tender's lowest price and its gap to it."""
    return annotate_rows(rows, page_col).select(
        "_seq", page_col, "quoted_price", "l1_price", "l1_vs_vendor_diff", "l1_vs_vendor_pct"
    )


def flag_anomalies(rows: DataFrame, page_col: str = "source_page", **thresholds) -> DataFrame:
    """The five competition anomaly flags of every page."""
    metrics = page_metric_columns(**thresholds)
    return page_stats(rows, page_col).select(page_col, *[metrics[f].alias(f) for f in [
        "anomaly_single_vendor",
        "anomaly_low_participation",
        "anomaly_duplicate_price",
        "anomaly_missing_rank",
        "anomaly_abnormal_spread",
    ]])


def bid_pricing(rows: DataFrame, page_col: str = "source_page") -> DataFrame:
    """Lowest and second-lowest quote, gap, mean, range, spread and count per page.

    The second-lowest quote keeps ties: it equals the lowest when the lowest
    occurs twice, else it is the smallest quote above the lowest, else (one
    quote) the lowest itself. It is computed from a second partial
    aggregate over priced rows joined to their page minimum.
    """
    stats = page_stats(rows, page_col, with_bid_id=True)
    priced = rows.where(is_priced()).select(page_col, "quoted_price")
    around_min = (
        priced.join(stats.select(page_col, "_l1"), page_col)
        .groupBy(page_col)
        .agg(
            F.count_if(F.col("quoted_price") == F.col("_l1")).alias("_at_min"),
            F.min(F.when(F.col("quoted_price") > F.col("_l1"), F.col("quoted_price"))).alias("_above"),
        )
    )
    m = page_metric_columns()
    n = F.col("_n")
    l1 = F.col("_l1")
    l2 = F.when(F.col("_at_min") >= 2, l1).otherwise(F.coalesce(F.col("_above"), l1))
    zero = F.lit(0.0)
    out = stats.join(around_min, page_col, "left")
    return out.select(
        page_col,
        "bid_id",
        m["l1_price"].alias("l1_price"),
        F.when(n > 0, round2(l2)).otherwise(zero).alias("l2_price"),
        F.when(n > 0, round2(l2 - l1)).otherwise(zero).alias("l1_vs_l2_diff"),
        F.when(n > 0, round2((l2 - l1) / l1 * 100.0)).otherwise(zero).alias("l1_vs_l2_pct"),
        m["avg_quote"].alias("avg_quote"),
        m["price_spread_pct"].alias("price_spread_pct"),
        m["max_quote"].alias("max_quote"),
        m["l1_price"].alias("min_quote"),
        n.cast("long").alias("vendor_count"),
    )
