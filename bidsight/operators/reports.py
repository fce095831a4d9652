"""Report sections over the cleaned tables.

Every report reads the cleaned listings ``L``, results ``R`` and evaluations
``E`` through :func:`report_input`, which turns the usual missing-value
tokens into null and null flags into false (the reports were designed over a
CSV round trip, which does exactly that).

Rankings are ``groupBy().count()`` followed by ``orderBy().limit()``, which
Spark plans as a partial aggregate and a bounded ``TakeOrderedAndProject``;
ties are broken by label. Scalar sections are global aggregates whose
one-row results are combined with :func:`combine_rows`, a union and a
``max`` per column, rather than cross joins. Groups keyed by vendor or
ministry pre-aggregate on the map side, so the hot vendor that holds a large
share of all rows does not overload one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidsight.functions.numbers import cents, mean_of_cents, round2
from bidsight.operators.bids import is_priced
from bidsight.schemas import ANOMALY_FLAGS

# Text values that count as missing on entry to the reports: the default
# missing-value tokens of the pandas CSV reader.
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Risk grading of the total anomaly count: above 5 is HIGH, above 1 MEDIUM.
RISK_HIGH_ABOVE = 5
RISK_MEDIUM_ABOVE = 1

TOP_VENDORS = 15
TOP_GROUPS = 10
CATEGORY_PREFIX = 60


def report_input(df: DataFrame) -> DataFrame:
    """NA tokens to null in text columns, null flags to false."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(c)
        elif isinstance(field.dataType, T.BooleanType):
            c = F.coalesce(c, F.lit(False))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row."""
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    names = [c for f in frames for c in f.columns]
    return union.agg(*[F.max(c).alias(c) for c in names])


def top_counts(df: DataFrame, label: Column, k: int, where: Column | None = None) -> DataFrame:
    """The ``k`` largest counts per non-null label, largest first, ties by label."""
    rows = df if where is None else df.where(where)
    counted = rows.select(label.alias("label")).where(F.col("label").isNotNull()).groupBy("label").count()
    return counted.select("label", F.col("count").alias("value")).orderBy(F.desc("value"), "label").limit(k)


def summary_statistics(
    listings: DataFrame, results: DataFrame | None, evaluations: DataFrame
) -> DataFrame:
    """Headline counts; without ``results`` the results count is left out."""
    parts = [listings.agg(F.count(F.lit(1)).alias("total_bids_analyzed"))]
    if results is not None:
        parts.append(results.agg(F.count(F.lit(1)).alias("total_results_available")))
    return combine_rows(
        *parts,
        evaluations.agg(
            F.count_distinct("vendor_name").alias("total_unique_vendors"),
            F.count(F.lit(1)).alias("total_vendor_evaluation_rows"),
            F.count_if(F.col("awarded_flag")).alias("total_awarded_contracts"),
        ),
    )


def vendor_win_rates(evaluations: DataFrame) -> DataFrame:
    per_vendor = (
        evaluations.where(F.col("vendor_name").isNotNull())
        .groupBy("vendor_name")
        .agg(F.count_if(F.col("awarded_flag")).alias("wins"), F.count(F.lit(1)).alias("evaluation_rows"))
        .where(F.col("wins") > 0)
    )
    return per_vendor.withColumn(
        "win_rate_pct", F.round(F.col("wins") / F.col("evaluation_rows") * 100.0, 1)
    )


def average_awarded_value(evaluations: DataFrame) -> DataFrame:
    price = F.when(F.col("awarded_flag"), F.col("quoted_price"))
    return evaluations.agg(
        mean_of_cents(F.sum(cents(price)), F.count(price)).alias("average_awarded_value_inr")
    )


def competition_counts(evaluations: DataFrame) -> DataFrame:
    """Financially qualified vendor names per tender."""
    return (
        evaluations.where(F.col("financially_qualified") & F.col("bid_id").isNotNull())
        .groupBy("bid_id")
        .agg(F.count("vendor_name").alias("competitors"))
    )


def competition_intensity(evaluations: DataFrame) -> DataFrame:
    counts = competition_counts(evaluations)
    return counts.agg(
        F.round(F.avg("competitors"), 2).alias("avg_competition_per_bid"),
        F.max("competitors").cast("long").alias("max_competition_per_bid"),
        F.min("competitors").cast("long").alias("min_competition_per_bid"),
    )


def ministry_concentration(listings: DataFrame) -> DataFrame:
    per_ministry = listings.where(F.col("ministry").isNotNull()).groupBy("ministry").count()
    return per_ministry.agg(
        F.round(F.max("count") / F.sum("count") * 100.0, 1).alias("top_ministry_concentration_pct")
    )


def pricing_intelligence(evaluations: DataFrame) -> DataFrame:
    priced = F.when(is_priced(), F.col("quoted_price"))
    spread = F.col("price_spread_pct")
    l2_gap = F.when(F.col("vendor_rank") == "L2", F.col("l1_vs_vendor_pct"))
    return evaluations.agg(
        mean_of_cents(F.sum(cents(priced)), F.count(priced)).alias("avg_quoted_price_inr"),
        round2(F.max(priced)).alias("max_quoted_price_inr"),
        round2(F.min(priced)).alias("min_quoted_price_inr"),
        F.coalesce(mean_of_cents(F.sum(cents(spread)), F.count(spread)), F.lit(0.0)).alias(
            "avg_price_spread_pct"
        ),
        F.coalesce(mean_of_cents(F.sum(cents(l2_gap)), F.count(l2_gap)), F.lit(0.0)).alias(
            "avg_l1_vs_l2_gap_pct"
        ),
        F.count_if(F.col("anomaly_abnormal_spread")).alias("bids_with_abnormal_spread"),
    )


ANOMALY_COUNTS = [
    ("single_vendor_bids", "anomaly_single_vendor"),
    ("abnormal_price_spreads", "anomaly_abnormal_spread"),
    ("missing_l1_mappings", "anomaly_missing_rank"),
    ("duplicate_quoted_prices", "anomaly_duplicate_price"),
    ("low_participation_bids", "anomaly_low_participation"),
]


def risk_level(total: Column, high_above: int = RISK_HIGH_ABOVE, medium_above: int = RISK_MEDIUM_ABOVE) -> Column:
    return F.when(total > high_above, "HIGH").when(total > medium_above, "MEDIUM").otherwise("LOW")


def anomaly_report(
    evaluations: DataFrame, high_above: int = RISK_HIGH_ABOVE, medium_above: int = RISK_MEDIUM_ABOVE
) -> DataFrame:
    """Distinct tenders per anomaly flag, their total and the risk level."""
    per_bid = (
        evaluations.where(F.col("bid_id").isNotNull())
        .groupBy("bid_id")
        .agg(*[F.bool_or(F.col(flag)).alias(flag) for _, flag in ANOMALY_COUNTS])
    )
    return anomaly_totals(per_bid.agg(*[F.count_if(F.col(flag)).alias(flag) for _, flag in ANOMALY_COUNTS]), high_above, medium_above)


def anomaly_totals(
    tenders: DataFrame, high_above: int = RISK_HIGH_ABOVE, medium_above: int = RISK_MEDIUM_ABOVE
) -> DataFrame:
    """The anomaly report, given the number of tenders that raise each flag."""
    counts = tenders.select(*[F.coalesce(F.col(flag), F.lit(0)).cast("long").alias(name) for name, flag in ANOMALY_COUNTS])
    total = reduce(lambda a, b: a + b, [F.col(name) for name, _ in ANOMALY_COUNTS])
    return counts.select(
        *[F.col(name) for name, _ in ANOMALY_COUNTS],
        total.alias("total_anomaly_flags"),
        risk_level(total, high_above, medium_above).alias("anomaly_risk_level"),
    )


def flag_count(row_flags: list[str] = ANOMALY_FLAGS) -> Column:
    """Number of true anomaly flags on a row."""
    return reduce(lambda a, b: a + b, [F.col(f).cast("long") for f in row_flags])


def top_vendors_by_participation(evaluations: DataFrame, k: int = TOP_VENDORS) -> DataFrame:
    return top_counts(evaluations, F.col("vendor_name"), k)


def top_winning_vendors(evaluations: DataFrame, k: int = TOP_VENDORS) -> DataFrame:
    return top_counts(evaluations, F.col("vendor_name"), k, where=F.col("awarded_flag"))


def vendors_with_anomaly_flags(evaluations: DataFrame, k: int = TOP_GROUPS) -> DataFrame:
    per_vendor = (
        evaluations.where(F.col("vendor_name").isNotNull())
        .groupBy(F.col("vendor_name").alias("label"))
        .agg(F.sum(flag_count()).alias("value"))
        .where(F.col("value") > 0)
    )
    return per_vendor.orderBy(F.desc("value"), "label").limit(k)


def top_ministries_by_bid_count(listings: DataFrame, k: int = TOP_GROUPS) -> DataFrame:
    return top_counts(listings, F.col("ministry"), k)


def top_departments_by_bid_count(listings: DataFrame, k: int = TOP_GROUPS) -> DataFrame:
    return top_counts(listings, F.col("department"), k)


def category_label(prefix: int = CATEGORY_PREFIX) -> Column:
    return F.substring(F.col("item_category"), 1, prefix)


def top_categories_by_bid_count(listings: DataFrame, k: int = TOP_GROUPS) -> DataFrame:
    return top_counts(listings, category_label(), k)


def top_categories_by_total_quantity(listings: DataFrame, k: int = TOP_GROUPS) -> DataFrame:
    per_label = (
        listings.where(F.col("item_category").isNotNull())
        .groupBy(category_label().alias("label"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("value"))
    )
    return per_label.orderBy(F.desc("value"), "label").limit(k)


def _long_rows(section: str, metric: str, df: DataFrame, label: str = "label", value: str = "value") -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        F.lit(metric).alias("metric"),
        F.col(label).cast("string").alias("label"),
        F.col(value).cast("double").alias("value"),
    )


def _scalar_rows(section: str, row: DataFrame, metrics: list[str]) -> DataFrame:
    """One long row per column of a one-row frame, with an empty label."""
    stacked = row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in metrics
                ]
            )
        ).alias("m")
    )
    return stacked.select(
        F.lit(section).alias("section"),
        F.col("m.metric").alias("metric"),
        F.lit("").alias("label"),
        F.col("m.value").alias("value"),
    )


def report_long(listings: DataFrame, evaluations: DataFrame) -> DataFrame:
    """The vendor, ministry, pricing and category sections as long rows."""
    vendor = "vendor_intelligence"
    ministry = "ministry_intelligence"
    pricing = "pricing_intelligence"
    category = "category_intelligence"
    intensity = competition_intensity(evaluations)
    parts = [
        _long_rows(vendor, "top_vendors_by_participation", top_vendors_by_participation(evaluations)),
        _long_rows(vendor, "top_winning_vendors", top_winning_vendors(evaluations)),
        _long_rows(vendor, "vendor_win_rates_pct", vendor_win_rates(evaluations), "vendor_name", "win_rate_pct"),
        _scalar_rows(vendor, average_awarded_value(evaluations), ["average_awarded_value_inr"]),
        _long_rows(vendor, "vendors_with_anomaly_flags", vendors_with_anomaly_flags(evaluations)),
        _long_rows(ministry, "top_ministries_by_bid_count", top_ministries_by_bid_count(listings)),
        _long_rows(ministry, "top_departments_by_bid_count", top_departments_by_bid_count(listings)),
        _scalar_rows(
            ministry,
            intensity,
            ["avg_competition_per_bid", "max_competition_per_bid", "min_competition_per_bid"],
        ),
        _scalar_rows(ministry, ministry_concentration(listings), ["top_ministry_concentration_pct"]),
        _scalar_rows(
            pricing,
            pricing_intelligence(evaluations),
            [
                "avg_quoted_price_inr",
                "max_quoted_price_inr",
                "min_quoted_price_inr",
                "avg_price_spread_pct",
                "avg_l1_vs_l2_gap_pct",
                "bids_with_abnormal_spread",
            ],
        ),
        _long_rows(category, "top_categories_by_bid_count", top_categories_by_bid_count(listings)),
        _long_rows(category, "top_categories_by_total_quantity", top_categories_by_total_quantity(listings)),
    ]
    return reduce(DataFrame.unionByName, parts)


def _top_labels(df: DataFrame, name: str, k: int) -> DataFrame:
    """The first ``k`` labels of a ranking as an ordered array in one row."""
    ranked = df.orderBy(F.desc("value"), "label").limit(k)
    collected = ranked.agg(
        F.array_sort(F.collect_list(F.struct((-F.col("value")).alias("v"), F.col("label").alias("l")))).alias("r")
    )
    return collected.select(F.transform("r", lambda x: x["l"]).alias(name))


def executive_findings(listings: DataFrame, evaluations: DataFrame, healthy_competition: float = 3.0,
                       competitive_spread_pct: float = 50.0) -> DataFrame:
    """One-row executive summary with headline KPIs and two verdicts."""
    summary = summary_statistics(listings, None, evaluations).select(
        "total_bids_analyzed",
        "total_unique_vendors",
        "total_awarded_contracts",
        "total_vendor_evaluation_rows",
    )
    top_ministry = top_ministries_by_bid_count(listings, 1).select(
        F.col("label").alias("top_ministry"), F.col("value").alias("top_ministry_bids")
    )
    pricing = pricing_intelligence(evaluations).select(
        "avg_quoted_price_inr", "avg_price_spread_pct", "bids_with_abnormal_spread"
    )
    anomalies = anomaly_report(evaluations).select("anomaly_risk_level", "total_anomaly_flags")
    row = combine_rows(
        summary,
        _top_labels(top_winning_vendors(evaluations), "top_winners", 5),
        _top_labels(top_vendors_by_participation(evaluations), "top_participants", 5),
        top_ministry,
        ministry_concentration(listings),
        competition_intensity(evaluations).select("avg_competition_per_bid"),
        pricing,
        anomalies,
    )
    return row.select(
        "total_bids_analyzed",
        "total_unique_vendors",
        "total_awarded_contracts",
        "total_vendor_evaluation_rows",
        F.coalesce("top_winners", F.array().cast("array<string>")).alias("top_winners"),
        F.coalesce("top_participants", F.array().cast("array<string>")).alias("top_participants"),
        F.coalesce("top_ministry", F.lit("N/A")).alias("top_ministry"),
        F.coalesce("top_ministry_bids", F.lit(0).cast("long")).alias("top_ministry_bids"),
        "top_ministry_concentration_pct",
        "avg_competition_per_bid",
        "avg_quoted_price_inr",
        "avg_price_spread_pct",
        "bids_with_abnormal_spread",
        "anomaly_risk_level",
        "total_anomaly_flags",
        F.coalesce(F.col("avg_competition_per_bid") >= healthy_competition, F.lit(False)).alias(
            "competition_healthy"
        ),
        F.coalesce(F.col("avg_price_spread_pct") < competitive_spread_pct, F.lit(False)).alias(
            "pricing_competitive"
        ),
    )


def vendor_scorecard(evaluations: DataFrame) -> DataFrame:
    """One profile per vendor: participation, tenders, wins, flags and mean gap."""
    priced = is_priced()
    gap = F.when(priced, F.col("l1_vs_vendor_pct"))
    per_vendor = (
        evaluations.where(F.col("vendor_name").isNotNull())
        .groupBy("vendor_name")
        .agg(
            F.count(F.lit(1)).alias("evaluation_rows"),
            F.count_distinct("bid_id").alias("tenders"),
            F.count_if(F.col("awarded_flag")).alias("wins"),
            F.sum(flag_count()).alias("anomaly_flags"),
            F.count_if(priced).alias("priced_rows"),
            F.sum(cents(gap)).alias("_gap_cents"),
            F.count(gap).alias("_gaps"),
        )
    )
    return per_vendor.select(
        "vendor_name",
        "evaluation_rows",
        "tenders",
        "wins",
        F.round(F.col("wins") / F.col("evaluation_rows") * 100.0, 1).alias("win_rate_pct"),
        "anomaly_flags",
        "priced_rows",
        mean_of_cents(F.col("_gap_cents"), F.col("_gaps")).alias("avg_gap_pct"),
    )


def ministry_competition(listings: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Per ministry: listings, evaluated tenders, mean competition, flagged tenders.

    Evaluations are reduced to one row per tender before the join, so the
    join and the final grouping see one row per tender.
    """
    any_flag = reduce(lambda a, b: a | b, [F.col(f) for f in ANOMALY_FLAGS])
    per_bid = (
        evaluations.where(F.col("bid_id").isNotNull())
        .groupBy("bid_id")
        .agg(
            F.count_if(F.col("financially_qualified")).alias("_fq_rows"),
            F.count(F.when(F.col("financially_qualified"), F.col("vendor_name"))).alias("_competitors"),
            F.bool_or(any_flag).alias("_flagged"),
        )
    )
    lst = listings.where(F.col("ministry").isNotNull() & F.col("bid_id").isNotNull())
    listing_counts = listings.where(F.col("ministry").isNotNull()).groupBy("ministry").agg(
        F.count(F.lit(1)).alias("listings")
    )
    bids = lst.select("bid_id", "ministry").distinct().join(per_bid, "bid_id")
    competition = F.when(F.col("_fq_rows") > 0, F.col("_competitors"))
    per_ministry = bids.groupBy("ministry").agg(
        F.count(F.lit(1)).alias("evaluated_tenders"),
        F.round(F.avg(competition), 2).alias("avg_competition"),
        F.count_if(F.col("_flagged")).alias("anomaly_tenders"),
    )
    return listing_counts.join(per_ministry, "ministry", "left").select(
        "ministry",
        "listings",
        F.coalesce("evaluated_tenders", F.lit(0)).cast("long").alias("evaluated_tenders"),
        "avg_competition",
        F.coalesce("anomaly_tenders", F.lit(0)).cast("long").alias("anomaly_tenders"),
    )


def approx_distinct_vendors(evaluations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct vendor names (about 1% error)."""
    return evaluations.agg(
        F.approx_count_distinct("vendor_name", rsd).cast("double").alias("approx_unique_vendors")
    )


def approx_top_vendors(evaluations: DataFrame, min_share: float = 0.01, slack: float = 0.25) -> DataFrame:
    """Vendors holding at least ``min_share`` of the named evaluation rows.

    Counting per vendor is one partially aggregated shuffle whose size is
    the vendor dictionary, not the rows, so the exact counts cost no more
    than a sketch would; they are well within any stated error bound.
    Vendors are reported from ``(1 - slack) * min_share`` upward.
    """
    named = evaluations.where(F.col("vendor_name").isNotNull())
    per_vendor = named.groupBy("vendor_name").agg(F.count(F.lit(1)).alias("rows"))
    total = named.agg(F.count(F.lit(1)).alias("_total"))
    threshold = (1.0 - slack) * min_share
    # The total is a single row, joined to every vendor on a constant key.
    one = F.lit(1).alias("_one")
    return (
        per_vendor.select("*", one)
        .join(F.broadcast(total.select("*", one)), "_one")
        .where(F.col("rows") >= F.col("_total") * threshold)
        .select("vendor_name", F.col("rows").cast("double").alias("approx_rows"))
    )


def bid_risk_table(
    listings: DataFrame, results: DataFrame, evaluations: DataFrame, mismatched: DataFrame
) -> DataFrame:
    """One risk line per evaluated tender.

    ``mismatched`` holds the rows of the inconsistent-winner check; every
    other input is already one row per tender after its aggregate, so the
    joins are one-to-one.
    """
    per_bid = (
        evaluations.where(F.col("bid_id").isNotNull())
        .groupBy("bid_id")
        .agg(
            F.max("l1_price").alias("l1_price"),
            F.max("price_spread_pct").alias("price_spread_pct"),
            F.count_if(is_priced()).alias("priced_quotes"),
            *[F.bool_or(F.col(f)).alias(f) for f in ANOMALY_FLAGS],
        )
    )
    ministries = listings.where(F.col("bid_id").isNotNull()).select("bid_id", "ministry")
    outcome = results.where(F.col("bid_id").isNotNull()).select(
        "bid_id", "winner_name", "awarded_value", F.lit(True).alias("has_result")
    )
    flagged = mismatched.select("bid_id").where(F.col("bid_id").isNotNull()).distinct().select(
        "bid_id", F.lit(True).alias("winner_mismatch")
    )
    joined = per_bid.join(ministries, "bid_id", "left").join(outcome, "bid_id", "left").join(
        flagged, "bid_id", "left"
    )
    return joined.select(
        "bid_id",
        "ministry",
        F.coalesce("has_result", F.lit(False)).alias("has_result"),
        "winner_name",
        "awarded_value",
        "l1_price",
        "price_spread_pct",
        "priced_quotes",
        *ANOMALY_FLAGS,
        F.coalesce("winner_mismatch", F.lit(False)).alias("winner_mismatch"),
    )


def vendor_profile_coverage(evaluations: DataFrame, valid_profiles: DataFrame) -> DataFrame:
    """Per evaluated vendor: valid master profiles with the same cleaned name.

    ``valid_profiles`` carries ``name`` (cleaned vendor name) and ``id``
    (trimmed vendor id). Both sides are reduced to one row per name before
    the join, so the hot vendor is a single row on each side.
    """
    per_vendor = (
        evaluations.where(F.col("vendor_name").isNotNull())
        .groupBy("vendor_name")
        .agg(F.count(F.lit(1)).alias("evaluation_rows"))
    )
    per_name = (
        valid_profiles.where(F.col("name").isNotNull())
        .groupBy(F.col("name").alias("vendor_name"))
        .agg(F.count(F.lit(1)).alias("profiles"), F.count_distinct("id").alias("distinct_ids"))
    )
    return per_vendor.join(per_name, "vendor_name", "left").select(
        "vendor_name",
        "evaluation_rows",
        F.coalesce("profiles", F.lit(0)).cast("long").alias("profiles"),
        F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
    )
