"""End-to-end batch pipelines: raw datasets to cleaned tables, cleaned tables to reports.

``normalize_all`` cleans and deduplicates the three raw datasets, writes each
non-empty cleaned table as CSV and as JSON Lines, and writes the data quality
report. Every raw row is cleaned once and staged as Parquet; deduplication,
missing-value counts and quality counts read that back, and the deduplicated
tables are staged too before the exports, so no cleaning runs twice.

``run_reports`` reads the cleaned CSV exports with declared schemas and
writes the six report sections as JSON, the four ranked sections also as
long-form CSV, and the anomaly report as ``(anomaly_type, count)`` rows.

``pages_to_reports`` does all of it in one run, from stored portal pages on.

Nothing that is already there is replaced. Give each run of ``normalize_all`` its own
folder. Reports may go to the same one: every run writes a folder of its own and then
names it in a small table of finished runs. ``current_reports`` finds the latest, so
readers see the old reports until the new ones are complete.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from bidsight.functions import clean_text
from bidsight.operators import normalize, quality, reports, validate
from bidsight.operators.incremental import read_target, stage
from bidsight.plans import ingest
from bidsight.schemas import (
    CLEAN_EVALUATIONS,
    CLEAN_LISTINGS,
    CLEAN_RESULTS,
    DATASET_EVALUATIONS,
    DATASET_LISTINGS,
    DATASET_RESULTS,
    EVALUATION_RECORDS,
    LISTING_RECORDS,
    RESULT_RECORDS,
)
from bidsight.sources.files import read_clean_csv, write_csv, write_json
from bidsight.sources.paths import path_exists

RAW_SCHEMAS = {
    DATASET_LISTINGS: LISTING_RECORDS,
    DATASET_RESULTS: RESULT_RECORDS,
    DATASET_EVALUATIONS: EVALUATION_RECORDS,
}


def with_seq(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("_seq", T.LongType())])


CLEAN_SCHEMAS = {
    DATASET_LISTINGS: with_seq(CLEAN_LISTINGS),
    DATASET_RESULTS: with_seq(CLEAN_RESULTS),
    DATASET_EVALUATIONS: with_seq(CLEAN_EVALUATIONS),
}


CLEANERS = {
    DATASET_LISTINGS: normalize.clean_listings,
    DATASET_RESULTS: normalize.clean_results,
    DATASET_EVALUATIONS: normalize.evaluations_with_analytics,
}
DEDUP_KEYS = {
    DATASET_LISTINGS: ["bid_id"],
    DATASET_RESULTS: ["bid_id"],
    DATASET_EVALUATIONS: ["bid_id", "vendor_name"],
}


def read_raw(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """A raw dataset with its declared schema; missing or unreadable as a whole means empty.

    If only some of its files are damaged, reading it fails, so that no rows vanish unseen.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        df = spark.read.schema(schema).format(fmt).load(path)
        if _is_empty(spark.read.schema(schema).option("ignoreCorruptFiles", True).format(fmt).load(path)):
            return spark.createDataFrame([], schema)
        return normalize.conform_schema(df, schema)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _is_empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


def normalize_all(
    spark: SparkSession, raw_paths: dict[str, str], out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Raw datasets to cleaned tables and the data quality report.

    ``raw_paths`` maps ``bid_listings``, ``bid_results`` and
    ``vendor_evaluations`` to their raw datasets. Returns the per-dataset
    quality counts.
    """
    raw = {name: read_raw(spark, raw_paths[name], RAW_SCHEMAS[name], fmt) for name in RAW_SCHEMAS}
    tables = os.path.join(out_dir, "_tables")
    # Every raw row cleaned once (analytics included); dedup and counts read it back.
    cleaned = {
        name: stage(clean(raw[name]), os.path.join(tables, f"cleaned_rows_{name}"))
        for name, clean in CLEANERS.items()
    }
    stored = {
        name: normalize.store_first(cleaned[name], DEDUP_KEYS[name], os.path.join(tables, name))
        for name in CLEANERS
    }
    write_cleaned(stored, os.path.join(out_dir, "cleaned"))
    report_dir = os.path.join(out_dir, "data_quality_report")
    write_quality_report(raw[DATASET_LISTINGS], raw[DATASET_RESULTS], cleaned, stored, report_dir)
    return spark.read.json(os.path.join(report_dir, "quality_counts")).select(
        "dataset",
        F.col("input_count").cast("long"),
        F.col("output_count").cast("long"),
        F.col("malformed_rows").cast("long"),
        F.col("duplicates_removed").cast("long"),
    )


def write_cleaned(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Export the cleaned tables that are not empty, as gzipped CSV and JSON Lines."""
    for name, df in tables.items():
        if not _is_empty(df):
            write_csv(df, cleaned_csv_path(out_dir, name), compression="gzip")
            write_json(df, os.path.join(out_dir, f"cleaned_{name}_json"), compression="gzip")


def write_quality_report(
    raw_listings: DataFrame,
    raw_results: DataFrame,
    cleaned: dict[str, DataFrame],
    stored: dict[str, DataFrame],
    report_dir: str,
) -> None:
    """Counts, missing values, unreadable dates and broken links between the cleaned tables.

    ``cleaned`` has every row, ``stored`` the first of each key.
    """
    sections = {
        "quality_counts": quality.quality_report({name: (cleaned[name], stored[name]) for name in stored}),
        "missing_field_counts": quality.missing_field_counts(cleaned),
        "normalization_warnings": quality.normalization_warnings(raw_listings, raw_results),
        "integrity_checks": quality.integrity_report(*(stored[name] for name in RAW_SCHEMAS)),
    }
    for name, section in sections.items():
        write_json(section.select("*", F.current_timestamp().alias("generated_at")), os.path.join(report_dir, name))


def cleaned_csv_path(cleaned_dir: str, dataset: str) -> str:
    return os.path.join(cleaned_dir, f"cleaned_{dataset}_csv")


SECTIONS = ["vendor_intelligence", "ministry_intelligence", "pricing_intelligence", "category_intelligence"]


def write_reports(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every report section over stored cleaned tables; returns the long-form rows.

    Each JSON document carries the time at which the reports were generated.
    """
    spark = tables[DATASET_LISTINGS].sparkSession
    generated = F.lit(spark.sql("select current_timestamp()").first()[0]).alias("generated_at")
    listings, results, evaluations = (tables[name] for name in RAW_SCHEMAS)
    long_rows = stage(reports.report_long(listings, evaluations), os.path.join(out_dir, "_long"))
    summary = reports.summary_statistics(listings, results, evaluations)
    write_json(summary.select("*", generated), os.path.join(out_dir, "summary_statistics_json"))
    for section in SECTIONS:
        rows = long_rows.where(F.col("section") == section)
        write_json(rows.select("*", generated), os.path.join(out_dir, f"{section}_json"))
        write_csv(rows, os.path.join(out_dir, f"{section}_csv"))
    anomalies = stage(reports.anomaly_report(evaluations), os.path.join(out_dir, "_anomalies"))
    write_json(anomalies.select("*", generated), os.path.join(out_dir, "anomaly_report_json"))
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("anomaly_type"), F.col(c).cast("string").alias("count"))
            for c in anomalies.columns
        ]
    )
    write_csv(anomalies.select(F.inline(entries)), os.path.join(out_dir, "anomaly_report_csv"))
    return long_rows


FINISHED_RUNS = "run string, generated_at timestamp"


def _new_run(out_dir: str) -> str:
    return os.path.join(out_dir, "runs", uuid.uuid4().hex)


def _publish(spark: SparkSession, out_dir: str, run: str) -> None:
    """Name ``run``, whose files are complete, as the latest."""
    row = spark.createDataFrame([(os.path.basename(run),)], "run string").withColumn("generated_at", F.current_timestamp())
    row.coalesce(1).write.mode("append").parquet(os.path.join(out_dir, "finished_runs"))


def current_reports(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the latest finished reports under ``out_dir``."""
    latest = read_target(spark, os.path.join(out_dir, "finished_runs"), FINISHED_RUNS)
    run = latest.agg(F.max_by("run", "generated_at")).first()[0]
    return run and os.path.join(out_dir, "runs", run)


def run_reports(spark: SparkSession, cleaned_dir: str, out_dir: str) -> DataFrame:
    """Cleaned tables to the report files; returns the long-form report rows."""
    run = _new_run(out_dir)
    # Multi-line CSV files do not split, so each is read once and stored.
    tables = {
        name: stage(read_clean_csv(spark, cleaned_csv_path(cleaned_dir, name), schema), os.path.join(run, "_tables"))
        for name, schema in CLEAN_SCHEMAS.items()
    }
    long_rows = write_reports(tables, run)
    _publish(spark, out_dir, run)
    return long_rows


def pages_to_reports(spark: SparkSession, pages: DataFrame, out_dir: str) -> DataFrame:
    """Stored portal pages to finished reports in one run; returns the long-form report rows.

    Pages are ingested as by a first crawl. Seller rows keep the award flag, price metrics
    and anomaly flags of their page, which also count the rows that validation drops. Of
    repeated sellers of a tender the first stays: by card, then by place on the page.
    """
    run = _new_run(out_dir)
    found = ingest.ingest_pages(spark, pages, None, os.path.join(run, "ingest"))
    card = F.struct("batch_no", "_seq", "card_no")
    listings = ingest.raw_listing_rows(found.kept, keep=[card.alias("_seq")])
    order = (
        found.links.join(found.kept.select("page_id", "card_no", card.alias("card")), ["page_id", "card_no"])
        .groupBy(F.col("result_page_id").alias("page_id")).agg(F.min("card").alias("card"))
    )
    results = found.results.join(order.withColumnRenamed("card", "_seq"), "page_id")
    place = F.struct("card", F.col("evaluation_round") == "Technical", "row_no")
    evaluations = found.evaluations.join(order, "page_id").select(
        *[clean_text(c).alias(c) if kind == "string" else F.col(c) for c, kind in found.evaluations.dtypes
          if c in CLEAN_EVALUATIONS.names],
        place.alias("_seq"),
    )
    rows = {
        DATASET_LISTINGS: normalize.clean_listings(as_text(listings, ["quantity", "bid_value"])),
        DATASET_RESULTS: normalize.clean_results(results),
        DATASET_EVALUATIONS: evaluations,
    }
    tables = os.path.join(run, "_tables")
    cleaned = {name: stage(df, tables) for name, df in rows.items()}
    stored = {name: normalize.store_first(df, DEDUP_KEYS[name], tables) for name, df in cleaned.items()}
    write_cleaned({name: df.drop("_seq") for name, df in stored.items()}, os.path.join(run, "cleaned"))
    write_quality_report(listings, results, cleaned, stored, os.path.join(run, "data_quality_report"))
    long_rows = write_reports({name: reports.report_input(df) for name, df in stored.items()}, run)
    _publish(spark, out_dir, run)
    return long_rows


def as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("string") for c in columns})


def split_records(raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Route every raw record to the accepted or the rejected rows of its dataset, in one write.

    Each dataset becomes a table under ``out_dir``, with a folder for either part and the
    ``reasons`` of rejects. Returns dataset, ``_seq`` and reasons of all rejected rows.
    """
    rejects = []
    for name, check in validate.CHECKS.items():
        path = os.path.join(out_dir, name)
        judged = validate.judge(check(raw[name], tuple(raw[name].columns)))
        judged.write.partitionBy("accepted").parquet(path)
        stored = raw[name].sparkSession.read.schema(judged.schema).parquet(path)
        rejects.append(stored.where(~F.col("accepted")).select(F.lit(name).alias("dataset"), "_seq", "reasons"))
    return reduce(DataFrame.unionByName, rejects)
