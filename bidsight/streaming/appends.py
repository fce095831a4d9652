"""Streaming appends of raw record files, and a live anomaly report.

Raw files arrive in a landing folder; a file stream (``readStream`` with a
declared schema) hands them to ``foreachBatch``, which applies the same
insert-if-absent append as the batch jobs. A batch takes the waiting files in
order, up to ``BATCH_BYTES``, so that a backlog of many small files does not
pay the fixed cost of a batch for each. The
stream's checkpoint records which files are done; the append itself is
idempotent, so a batch replayed after a failure adds nothing, and any split
of the files into trigger batches gives the same table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidsight.operators import reports
from bidsight.operators.incremental import append_new_keys, append_rows, new_rows, read_target, stage
from bidsight.plans.incremental_jobs import (
    EVALUATION_KEY,
    EVALUATION_TARGET,
    LISTING_KEY,
    evaluation_batch,
    listing_batch,
)
from bidsight.schemas import ANOMALY_FLAGS, CLEAN_LISTINGS, EVALUATION_RECORDS, LISTING_RECORDS
from bidsight.session import checkpoint_root
from bidsight.sources.tables import spread


# Size of the files that one batch takes, unless a number of files is asked for.
BATCH_BYTES = 512 * 1024 * 1024


def run_file_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> None:
    """Process every file available under ``source`` in arrival order, then stop."""
    checkpoint_root(spark)
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = (
        spark.readStream.schema(schema)
        .option(*limit)
        .format(fmt)
        .load(source)
    )
    def spread_batch(batch: DataFrame, epoch_id: int) -> None:
        handle_batch(spread(batch), epoch_id)

    query = (
        stream.writeStream.foreachBatch(spread_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_append_evaluations(
    spark: SparkSession, source: str, target_path: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the cleaned evaluations table current as raw evaluation files arrive."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        append_new_keys(batch.sparkSession, evaluation_batch(batch), target_path, EVALUATION_KEY, EVALUATION_TARGET)

    run_file_stream(spark, source, EVALUATION_RECORDS, handle, checkpoint_dir, files_per_trigger)
    return read_target(spark, target_path, EVALUATION_TARGET)


def stream_append_listings(
    spark: SparkSession, source: str, target_path: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Insert newly arriving raw listing files into the stored listings table."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        append_new_keys(batch.sparkSession, listing_batch(batch), target_path, LISTING_KEY, CLEAN_LISTINGS)

    run_file_stream(spark, source, LISTING_RECORDS, handle, checkpoint_dir, files_per_trigger)
    return read_target(spark, target_path, CLEAN_LISTINGS)


FLAG_LOG = T.StructType(
    [T.StructField("log_batch", T.LongType()), T.StructField("bid_id", T.StringType())]
    + [T.StructField(f, T.BooleanType()) for f in ANOMALY_FLAGS]
)
FLAG_TOTALS = T.StructType(
    [T.StructField(c, T.LongType()) for c in ["report_batch", "log_batch", *ANOMALY_FLAGS]]
)


def count_tender_flags(spark: SparkSession, flag_log: str, totals_path: str, checkpoint_dir: str) -> DataFrame:
    """Keep the number of tenders that raise each flag, one row of totals for each batch of the log.

    Spark's state store holds, for every tender and flag, the first log batch that raised
    it. A tender that a batch touches adds to a total if that is later than all batches
    counted before, so a batch costs its own tenders and a repeated log entry changes nothing.
    """

    def handle(tenders: DataFrame, epoch_id: int) -> None:
        session = tenders.sparkSession
        totals = read_target(session, totals_path, FLAG_TOTALS).where(F.col("report_batch") < epoch_id)
        before = totals.orderBy(F.desc("report_batch")).limit(1).collect()
        last = before[0].asDict() if before else dict.fromkeys(FLAG_TOTALS.names, 0) | {"log_batch": -1}
        current = tenders.agg(
            F.lit(epoch_id).cast("long").alias("report_batch"),
            F.greatest(F.max("log_batch"), F.lit(last["log_batch"])).alias("log_batch"),
            *[(F.count_if(F.col(f) > last["log_batch"]) + last[f]).alias(f) for f in ANOMALY_FLAGS],
        )
        current.write.mode("append").parquet(totals_path)

    log = spark.readStream.schema(FLAG_LOG).parquet(flag_log)
    first_raised = [F.min(F.when(F.col(f), F.col("log_batch"))).alias(f) for f in ANOMALY_FLAGS]
    query = (
        log.groupBy("bid_id").agg(F.max("log_batch").alias("log_batch"), *first_raised)
        .writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_target(spark, totals_path, FLAG_TOTALS)


def stream_anomaly_counts(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the anomaly report current while raw evaluation files stream in.

    Each batch appends its new evaluations, after logging the flags of their tenders, so
    that a replay that finds the rows already stored cannot lose the flags. A second stream
    then adds the logged flags to the totals. Both restart where they stopped.
    """
    target, flag_log = os.path.join(out_dir, "vendor_evaluations"), os.path.join(out_dir, "tender_flags")
    totals = os.path.join(out_dir, "flag_totals")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        fresh = stage(
            new_rows(evaluation_batch(batch), target, EVALUATION_KEY), os.path.join(out_dir, "_staging", f"batch_{epoch_id}")
        )
        flags = (
            reports.report_input(fresh)
            .where(F.col("bid_id").isNotNull())
            .groupBy(F.lit(epoch_id).cast("long").alias("log_batch"), "bid_id")
            .agg(*[F.bool_or(F.col(f)).alias(f) for f in ANOMALY_FLAGS])
        )
        flags.write.mode("append").parquet(flag_log)
        count_tender_flags(batch.sparkSession, flag_log, totals, os.path.join(checkpoint_dir, "flags"))
        append_rows(fresh, target, EVALUATION_KEY[0])

    run_file_stream(
        spark, source, EVALUATION_RECORDS, handle, os.path.join(checkpoint_dir, "evaluations"), files_per_trigger
    )
    current = read_target(spark, totals, FLAG_TOTALS)
    return reports.anomaly_totals(current.agg(*[F.max_by(f, "report_batch").alias(f) for f in ANOMALY_FLAGS]))
