"""Reading the corpus tables and cutting lineage with written tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsight.session import prepare_workers, work_dir

__all__ = ["id_bucket", "prepare_workers", "read", "shuffled", "staged"]

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder, as stored."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The written table survives lost executors, and what follows does not recompute ``df``.
    The shuffles behind it are of no more use then, so Spark is told to remove their files.
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """crc32 of the id written as text, modulo ``buckets``: a fixed split of documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets


def shuffled(key: Column) -> Column:
    """A fixed pseudo-random order of rows by ``key``, for bounded samples."""
    return F.xxhash64(F.lit("sample"), key)
