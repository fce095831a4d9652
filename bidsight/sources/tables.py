"""Read the stored tables of a data folder with declared schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Declaring the schema skips inference and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bidsight.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    A small table stored as one Parquet row group is read by a single task;
    the per-row cleaning and page parsing after it would then use one core.
    Large inputs already have many more splits than cores and pass through
    unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of ``root`` with its declared schema."""
    return spread(spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name)))
