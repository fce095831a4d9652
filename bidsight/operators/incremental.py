"""Insert-if-absent appends: stored rows win and are never updated.

A batch, one row per key, is anti-joined null-safely against the keys already in the
target, and only the remainder is appended. Replaying a batch therefore adds nothing.

Targets are stored in ``KEY_PARTS`` folders by a hash of the key. Tender and page numbers
count up, so numbers that differ only in their last four digits share a folder: a batch of
new tenders touches a few folders, and only the keys in those are read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidsight.session import work_dir
from bidsight.sources.paths import entry_names, table_exists

KEY_PART = "key_part"
KEY_PARTS = 64


def key_part(key: Column) -> Column:
    """The folder number of a key."""
    block = F.regexp_replace(F.coalesce(key.cast("string"), F.lit("")), "[0-9]{1,4}$", "")
    return F.pmod(F.xxhash64(block), F.lit(KEY_PARTS)).cast("int")


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under ``folder`` and read it back.

    Cuts the lineage so later steps reuse the stored result instead of
    recomputing it, and survives the loss of executors. Each call writes a
    fresh, uniquely named table and never replaces existing data.
    """
    path = os.path.join(folder, uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _in_key_parts(spark: SparkSession, path: str) -> bool:
    return any(name.startswith(f"{KEY_PART}=") for name in entry_names(spark, path))


def read_target(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored table with the columns of ``schema``; empty if it is not there yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    names = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).names
    return spark.read.schema(schema).parquet(path).select(*names)


def new_rows(batch: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key (nulls equal) the table at ``path`` does not hold.

    Only the key columns are read, and only in the folders that the batch touches. Tables
    that are not stored by key are read whole.
    """
    spark = batch.sparkSession
    if not table_exists(spark, path):
        return batch
    stored = spark.read.schema(batch.schema).parquet(path)
    if _in_key_parts(spark, path):
        batch = stage(batch, work_dir(spark, "append"))
        touched = [r[0] for r in batch.select(key_part(F.col(keys[0]))).distinct().collect()]
        stored = stored.where(F.col(KEY_PART).isin(touched))
    stored = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
    return batch.join(stored, [batch[k].eqNullSafe(stored[f"_stored_{k}"]) for k in keys], "left_anti")


def append_rows(df: DataFrame, path: str, key: str, by_key: bool = True) -> int:
    """Append ``df`` to the table at ``path``, by folders of ``key`` unless it is stored otherwise.

    Returns the number of rows, observed while they are written.
    """
    spark, written = df.sparkSession, Observation()
    by_key = _in_key_parts(spark, path) if table_exists(spark, path) else by_key
    if by_key:
        df = df.withColumn(KEY_PART, key_part(F.col(key))).hint("rebalance", KEY_PART)
    writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append")
    (writer.partitionBy(KEY_PART) if by_key else writer).parquet(path)
    return written.get.get("rows", 0)


def append_new_keys(
    spark: SparkSession,
    batch: DataFrame,
    target_path: str,
    keys: list[str],
    schema: T.StructType | None = None,
    by_key: bool = True,
) -> int:
    """Append the batch rows whose key the target does not hold; returns how many there were.

    ``batch`` must already be one row per key. The target's file list is
    fixed when the write is planned and new files are committed only at the
    end, so reading and appending the same table in one job is safe, and a
    repeated batch finds its keys stored. Keys that are hashes touch every folder, so
    folders by key (``by_key``) only slow their tables down.
    """
    rows = batch.select(*(schema or batch.schema).names)
    return append_rows(new_rows(rows, target_path, keys), target_path, keys[0], by_key)
