"""Exact search for the largest inner products, longest vectors first.

An inner product is at most the product of the two lengths. Candidates are sorted by
length into blocks. The block of the longest gives each query a first list of results,
whose last score is the bar for all other blocks: a query visits a block only if the
block's longest vector could still reach the bar. Inside a block, vectors are rotated so
that the first dimensions hold most of the length (by singular value decomposition); the
partial sum over these, plus the product of the remaining lengths, bounds each inner
product, and only pairs whose bound reaches the bar are computed in full.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidsight.llm.tables import prepare_workers, shuffled, staged

BLOCK_VECTORS = 16_384
QUERY_BLOCK = 2048
CHUNK = 1024
MAX_FITTED = 5_000
RESULT = "query_id long, vec_id long, score long"


def rotation(sample: np.ndarray) -> tuple[np.ndarray, int]:
    """Orthonormal axes by falling share of the length, and how many hold four fifths of it."""
    _, sizes, axes = np.linalg.svd(sample, full_matrices=True)
    held = np.cumsum(sizes**2) / max((sizes**2).sum(), 1e-300)
    return axes.T, int(np.searchsorted(held, 0.8) + 1)


def _products(query: np.ndarray, rows: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products of integers: in doubles while these hold every sum, else in longs."""
    if longest < 2**52:
        return (rows @ query).astype(np.int64)
    return rows.astype(np.int64) @ query.astype(np.int64)


def _search(axes: np.ndarray, head: int, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The ``k`` best candidates of a block for each query of a block."""

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            block = block.sort_values(["length", "vec_id"], ascending=[False, True])
            ids, rows = block["vec_id"].to_numpy(), np.array(block["vector"].tolist())
            asked, query_ids = np.array(queries["query"].tolist()), queries["query_id"].to_numpy()
            turned, turned_rows = asked @ axes, rows @ axes
            rest = np.linalg.norm(turned[:, head:], axis=1)
            rest_rows = np.linalg.norm(turned_rows[:, head:], axis=1)
            lengths, row_lengths = queries["query_length"].to_numpy(), block["length"].to_numpy()
            bar = queries["bar"].to_numpy(np.float64, na_value=-np.inf).copy()
            best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked)
            for start in range(0, len(rows), CHUNK):
                part = slice(start, start + CHUNK)
                slack = 1e-9 * lengths * row_lengths[start] + 1e-6
                live = np.flatnonzero(lengths * row_lengths[start] + slack >= bar)
                if not len(live):
                    break
                bound = turned[live, :head] @ turned_rows[part, :head].T + np.outer(rest[live], rest_rows[part])
                for i, possible in zip(live, bound >= (bar - slack)[live, None]):
                    at = start + np.flatnonzero(possible)
                    at = at[ids[at] != query_ids[i]]
                    if not len(at):
                        continue
                    scores = np.concatenate([best[i][0], _products(asked[i], rows[at], lengths[i] * row_lengths[start])])
                    owners = np.concatenate([best[i][1], ids[at]])
                    top = np.lexsort([owners, -scores])[:k]
                    best[i] = scores[top], owners[top]
                    if len(top) == k:
                        bar[i] = max(bar[i], scores[top[-1]])
            found = [(q, owner, score) for q, b in zip(query_ids, best) for score, owner in zip(*b)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``; each component x counts as
    floor(``scale`` * x). The queries are the rows where ``is_query`` holds; a query never
    finds itself. Ties go to the smaller id. Rows that have no id, or a vector that is
    null, empty or holds a null or non-finite component, take no part. Components that a
    vector lacks, where others are wider, count as 0. Other columns are ignored.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    prepare_workers(vectors.sparkSession)
    wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~wrong).select(
        "vec_id", scaled.alias("vector"), is_query.alias("asked")
    ).withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))
    count, width = sound.agg(F.count("*"), F.max(F.size("vector"))).first()
    sound = sound.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width or 0) - F.size("vector"))))
    blocks = max(1, -(-count // BLOCK_VECTORS))
    rows = staged(
        sound.repartitionByRange(blocks, F.desc("length"), "vec_id").withColumn("block", F.spark_partition_id()), "by-length"
    )
    sample = rows.orderBy(shuffled(F.col("vec_id")), "vec_id").limit(MAX_FITTED).select("vector").toPandas()["vector"]
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    search = _search(*rotation(np.array(sample.tolist())), k)
    candidates = rows.select("vec_id", "vector", "length", "block")
    queries = rows.where("asked").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("length").alias("query_length")
    )
    parts = max(1, -(-queries.count() // QUERY_BLOCK))
    queries = queries.withColumn("part", F.pmod(F.hash("query_id"), F.lit(parts)))

    def visit(asked: DataFrame, copies: DataFrame) -> DataFrame:
        return asked.groupBy("block", "part").cogroup(copies.groupBy("block", "part")).applyInPandas(search, RESULT)

    longest = candidates.groupBy("block").agg(F.max("length").alias("longest"))
    longest_block = candidates.where("block = 0").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    first = staged(
        visit(queries.withColumns({"block": F.lit(0), "bar": F.lit(None).cast("double")}), longest_block), "first-products"
    )
    bars = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("bar"))
    reach = queries.join(bars, "query_id", "left")
    others = (
        reach.withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(blocks - 1))) if blocks > 1 else F.lit(0))
        .join(longest, "block").where("block > 0 and (bar is null or query_length * longest * (1 + 1e-9) + 1e-6 >= bar)").drop("longest")
    )
    # A block is copied only for the groups of queries that still ask for it.
    visits = others.select("block", F.col("part").alias("visitor")).distinct()
    asked_for = candidates.where("block > 0").join(visits, "block").withColumnRenamed("visitor", "part")
    found = first.unionByName(visit(others, asked_for)) if blocks > 1 else first
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
