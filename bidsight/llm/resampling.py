"""Draw the documents that look most like a target set, by importance resampling.

A document's features are its words and runs of neighbouring words, hashed into buckets
by CRC-32. A bucket's gain says how much more often the target has it than the corpus, and
a document weighs as much as its features gain on average. With Gumbel noise added, the
highest scores are a sample drawn without replacement in proportion to the weights.

Texts are scanned once. With words joined by single spaces, the scan keeps the running CRC
before and after each word. CRCs are linear over GF(2): the CRC of any run of words is that
of the text up to its end, less that of the text before it, shifted by the run's length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsight.llm.tables import prepare_workers, staged
from bidsight.llm.words import ascii_words

BUCKETS = 10_000
MAX_WORDS = 2


def _apply(operator: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """Multiply by a matrix over GF(2), given as the images of the 32 single bits."""
    out = np.zeros_like(crcs)
    for bit in range(32):
        out ^= np.where(crcs >> np.uint32(bit) & np.uint32(1), operator[bit], np.uint32(0))
    return out


@cache
def shift_tables() -> np.ndarray:
    """For each of the four bytes of a length, its value, and each byte of a CRC: the shifted CRC."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    # A zero byte after a text maps its CRC linearly, once the fixed start value is cancelled.
    step = np.array([crc32(b"\0", int(b)) ^ crc32(b"\0") for b in bits], np.uint32)
    values = np.arange(256, dtype=np.uint32)
    tables = np.zeros((4, 256, 4, 256), np.uint32)
    for digit in range(4):
        operator = bits
        for value in range(256):
            for byte in range(4):
                tables[digit, value, byte] = _apply(operator, values << np.uint32(8 * byte))
            operator = _apply(step, operator)
        step = operator
    return tables


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The part that texts with these CRCs have in the CRC of the text ``lengths`` bytes further on."""
    for digit, tables in enumerate(shift_tables()):
        by = lengths >> 8 * digit & 255
        if digit and not by.any():
            continue
        flat, at = tables.ravel(), by * 1024
        crcs = (
            flat[at + (crcs & 255)] ^ flat[at + 256 + (crcs >> 8 & 255)]
            ^ flat[at + 512 + (crcs >> 16 & 255)] ^ flat[at + 768 + (crcs >> 24)]
        )
    return crcs


def feature_crcs(texts: list[list[bytes]], max_words: int = MAX_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """CRCs of all runs of up to ``max_words`` words, text by text, and how many each text has."""
    words = [word for text in texts for word in text]
    counts = np.array([len(text) for text in texts], np.int64)
    if not words:
        return np.empty(0, np.uint32), counts
    length = np.fromiter(map(len, words), np.int64, len(words))
    after = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    one = np.ones(len(words), np.int64)
    before = shifted(after[:-1], one) ^ np.uint32(crc32(b" "))
    end, start = np.cumsum(length + 1), np.cumsum(length + 1) - length
    last = np.repeat(np.cumsum(counts), counts)
    crcs = np.zeros((len(words), max_words), np.uint32)
    real = np.zeros((len(words), max_words), bool)
    for more in range(min(max_words, len(words))):
        first = slice(0, len(words) - more)
        crcs[first, more] = after[1 + more :] ^ shifted(before[first], end[more:] - start[first])
        real[first, more] = np.arange(len(words) - more) + more < last[first]
    return crcs[real], sum(np.maximum(counts - more, 0) for more in range(max_words))


def _buckets(buckets: int, max_words: int) -> Callable[[pa.Array], pa.Array]:
    """Number of words and the bucket of every feature, packed to 16 or 32 bits."""

    def scan(texts: pa.Array) -> pa.Array:
        words = [ascii_words(text) for text in texts.to_pylist()]
        crcs, n_features = feature_crcs(words, max_words)
        packed = (crcs % np.uint32(buckets)).astype(_width(buckets))
        ends = np.cumsum([0, *n_features]) * packed.itemsize
        found = pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(packed)])
        return pa.StructArray.from_arrays(
            [pa.array([len(w) for w in words], pa.int64()), pa.array(n_features, pa.int64()), found.cast(pa.binary())],
            ["n_words", "n_features", "buckets"],
        )

    return scan


def _width(buckets: int) -> type:
    return np.uint16 if buckets <= 1 << 16 else np.uint32


def features_column(text: Column, buckets: int = BUCKETS, max_words: int = MAX_WORDS) -> Column:
    """``n_words``, ``n_features`` and the packed ``buckets`` of a text's features."""
    return F.arrow_udf(_buckets(buckets, max_words), "n_words long, n_features long, buckets binary")(text)


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            packed = b"".join(x for x in batch["buckets"].to_pylist() if x)
            total += np.bincount(np.frombuffer(packed, _width(buckets)), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "count"])

    rows = features.select("buckets").mapInArrow(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():  # at most one row for each bucket
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths of a natural logarithm, with one feature added to each bucket."""
    s, t = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist())])


def weight_column(packed: Column, gain: np.ndarray) -> Column:
    """Mean gain of a document's features, rounded down; 0 without features."""

    def weigh(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        sizes = np.array([len(x) for x in values]) // np.dtype(_width(len(gain))).itemsize
        sums = np.concatenate([[0], np.cumsum(gain[np.frombuffer(b"".join(values), _width(len(gain)))])])
        ends = np.cumsum(sizes)
        return pa.array((sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1), pa.int64())

    return F.arrow_udf(weigh, "long")(packed)


def noise_column(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by ``seed`` and ``key``."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``rank``, 1 for the first in ``order``, without ever sorting all rows in one task."""
    rows = staged(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ranked"
    )
    # The id counts up from 0 within a partition, whose number stands above bit 33.
    part = F.shiftright("place", 33)
    sizes = sorted((r[0], r[1]) for r in rows.groupBy(part).count().collect())
    before = dict(zip([p for p, _ in sizes], accumulate((n for _, n in sizes), initial=0)))
    offsets = df.sparkSession.createDataFrame(list(before.items()) or [(0, 0)], "part long, before long")
    return rows.join(F.broadcast(offsets), part == F.col("part")).withColumn(
        "rank", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ).drop("place", "part", "before")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = BUCKETS
) -> DataFrame:
    """Rank the ``percent`` of ``docs`` (``doc_id``, ``text``) drawn to resemble ``target`` (``text``).

    Only documents of at least ``min_words`` words can be drawn; ties go to the smaller id,
    null ids last. Null and empty texts have no features and weigh 0. Repeated rows are
    documents of their own, with the noise of their id. Other columns are ignored.

    Returns every row's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which
    is null for what is not drawn.
    """
    prepare_workers(docs.sparkSession)
    found = staged(
        docs.select("doc_id", features_column(F.col("text"), buckets).alias("f")).select("doc_id", "f.*"), "features"
    )
    wanted = target.select(features_column(F.col("text"), buckets).alias("f")).select("f.*")
    gain = gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets))
    scored = staged(
        found.select("doc_id", "n_words", "n_features", weight_column(F.col("buckets"), gain).alias("weight"))
        .withColumn("score", F.col("weight") + noise_column(F.col("doc_id"), seed)),
        "scored",
    )
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    in_order = ranked(scored.where(long_enough), F.desc("score"), F.asc_nulls_last("doc_id"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return in_order.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
