"""Rank all documents for each of many queries by the words they share.

Scores depend only on how often a document has the words of the queries, and on a length
factor. Documents that agree in both form a class:

1. One pass over the texts counts the queries' words in each document.
2. Grouping by counts and length factor, hashed and compared in full, makes the classes.
3. Every class is scored once, and each query keeps the best ``k``.
4. The members of these classes take their places, smaller ids first. ``k`` classes are
   enough, since each has a member.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from bidsight.llm.tables import prepare_workers, staged
from bidsight.llm.words import ascii_words

#: Queries answered in one pass over the documents; bounds what the workers get.
QUERIES = 1000
#: Products of classes and query words computed at once.
PRODUCTS = 4_000_000
#: One count: number of the word, occurrences.
COUNT = np.dtype([("term", "<u4"), ("tf", "<u4")])


def _count_terms(terms: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number of words of each document, and the counts of those in ``terms``, packed in order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, packed = [], []
            for text in batch["text"].to_pylist():
                words = ascii_words(text)
                found = Counter(map(terms.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                packed.append(np.array(sorted(found.items()), COUNT).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "n", "counts"]
            )

    return count


def _document_frequency(counted: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["counts"].to_pylist()), COUNT)["term"], minlength=terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms)), pa.array(total)], ["term", "df"])

    df = np.zeros(terms, np.int64)
    for term, n in counted.select("counts").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        df[term] = n
    return df


class Scorer:
    """Scores of classes for queries given as lists of word numbers."""

    def __init__(self, queries: list[list[int]], weights: np.ndarray) -> None:
        pairs = np.array([(term, q) for q, terms in enumerate(queries) for term in terms], np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.query, self.n_queries, self.weights = pairs[:, 1], len(queries), weights
        self.first = np.searchsorted(pairs[:, 0], np.arange(len(weights) + 1))

    def scores(self, counts: list[bytes], m: np.ndarray) -> np.ndarray:
        """Integer scores by class and query."""
        found = np.frombuffer(b"".join(counts), COUNT)
        term, tf = found["term"].astype(np.int64), found["tf"].astype(np.int64)
        row = np.repeat(np.arange(len(counts)), [len(c) // COUNT.itemsize for c in counts])
        worth = self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[row]))
        times = self.first[term + 1] - self.first[term]
        at = np.repeat(self.first[term] - np.cumsum(times) + times, times) + np.arange(times.sum())
        out = np.zeros(len(counts) * self.n_queries, np.int64)
        np.add.at(out, np.repeat(row, times) * self.n_queries + self.query[at], np.repeat(worth, times))
        return out.reshape(len(counts), self.n_queries)


BEST = "query int, score long, nameless boolean, first_id long, class long"


def _best_classes(scorer: Scorer, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` best classes of a partition for each query: highest score, then smallest id."""
    at_once = max(1, PRODUCTS // max(1, len(scorer.query)))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((5, 0), np.int64)
        bar = np.zeros(scorer.n_queries, np.int64)
        for batch in batches:
            m, nameless, first, cls = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("m", "nameless", "first_id", "class"))
            counts = batch["counts"].to_pylist()
            for a in range(0, len(counts), at_once):
                scores = scorer.scores(counts[a : a + at_once], m[a : a + at_once])
                row, query = np.nonzero((scores > 0) & (scores >= bar))
                kept = np.hstack([kept, [query, scores[row, query], nameless[a + row], first[a + row], cls[a + row]]])
                kept = kept[:, np.lexsort((kept[4], kept[3], kept[2], -kept[1], kept[0]))]
                place = np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0])
                kept = kept[:, place < k]
                full = kept[:, place[place < k] == k - 1]
                bar[full[0]] = full[1]
        query, score, nameless, first, cls = kept
        columns = [pa.array(query, pa.int32()), pa.array(score), pa.array(nameless.astype(bool)), pa.array(first), pa.array(cls)]
        yield pa.RecordBatch.from_arrays(columns, ["query", "score", "nameless", "first_id", "class"])

    return best


def _smallest_ids(members: DataFrame, k: int) -> DataFrame:
    """The ``k`` smallest ids of each class. Large classes are first cut down in parts."""
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.asc_nulls_last("doc_id")
    in_part = Window.partitionBy("class", F.pmod("row", F.lit(parts))).orderBy(order)
    in_class = Window.partitionBy("class").orderBy(order)
    some = members.withColumn("place", F.row_number().over(in_part)).where(F.col("place") <= k)
    return some.withColumn("place", F.row_number().over(in_class)).where(F.col("place") <= k).select("class", "doc_id")


def _rank_block(docs: DataFrame, items: list[Row], id_type: DataType, k: int) -> DataFrame:
    spark = docs.sparkSession
    words = [set(ascii_words(item["text"])) for item in items]
    terms = {word: i for i, word in enumerate(sorted(set().union(*words)))}
    counted = staged(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_count_terms(terms), "doc_id long, n long, counts binary")
        .withColumn("row", F.monotonically_increasing_id()),
        "counted",
    )
    with_words, all_words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = _document_frequency(counted, len(terms))
    weights = np.array([math.floor(1000 * math.log((2 * with_words + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    vectors = counted.where("length(counts) > 0").withColumn("m", F.expr(f"50 + (50 * n * {with_words}L) div {max(all_words, 1)}L"))
    classes = vectors.groupBy("m", "counts").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), F.coalesce("doc_id", F.lit(0)).alias("first_id"), "row")).alias("a")
    )
    classes = classes.select("m", "counts", "a.nameless", "a.first_id", F.col("a.row").alias("class"))
    scorer = Scorer([[terms[word] for word in own] for own in words], weights)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "nameless", "first_id", "class")
    best = staged(
        classes.mapInArrow(_best_classes(scorer, k), BEST)
        .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k).select("query", "score", "class"),
        "best-classes",
    )
    wanted = staged(
        best.select("class").distinct().join(vectors.select(F.col("row").alias("class"), "m", "counts"), "class"), "class-counts"
    )
    members = _smallest_ids(vectors.join(wanted, ["m", "counts"]).select("class", "doc_id", "row"), k)
    by_rank = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame(
        [(i, item["item_id"]) for i, item in enumerate(items)], StructType().add("query", "integer").add("item_id", id_type)
    )
    return (
        best.join(members, "class").withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k)
        .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
    )


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best rows of ``docs`` (``doc_id``, ``text``) for every row of ``items`` (``item_id``, ``text``).

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z
    in lower case. A document scores for each word that it shares with the item, rare words
    more, repeats less and less, and all less in a long document. Only scores above 0 count.
    Equal scores go to the smaller id, null ids last. Null and empty texts match nothing.
    Repeated rows of either table count as rows of their own. Other columns are ignored.

    Returns ``item_id``, ``rank`` (from 1, without ties), ``doc_id`` and ``score``.
    """
    prepare_workers(docs.sparkSession)
    id_type = items.schema["item_id"].dataType
    blocks = batched(items.select("item_id", "text").toLocalIterator(), QUERIES)
    found = [_rank_block(docs, list(block), id_type, k) for block in blocks]
    empty = StructType().add("item_id", id_type).add("rank", "integer").add("doc_id", "long").add("score", "long")
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], empty)
