"""Near-duplicate vectors with a forest of random-projection trees.

Every tree splits the vectors again and again by their projection on a random direction,
until a leaf holds few of them. Near a threshold a vector goes to both sides, so two
similar vectors seldom part, and in several trees hardly ever in all. Vectors are compared
only within leaves, exactly and in double precision. Equal vectors count as one with
several owners.

A group of near copies has very many pairs. They are counted where they are found, in the
first leaf that both vectors share, and only links that hold the group together leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsight.llm.components import components
from bidsight.llm.tables import prepare_workers, shuffled, staged

TREES = 4
LEAF_VECTORS = 600
MAX_FITTED = 20_000
#: Leaves are compared in blocks of this many vectors, so that no leaf is too large for a task.
BLOCK_VECTORS = 4000
#: Vectors of a block that are compared with all of it at once.
CHUNK = 128
#: Leaves are numbered through all trees, by tree and then by node.
TREE_NODES = 1 << 40


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~wrong & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass
class Tree:
    """Splits by node (children of n are 2n+1 and 2n+2): a direction and a threshold."""

    directions: dict[int, np.ndarray] = field(default_factory=dict)
    thresholds: dict[int, float] = field(default_factory=dict)

    def grow(self, sample: np.ndarray, depth: int, margin: float, rng: np.random.Generator, node: int = 0) -> None:
        if not depth or len(sample) < 16:
            return
        direction = rng.normal(size=sample.shape[1])
        direction /= np.linalg.norm(direction)
        at = np.sort(sample @ direction)
        # Near the middle, where the fewest vectors lie within the margin.
        cuts = at[int(0.35 * len(at)) : int(0.65 * len(at)) + 1]
        crowd = np.searchsorted(at, cuts + margin) - np.searchsorted(at, cuts - margin)
        self.directions[node], self.thresholds[node] = direction, float(cuts[crowd.argmin()])
        side = sample @ direction - self.thresholds[node]
        self.grow(sample[side <= margin], depth - 1, margin, rng, 2 * node + 1)
        self.grow(sample[side > -margin], depth - 1, margin, rng, 2 * node + 2)

    def leaves(self, vectors: np.ndarray, margin: float) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of ``vectors`` that reach it."""
        open_nodes = [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if node not in self.directions:
                yield node, rows
                continue
            side = vectors[rows] @ self.directions[node] - self.thresholds[node]
            open_nodes += [(2 * node + 1, rows[side <= margin]), (2 * node + 2, rows[side > -margin])]


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _assign(trees: list[Tree], margin: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """One row for each leaf that a vector reaches, with the list of all of them."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, same in batch.groupby(batch["vector"].map(len)):
                units, reached = _units(same["vector"]), [[] for _ in range(len(same))]
                fitting = [t for t in enumerate(trees) if not t[1].directions or len(t[1].directions[0]) == width]
                for number, tree in fitting:
                    for node, rows in tree.leaves(units, margin):
                        for row in rows:
                            reached[row].append(number * TREE_NODES + node)
                # Vectors of a width that the trees were not made for share a leaf of their own.
                same = same.assign(leaves=reached if fitting else [[-width]] * len(same))
                yield same.assign(leaf=same["leaves"]).explode("leaf").astype({"leaf": "int64"})

    return assign


def _met_before(a: np.ndarray, b: np.ndarray, leaf: int) -> np.ndarray:
    """Whether the leaves of two vectors (rows of ``a`` and ``b``) share one before ``leaf``."""
    met = np.zeros(len(a), bool)
    for column in a.T:
        met |= ((column[:, None] == b) & (column < leaf)[:, None]).any(axis=1)
    return met


def _connect(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots of all rows, each the smallest of its tree, after linking the rows ``a`` and ``b``."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def _compare(min_cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links at or above ``min_cosine`` within a block of a leaf, or between its two blocks.

    Each linked vector gives a row: one that it is connected to (or itself), and how many
    vectors it links with here that it has not met in an earlier leaf.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")]
        across, leaf = rows["first"].iloc[0] != rows["second"].iloc[0], rows["leaf"].iloc[0]
        for _, same in rows.groupby(rows["vector"].map(len)):
            units, owner, block = _units(same["vector"]), same["owner"].to_numpy(), same["block"].to_numpy()
            copies, links, root = same["copies"].to_numpy(), np.zeros(len(same), np.int64), np.arange(len(same))
            # Places beyond the end of a list hold the leaf itself, which is not before itself.
            leaves = np.full((len(same), same["leaves"].map(len).max()), leaf)
            for row, reached in enumerate(same["leaves"]):
                leaves[row, : len(reached)] = reached
            for start in range(0, len(units), CHUNK):
                a, b = np.nonzero(units[start : start + CHUNK] @ units.T >= min_cosine)
                a += start
                new = (a < b) & ((block[a] != block[b]) | (not across))
                a, b = a[new], b[new]
                new = ~_met_before(leaves[a], leaves[b], leaf)
                a, b = a[new], b[new]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                root = _connect(root, a, b)
            linked = links > 0
            found.append(pd.DataFrame({"a": owner[linked], "b": owner[root[linked]], "links": links[linked]}))
        return pd.concat(found)

    return compare


def _forest(distinct: DataFrame, min_cosine: float, trees: int) -> tuple[list[Tree], float]:
    """Trees fitted on at most ``MAX_FITTED`` vectors, deep enough for the largest label."""
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    sample = distinct.orderBy(shuffled(F.col("owner")), "owner").limit(MAX_FITTED).select("vector").toPandas()["vector"]
    if not len(sample):
        return [Tree()], 0.0
    width = sample.map(len).mode()[0]
    units = _units(sample[sample.map(len) == width])
    # Half the usual distance, along one direction, of two vectors that just link.
    margin = float(np.sqrt((2 - 2 * min_cosine) / width) / 2)
    forest = []
    for number in range(trees):
        tree = Tree()
        tree.grow(units, max(0, int(np.ceil(np.log2(max(largest, 1) / LEAF_VECTORS)))), margin, np.random.default_rng(number))
        forest.append(tree)
    return forest if forest[0].directions else forest[:1], margin


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93, trees: int = TREES) -> DataFrame:
    """Links between the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) with equal labels.

    Rows link if their cosine is at least ``min_cosine``. Rows whose vector or label is
    null, and vectors that are zero or hold a null or non-finite component, link with
    nothing. Vectors of different widths do not link. Ids are expected to be unique;
    rows without one are left out. Other columns are ignored.

    Returns ``vec_id``; ``n_links``, the other vectors linked directly; ``component_id``,
    the smallest id reachable over links, its own included; and ``kept``, whether that is
    its own.
    """
    prepare_workers(vectors.sparkSession)
    rows = vectors.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), "label")
    sound = rows.where(usable(F.col("vector")) & F.col("label").isNotNull())
    distinct = staged(
        sound.groupBy("label", "vector").agg(F.min("vec_id").alias("owner"), F.count("*").alias("copies")), "vectors"
    )
    forest, margin = _forest(distinct, min_cosine, trees)
    schema = "label {}, vector array<double>, owner long, copies long, leaves array<long>, leaf long".format(
        distinct.schema["label"].dataType.simpleString()
    )
    placed = staged(distinct.repartition(F.col("owner")).mapInPandas(_assign(forest, margin), schema), "leaves")
    blocks = placed.groupBy("label", "leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    links = (
        placed.join(blocks, ["label", "leaf"]).withColumn("block", F.pmod(F.hash("owner"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
        .groupBy("label", "leaf", "first", "second").applyInPandas(_compare(min_cosine), "a long, b long, links long")
    )
    links = staged(links, "vector-links")
    linked = links.groupBy(F.col("a").alias("owner")).agg(F.sum("links").alias("linked"))
    groups = components(links.select("a", "b")).select(F.col("node").alias("owner"), "component")
    classes = distinct.join(linked, "owner", "left").join(groups, "owner", "left").select(
        "label", "vector",
        (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("component", "owner").alias("component_id"),
    )
    found = sound.join(classes, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    apart = rows.where(~usable(F.col("vector")) | F.col("label").isNull())
    return found.unionByName(
        apart.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
