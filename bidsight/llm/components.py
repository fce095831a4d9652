"""Connected components of a link table, by alternating star contractions.

No link, component or node list ever reaches the driver: each round is a pair of
joins on node ids, and only a count and a checksum decide when to stop.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsight.llm.tables import staged


class Forest:
    """Union-find over hashable nodes; each root is the smallest node of its tree."""

    def __init__(self) -> None:
        self.parent: dict = {}

    def root(self, node):
        parent = self.parent.setdefault(node, node)
        while parent != node:
            above = self.parent[parent]
            self.parent[node] = above
            node, parent = parent, above
        return node

    def join(self, a, b) -> bool:
        """Connect two nodes; False if they were connected before."""
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each batch of links by the star of every tree that they form."""
    for batch in batches:
        forest = Forest()
        for a, b in zip(batch["high"].tolist(), batch["low"].tolist()):
            forest.join(a, b)
        nodes = list(forest.parent)
        stars = pd.DataFrame({"high": nodes, "low": [forest.root(n) for n in nodes]}, dtype="int64")
        yield stars[stars["high"] != stars["low"]]


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over distinct links with high > low."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    large = (
        both.join(least, "high")
        .where(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.least("least", "high").alias("low"))
        .distinct()
    )
    # Smaller neighbours keep their link to the smallest one too.
    large = large.unionByName(
        least.where(F.col("least") < F.col("high")).select("high", F.col("least").alias("low"))
    ).distinct()
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least, "high")
    return (
        small.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .where(F.col("high") != F.col("low"))
        .unionByName(least.select("high", F.col("least").alias("low")))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (two long columns).

    The component is the smallest node that links lead to. Links with a null end or
    from a node to itself are ignored; nodes without a link to another do not appear.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(a.isNotNull() & b.isNotNull() & (a != b))
        .mapInPandas(_contract, "high long, low long")
        .distinct()
    )
    before = None
    while True:
        links = staged(links, "components")
        state = links.agg(
            F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if state == before or not state[0]:
            break
        before = state
        links = _round(links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
