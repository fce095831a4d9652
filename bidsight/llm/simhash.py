"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has 64 bits; a bit is set if it is set in more than half
of the hashes of the document's word shingles. Documents whose fingerprints differ
in at most ``max_bits`` bits are linked, and linked documents form components.

Fingerprints are searched in shards. The 64 bits are cut into ``max_bits`` + 3
blocks; two fingerprints within ``max_bits`` bits agree on at least three whole
blocks, so they meet in the shard of those three blocks. In each shard a BK-tree
files every fingerprint under its Hamming distance to the parent, and a search
follows only the edges within ``max_bits`` of its own distance. Copies share one
fingerprint, which is searched once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsight.llm.components import Forest, components
from bidsight.llm.tables import prepare_workers, staged

HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = (
        map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        if len(words) >= shingle_words
        else [b" ".join(words)]
    )
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(s, HASH_SEED) for s in shingles])
    counts, total = np.zeros(64, np.int64), len(hashes) // 8
    for start in range(0, len(hashes), 8 << 16):
        block = np.frombuffer(hashes, np.uint8, min(8 << 16, len(hashes) - start), start)
        counts += np.unpackbits(block.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a (signed) long."""

    @F.pandas_udf("long")
    def udf(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    return udf(text)


class BKTree:
    """Fingerprints filed under their Hamming distance to the parent."""

    def __init__(self, root: int) -> None:
        self.root = (root, {})

    def add(self, value: int) -> None:
        node = self.root
        while (distance := (node[0] ^ value).bit_count()) in node[1]:
            node = node[1][distance]
        node[1][distance] = (value, {})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Every filed fingerprint that differs from ``value`` in at most ``radius`` bits."""
        nodes = [self.root]
        while nodes:
            own, children = nodes.pop()
            distance = (own ^ value).bit_count()
            if distance <= radius:
                yield own
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    nodes.append(children[edge])


def _shard_links(prints: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect every near pair of a shard, without the redundant ones."""
    tree, forest, links = BKTree(prints[0]), Forest(), []
    for value in prints[1:]:
        links += [(value, near) for near in tree.within(value, radius) if forest.join(value, near)]
        tree.add(value)
    return links


def _search(radius: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Search each shard of a partition that is sorted by shard."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            shard, part, value = (rows[c].to_numpy() for c in ("shard", "part", "value"))
            new = np.flatnonzero((shard[1:] != shard[:-1]) | (part[1:] != part[:-1])) + 1
            starts = np.concatenate([[0], new, [len(rows)]])
            rest = rows.iloc[starts[-2] :]
            yield from links(value, starts[:-1])
        if rest is not None:
            yield from links(rest["value"].to_numpy(), np.array([0, len(rest)]))

    def links(value: np.ndarray, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        found = []
        for i in np.flatnonzero(np.diff(starts) > 1):
            unsigned = value[starts[i] : starts[i + 1]].astype(np.uint64)
            found += _shard_links(unsigned.tolist(), radius)
        if found:
            yield pd.DataFrame(np.array(found, np.uint64).astype(np.int64), columns=["a", "b"])

    return search


def _masks(max_bits: int) -> list[int]:
    """For each choice of three of the blocks, the signed mask of their bits."""
    blocks = max_bits + 3
    edges = [64 * i // blocks for i in range(blocks + 1)]
    bits = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(bits, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own
    included. Null and empty texts have fingerprint zero and link like any other.
    Rows that repeat a ``doc_id`` are judged each on its own text. Rows with a null
    ``doc_id`` get the component of their group, null if no row of the group has an
    id. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    prints = staged(
        docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("value")),
        "simhash",
    )
    owners = prints.groupBy("value").agg(F.min("doc_id").alias("owner"))
    shards = F.explode(F.array(*[
        F.struct(F.lit(i).alias("shard"), F.col("value").bitwiseAND(F.lit(mask)).alias("part"))
        for i, mask in enumerate(_masks(max_bits))
    ]))
    near = (
        prints.select("value").distinct()
        .select("value", shards.alias("s")).select("s.shard", "s.part", "value")
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "value")
        .mapInPandas(_search(max_bits), "a long, b long")
        .distinct()
    )
    # Fingerprints become nodes under the smallest doc_id that has them.
    links = (
        near.join(owners.select(F.col("value").alias("a"), F.col("owner").alias("x")), "a")
        .join(owners.select(F.col("value").alias("b"), F.col("owner").alias("y")), "b")
        .select("x", "y")
    )
    groups = components(links)
    owners = (
        owners.join(groups, owners["owner"] == groups["node"], "left")
        .select("value", F.coalesce("component", "owner").alias("component_id"))
    )
    return prints.join(owners, "value").select(
        "doc_id", F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id"
    )
