"""Remove passages that an earlier document has already, byte for byte.

A byte goes if a string of ``LENGTH`` bytes around it also starts in a document with a
smaller id. Sorting every suffix of a corpus would move it many times over, so only
suffixes that can matter are sorted:

1. In every string of ``LENGTH`` bytes, the 16 bytes with the smallest hash are its
   anchor. Equal strings have equal anchors, so an anchor that only one document has
   rules out all strings around it.
2. Texts are cut into blocks at one anchor in ``BLOCK``. A document loses each block that
   an earlier one has too; the strings inside it are judged, and the earlier document
   stands for them from here on.
3. The text around the other shared anchors, long enough for every string that it
   anchors, is brought together by anchor, once for each distinct text with the first
   document that has it. Later documents lose such a text whole.
4. What is left are texts that differ but overlap. Their suffixes are sorted in two
   stages: those smaller than their successor directly, all others by scanning the
   sorted ones bucket by bucket. Neighbours in that order with ``LENGTH`` bytes in
   common are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsight.llm.tables import prepare_workers, staged
from bidsight.operators.ordering import numbered

LENGTH = 50
ANCHOR = 16
REACH = LENGTH - ANCHOR
#: Anchors in a block, on average.
BLOCK = 16
#: Bytes of text whose anchors are compared together.
PART_BYTES = 32 << 20
#: The bits of an anchor by which it is compared; the others choose its part.
LOW_BITS = np.uint64((1 << 40) - 1)
#: Distinct texts sorted together; an anchor with more is compared string by string in Spark.
SORTED_TEXTS = 20_000


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        x, size = pick(x[:-size], x[size:]), 2 * size
    return pick(x[: len(x) - width + size], x[width - size :]) if size < width else x


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a text."""
    n = len(data)
    if n < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    words = np.ndarray(n - 7, "<u8", data, strides=(1,)).copy()
    mixed = words[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ (words[8:] ^ words[8:] >> np.uint64(31)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x165667B19E3779F9)
    mixed ^= mixed >> np.uint64(32)
    rank = (mixed >> np.uint64(32)).astype(np.uint32)
    least = np.zeros(len(rank) + REACH, np.uint32)
    least[REACH : len(rank)] = _sliding(rank, REACH + 1, np.minimum)
    at = np.flatnonzero(_sliding(least, REACH + 1, np.maximum) == rank)
    return at, mixed[at].view(np.int64)


def _dealt_anchors(parts: int) -> Callable:
    """The anchors of each batch of documents, one row for each part, packed to five bytes an anchor."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(anchors(t.encode("utf-8", "replace"))[1]) for t in batch["text"]]
            marks = np.concatenate([np.empty(0, np.int64), *found]).view(np.uint64)
            ids = np.repeat(batch["doc_id"].to_numpy(np.int64), [len(f) for f in found])
            part = ((marks >> np.uint64(40)) % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.uint32)
            order = np.argsort(part, kind="stable")
            own, begin = np.unique(part[order], return_index=True)
            packed = marks[order].view(np.uint8).reshape(-1, 8)[:, :5]
            yield pd.DataFrame({
                "part": own.astype(np.int64),
                "marks": [m.tobytes() for m in np.split(packed, begin[1:])][: len(own)],
                "ids": [i.tobytes() for i in np.split(ids[order], begin[1:])][: len(own)],
            })

    return deal


def _unpacked(marks: bytes) -> np.ndarray:
    wide = np.zeros((len(marks) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(marks, np.uint8).reshape(-1, 5)
    return wide.view(np.uint64).ravel()


def _shared_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents and those of their anchors that another document has too.

    Rows come sorted by part. Only the distinct anchors of one part are held, each with its
    first document until a second one turns up, however many documents share it.
    """
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for _, part in groupby(rows, key=lambda row: row.part):
        known, first, told = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool)
        for some in batched(part, 32):
            marks = np.concatenate([known, *(_unpacked(row.marks) for row in some)])
            ids = np.concatenate([first, *(np.frombuffer(row.ids, np.int64) for row in some)])
            told = np.append(told, np.zeros(len(marks) - len(told), bool))
            known, at, which, count = np.unique(marks, return_index=True, return_inverse=True, return_counts=True)
            shared = (count > 1)[which] & ~told
            yield pd.DataFrame({"anchor": marks[shared].view(np.int64), "doc_id": ids[shared]})
            first, told = ids[at], told[at] | (count > 1)


def blocks(data: bytes, at: np.ndarray, own: np.ndarray) -> list[tuple[int, int, bytes]]:
    """Start, end and hash of the blocks of a text with these anchors, without those below ``LENGTH`` bytes."""
    edges = [0, *at[own % BLOCK == 0].tolist(), len(data)]
    return [(a, b, hashlib.blake2b(data[a:b], digest_size=16).digest()) for a, b in pairwise(edges) if b - a >= LENGTH]


def _all_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            data = text.encode("utf-8", "replace")
            rows += [(block, doc_id) for block in {block for _, _, block in blocks(data, *anchors(data))}]
        yield pd.DataFrame(rows, columns=["block", "doc_id"])


def _around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks that an earlier document has, without text, and the text around all other shared anchors."""
    columns = ["around", "lead", "doc_id", "start", "size"]
    for batch in batches:
        rows = []
        for doc_id, text, shared, repeated in zip(batch["doc_id"], batch["text"], batch["anchors"], batch["blocks"]):
            data = text.encode("utf-8", "replace")
            at, own = anchors(data)
            wanted = np.isin(own.view(np.uint64) & LOW_BITS, np.asarray(shared, np.int64).view(np.uint64))
            if repeated is not None:
                known = set(repeated)
                # The first entry, before the text, keeps the search below free of special cases.
                gone = np.array([(-1, -1)] + [(a, b) for a, b, block in blocks(data, at, own) if block in known])
                rows += [(None, 0, doc_id, a, b - a) for a, b in gone[1:].tolist()]
                block_of = np.searchsorted(gone[:, 0], np.maximum(at - REACH, 0), "right") - 1
                wanted &= np.minimum(at + LENGTH, len(data)) > gone[block_of, 1]
            for p in at[wanted].tolist():
                start = max(0, p - REACH)
                around = data[start : p + LENGTH]
                rows.append((around, p - start, doc_id, start, len(around)))
            if len(rows) > 20_000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        yield pd.DataFrame(rows, columns=columns)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (small integers), sorted by their first ``LENGTH`` symbols."""
    n = len(text)
    change = np.append(text[1:] != text[:-1], True)
    ahead = np.minimum.accumulate(np.where(change, np.arange(n), n)[::-1])[::-1]  # last of each run
    smaller = (ahead < n - 1) & (text[np.minimum(ahead + 1, n - 1)] > text)  # than its successor
    padded = np.append(text.astype(np.uint8), np.zeros(LENGTH, np.uint8))
    direct = np.flatnonzero(smaller)
    keys = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(keys).view(f"S{LENGTH}").ravel(), kind="stable")]
    edges = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    order = []

    def scan(ranked: np.ndarray, symbol: int) -> np.ndarray:
        """Rank the larger predecessors of ``ranked``; those in the same bucket are returned."""
        order.append(ranked)
        before = ranked[ranked > 0] - 1
        before = before[~smaller[before]]
        symbols = text[before]
        by = np.argsort(symbols, kind="stable")
        cuts = np.flatnonzero(np.diff(symbols[by])) + 1
        same = np.empty(0, np.int64)
        for group in np.split(before[by], cuts) if len(by) else []:
            if text[group[0]] == symbol:
                same = group
            else:
                induced[text[group[0]]].append(group)
        return same

    for symbol in range(256):
        wave = np.concatenate(induced[symbol]) if induced[symbol] else np.empty(0, np.int64)
        while len(wave):
            wave = scan(wave, symbol)
        if edges[symbol] < edges[symbol + 1]:
            scan(direct[edges[symbol] : edges[symbol + 1]], symbol)
    return np.concatenate(order)


def repeated_starts(texts: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For each text, where strings of ``LENGTH`` bytes start that a text of a smaller owner has too."""
    # Byte 255 never occurs in UTF-8, so all bytes can move up by one to free 0 as separator.
    joined = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)
    sizes = np.array([len(t) for t in texts])
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    text_of = np.repeat(np.arange(len(texts)), sizes + 1)
    order = suffix_order(joined)
    order = order[first[text_of[order] + 1] - 1 - order >= LENGTH]
    windows = np.lib.stride_tricks.sliding_window_view(joined, LENGTH)
    new = np.ones(len(order), bool)
    for a in range(1, len(order), 1 << 18):
        b = min(len(order), a + (1 << 18))
        new[a:b] = (windows[order[a:b]] != windows[order[a - 1 : b - 1]]).any(axis=1)
    owner = owners[text_of[order]]
    earliest = np.minimum.reduceat(owner, np.flatnonzero(new))[np.cumsum(new) - 1] if len(order) else owner
    hit = np.sort(order[earliest < owner])
    return [part - begin for part, begin in zip(np.split(hit, np.searchsorted(hit, first[1:-1])), first)]


def _spans(starts: np.ndarray) -> list[int]:
    """Merged spans of strings of ``LENGTH`` bytes from ``starts``, as alternating starts and ends."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > LENGTH)
    return np.stack([starts[np.append(0, gap + 1)], starts[np.append(gap, len(starts) - 1)] + LENGTH], axis=1).ravel().tolist()


def _may_repeat(rows: pd.DataFrame) -> np.ndarray:
    """Whether another text has the same anchor and the same half of ``REACH`` bytes before or after it.

    A string of ``LENGTH`` bytes holds at least one of the halves beside its anchor.
    """
    half, may = REACH // 2, np.zeros(len(rows), bool)
    for begin in (-half, ANCHOR):
        beside = [t[a + begin : a + begin + half] if a + begin >= 0 else b"" for t, a in zip(rows["around"], rows["lead"])]
        keys = pd.DataFrame({"anchor": rows["anchor"].to_numpy(), "beside": beside})
        may |= keys.duplicated(keep=False).to_numpy() & (keys["beside"].map(len) == half).to_numpy()
    return may


def _sort_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Find repeats among the texts of each anchor, in a partition sorted by anchor."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[_may_repeat(rows)]
        starts = repeated_starts(rows["around"].tolist(), rows["first"].to_numpy()) if len(rows) else []
        spans = pd.Series([_spans(s) for s in starts], index=rows.index, dtype=object)
        return rows[["anchor", "print"]].assign(spans=spans)[spans.map(bool).astype(bool)]

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        whole = int(np.searchsorted(rows["anchor"].to_numpy(), rows["anchor"].iloc[-1])) if len(rows) else 0
        rest = rows.iloc[whole:]
        if whole:
            yield search(rows.iloc[:whole])
    if rest is not None and len(rest):
        yield search(rest)


def _compare_strings(texts: DataFrame) -> DataFrame:
    """The same by grouping all strings, for anchors with too many texts to sort in one task."""
    strings = texts.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("around") - LENGTH))).withColumn(
        "string", F.expr(f"substring(around, at + 1, {LENGTH})")
    )
    earliest = strings.groupBy("string").agg(F.min("first").alias("earliest"))
    return (
        strings.join(earliest, "string").where("earliest < first")
        .groupBy("anchor", "print").agg(F.flatten(F.collect_list(F.array("at", F.col("at") + LENGTH))).alias("spans"))
    )


def _remove() -> Callable:
    def remove(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, removed):
            data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if spans is not None and len(spans):
                np.add.at(edges, spans[::2], 1)
                np.add.at(edges, spans[1::2], -1)
            gone = np.cumsum(edges[:-1]) > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return F.pandas_udf(remove, "n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut from every row of ``docs`` (``doc_id``, ``text``) what a smaller ``doc_id`` has too.

    Texts count as UTF-8 bytes, null as empty. Strings are judged on the texts as given,
    not on what is left of them. Rows with a null id are returned whole and no evidence
    against others. Where ids repeat, rows with the same id count as documents of their own,
    in any fixed order. Other columns are ignored.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``,
    the bytes left.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").limit(1).count():
        rows = numbered(docs.withColumnRenamed("doc_id", "own_id"), "own_id", "text")
        number = F.when(F.col("own_id").isNotNull(), F.col("number")).alias("doc_id")
        left = _remove_repeats(rows.select(number, "text", "own_id"))
        return left.select(F.col("own_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
    return _remove_repeats(docs)


def _remove_repeats(docs: DataFrame) -> DataFrame:
    """The same for ids that do not repeat; other columns are kept."""
    others = [c for c in docs.columns if c != "text"]
    long_enough = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    size = long_enough.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    shared = (
        long_enough.mapInPandas(_dealt_anchors(parts), "part long, marks binary, ids binary")
        .repartition("part").sortWithinPartitions("part").mapInPandas(_shared_anchors, "anchor long, doc_id long")
    )
    wanted = staged(shared.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")), "anchors")
    every_block = staged(long_enough.mapInPandas(_all_blocks, "block binary, doc_id long"), "blocks")
    earliest = every_block.groupBy("block").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    repeated = every_block.join(earliest, "block").where("doc_id > a").groupBy("doc_id").agg(F.collect_set("block").alias("blocks"))
    # Joined on its own, so that the sorts behind it do not share memory with the texts below.
    wanted = staged(wanted.join(repeated, "doc_id", "left"), "wanted")
    found = staged(
        long_enough.join(wanted, "doc_id")
        .mapInPandas(_around, "around binary, lead int, doc_id long, start long, size long"),
        "around",
    )
    # Hashes do not compress, so they are made anew for each read.
    hashes = {"anchor": F.xxhash64(F.expr(f"substring(around, lead + 1, {ANCHOR})")), "print": F.xxhash64("around", "lead")}
    around = found.where("around is not null").withColumns(hashes)
    texts = staged(around.groupBy("lead", "around").agg(F.min("doc_id").alias("first")), "texts").withColumns(hashes)
    # Stored, so that Spark knows how small it is.
    crowded = staged(texts.groupBy("anchor").count().where(f"count > {SORTED_TEXTS}").select("anchor"), "crowded")
    overlaps = staged(
        texts.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
        .mapInPandas(_sort_texts, "anchor long, print long, spans array<long>")
        .unionByName(
            _compare_strings(texts.join(crowded, "anchor", "left_semi")).withColumn("spans", F.col("spans").cast("array<long>"))
        ),
        "overlaps",
    )
    judged = texts.select("anchor", "print", "first").join(overlaps, ["anchor", "print"], "left")
    removed = staged(
        around.select("anchor", "print", "doc_id", "start", "size").join(judged, ["anchor", "print"])
        .withColumn("spans", F.when(F.col("doc_id") > F.col("first"), F.array(F.lit(0).cast("long"), "size")).otherwise(F.col("spans")))
        .where("spans is not null").select("doc_id", "start", "spans")
        .unionByName(found.where("around is null").select("doc_id", "start", F.array(F.lit(0).cast("long"), "size").alias("spans")))
        .groupBy("doc_id").agg(F.flatten(F.collect_list(F.transform("spans", lambda x: x + F.col("start")))).alias("removed")),
        "removed",
    )
    return docs.join(removed, "doc_id", "left").select(*others, _remove()("text", "removed").alias("r")).select(*others, "r.*")
