"""Pack tokenized documents into as few fixed-length training sequences as possible.

Lengths are integers up to the sequence length, so a histogram with one row per length
describes any corpus, and the packing is planned on that histogram alone:

1. Large pieces are sorted by length and cut into groups of equal size; each counts as
   long as the longest of its group.
2. With so few sizes, the best mix of configurations (which sizes share a sequence) is a
   small linear program, solved by generating columns.
3. The actual pieces take the places of their group, which leaves a little more room.
4. Everything else goes, longest first, where the least room is left over.

A plan entry places a range of pieces of one length into a range of sequences. Pieces
are numbered within their length, and look up their own place.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidsight.llm.tables import prepare_workers, staged
from bidsight.llm.words import Remembered

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
REMEMBERED_WORDS = 500_000


@cache
def token_encoder(tokenizer_file: str) -> Callable[[str], bytes]:
    """Text to its token ids as little-endian unsigned 32-bit integers.

    Tokens of a byte-level vocabulary never reach over a single space or line feed between
    words, other than as their first character, so words are tokenized one by one and
    remembered, also from one task of a worker to the next. Texts with longer runs of white
    space go through whole.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    after_space = Remembered(lambda word: encode(" " + word), REMEMBERED_WORDS)
    after_line = Remembered(lambda word: encode("\n" + word), REMEMBERED_WORDS)

    def encode_by_word(text: str) -> bytes:
        ids = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            if not first or first[0].isspace() or "" in rest:
                return encode(text)
            ids.append(after_line[first] if ids else encode(first))
            ids += map(after_space.__getitem__, rest)
        return b"".join(ids)

    return encode_by_word


def _pieces(tokenizer_file: str, size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Tokenize documents and cut those longer than ``size``, a shorter piece first."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = token_encoder(tokenizer_file), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = encode(text or "") + end
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % size + 1, total + 1, size)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), task, seen[b - a]))
                    seen[b - a] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])
            yield out.astype({"doc_id": "Int64"})

    return cut


@dataclass
class Plan:
    """Where pieces go: ``entries`` of (length, first piece, count, first sequence, offset, per sequence)."""

    size: int
    entries: list[tuple[int, int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    placed: dict[int, int] = field(default_factory=lambda: defaultdict(int))
    room: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))
    rooms: list[int] = field(default_factory=list)

    def open(self, count: int) -> int:
        first, self.sequences = self.sequences, self.sequences + count
        return first

    def put(self, length: int, count: int, first: int, offset: int, each: int) -> None:
        """Place the next ``count`` pieces of ``length``, ``each`` to a sequence from ``first`` on."""
        self.entries.append((length, self.placed[length], count, first, offset, each))
        self.placed[length] += count

    def leave(self, room: int, first: int, count: int) -> None:
        """Sequences from ``first`` on have ``room`` tokens left."""
        if room and count:
            if not self.room[room]:
                insort(self.rooms, room)
            self.room[room].append((first, count))

    def best_fit(self, length: int, count: int) -> None:
        """Place pieces of one length where the least room is left, opening sequences if none fits."""
        while count:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                room, n = self.size, -(-count // (self.size // length))
                first = self.open(n)
            else:
                room = self.rooms[at]
                first, n = self.room[room].pop()
                if not self.room[room]:
                    self.rooms.pop(at)
            each = room // length
            full = min(n, count // each)
            if full:
                self.put(length, full * each, first, self.size - room, each)
                self.leave(room - each * length, first, full)
                self.leave(room, first + full, n - full)
                count -= full * each
            else:
                self.put(length, count, first, self.size - room, each)
                self.leave(room - count * length, first, 1)
                self.leave(room, first + 1, n - 1)
                count = 0


def best_configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[np.ndarray, float]]:
    """Configurations (pieces of each size in a sequence) and how often to use each.

    The linear program of fewest sequences that meet the demand, by column generation:
    the prices of the current basis ask a knapsack for a configuration worth more than
    one sequence, until there is none.
    """
    s, b = np.array(sizes), np.array(demand, float)
    b = b * (1 + 1e-7 * np.arange(1, len(b) + 1))  # keeps the pivots from tying
    basis = np.diag([float(capacity // x) for x in sizes])
    for _ in range(60 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(s)))
        worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(s.min()), capacity + 1):
            gain = np.where(s <= room, worth[np.maximum(room - s, 0)] + prices, 0)
            best = int(gain.argmax())
            worth[room] = worth[room - 1]
            if gain[best] > worth[room] + 1e-12:
                worth[room], last[room] = gain[best], best
        if worth[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(len(s)), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= sizes[last[room]]
        use, change = np.linalg.solve(basis, b), np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, ratio.argmin()] = column
    return list(zip(basis.T.astype(int), np.linalg.solve(basis, b)))


def plan_packing(
    histogram: dict[int, int], size: int, groups: int = 40, large: tuple[float, ...] = (0.5, 0.4, 0.3)
) -> Plan:
    """Plan the packing of ``histogram`` (pieces by length) into sequences of ``size`` tokens.

    Pieces above a share of ``size`` count as large. Which share serves best depends on
    the lengths, so each in ``large`` is tried and the plan with the fewest sequences kept.
    """
    return min((_plan(histogram, size, groups, share * size) for share in large), key=lambda p: p.sequences)


def _groups(histogram: dict[int, int], above: float, groups: int) -> list[list[list[int]]]:
    """Pieces longer than ``above``, longest first, in groups of equal size, each as [length, count] runs."""
    lengths = sorted((x for x in histogram if x > above), reverse=True)
    per_group = -(-sum(histogram[x] for x in lengths) // groups)
    runs, free = [], 0
    for length in lengths:
        left = histogram[length]
        while left:
            if not free:
                runs.append([])
                free = per_group
            take = min(left, free)
            runs[-1].append([length, take])
            left, free = left - take, free - take
    return runs


def _plan(histogram: dict[int, int], size: int, groups: int, above: float) -> Plan:
    plan, runs = Plan(size), _groups(histogram, above, groups)
    if runs:
        sizes, demand = [r[0][0] for r in runs], [sum(n for _, n in r) for r in runs]
        for column, times in best_configurations(sizes, demand, size):
            _fill(plan, runs, column, int(times + 1e-6))
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length, histogram[length] - plan.placed[length])
    return plan


def _fill(plan: Plan, runs: list[list[list[int]]], column: np.ndarray, times: int) -> None:
    """Open ``times`` sequences of one configuration and give its places to actual pieces."""
    parts = [(plan.open(times), times, 0)]  # first sequence, count, tokens used
    for group in np.repeat(np.arange(len(column)), column):
        after = []
        for first, count, used in parts:
            while count and runs[group]:
                length, left = runs[group][0]
                take = min(count, left)
                plan.put(length, take, first, used, 1)
                after.append((first, take, used + length))
                runs[group][0][1] -= take
                if left == take:
                    runs[group].pop(0)
                first, count = first + take, count - take
            if count:
                after.append((first, count, used))
        parts = after
    for first, count, used in parts:
        plan.leave(plan.size - used, first, count)


def _places(plan: Plan) -> Callable[[pd.Series, pd.Series], pd.DataFrame]:
    """Look up the sequence and offset of pieces by length and number within the length."""
    entries = np.array(sorted(plan.entries), np.int64).reshape(-1, 6)
    lengths, starts = np.unique(entries[:, 0], return_index=True)
    ends = np.append(starts[1:], len(entries))

    def places(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        wanted, n = length.to_numpy(), number.to_numpy()
        row = np.zeros(len(wanted), np.int64)
        for x in np.unique(wanted):
            at, own = np.searchsorted(lengths, x), wanted == x
            row[own] = starts[at] + np.searchsorted(entries[starts[at] : ends[at], 1], n[own], "right") - 1
        size, first, _, sequence, offset, each = entries[row].T
        step = n - first
        return pd.DataFrame({"sequence_id": sequence + step // each, "offset": offset + step % each * size})

    return places


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``) into sequences of at most ``size`` tokens.

    A document is its token ids and a closing 0; a null text counts as empty. Only longer
    documents are cut, into pieces of ``size`` tokens, the first of which may be shorter.
    Repeated rows and null ids are packed as they come; other columns are ignored.

    ``tokenizer_file`` is a byte-level vocabulary that every worker can open; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.

    Returns a row for each piece: ``doc_id``, ``piece``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, its place there.
    """
    prepare_workers(docs.sparkSession)
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = staged(
        docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
            _pieces(tokenizer_file, size),
            "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long",
        ),
        "pieces",
    )
    counts = staged(pieces.groupBy("task", "length").agg(F.count("*").alias("count")), "piece-counts")
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    numbered = pieces.join(
        counts.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")),
        ["task", "length"],
    )
    places = F.pandas_udf(_places(plan_packing(histogram, size)), "sequence_id long, offset long")
    return numbered.select(
        "doc_id", "piece", "start", "length", "ids_crc32", places("length", F.col("before") + F.col("nth")).alias("at")
    ).select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
