"""Byte-pair encoding of texts to token ids, and back.

A text is split into short words. A word starts with a boundary around every byte; the
parts between boundaries are held as token ids, and the rank of every two neighbours beside
them in one array. The smallest rank names the next merge: the boundary between the two
parts goes, and the ranks on both sides are looked up anew. Words repeat a lot, so their
ids are remembered.
"""

from __future__ import annotations

import json
from array import array
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from bidsight.llm.words import Remembered

#: How byte-level vocabularies split a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Room for a token id in a pair of them.
ID_BITS = 24
NEVER = 1 << 60
GONE = -1
#: Bytes from which on scanning for the smallest rank costs more than a heap.
LONG_WORD = 300
REMEMBERED_WORDS = 500_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class BytePairs:
    """Encoder and decoder for the byte-level vocabulary in ``tokenizer_file``."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"]]
        self.ranks = {ids[left] << ID_BITS | ids[right]: rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [ids[left + right] for left, right in pairs]
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.added_split = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        letters = byte_letters()
        self.byte_ids = [ids[letter] for letter in letters]
        byte_of = {letter: bytes([b]) for b, letter in enumerate(letters)}
        self.bytes_of = {i: b"".join(byte_of[c] for c in token) for token, i in ids.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.added.items()}
        self.words = Remembered(self._encode_word, REMEMBERED_WORDS)
        self.after_space = Remembered(self._encode_after_space, REMEMBERED_WORDS)

    def _merge(self, parts: list[int]) -> list[int]:
        """Merge the parts of a short word until no two neighbours can be."""
        rank = self.ranks.get
        ranks = [rank(left << ID_BITS | right, NEVER) for left, right in pairwise(parts)]
        while ranks and (least := min(ranks)) < NEVER:
            i = ranks.index(least)
            parts[i] = part = self.merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << ID_BITS | part, NEVER)
            if i < len(ranks):
                ranks[i] = rank(part << ID_BITS | parts[i + 1], NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order for a long word, with the ranks in a heap."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n))

        def pair(a: int, b: int) -> tuple[int, int, int, int, int]:
            return self.ranks.get(parts[a] << ID_BITS | parts[b], NEVER), a, b, parts[a], parts[b]

        heap = [pair(i, i + 1) for i in range(n - 1)]
        heapify(heap)
        while heap and heap[0][0] < NEVER:
            rank, a, b, left, right = heappop(heap)
            if after[a] != b or parts[a] != left or parts[b] != right:
                continue  # one of the two parts has been merged since
            c = after[b]
            parts[a], parts[b], after[a], before[c] = self.merged[rank], GONE, c, a
            if a:
                heappush(heap, pair(before[a], a))
            if c < n:
                heappush(heap, pair(a, c))
        return [part for part in parts if part != GONE]

    def _encode_word(self, word: str) -> bytes:
        parts = [self.byte_ids[b] for b in word.encode("utf-8", "replace")]
        return array("i", self._merge(parts) if len(parts) < LONG_WORD else self._merge_long(parts)).tobytes()

    def _encode_after_space(self, rest: str) -> bytes:
        if rest.isalpha():
            return self._encode_word(" " + rest)
        return b"".join(map(self.words.__getitem__, WORD.findall(" " + rest)))

    def _encode_plain(self, text: str) -> bytes:
        if "  " in text:  # a run of spaces is one word, but for its last
            return b"".join(map(self.words.__getitem__, WORD.findall(text)))
        first, *rest = text.split(" ")
        return b"".join([*map(self.words.__getitem__, WORD.findall(first)), *map(self.after_space.__getitem__, rest)])

    def encode(self, text: str) -> bytes:
        """Token ids as 32-bit integers. The names of added tokens count as these tokens."""
        ids, start = [], 0
        for found in self.added_split.finditer(text):
            ids += [self._encode_plain(text[start : found.start()]), np.int32(self.added[found[0]]).tobytes()]
            start = found.end()
        return b"".join([*ids, self._encode_plain(text[start:])])

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become the replacement character."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@cache
def byte_pairs(tokenizer_file: str) -> BytePairs:
    """One for each vocabulary and worker process, so that its words stay remembered between tasks."""
    return BytePairs(tokenizer_file)


def encode_column(text: Column, tokenizer_file: str) -> Column:
    """Token ids of whole texts as an array of integers; null and empty texts give an empty one.

    ``tokenizer_file`` is a byte-level vocabulary that every worker can open.
    """

    def encode(texts: pa.Array) -> pa.Array:
        encoder = byte_pairs(tokenizer_file)
        ids = [encoder.encode(t) if t else b"" for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return F.arrow_udf(encode, "array<int>")(text)


def decode_column(ids: Column, tokenizer_file: str) -> Column:
    """The text of an array of token ids; null gives an empty text."""

    def decode(arrays: pa.Array) -> pa.Array:
        decoder = byte_pairs(tokenizer_file)
        ids, ends = arrays.values.to_numpy(), arrays.offsets.to_pylist()
        spans = zip(pairwise(ends), arrays.is_valid().to_pylist())
        return pa.array([decoder.decode(ids[a:b].tolist()) if valid else "" for (a, b), valid in spans], pa.string())

    return F.arrow_udf(decode, "string")(ids)
