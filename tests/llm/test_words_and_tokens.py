"""Resampling, token encoding and lexical search against plain versions, on small made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidsight.llm import bpe, lexical, resampling
from bidsight.llm.words import Remembered, ascii_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts(seed: int, n: int = 60) -> list[str | None]:
    rng = random.Random(seed)
    words = ["The", "river", "É", "İx", "x1", "mill-stone", "ß", "of", "of", "of", "wheel", "😀", "a b", "q" * 300]
    made = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(n)]
    return made + made[:9] * 3 + [None, "", "...", "of", "OF of", "wheel " * 3000]


def documents(spark, rows):
    return spark.createDataFrame(
        [(i, t, 1, "x", 7) for i, t in rows], "doc_id long, text string, rank int, score string, n long"
    )


def test_words_equal_pattern():
    for text in texts(0):
        assert ascii_words(text) == [w.encode() for w in WORD.findall(lowered(text))]


@pytest.mark.parametrize("max_words", [1, 2, 4])
def test_feature_crcs_equal_direct_ones(max_words):
    words = [ascii_words(t) for t in texts(1)] + [[b"y" * 70_000, b"z"]]
    crcs, counts = resampling.feature_crcs(words, max_words)
    plain = [
        [crc32(b" ".join(w[i : i + n])) for i in range(len(w)) for n in range(1, max_words + 1) if i + n <= len(w)] for w in words
    ]
    assert crcs.tolist() == [crc for own in plain for crc in own] and counts.tolist() == list(map(len, plain))


def plain_resample(docs, target, percent=25, min_words=20):
    def buckets(text):
        w = WORD.findall(lowered(text))
        return len(w), [crc32(f.encode()) % 10000 for f in w + [" ".join(p) for p in zip(w, w[1:])]]

    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(buckets(text)[1])
    for text in target:
        wanted.update(buckets(text)[1])
    s, t, out, eligible = sum(corpus.values()), sum(wanted.values()), {}, []
    for doc_id, text in docs:
        n, own = buckets(text)
        each = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in own]
        weight = sum(each) // len(each) if each else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(own), weight, score, None]
        if n >= min_words:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[: percent * len(eligible) // 100], 1):
        out[doc_id][3] = rank
    return {k: tuple(v) for k, v in out.items()}


def test_resampling_equals_plain_version(spark):
    rows = list(enumerate(texts(2, 200)))
    target = ["The river of the wheel", "É É", None]
    got = resampling.resample(documents(spark, rows), spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int"))
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in got.collect()} == plain_resample(rows, target)


def test_resampling_keeps_null_and_repeated_ids(spark):
    rows = [(None, "of " * 30), (None, "of " * 30), (3, "of " * 30), (3, "of " * 30), (None, None)]
    got = resampling.resample(documents(spark, rows), spark.createDataFrame([], "text string"), percent=100)
    assert sorted((r.doc_id or 0, r.rank or 0) for r in got.collect())[0] == (0, 0)
    assert sorted(r.rank for r in got.collect() if r.rank) == [1, 2, 3, 4]
    nothing = documents(spark, [])
    assert resampling.resample(nothing, nothing).count() == 0


def plain_search(docs, items, k):
    counts = {doc_id: Counter(WORD.findall(lowered(text))) for doc_id, text in docs}
    counts = {doc_id: c for doc_id, c in counts.items() if c}
    size = {doc_id: sum(c.values()) for doc_id, c in counts.items()}
    n_docs, all_words, df = len(counts), sum(size.values()), Counter(w for c in counts.values() for w in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts.items():
            m = 50 + 50 * size[doc_id] * n_docs // all_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                for w in set(WORD.findall(lowered(text))) if c[w]
            )
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("queries, k", [(1000, 5), (2, 40)])
def test_search_equals_plain_version(spark, monkeypatch, queries, k):
    monkeypatch.setattr(lexical, "QUERIES", queries)
    monkeypatch.setattr(lexical, "PRODUCTS", 100)
    rows = list(enumerate(texts(3, 150)))
    random.Random(1).shuffle(rows)
    items = [("a", "the Wheel of É"), ("b", "x1 x1 ß"), ("c", "unseen"), ("d", None), ("e", "of")]
    found = lexical.rank_documents(documents(spark, rows), spark.createDataFrame(items, "item_id string, text string"), k)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, items, k)


def test_search_of_odd_tables(spark):
    items = spark.createDataFrame([(1, "of"), (1, "of"), (None, "of")], "item_id long, text string")
    docs = documents(spark, [(None, "of it"), (5, "of it"), (5, "of it"), (6, "by")])
    found = lexical.rank_documents(docs, items).collect()
    assert sorted(r.rank for r in found) == [1, 1, 1, 2, 2, 2, 3, 3, 3]
    assert all((r.doc_id is None) == (r["rank"] == 3) for r in found)
    assert lexical.rank_documents(documents(spark, []), items).count() == 0
    assert lexical.rank_documents(docs, items.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(4)
    parts = ["a", "the", " ", "  ", "\n", "\t", "'s", "'", "12", "é", "😀", "<|endoftext|>", ".", "\r", "ing", "한", " "]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    return made + ["ab" * 3000, "a" * 299, "a" * 301, "the" * 900 + "ing" * 99, "=" * 2000, " " * 2000, "", None]


def test_tokens_equal_those_of_the_tokenizers_library(spark, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    rows = list(enumerate(odd_texts()))
    ids = documents(spark, rows).select("doc_id", bpe.encode_column(F.col("text"), vocabulary).alias("ids"))
    got = {r.doc_id: r for r in ids.select("*", bpe.decode_column(F.col("ids"), vocabulary).alias("decoded")).collect()}
    for doc_id, text in rows:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id].ids == expected, text
        assert got[doc_id].decoded == tokenizer.decode(expected, skip_special_tokens=False) == (text or "")


def test_decoding_keeps_what_is_no_text(spark, vocabulary):
    from tokenizers import Tokenizer

    pieces = [[255, 300, 50256, 187], [], None]
    got = spark.createDataFrame([(p,) for p in pieces], "ids array<int>").select(bpe.decode_column(F.col("ids"), vocabulary)).collect()
    assert [r[0] for r in got] == [Tokenizer.from_file(vocabulary).decode(pieces[0], skip_special_tokens=False), "", ""]


def test_remembered_results_are_bounded():
    made = []
    memo = Remembered(lambda key: made.append(key) or key.upper(), size=3)
    for key in "abcadaeafa":
        assert memo[key] == key.upper()
    assert made.count("a") == 1 and len(memo) <= 3 and len(memo.older) <= 3
