"""Repeated passages against a plain search, on small made-up rows."""

import numpy as np
import pytest

from bidsight.llm import repeats
from bidsight.llm.repeats import LENGTH, remove_repeats, suffix_order


def corpus(seed: int = 0) -> list[tuple]:
    rng = np.random.default_rng(seed)
    letters = np.array(list("abcé \n"))
    text = lambda n: "".join(rng.choice(letters, n))
    shared = [text(n) for n in (30, 48, 60, 120, 400)]
    rows = [text(20).join(shared[j] for j in rng.integers(0, 5, 4)) + text(int(rng.integers(0, 90))) for _ in range(30)]
    rows += rows[:5] + [shared[1], "z" * 300, "z" * 70, "z" * 49, "", None, "ab" * 100, "ba" * 90, shared[4][100:220]]
    ids = rng.permutation(len(rows)).tolist()
    return list(zip(ids, rows)) + [(None, shared[4])]


def plain(rows: list[tuple]) -> dict:
    seen, left = set(), {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        own = [data[i : i + LENGTH] for i in range(len(data) - LENGTH + 1)]
        gone = np.zeros(len(data), bool)
        for i, string in enumerate(own):
            if string in seen:
                gone[i : i + LENGTH] = True
        seen.update(own)
        runs = sum(1 for i in range(len(data)) if gone[i] and (i == 0 or not gone[i - 1]))
        left[doc_id] = (len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone) if not g))
    return left


@pytest.mark.parametrize("seed, sorted_texts", [(0, 20_000), (1, 2)])
def test_removed_bytes_equal_plain_search(spark, monkeypatch, seed, sorted_texts):
    monkeypatch.setattr(repeats, "SORTED_TEXTS", sorted_texts)
    rows = corpus(seed)
    # Long copies that differ in one place, so that whole blocks repeat.
    long = "".join(t for _, t in rows[:12] if t)
    rows += [(len(rows) + i, long[: 300 * i] + "#" + long[300 * i :]) for i in range(5)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, around string, start int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    whole = got.pop(None)
    assert whole[1] == 0 and got == plain(rows)


def test_two_stage_order_equals_direct_sort():
    rng = np.random.default_rng(4)
    for symbols in (2, 5, 250):
        text = np.append(rng.integers(1, symbols + 1, 3000), 0).astype(np.uint8)
        text[500:700] = 3
        order = suffix_order(text)
        keys = [text[i : i + LENGTH].tobytes() for i in order]
        assert sorted(order) == list(range(len(text))) and keys == sorted(keys)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_ids_with_other_texts(spark):
    shared = "a passage that is a good deal longer than fifty bytes, for a start"
    rows = [(1, shared), (1, "short"), (2, "x" + shared), (2, ""), (None, shared)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got) == [
        (0, len(shared), 0), (1, 5, 0), (1, len(shared), 0), (2, 0, 0), (2, len(shared) + 1, len(shared))
    ]
