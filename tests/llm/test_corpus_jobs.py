"""Models learned by the corpus jobs never see the answers that are held out."""

from zlib import crc32

import numpy as np
import pytest

from bidsight.llm import jobs
from bidsight.llm.language import DIMENSIONS, SEQUENCE, Profiler, _random_vector
from tests.llm.test_text_operators import sentence

JUNK = ["### $$$ %%% " * 20, "| a | b | c " * 30, "WORD!! " * 40]


def held(doc_id: int, buckets: int, bucket: int) -> bool:
    return crc32(str(doc_id).encode()) % buckets == bucket


def test_language_job_learns_only_from_its_share(spark, scratch):
    # Held-out documents carry a made-up language that nothing else has.
    rows = [(i, sentence("aa" if i % 2 else "bb", i), "no" if held(i, 3, 1) else "aa" if i % 2 else "bb") for i in range(120)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    found = jobs.document_language(spark, scratch).collect()
    assert {r.doc_id: r.held_out for r in found} == {i: held(i, 3, 1) for i in range(120)}
    assert {r.doc_id: r.lang_pred for r in found} == {i: "aa" if i % 2 else "bb" for i in range(120)}


def test_quality_job_learns_only_from_its_share(spark, scratch):
    docs = [(i, JUNK[i % 3] + str(i) if i % 4 == 0 else sentence("aa", i, 60 + i % 50) + ".") for i in range(320)]
    scores = []
    for name, held_mark in (("right", lambda good: good), ("wrong", lambda good: 1 - good)):
        folder = f"{scratch}/{name}"
        labels = [(i, held_mark(int(i % 4 > 0)) if held(i, 4, 2) else int(i % 4 > 0)) for i in range(320)]
        spark.createDataFrame(docs, "doc_id long, text string").coalesce(1).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1).write.parquet(f"{folder}/labels.parquet")
        found = jobs.document_quality(spark, folder).collect()
        assert {r.doc_id: r.held_out for r in found} == {i: held(i, 4, 2) for i in range(320)}
        assert all(r.predicted == (r.score >= 0.7) for r in found)
        scores.append({r.doc_id: r.score for r in found})
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)
    assert np.mean([(scores[0][i] >= 0.7) == (i % 4 > 0) for i in range(320) if held(i, 4, 2)]) > 0.9


@pytest.mark.parametrize("text", ["The river", "a", "é 12 ß!!x  y", "Où là-bas 😀 ça"])
def test_profile_equals_letter_by_letter_binding(text):
    letters = [0]
    for char in text.lower():
        if char.isalpha() or letters[-1]:
            letters.append(ord(char) if char.isalpha() else 0)
    letters += [0] if letters[-1] else []
    total = np.zeros(DIMENSIONS)
    for end in range(SEQUENCE, len(letters) + 1):
        bound = np.ones(DIMENSIONS)
        for back in range(SEQUENCE):
            bound *= np.roll(_random_vector(letters[end - 1 - back]), back)
        total += bound
    assert Profiler().profiles([text])[0] == pytest.approx(total / np.linalg.norm(total), abs=1e-5)
