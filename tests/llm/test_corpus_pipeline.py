"""Stages of the corpus pipeline on small made-up documents."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import sentence


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    texts = {
        "a": "the river and those that went with their other things over there",
        "b": "seven grey boats lay at anchor while rain fell on an empty harbour",
        "c": "nobody in town could say who had built this bridge or when",
        "d": "each morning she counted coins twice before opening her small shop",
    }
    ids = [(None, "a"), (None, "b"), (7, "b"), (5, "c"), (5, "c"), (5, "d"), (3, "d"), (None, "d")]
    docs = spark.createDataFrame([(i, texts[t], t) for i, t in ids], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.lang, r.doc_id) for r in kept.collect()) == [("a", None), ("b", 7), ("c", 5), ("d", 3)]


DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, texts, lang="aa"):
    rows = [(i, t, lang if isinstance(lang, str) else lang[i], "web", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def test_good_text_stays_and_rejected_text_goes(spark, scratch):
    junk = ["### $$$ %%% " * 20, "| a | b | c " * 30, "WORD!! " * 40]
    texts = [sentence("aa", i, 60 + i % 50) + "." if i % 5 else junk[i % 3] + str(i) for i in range(300)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(150)], "doc_id long, quality int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    docs = corpus(spark, texts)
    kept = corpus_pipeline.keep_good_text(spark, docs, scratch)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & {i for i in range(300) if i % 5}) > 230 and len(ids & set(range(0, 300, 5))) < 4
    assert not ids & {300, 301}


def test_masked_documents_keep_their_columns(spark):
    # Made-up addresses.
    docs = corpus(spark, ["ask a@b.cc", "clean", None, ""])
    masked = corpus_pipeline.mask_personal_data(spark, docs, "")
    assert masked.columns == docs.columns
    assert [(r.text, r.n_chars) for r in masked.orderBy("doc_id").collect()] == [
        ("ask [EMAIL]", 11), ("clean", 5), (None, None), ("", 0),
    ]


def test_mix_repeats_the_rare_language(spark, monkeypatch):
    monkeypatch.setattr("bidsight.llm.jobs.LANGUAGE_SHARES", {"aa": 0.5, "bb": 0.5})
    lang = ["aa" if i % 4 else "bb" for i in range(400)] + ["aa", "aa"]
    docs = corpus(spark, [sentence(lang[i], i) for i in range(400)] + [None, ""], lang)
    mixed = corpus_pipeline.mix_languages(spark, docs, "")
    assert mixed.columns == docs.columns
    seen = Counter(r.doc_id for r in mixed.collect())
    assert set(seen) == set(range(402)) and seen[400] == seen[401] == 1
    assert 270 < sum(n for i, n in seen.items() if i < 400 and i % 4 == 0) < 330


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pack_stage_places_every_document(spark):
    packed = corpus_pipeline.pack_sequences(spark, corpus(spark, ["a b", None, "", sentence("aa", 1, 3000)]), "").collect()
    assert {r.doc_id for r in packed} == {0, 1, 2, 3} and max(r.offset + r.length for r in packed) <= 2048
