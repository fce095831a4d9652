"""Jobs over the tables of a data folder, one per corpus operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsight.llm import (
    bpe, html, language, lexical, mixing, packing, pii, quality, repeats, resampling, simhash, top_products, vectors,
)
from bidsight.llm.tables import id_bucket, read, prepare_workers

KEEP_QUALITY = 0.7
#: Target shares of all tokens by language; the rare ones repeat a little.
LANGUAGE_SHARES = {"en": 0.58, "de": 0.16, "fr": 0.15, "es": 0.11}


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_bits=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out for evaluation."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = id_bucket(F.col("doc_id"), 4) == 2
    model = quality.train_quality(docs, labels.where(~held_out))
    prepare_workers(spark)
    return docs.select(
        "doc_id", held_out.alias("held_out"), quality.quality_column(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= KEEP_QUALITY).cast("int"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.find_personal_data(read(spark, folder, "documents"))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to see every document so that languages reach their target shares."""
    docs = read(spark, folder, "documents")
    model = mixing.learn_domains(docs, docs.select("doc_id", F.col("lang").alias("domain")))
    return mixing.mix(docs, model, LANGUAGE_SHARES, ["doc_id"]).select("row.doc_id", "tokens", "memberships", "rate", "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents is held out for evaluation."""
    docs = read(spark, folder, "documents")
    held_out = id_bucket(F.col("doc_id"), 3) == 1
    model = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_column(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    prepare_workers(spark)
    pages = read(spark, folder, "pages")
    return pages.select("page_id", "url", html.main_text_column(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings that nearly point the same way."""
    return vectors.near_duplicate_vectors(read(spark, folder, "embeddings"), min_cosine=0.93)


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    return top_products.top_products(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    left = repeats.remove_repeats(read(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter of the documents drawn to resemble the benchmark texts."""
    drawn = resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return drawn.withColumn("rank", F.col("rank").cast("long"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    prepare_workers(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = read(spark, folder, "documents").select("doc_id", bpe.encode_column(F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_column(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark text, by weighted words."""
    return lexical.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=50)
