"""Turn raw documents into packed training sequences, one written table after another.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before it kept,
and the data folder, for tables other than documents. All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsight.llm import jobs, mixing, packing, pii, quality, simhash
from bidsight.llm.tables import prepare_workers, read, staged


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Texts that are null or have no word score 0 and go too. Without labels all others stay.
    """
    model = quality.train_quality(docs, read(spark, folder, "labels"))
    prepare_workers(spark)
    return docs.where(quality.quality_column(model, F.col("text")) >= jobs.KEEP_QUALITY)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group, that with the smallest id.

    Rows are told apart by a key of their own, written with them, so null and repeated ids
    neither lose a document nor keep a copy. Rows without an id come last in their group.
    """
    keyed = staged(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-documents")
    groups = simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"), shingle_words=3, max_bits=2)
    first = (
        keyed.select("key", "row.doc_id")
        .join(groups.select(F.col("doc_id").alias("key"), "component_id"), "key")
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("key"))
    )
    return keyed.join(first, "key", "left_semi").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind; null and empty texts stay as they are."""
    masked = docs.withColumn("text", pii.mask_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of rare languages until every language has its share of the tokens.

    No document is lost. Null and empty texts have no tokens and stay once.
    """
    model = mixing.learn_domains(docs, docs.select("doc_id", F.col("lang").alias("domain")))
    mixed = mixing.mix(docs, model, jobs.LANGUAGE_SHARES, docs.columns)
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences; a null or empty text is its end mark alone."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate documents", keep_one_of_near_copies),
    ("personal data", mask_personal_data),
    ("language mix", mix_languages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each to the written result of the last."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
