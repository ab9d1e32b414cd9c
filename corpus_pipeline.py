"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestruct.llm import language, line_dedup, near_dedup, packing, secret_scan
from pricestruct.llm.staging import stage

# Below this share no language stands out, even among the few learned ones.
LEAST_SCORE = 0.3


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language that the network knows.

    Without labelled documents there is no network, and all documents with letters stay.
    """
    net = language.learn(docs.filter(~language.held_out()))
    if net is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)
    return language.identify(docs, net).filter(known).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete lines that earlier documents have, and documents of which nothing is left."""
    left = line_dedup.remove_repeats(docs).filter("n_removed = 0 or trim(translate(text, '\\t\\r\\n', '   ')) <> ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, the one with the smallest id.

    Different texts may share an id; of rows that repeat both id and text one stays.
    """
    keyed = docs.withColumn("key", line_dedup.document_key("doc_id", "text"))
    copies = near_dedup.near_copies(keyed, "key").filter("doc_id <> class_id").select(F.col("doc_id").alias("key"))
    return keyed.join(copies, "key", "left_anti").dropDuplicates(["key"]).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; all documents stay."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the texts to training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_languages),
    ("lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each reading what the one before wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, work in STAGES:
        docs = stage(work(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
