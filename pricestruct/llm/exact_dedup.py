"""Exact copies of documents, found through a digest index that outlives one batch.

The index is a Parquet table bucketed and sorted by text digest.  A batch is reduced to
one row per digest, the digests that the index lacks are found by a sort-merge anti-join
that leaves the index where it lies, and only those are appended.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestruct.llm.staging import stage, whole_text
from pricestruct.session import fresh_run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class DigestIndex:
    """Digests seen so far, each with the document that was kept for it."""

    spark: SparkSession
    table: str
    buckets: int = 64

    @classmethod
    def open(cls, spark: SparkSession, location: str, buckets: int = 64) -> "DigestIndex":
        """Open the index stored under ``location``, or start an empty one there.

        ``buckets`` has to stay the same over the life of an index.
        """
        table = f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE {table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS "
                  f"LOCATION '{location}'")
        return cls(spark, table, buckets)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, groups: DataFrame) -> None:
        """Add the digests of ``groups`` that the index lacks."""
        fresh = groups.join(self.rows().hint("merge"), "text_sha256", "left_anti")
        (fresh.select("text_sha256", "keep_id").repartition(self.buckets, "text_sha256")
         .write.mode("append").format("parquet")
         .bucketBy(self.buckets, "text_sha256").sortBy("text_sha256").saveAsTable(self.table))


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, length in code points and digest of each text without its white space."""
    text = whole_text(text_col)
    return docs.select(F.col(id_col).alias("doc_id"), F.length(text).alias("n_points"),
                       F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("text_sha256"))


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Look every document up in ``index``, adding the texts it lacks.

    Texts are equal when they agree without white space; a null text counts as empty.
    Of equal new texts the longest stays, then the one with the smallest id (null ids
    last).  A text that an earlier batch brought stays with the document kept then.  Rows
    that repeat both id and text count as one document and get the same answer.  Columns
    of ``docs`` other than id and text are ignored; an empty table gives no rows.

    Returns doc_id, keep_id, group_size (rows of this batch), kept, text_sha256.
    """
    digests = stage(text_digests(docs, id_col, text_col), "digests")
    # ~id falls as the id grows, without overflow, and is null for a null id
    best = F.max_by("doc_id", F.struct("n_points", F.bitwise_not("doc_id")))
    groups = stage(digests.groupBy("text_sha256").agg(
        best.alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "digest-groups")
    index.append(groups)
    found = groups.drop("keep_id").join(index.rows(), "text_sha256")
    return digests.join(found, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Exact copies among all stored documents, with a new index in the shared folder."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return deduplicate(docs, DigestIndex.open(spark, fresh_run_dir(spark, "digest-index")))
