"""Quote prints -> clean ticks.

A quote is identified by ``seq``; redelivered copies carry the same ``seq`` and
content with a later ``recv_ts``.  Prints with a null or non-positive price are
quarantined with a reason instead of reaching the tick table.  Spikes are kept:
they are real prints as far as this layer can tell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("feed", T.StringType()),
])

TICK_COLUMNS = ["seq", "symbol", "ts", "price", "bid", "ask", "volume"]


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Read stored quotes with the declared schema (no inference)."""
    return spark.read.schema(QUOTES_SCHEMA).parquet(path)


def stream_quotes(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the quote folder as a stream with the declared schema."""
    reader = spark.readStream.schema(QUOTES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def quarantine_reason() -> F.Column:
    p = F.col("price")
    return F.when(p.isNull(), "null price").when(p <= 0, "non-positive price")


def clean_ticks(quotes: DataFrame) -> DataFrame:
    """One row per distinct ``seq`` with a positive price.

    Redelivered copies of a quote share its ``seq``; the first arrival (least
    ``recv_ts``) represents it, so the result does not depend on which copy a
    task sees first.  The aggregation is keyed by ``seq`` (partial, then
    final), so the shuffle stays even no matter how skewed the symbols are.
    """
    payload = F.struct(*[F.col(c) for c in TICK_COLUMNS if c != "seq"])
    return (quotes
            .where(F.col("price").isNotNull() & (F.col("price") > 0))
            .groupBy("seq")
            .agg(F.min_by(payload, "recv_ts").alias("q"))
            .select("seq", *[F.col(f"q.{c}").alias(c) for c in TICK_COLUMNS if c != "seq"]))


def quarantined_quotes(quotes: DataFrame) -> DataFrame:
    """Rejected prints, redelivered copies too, with the reason they were rejected."""
    return quotes.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())


def write_clean_ticks(ticks: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store ticks partitioned by symbol and event date for pruned reads."""
    (ticks.withColumn("date", F.to_date("ts"))
     .repartition("symbol", "date")
     .write.mode(mode).partitionBy("symbol", "date").parquet(path))
