"""Intermediate tables of the text operators, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricestruct.session import fresh_run_dir, stage_table

BATCH_ROWS = 1000     # texts that a Python task gets at a time


def send_few_texts(spark: SparkSession) -> None:
    """Hand texts to Python tasks in small batches from here on: a batch is held several times
    over, as it was sent, as strings and as bytes, by every core of an executor."""
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, str(BATCH_ROWS))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and go on from the written copy, so that later jobs neither
    repeat its work nor depend on the executors that did it."""
    return stage_table(df, fresh_run_dir(df.sparkSession, name))


def whole_text(column):
    """A text column with null read as the empty text."""
    from pyspark.sql import functions as F
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
