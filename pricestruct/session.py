"""Session helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC calendar arithmetic and adaptive execution
# (partition coalescing and skew-join splitting at run time).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app: str = "pricestruct", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for pricestruct jobs."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get(
        "spark.checkpoint.dir", None)


def work_root(spark: SparkSession) -> str:
    """The folder that all executors share, named by ``spark.checkpoint.dir``."""
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all "
                           "executors share; jobs write their intermediate tables there")
    return root


def fresh_run_dir(spark: SparkSession, name: str) -> str:
    """A new folder name under the work root for one run of a job."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stage_table(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write an intermediate table and continue from the written copy.

    Later stages then recompute from these files, not from the raw scan, when
    an executor is lost.  Columns keep their order after the read-back.
    """
    cols = df.columns
    writer = df.write.mode("overwrite")
    if partition_by:
        # rows of a folder come together, but a large one is still split among tasks
        writer = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(folder)
    # the schema is given so that an empty result reads back too
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*cols)
