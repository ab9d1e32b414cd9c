"""Jobs over the level editor's change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestruct.operators import edits as E
from pricestruct.session import fresh_run_dir, prepare, read_table, stage_table
from pricestruct.sources import level_files as LF


def level_edits(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, "level_edits")


def clean_captured_levels(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's repaired, rounded, distinct manual levels, ascending."""
    return E.clean_captured_levels(level_edits(spark, base))


def apply_level_edits(spark: SparkSession, base: str) -> DataFrame:
    """The level set after every edit, versioned per symbol."""
    return E.apply_level_edits(level_edits(spark, base))


def export_levels(spark: SparkSession, base: str) -> DataFrame:
    """Write each symbol's final set as a JSON array file and a comma-separated line file.

    The files go to a new folder under the shared one; the rows hold what they hold.
    """
    run = fresh_run_dir(spark, "level-files")
    final = E.final_level_sets(E.apply_level_edits(level_edits(spark, base)))
    rendered = stage_table(LF.render_level_files(final), f"{run}/rendered")
    LF.write_level_files(rendered, run)
    return rendered
