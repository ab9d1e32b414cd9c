"""Time as-of attachment of level sets to bars and ticks.

Level files for a symbol change rarely, so their validity intervals are a
small table.  Bars (bounded per symbol) take the set in force through a
union ordered by time; ticks, which can be hugely skewed toward one symbol,
never get a symbol-wide window: each file interval is cut into UTC days and
ticks join it on (symbol, day) with a time residual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricestruct.functions.exprs import one_day


def file_in_force(rows: DataFrame, files: DataFrame, at: str = "ts") -> DataFrame:
    """Adds ``file_name`` of the symbol's file with the greatest saved_ts <= ``at``
    (ties by greatest file_name); null when none.  ``rows`` must be unique on
    (symbol, ``at``) and bounded per symbol (bars, not ticks)."""
    f = files.select("symbol", F.col("saved_ts").alias("t"), F.lit(0).alias("prio"),
                     F.col("file_name").alias("fn"), F.lit(None).cast("timestamp").alias("row_t"))
    r = rows.select("symbol", F.col(at).alias("t"), F.lit(1).alias("prio"),
                    F.lit(None).cast("string").alias("fn"), F.col(at).alias("row_t")).distinct()
    w = (Window.partitionBy("symbol").orderBy("t", "prio", "fn")
         .rowsBetween(Window.unboundedPreceding, 0))
    carried = (f.unionByName(r)
               .withColumn("file_name", F.last("fn", ignorenulls=True).over(w))
               .where(F.col("prio") == 1)
               .select("symbol", F.col("row_t").alias(at), "file_name"))
    return rows.join(carried, ["symbol", at], "left")


def attach_levels(rows: DataFrame, packed_files: DataFrame, at: str = "ts") -> DataFrame:
    """Adds ``file_name`` and ``levels`` (array<struct<ord, price>>) in force at ``at``.

    The join on file_name can be skewed (one file in force for many bars);
    adaptive execution splits such partitions.
    """
    with_file = file_in_force(rows, packed_files.select("symbol", "saved_ts", "file_name"), at)
    return with_file.join(packed_files.select("file_name", "levels"), "file_name", "left")


def file_intervals_by_day(packed_files: DataFrame) -> DataFrame:
    """Validity intervals [valid_from, valid_to) of each file, cut into UTC days.

    Rows: symbol, day, valid_from, valid_to (null = open), file_name, levels.
    """
    w = Window.partitionBy("symbol").orderBy("saved_ts", "file_name")
    iv = (packed_files
          .withColumn("valid_to", F.lead("saved_ts").over(w))
          .withColumn("last_day", F.coalesce(F.date_trunc("day", "valid_to"),
                                             F.date_trunc("day", "saved_ts"))))
    # an open interval extends to +infinity; it is matched by the carry row below
    days = iv.select("symbol", "file_name", "levels", F.col("saved_ts").alias("valid_from"),
                     "valid_to",
                     F.explode(F.sequence(F.date_trunc("day", "saved_ts"), "last_day", one_day()))
                     .alias("day"))
    return days


def attach_levels_to_ticks(ticks: DataFrame, packed_files: DataFrame) -> DataFrame:
    """Adds ``levels`` in force at each tick's ts (saved_ts <= ts).

    Ticks join the day-cut intervals on (symbol, day); ticks after a symbol's
    newest file's first day pick it up through a second equi join on symbol
    against the one open interval per symbol.
    """
    days = file_intervals_by_day(packed_files)
    t = ticks.withColumn("day", F.date_trunc("day", "ts"))
    in_day = (t.join(days, ["symbol", "day"], "inner")
              .where((F.col("valid_from") <= F.col("ts"))
                     & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to")))))
    open_iv = (days.where(F.col("valid_to").isNull())
               .groupBy("symbol").agg(F.first("levels").alias("open_levels"),
                                      F.first("file_name").alias("open_file"),
                                      F.max("day").alias("open_day")))
    later = (t.join(open_iv, "symbol", "inner").where(F.col("day") > F.col("open_day"))
             .withColumn("levels", F.col("open_levels")).withColumn("file_name", F.col("open_file")))
    cols = ticks.columns + ["file_name", "levels"]
    return in_day.select(*cols).unionByName(later.select(*cols))
