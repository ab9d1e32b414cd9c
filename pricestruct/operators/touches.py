"""Touch counting and per-side level ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_touches(levels: DataFrame, bars: DataFrame, keys=("symbol",)) -> DataFrame:
    """touches(L) = bars with ``low <= L <= high`` (no tolerance), per key.

    A sweep over price instead of a range join: touches = #(low <= L) -
    #(high < L), one running sum per key over bar lows (+1), level probes and
    bar highs (-1), ordered by (price, low < probe < high at equal prices).
    ``levels`` keeps all its columns; untouched levels get 0.
    """
    keys = list(keys)
    # each probe carries its whole level row through the sweep, so no row id
    # has to survive recomputation
    row = F.struct(*[F.col(c) for c in levels.columns]).alias("_lv")
    probe = levels.select(*keys, F.col("price").alias("px"), F.lit(1).alias("prio"),
                          F.lit(0).alias("delta"), row)
    none = F.lit(None).cast(probe.schema["_lv"].dataType).alias("_lv")
    lows = bars.select(*keys, F.col("low").alias("px"), F.lit(0).alias("prio"), F.lit(1).alias("delta"), none)
    highs = bars.select(*keys, F.col("high").alias("px"), F.lit(2).alias("prio"), F.lit(-1).alias("delta"), none)
    w = (Window.partitionBy(*keys).orderBy("px", "prio")
         .rowsBetween(Window.unboundedPreceding, 0))
    return (probe.unionByName(lows).unionByName(highs)
            .withColumn("touches", F.sum("delta").over(w).cast("long"))
            .where(F.col("prio") == 1)
            .select("_lv.*", "touches"))


def top_levels_per_side(touched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-touched levels above (price > ref) and at-or-below the
    reference price ``ref``, ties by lower ord; adds side and rank."""
    side = F.when(F.col("price") > F.col("ref"), "above").otherwise("below")
    w = Window.partitionBy("symbol", "side").orderBy(F.desc("touches"), F.asc("ord"))
    return (touched.withColumn("side", side)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def closest_levels_per_side(levels: DataFrame, k: int = 5, max_distance: float | None = None) -> DataFrame:
    """The ``k`` nearest levels above ``ref`` ascending, then the ``k`` nearest
    at or below descending (equal prices by ord); ``new_ord`` numbers the
    sequence from 1."""
    lv = levels
    if max_distance is not None:
        lv = lv.where(F.abs(F.col("price") - F.col("ref")) <= max_distance)
    above = F.col("price") > F.col("ref")
    lv = lv.withColumn("side", F.when(above, "above").otherwise("below"))
    dist = F.abs(F.col("price") - F.col("ref"))
    w = Window.partitionBy("symbol", "side").orderBy(dist, F.col("ord"))
    ranked = lv.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
    n_above = F.sum(F.when(F.col("side") == "above", 1).otherwise(0)).over(Window.partitionBy("symbol"))
    return ranked.withColumn(
        "new_ord", F.when(F.col("side") == "above", F.col("r"))
        .otherwise(n_above + F.col("r")).cast("int"))
