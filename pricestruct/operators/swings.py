"""Three-bar swing points (taps) and fixed-grid swing buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricestruct.operators.bars import by_symbol



def swing_points(bars: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """A high strictly above both neighbours' highs, or a low strictly below
    both neighbours' lows.  Plateaus and a symbol's first and last bars are
    never swings; one bar can give both.  ``known_ts`` is the next bar's
    end_ts, when the swing is confirmed.

    ``keep`` names extra bar columns to carry onto each swing.
    """
    w = by_symbol()
    h, l = F.col("high"), F.col("low")
    is_high = (h > F.lag("high").over(w)) & (h > F.lead("high").over(w))
    is_low = (l < F.lag("low").over(w)) & (l < F.lead("low").over(w))
    flagged = bars.select("symbol", "idx", "ts", "high", "low", *keep,
                          F.lead("end_ts").over(w).alias("known_ts"),
                          F.coalesce(is_high, F.lit(False)).alias("is_high"),
                          F.coalesce(is_low, F.lit(False)).alias("is_low"))
    cand = F.array(
        F.struct(F.lit("high").alias("kind"), F.lit(0).alias("kind_ord"),
                 F.col("high").alias("price"), F.col("is_high").alias("ok")),
        F.struct(F.lit("low").alias("kind"), F.lit(1).alias("kind_ord"),
                 F.col("low").alias("price"), F.col("is_low").alias("ok")))
    return (flagged.where(F.col("is_high") | F.col("is_low"))
            .select("symbol", "idx", "ts", "known_ts", *keep,
                    F.explode(F.filter(cand, lambda c: c["ok"])).alias("s"))
            .select("symbol", "idx", "s.kind", "s.kind_ord", "ts", "known_ts", "s.price", *keep))


def latest_window(bars: DataFrame, lookback: int) -> DataFrame:
    """The last ``lookback`` bars of each symbol with window-relative index ``i``.

    Adds ``n`` (bars in the window) and ``start_idx``.
    """
    last = F.max("idx").over(Window.partitionBy("symbol"))
    return (bars.withColumn("last_idx_sym", last)
            .where(F.col("idx") > F.col("last_idx_sym") - lookback)
            .withColumn("start_idx", F.greatest(F.lit(0).cast("long"),
                                                F.col("last_idx_sym") - (lookback - 1)))
            .withColumn("n", F.col("last_idx_sym") - F.col("start_idx") + 1)
            .withColumn("i", F.col("idx") - F.col("start_idx"))
            .drop("last_idx_sym"))


def bucket_of(price, grid) -> F.Column:
    """Grid bucket, rounded half away from zero, as a long."""
    return F.round(price / grid).cast("long")


def bucket_swings(bars: DataFrame, grid_col: str = "grid", lookback: int = 5000,
                  decay: float = 0.0005) -> DataFrame:
    """Swing buckets of each symbol's latest window.

    ``bars`` must carry a per-symbol ``grid`` column.  Taps are the swings
    judged inside the window (its first and last bars cannot be swings).
    """
    win = latest_window(bars, lookback)
    taps = (swing_points(win, keep=("i", "n", grid_col))
            .where(F.col("i") >= 1)
            .withColumn("bucket", bucket_of(F.col("price"), F.col(grid_col))))
    agg = (taps.groupBy("symbol", "bucket")
           .agg(F.count(F.lit(1)).alias("taps"),
                F.min(F.struct("i", "kind_ord")).alias("first"),
                F.max("i").alias("last_idx"),
                F.first(grid_col).alias("grid"),
                F.first("n").alias("n")))
    w = Window.partitionBy("symbol").orderBy("first")
    return agg.select(
        "symbol", "bucket",
        (F.col("bucket") * F.col("grid")).alias("price"),
        "taps",
        F.row_number().over(w).cast("int").alias("first_seen"),
        F.col("last_idx").cast("long").alias("last_idx"),
        (F.col("taps") * F.exp(-decay * (F.col("n") - F.col("last_idx")))).alias("strength"))
