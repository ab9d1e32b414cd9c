"""Level detectors beyond the fixed grid: ATR-scaled grid, body-scaled
strongest-first buckets and touch-counted leader clusters.

All work on each symbol's latest window of bars; per-symbol parameters
(grid, spacing, tolerance) travel as columns so every symbol is handled in
one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricestruct.functions.folds import greedy_spacing, suppress_near
from pricestruct.operators import bars as B
from pricestruct.operators import levels as LV
from pricestruct.operators import swings as SW
from pricestruct.operators.touches import closest_levels_per_side, count_touches


def _last_bar(bars: DataFrame, cols: list[str]) -> DataFrame:
    return bars.groupBy("symbol").agg(*[F.max_by(c, "idx").alias(c) for c in cols])


def _window(bars: DataFrame, lookback: int) -> DataFrame:
    last = F.max("idx").over(Window.partitionBy("symbol"))
    return bars.withColumn("_last", last).where(F.col("idx") > F.col("_last") - lookback).drop("_last")


def atr_levels(bars: DataFrame, lookback: int = 5000, period: int = 10, grid_factor: float = 0.15,
               radius_factor: float = 0.5, fallback_ticks: float = 10.0, k: int = 5) -> DataFrame:
    """Grid locking with grid and spacing scaled by the window's last ATR,
    then the ``k`` nearest levels on each side of the last close.

    ``bars``: H1 bars with idx and tick_size.
    """
    with_atr = B.average_true_range(bars, period)
    last = _last_bar(with_atr, ["atr", "close"]).withColumnRenamed("close", "ref")
    atr_ok = F.col("atr").isNotNull() & (F.col("atr") > 0)
    fallback = F.lit(fallback_ticks) * F.col("tick_size")
    b = (bars.join(last, "symbol")
         .withColumn("grid", F.when(atr_ok, grid_factor * F.col("atr")).otherwise(fallback))
         .withColumn("min_dist", F.when(atr_ok, radius_factor * F.col("atr")).otherwise(2 * fallback)))
    locked = LV.grid_levels(b, lookback=lookback)
    near = closest_levels_per_side(locked.join(last.select("symbol", "ref"), "symbol"), k)
    return near.select("symbol", F.col("new_ord").alias("ord"), "price", "taps", "strength")


def volatility_levels(bars: DataFrame, lookback: int = 5000, period: int = 20, min_bars: int = 25,
                      grid_factor: float = 0.25, spacing_factor: float = 2.0, fallback_ticks: float = 20.0,
                      min_taps: int = 3, min_strength: float = 1.5, decay: float = 0.0005) -> DataFrame:
    """Swing buckets sized by the mean candle body, kept strongest first
    (ties by first-seen order) unless closer than ``spacing_factor`` bodies
    to a level already kept.  Windows shorter than ``min_bars`` give nothing."""
    win = _window(bars, lookback)
    body = B.mean_body(win, period)
    last = (body.groupBy("symbol")
            .agg(F.max_by("body", "idx").alias("body"), F.count(F.lit(1)).alias("n_bars")))
    last = last.where(F.col("n_bars") >= min_bars)
    b = (win.join(last, "symbol")
         .withColumn("body", F.when(F.col("body").isNull() | (F.col("body") == 0),
                                    F.lit(fallback_ticks) * F.col("tick_size")).otherwise(F.col("body")))
         .withColumn("grid", grid_factor * F.col("body")))
    buckets = SW.bucket_swings(b, lookback=lookback, decay=decay)
    cands = (buckets.where((F.col("taps") >= min_taps) & (F.col("strength") >= min_strength))
             .join(last.select("symbol", "body"), "symbol")
             .join(b.groupBy("symbol").agg(F.first("body").alias("body_eff")), "symbol"))
    packed = (cands.groupBy("symbol")
              .agg(F.array_sort(F.collect_list(F.struct(
                  (-F.col("strength")).alias("neg_strength"), F.col("first_seen"),
                  "price", "taps", "strength"))).alias("c"),
                   F.first(spacing_factor * F.col("body_eff")).alias("spacing")))
    kept = packed.select("symbol", F.posexplode(greedy_spacing(F.col("c"), F.col("spacing"))).alias("pos", "l"))
    return kept.select("symbol", (F.col("pos") + 1).cast("int").alias("ord"), "l.price", "l.taps", "l.strength")


def touch_candidates(bars: DataFrame, manual: DataFrame, lookback: int = 5000,
                     tolerance_ticks: float = 1000.0, scan: str = "newest") -> DataFrame:
    """Manual levels and leader-cluster founders of each symbol's latest
    window, with exact touch counts.

    Points are every bar's high then low, newest bar first (``scan='newest'``)
    or oldest first (``'oldest'``).  A point joins the earliest-created
    cluster whose founder is within tolerance (inclusive), else founds one.
    Rows: symbol, src (0 manual, 1 founder), found (order within src), price,
    touches, tol, near_manual (a founder within tolerance of a manual level),
    ref (the window's last close).
    """
    win = _window(bars, lookback).withColumn("tol", F.lit(tolerance_ticks) * F.col("tick_size"))
    k = -F.col("idx") if scan == "newest" else F.col("idx")
    pts = win.select("symbol", "tol", F.inline(F.array(
        F.struct(k.alias("k"), F.lit(0).alias("kind"), F.col("high").alias("price")),
        F.struct(k.alias("k"), F.lit(1).alias("kind"), F.col("low").alias("price")))))
    packed = (pts.groupBy("symbol")
              .agg(F.array_sort(F.collect_list(F.struct("k", "kind", "price"))).alias("p"),
                   F.first("tol").alias("tol")))
    founders = F.transform(
        suppress_near(F.col("p"), F.array().cast("array<double>"), F.col("tol")), lambda x: x["price"])
    auto = packed.select("symbol", "tol", F.posexplode(founders).alias("found", "price"))
    man = manual.select("symbol", "price").join(packed.select("symbol", "tol"), "symbol")
    cand = (man.withColumn("src", F.lit(0)).withColumn("found", F.row_number().over(
                Window.partitionBy("symbol").orderBy("price")) - 1)
            .unionByName(auto.withColumn("src", F.lit(1))))
    touched = count_touches(cand, win.select("symbol", "high", "low"))
    mp = manual.groupBy("symbol").agg(F.collect_list("price").alias("mp"))
    ref = _last_bar(win, ["close"]).withColumnRenamed("close", "ref")
    t = (touched.join(mp, "symbol", "left").join(ref, "symbol", "left")
         .withColumn("mp", F.coalesce("mp", F.array().cast("array<double>"))))
    near_manual = (F.col("src") == 1) & F.exists("mp", lambda m: F.abs(m - F.col("price")) <= F.col("tol"))
    return t.select("symbol", "src", "found", "price",
                    F.coalesce("touches", F.lit(0)).cast("long").alias("touches"), "tol",
                    near_manual.alias("near_manual"), "ref")


def recent_touch_levels(bars: DataFrame, manual: DataFrame, lookback: int = 5000,
                        tolerance_ticks: float = 1000.0, min_touches: int = 3, cap: int = 30) -> DataFrame:
    """Manual levels first, then leader-cluster founders of the window's highs
    and lows (newest bar first, high before low) with at least
    ``min_touches`` touches and not within tolerance of a manual level, in
    founding order; at most ``cap`` rows.

    ``bars``: H1 bars with idx and tick_size.  ``manual``: symbol, price.
    """
    t = touch_candidates(bars, manual, lookback, tolerance_ticks, scan="newest")
    keep = (F.col("src") == 0) | ((F.col("touches") >= min_touches) & ~F.col("near_manual"))
    w = Window.partitionBy("symbol").orderBy("src", "found")
    return (t.where(keep)
            .withColumn("ord", F.row_number().over(w).cast("int"))
            .where(F.col("ord") <= cap)
            .select("symbol", "ord", "price", "touches",
                    F.when(F.col("src") == 0, "manual").otherwise("auto").alias("source")))


def ranked_touch_levels(bars: DataFrame, manual: DataFrame, lookback: int = 5000,
                        tolerance_ticks: float = 1000.0, min_touches: int = 3, k: int = 10,
                        scan: str = "newest") -> DataFrame:
    """The ``k`` most-touched levels above the last close and the ``k`` at or
    below it, from the manual levels and the founders with enough touches.

    Two dialects of the same ranking: ``scan='newest'`` clusters newest bar
    first, keeps founders near manual levels and lists the side above first;
    ``scan='oldest'`` clusters oldest bar first, drops founders within
    tolerance of a manual level and lists the side below first.  Equal touch
    counts rank in discovery order (manual levels, then founders).
    Rows: symbol, scan, ord, side, rank, price, touches, source.
    """
    t = touch_candidates(bars, manual, lookback, tolerance_ticks, scan=scan)
    keep = (F.col("src") == 0) | (F.col("touches") >= min_touches)
    if scan == "oldest":
        keep = keep & ~F.col("near_manual")
    side = F.when(F.col("price") > F.col("ref"), "above").otherwise("below")
    w = Window.partitionBy("symbol", "side").orderBy(F.desc("touches"), "src", "found")
    ranked = (t.where(keep).withColumn("side", side)
              .withColumn("rank", F.row_number().over(w).cast("int"))
              .where(F.col("rank") <= k))
    first = "above" if scan == "newest" else "below"
    order = F.when(F.col("side") == first, 0).otherwise(1)
    wo = Window.partitionBy("symbol").orderBy(order, "rank")
    return ranked.select("symbol", F.lit(scan).alias("scan"), F.row_number().over(wo).cast("int").alias("ord"),
                         "side", "rank", "price", "touches",
                         F.when(F.col("src") == 0, "manual").otherwise("auto").alias("source"))
