"""Support/resistance level detectors.

Grid locking without a bar-by-bar replay
----------------------------------------
A detector that walks bars and locks a grid bucket once it has ``min_taps``
taps and a decayed strength of at least ``min_strength`` (and is clear of
earlier locks by ``min_distance``) has a closed form when the decay is
non-negative: strength peaks on a tap, where it equals the tap count, so a
bucket first qualifies on the bar of its ``m``-th tap in the window,
``m = max(min_taps, ceil(min_strength))``.  Locks are never released, so a
bucket blocked then stays blocked.  Locking is therefore greedy spacing over
the qualifying buckets ordered by (bar of the m-th tap, first-seen order),
and each locked level's tap count freezes at ``m`` (``m + 1`` when both
extremes of that bar land in the bucket and the high was the m-th).

Point-in-time history
---------------------
A daily snapshot uses the last ``lookback`` bars that ended by its midnight.
For each bucket only its first tap inside a window matters (its m-th tap is
fixed by the bucket's tap sequence), and a given tap is the first one in the
window for one contiguous run of snapshots.  Each tap therefore emits one
candidate row per snapshot of that run: the fan-out equals the number of
(snapshot, qualifying bucket) pairs, which is the input of the fold itself.
The fold then runs once per (symbol, snapshot) over a short array.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricestruct.functions.exprs import ceil_day, day_start, one_day
from pricestruct.functions.folds import greedy_spacing, suppress_near
from pricestruct.operators.bars import add_index, by_symbol, resample_bars
from pricestruct.operators.swings import bucket_of, latest_window, swing_points


def lock_rank(min_taps: int, min_strength: float) -> int:
    return max(int(min_taps), int(math.ceil(min_strength)))


def with_grid(bars: DataFrame, specs: DataFrame, grid_ticks: float = 1000.0,
              min_distance_ticks: float = 2000.0) -> DataFrame:
    """Attach per-symbol ``grid`` and ``min_dist`` in price units from tick size.

    ``specs`` is the instrument dimension (one row per symbol); adaptive
    execution broadcasts it once its measured size is known to be small.
    """
    s = specs.select("symbol", "tick_size")
    return (bars.join(s, "symbol", "left")
            .withColumn("grid", F.lit(float(grid_ticks)) * F.col("tick_size"))
            .withColumn("min_dist", F.lit(float(min_distance_ticks)) * F.col("tick_size")))


def _tap_runs(bars: DataFrame, lookback: int, m: int) -> DataFrame:
    """Taps with their bucket, the bucket's m-th tap counted from each tap,
    and the bar horizons used to place each tap's first-in-window run."""
    w = by_symbol()
    b = bars.withColumn("horizon_end", F.lead("end_ts", lookback - 1).over(w))
    taps = (swing_points(b, keep=("grid", "min_dist", "horizon_end"))
            .withColumn("bucket", bucket_of(F.col("price"), F.col("grid"))))
    wb = Window.partitionBy("symbol", "bucket").orderBy("idx", "kind_ord")
    return (taps
            .withColumn("prev_idx", F.lag("idx").over(wb))
            .withColumn("prev_horizon", F.lag("horizon_end").over(wb))
            .withColumn("lock", F.lead(F.struct("idx", "known_ts"), m - 1).over(wb))
            .withColumn("next_idx", F.lead("idx", m).over(wb)))


def _candidate(m: int) -> Column:
    frozen = F.lit(m).cast("long") + F.when(F.col("next_idx") == F.col("lock.idx"), 1).otherwise(0)
    return F.struct(F.col("lock.idx").alias("lock_idx"), F.col("idx").alias("first_idx"),
                    F.col("kind_ord").alias("first_kind"),
                    (F.col("bucket") * F.col("grid")).alias("price"),
                    frozen.alias("taps"))


def _fold(cands: DataFrame, keys: list[str]) -> DataFrame:
    """Greedy lock per snapshot; returns keys, ord, price, taps, lock_idx."""
    packed = (cands.groupBy(*keys)
              .agg(F.array_sort(F.collect_list("cand")).alias("cands"),
                   F.first("min_dist").alias("min_dist")))
    kept = packed.select(*keys, F.posexplode(
        greedy_spacing(F.col("cands"), F.col("min_dist"))).alias("pos", "lvl"))
    return kept.select(*keys, (F.col("pos") + 1).cast("int").alias("ord"),
                       "lvl.price", "lvl.taps", "lvl.lock_idx")


def grid_levels(bars: DataFrame, lookback: int = 5000, min_taps: int = 3,
                min_strength: float = 1.5, decay: float = 0.0005) -> DataFrame:
    """Grid-locked levels of each symbol's latest ``lookback`` bars, in lock order.

    ``bars`` are H1 bars with ``idx`` plus per-symbol ``grid`` and ``min_dist``
    (see :func:`with_grid`).  Output: symbol, ord, price, taps, strength.
    """
    m = lock_rank(min_taps, min_strength)
    taps = _tap_runs(bars, lookback, m).join(
        bars.groupBy("symbol").agg(F.max("idx").alias("e")), "symbol")
    s = F.greatest(F.lit(0).cast("long"), F.col("e") - (lookback - 1))
    cands = (taps.where((F.col("idx") > s)
                        & (F.col("prev_idx").isNull() | (F.col("prev_idx") <= s))
                        & F.col("lock.idx").isNotNull() & (F.col("lock.idx") < F.col("e")))
             .select("symbol", "e", "min_dist", _candidate(m).alias("cand")))
    folded = _fold(cands.withColumn("k", F.col("e")), ["symbol", "k"])
    return folded.select(
        "symbol", "ord", "price", "taps",
        (F.col("taps") * F.exp(-decay * (F.col("k") - 1 - F.col("lock_idx")))).alias("strength"))


def snapshot_calendar(bars: DataFrame) -> DataFrame:
    """Daily snapshot times per symbol with the index ``e`` of the last bar
    ended by each: from the midnight after the first bar to the midnight
    after the last one, weekends included."""
    per_day = (bars.groupBy("symbol", ceil_day("end_ts").alias("as_of"))
               .agg(F.max("idx").alias("e_day")))
    bounds = (bars.groupBy("symbol")
              .agg((day_start(F.min("ts")) + one_day()).alias("first_snap"),
                   (day_start(F.max("ts")) + one_day()).alias("last_snap")))
    cal = bounds.select("symbol", F.explode(
        F.sequence("first_snap", "last_snap", one_day())).alias("as_of"))
    w = Window.partitionBy("symbol").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return (cal.join(per_day, ["symbol", "as_of"], "left")
            .withColumn("e", F.max("e_day").over(w))
            .drop("e_day"))


def grid_level_history(bars: DataFrame, lookback: int = 5000, min_taps: int = 3,
                       min_strength: float = 1.5, decay: float = 0.0005,
                       calendar: DataFrame | None = None) -> DataFrame:
    """Daily point-in-time grid levels: rows (symbol, as_of, ord, price, taps, strength).

    A snapshot at midnight ``as_of`` sees only bars with ``end_ts <= as_of``,
    so appending later bars never changes it.
    """
    m = lock_rank(min_taps, min_strength)
    taps = _tap_runs(bars, lookback, m).join(
        bars.groupBy("symbol").agg((day_start(F.max("ts")) + one_day()).alias("last_snap")), "symbol")
    lo = F.greatest(ceil_day("lock.known_ts"), ceil_day("prev_horizon"))
    hi = F.coalesce(ceil_day("horizon_end") - one_day(), F.col("last_snap"))
    runs = (taps.where(F.col("lock.known_ts").isNotNull()
                       & (F.col("prev_idx").isNull() | F.col("prev_horizon").isNotNull()))
            .select("symbol", "min_dist", _candidate(m).alias("cand"),
                    lo.alias("lo"), F.least(hi, F.col("last_snap")).alias("hi"))
            .where(F.col("lo") <= F.col("hi")))
    cands = runs.select("symbol", "min_dist", "cand",
                        F.explode(F.sequence("lo", "hi", one_day())).alias("as_of"))
    folded = _fold(cands, ["symbol", "as_of"])
    cal = calendar if calendar is not None else snapshot_calendar(bars)
    return (folded.join(cal.select("symbol", "as_of", "e"), ["symbol", "as_of"])
            .select("symbol", "as_of", "ord", "price", "taps",
                    (F.col("taps") * F.exp(-decay * (F.col("e") - 1 - F.col("lock_idx"))))
                    .alias("strength")))


def multi_timeframe_levels(bars: DataFrame, higher: str = "4 hours", lookback: int = 5000, ratio: int = 4,
                           merge_factor: float = 0.5, min_taps: int = 3, min_strength: float = 1.5,
                           decay: float = 0.0005) -> DataFrame:
    """Levels that swings of two timeframes share, of each symbol's latest window.

    Swings of the last ``lookback / ratio`` higher bars and of the last ``lookback`` base
    bars count in the same grid buckets.  Strong buckets with a higher swing lock first.
    The others lock where they are clear of all locks by ``merge_factor``
    times the mean range of the first 100 higher bars in the window.  Both go in first-seen order, the
    higher timeframe's swings first.

    ``bars`` are H1 bars with ``idx`` and ``grid`` (see :func:`with_grid`).  Returns symbol,
    ord, price, taps, strength and ``anchored`` (has a higher swing).
    """
    coarse = add_index(resample_bars(bars, higher))
    spans = (latest_window(coarse, lookback // ratio).where("i < 100")
             .groupBy("symbol").agg(F.avg(F.col("high") - F.col("low")).alias("span")))
    sizes = bars.groupBy("symbol").agg(F.least(F.count(F.lit(1)), F.lit(lookback)).alias("n"),
                                       F.first("grid").alias("grid"))
    swings = [swing_points(latest_window(b, size), keep=("i",)).select("symbol", "price", F.struct(
                  F.lit(tier).alias("tier"), "i", "kind_ord").alias("place"))
              for tier, (b, size) in enumerate([(coarse, lookback // ratio), (bars, lookback)])]
    strength = F.col("taps") * F.exp(-decay * (F.col("n") - F.col("last.i")))
    buckets = (swings[0].unionByName(swings[1]).where("place.i >= 1").join(sizes, "symbol")
               .groupBy("symbol", "n", "grid", bucket_of(F.col("price"), F.col("grid")).alias("bucket"))
               .agg(F.count(F.lit(1)).alias("taps"), F.min("place").alias("first"), F.max("place").alias("last"))
               .withColumn("strength", strength).where((F.col("taps") >= min_taps) & (F.col("strength") >= min_strength)))
    level = F.struct("first", (F.col("bucket") * F.col("grid")).alias("price"), "taps", "strength",
                     (F.col("first.tier") == 0).alias("anchored"))
    packed = (buckets.groupBy("symbol").agg(F.array_sort(F.collect_list(level)).alias("found"))
              .join(spans, "symbol"))
    # buckets are a grid step apart by themselves, so all strong ones with a higher swing lock
    anchors = F.filter("found", lambda x: x["anchored"])
    rest = suppress_near(F.filter("found", lambda x: ~x["anchored"]), F.col("anchors.price"),
                         merge_factor * F.col("span"), inclusive=False)
    return (packed.withColumn("anchors", anchors)
            .select("symbol", F.posexplode(F.concat("anchors", rest)).alias("pos", "level"))
            .select("symbol", (F.col("pos") + 1).cast("int").alias("ord"), "level.price", "level.taps",
                    "level.strength", "level.anchored"))


def pack_levels(levels: DataFrame, keys: list[str]) -> DataFrame:
    """Pack level rows into ``array<struct<ord, price>>`` sorted by ord."""
    return (levels.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct(F.col("ord").cast("int").alias("ord"),
                                                      F.col("price").alias("price"))))
                 .alias("levels")))


def level_snapshots(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every calendar snapshot with its packed level set (empty when none)."""
    packed = pack_levels(history, ["symbol", "as_of"])
    return (calendar.select("symbol", "as_of").join(packed, ["symbol", "as_of"], "left")
            .withColumn("levels", F.coalesce(
                "levels", F.array().cast("array<struct<ord:int,price:double>>"))))
