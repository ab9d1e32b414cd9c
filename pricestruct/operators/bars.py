"""Bars from ticks, higher timeframes and per-bar measures.

Windows here are partitioned by ``symbol`` over *bars*, which number at most
8,784 per symbol-year, so a hot symbol still yields bounded partitions.  Tick
work is always grouped by (symbol, hour) first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricestruct.functions.exprs import colour

BAR_COLUMNS = ["symbol", "ts", "end_ts", "idx", "open", "high", "low", "close", "volume"]

_TIMEFRAMES = {"1 hour": "1 HOUR", "4 hours": "4 HOURS", "1 day": "1 DAY"}


def by_symbol(order: str | Column = "ts") -> Window:
    return Window.partitionBy("symbol").orderBy(order)


def _bucket_start(ts: Column, timeframe: str) -> Column:
    if timeframe == "1 hour":
        return F.date_trunc("hour", ts)
    if timeframe == "1 day":
        return F.date_trunc("day", ts)
    if timeframe == "4 hours":
        # buckets start at 00, 04, ... 20 UTC
        return F.window(ts, "4 hours").start
    raise ValueError(f"unsupported timeframe {timeframe!r}")


def add_index(bars: DataFrame) -> DataFrame:
    """0-based position of each bar in its symbol's bars by ts."""
    return bars.withColumn("idx", (F.row_number().over(by_symbol()) - 1).cast("long"))


def ticks_to_bars(ticks: DataFrame, timeframe: str = "1 hour") -> DataFrame:
    """OHLC and tick count per (symbol, period); empty periods give no bar.

    Open and close are the first and last prices by (ts, seq).  Each bar also
    carries ``first_tick`` (ts, seq of its first tick) and ``last_ts`` for
    outcome clocks that start or end inside a bar.  The aggregate
    is partial/final, so a hot symbol is pre-reduced map-side before the
    shuffle on (symbol, period).
    """
    order = F.struct("ts", "seq")
    start = _bucket_start(F.col("ts"), timeframe).alias("bts")
    bars = (ticks.groupBy("symbol", start)
            .agg(F.min_by("price", order).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"),
                 F.count(F.lit(1)).alias("volume"),
                 F.min(order).alias("first_tick"),
                 F.max("ts").alias("last_ts"))
            .select("symbol", F.col("bts").alias("ts"),
                    (F.col("bts") + F.expr(f"INTERVAL {_TIMEFRAMES[timeframe]}")).alias("end_ts"),
                    "open", "high", "low", "close", "volume", "first_tick", "last_ts"))
    return add_index(bars).select(*BAR_COLUMNS, "first_tick", "last_ts")


def forming_bars(ticks: DataFrame) -> DataFrame:
    """The hour's bar as it stood at every tick, with its colour and the close before it.

    The running values order one hour of one symbol at a time; the previous close comes
    from the finished bars.
    """
    hour = ["symbol", "bar_ts"]
    so_far = Window.partitionBy(*hour).orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    finished = ticks_to_bars(ticks)
    before = finished.select("symbol", F.col("ts").alias("bar_ts"), F.lag("close").over(by_symbol()).alias("prev_close"))
    bars = (ticks.withColumn("bar_ts", _bucket_start(F.col("ts"), "1 hour"))
            .select("seq", "symbol", "ts", "bar_ts", F.first("price").over(so_far).alias("open"),
                    F.max("price").over(so_far).alias("high"), F.min("price").over(so_far).alias("low"),
                    F.col("price").alias("close")))
    return bars.join(before, hour).withColumn("colour", colour())


def resample_bars(bars: DataFrame, timeframe: str) -> DataFrame:
    """Roll bars up to a higher timeframe: first open, last close, sum volume."""
    start = _bucket_start(F.col("ts"), timeframe).alias("bts")
    return (bars.groupBy("symbol", start)
            .agg(F.min_by("open", "ts").alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", "ts").alias("close"),
                 F.sum("volume").cast("long").alias("volume"))
            .select(F.lit(timeframe).alias("timeframe"), "symbol", F.col("bts").alias("ts"),
                    (F.col("bts") + F.expr(f"INTERVAL {_TIMEFRAMES[timeframe]}")).alias("end_ts"),
                    "open", "high", "low", "close", "volume"))


def bar_context(bars: DataFrame) -> DataFrame:
    """Adds prev_close (previous row, no gap filling) and colour."""
    w = by_symbol()
    out = bars if "idx" in bars.columns else add_index(bars)
    return (out.withColumn("prev_close", F.lag("close").over(w))
            .withColumn("colour", colour()))


def true_range(bars: DataFrame) -> DataFrame:
    w = by_symbol()
    pc = F.lag("close").over(w)
    return bars.withColumn(
        "tr",
        F.when(pc.isNull(), F.col("high") - F.col("low"))
        .otherwise(F.greatest("high", pc) - F.least("low", pc)))


def trailing_mean(value: Column, period: int, strict: bool = True, order: str = "ts") -> Column:
    """Mean over the bar and its ``period - 1`` predecessors.

    With ``strict`` the result is null until ``period`` bars exist.
    """
    w = by_symbol(order).rowsBetween(-(period - 1), 0)
    mean = F.avg(value).over(w)
    if not strict:
        return mean
    return F.when(F.count(value).over(w) == period, mean)


def average_true_range(bars: DataFrame, period: int = 10) -> DataFrame:
    """Simple (not Wilder-smoothed) mean of the true range."""
    return true_range(bars).withColumn("atr", trailing_mean(F.col("tr"), period))


def mean_body(bars: DataFrame, period: int = 20) -> DataFrame:
    return bars.withColumn("body", trailing_mean(F.abs(F.col("close") - F.col("open")), period))


def mean_range(bars: DataFrame, period: int = 100) -> DataFrame:
    return bars.withColumn("range100", trailing_mean(F.col("high") - F.col("low"), period, strict=False))


def day_ranges(bars: DataFrame) -> DataFrame:
    """High-low range per (symbol, UTC day) that has bars."""
    return (bars.groupBy("symbol", F.to_date("ts").alias("day"))
            .agg((F.max("high") - F.min("low")).alias("range")))


def previous_day_range(bars: DataFrame) -> DataFrame:
    """Each bar gets the range of its symbol's latest earlier day with bars."""
    days = day_ranges(bars)
    w = Window.partitionBy("symbol").orderBy("day")
    days = days.select("symbol", "day",
                       F.lag("day").over(w).alias("prev_day"),
                       F.lag("range").over(w).alias("prev_range"))
    return (bars.withColumn("day", F.to_date("ts"))
            .join(days, ["symbol", "day"], "left")
            .drop("day"))


def attach_timeframe(rows: DataFrame, higher: DataFrame) -> DataFrame:
    """Give each row the last *closed* higher-timeframe bar of its symbol.

    As-of join written as a union ordered by time: a higher bar becomes
    visible at its end_ts and is carried forward with ``last(ignorenulls)``.
    At equal times the higher bar sorts first, so a bar closing exactly at a
    row's ts is used.  Windows are over bar-sized data per symbol.
    """
    h = higher.select("symbol", F.col("end_ts").alias("t"), F.lit(0).alias("prio"),
                      F.struct(F.col("ts").alias("higher_ts"), F.col("high").alias("higher_high"),
                               F.col("low").alias("higher_low"),
                               F.col("close").alias("higher_close")).alias("hb"),
                      F.lit(None).cast("timestamp").alias("row_ts"))
    r = rows.select("symbol", F.col("ts").alias("t"), F.lit(1).alias("prio"),
                    F.lit(None).cast(h.schema["hb"].dataType).alias("hb"),
                    F.col("ts").alias("row_ts"))
    w = (Window.partitionBy("symbol").orderBy("t", "prio")
         .rowsBetween(Window.unboundedPreceding, 0))
    carried = (h.unionByName(r)
               .withColumn("hb", F.last("hb", ignorenulls=True).over(w))
               .where(F.col("prio") == 1)
               .select("symbol", F.col("row_ts").alias("ts"), "hb.*"))
    return rows.join(carried, ["symbol", "ts"], "left")
