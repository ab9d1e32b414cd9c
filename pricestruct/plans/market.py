"""Jobs over quotes: clean ticks, H1 bars, bar measures and grid levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestruct.operators import bars as B
from pricestruct.operators import levels as LV
from pricestruct.operators import signals as S
from pricestruct.operators import snapshots as SN
from pricestruct.operators import swings as SW
from pricestruct.operators.timeframes import multi_timeframe_history
from pricestruct.session import fresh_run_dir, prepare, read_table, stage_table
from pricestruct.sources import quotes as Q
from pricestruct.sources.quotes import QUOTES_SCHEMA, clean_ticks

LOOKBACK = 5000


def ticks(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    q = spark.read.schema(QUOTES_SCHEMA).parquet(f"{base.rstrip('/')}/quotes.parquet")
    return clean_ticks(q)


def specs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "instrument_specs")


def h1_bars(spark: SparkSession, base: str) -> DataFrame:
    return B.ticks_to_bars(ticks(spark, base), "1 hour")


def ingest_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Clean ticks: one row per distinct seq with a positive price."""
    return ticks(spark, base)


def quarantined_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Quote prints without a usable price, each with the reason."""
    return Q.quarantined_quotes(read_table(prepare(spark), base, "quotes")).select(
        "seq", "recv_ts", "symbol", "ts", "price", "bid", "ask", "volume", "feed", "reason")


def forming_bars(spark: SparkSession, base: str) -> DataFrame:
    """The unfinished hourly bar at every tick."""
    return B.forming_bars(ticks(spark, base)).select(
        "seq", "symbol", "ts", "bar_ts", "open", "high", "low", "close", "prev_close", "colour")


def hourly_bars(spark: SparkSession, base: str) -> DataFrame:
    """H1 OHLC bars with tick counts per symbol and UTC hour."""
    return h1_bars(spark, base).select(*B.BAR_COLUMNS)


def resample_bars(spark: SparkSession, base: str, timeframes=("4 hours", "1 day")) -> DataFrame:
    """H1 bars rolled up to 4-hour and daily bars."""
    h1 = h1_bars(spark, base)
    out = None
    for tf in timeframes:
        r = B.resample_bars(h1, tf)
        out = r if out is None else out.unionByName(r)
    return out


def bar_context(spark: SparkSession, base: str) -> DataFrame:
    """Index, previous close and colour of every H1 bar."""
    return B.bar_context(h1_bars(spark, base)).select("symbol", "ts", "idx", "prev_close", "colour")


def swing_points(spark: SparkSession, base: str) -> DataFrame:
    """Three-bar swing highs and lows of every symbol's H1 bars."""
    return SW.swing_points(h1_bars(spark, base)).select("symbol", "idx", "kind", "ts", "known_ts", "price")


def bucket_swings(spark: SparkSession, base: str) -> DataFrame:
    """Swing buckets of the latest 5000 H1 bars on a 1000-tick grid."""
    bars = LV.with_grid(h1_bars(spark, base), specs(spark, base))
    return SW.bucket_swings(bars, lookback=LOOKBACK)


def grid_levels(spark: SparkSession, base: str) -> DataFrame:
    """Grid-locked levels of the latest 5000 H1 bars, in lock order."""
    bars = LV.with_grid(h1_bars(spark, base), specs(spark, base))
    return LV.grid_levels(bars, lookback=LOOKBACK)


def multi_timeframe_levels(spark: SparkSession, base: str) -> DataFrame:
    """Levels of the latest 5000 H1 bars, those that 4-hour swings share first."""
    bars = LV.with_grid(h1_bars(spark, base), specs(spark, base))
    return LV.multi_timeframe_levels(bars, lookback=LOOKBACK)


def grid_history_parts(spark: SparkSession, base: str):
    bars = LV.with_grid(h1_bars(spark, base), specs(spark, base))
    cal = LV.snapshot_calendar(bars)
    hist = LV.grid_level_history(bars, lookback=LOOKBACK, calendar=cal)
    return bars, cal, hist


def grid_level_history(spark: SparkSession, base: str) -> DataFrame:
    """Daily point-in-time grid level snapshots over the whole history, written by symbol.

    Snapshots without a level have no rows there; the calendar written beside it lists all.
    """
    run = fresh_run_dir(spark, "grid-levels")
    _, calendar, history = grid_history_parts(spark, base)
    stage_table(calendar, f"{run}/calendar")
    return stage_table(history, f"{run}/level_snapshots", ["symbol"])


def signals_from_snapshots(bars: DataFrame, snaps: DataFrame, on_equal: str = "none") -> DataFrame:
    """Bars against the snapshot in force at their end_ts, priced at the next
    open: focus, classify, sandwich (0.5 tick) and bracket (2 ticks).

    Daily snapshots (keyed by ``as_of``) apply from their midnight on;
    per-bar snapshots (keyed by ``e``) apply to the bar that ends them.
    """
    tick = F.col("tick_size")
    b = B.bar_context(S.with_next_open(bars))
    if "as_of" in snaps.columns:
        joined = b.withColumn("as_of", F.date_trunc("day", "end_ts")).join(snaps, ["symbol", "as_of"], "inner")
    else:
        joined = b.join(snaps.withColumnRenamed("e", "idx"), ["symbol", "idx"], "inner")
    focused = S.focus_level(joined, tol=0.5 * tick)
    sig = S.classify_signals(focused, ref="next_open", on_equal=on_equal)
    sig = S.sandwich_filter(sig, gap=0.5 * tick)
    setups = S.bracket_targets(sig, gap=2 * tick, ratio=1.0)
    return setups.select("symbol", F.col("ts").alias("signal_ts"), "side", "kind",
                         "entry", "target", "stop", "next_ts")


def level_signal_job(spark: SparkSession, base: str, name: str, history, on_equal: str = "none") -> DataFrame:
    """Shared shape of the point-in-time level signal jobs.

    Clean ticks become H1 bars, written partitioned by symbol; ``history``
    turns those bars into level snapshots, daily (symbol, as_of, levels) or
    per bar (symbol, e, levels), written as well; the setups are written partitioned by symbol and read
    back.  Each written table is a restart point if executors are lost.
    """
    run = fresh_run_dir(spark, name)
    staged = stage_table(h1_bars(spark, base), f"{run}/h1_bars", ["symbol"])
    bars = LV.with_grid(staged, specs(spark, base))
    snaps = stage_table(history(bars), f"{run}/level_snapshots", ["symbol"])
    setups = signals_from_snapshots(bars, snaps, on_equal).drop("next_ts")
    return stage_table(setups, f"{run}/setups", ["symbol"])


def grid_snapshots(bars: DataFrame) -> DataFrame:
    calendar = LV.snapshot_calendar(bars)
    return LV.level_snapshots(LV.grid_level_history(bars, lookback=LOOKBACK, calendar=calendar), calendar)


def atr_snapshots(bars: DataFrame) -> DataFrame:
    return SN.atr_level_history(bars, lookback=LOOKBACK)


def volatility_snapshots(bars: DataFrame) -> DataFrame:
    return SN.per_bar_snapshots(SN.volatility_level_history(bars, lookback=LOOKBACK))


def multi_timeframe_snapshots(bars: DataFrame) -> DataFrame:
    return SN.per_bar_snapshots(multi_timeframe_history(bars, lookback=LOOKBACK))


def grid_level_signals(spark: SparkSession, base: str) -> DataFrame:
    """Ticks -> H1 bars -> daily point-in-time grid levels -> bracketed setups."""
    return level_signal_job(spark, base, "grid-level-signals", grid_snapshots)


def atr_level_signals(spark: SparkSession, base: str) -> DataFrame:
    """The grid-signal job on daily ATR-scaled levels; a next open equal to
    the focus sells."""
    return level_signal_job(spark, base, "atr-level-signals", atr_snapshots, on_equal="sell")


def volatility_level_signals(spark: SparkSession, base: str) -> DataFrame:
    """The grid-signal job on body-scaled strongest-first levels rebuilt after
    every bar; a next open equal to the focus sells."""
    return level_signal_job(spark, base, "volatility-level-signals", volatility_snapshots, on_equal="sell")


def multi_timeframe_level_signals(spark: SparkSession, base: str) -> DataFrame:
    """The grid-signal job on levels that hourly and 4-hour swings share, rebuilt after every
    bar; a next open equal to the focus sells."""
    return level_signal_job(spark, base, "multi-timeframe-level-signals", multi_timeframe_snapshots, on_equal="sell")


def daily_range_levels(spark: SparkSession, base: str) -> DataFrame:
    """Swing clusters sized by the previous day's range, locked, five nearest per side."""
    return SN.daily_range_levels(bars_with_tick(spark, base), lookback=LOOKBACK)


def daily_range_level_signals(spark: SparkSession, base: str) -> DataFrame:
    """The grid-signal job on daily-range levels rebuilt each midnight; a next
    open equal to the focus sells."""
    return level_signal_job(spark, base, "daily-range-level-signals",
                            lambda bars: SN.daily_range_level_history(bars, lookback=LOOKBACK),
                            on_equal="sell")


def average_true_range(spark: SparkSession, base: str) -> DataFrame:
    """Ten-bar simple average true range per H1 bar."""
    return B.average_true_range(h1_bars(spark, base)).select("symbol", "ts", "tr", "atr")


def mean_body(spark: SparkSession, base: str) -> DataFrame:
    """Twenty-bar trailing mean candle body per H1 bar."""
    return B.mean_body(h1_bars(spark, base)).select("symbol", "ts", "body")


def mean_range(spark: SparkSession, base: str) -> DataFrame:
    """Mean high-low range over up to 100 trailing H1 bars."""
    return B.mean_range(h1_bars(spark, base)).select("symbol", "ts", "range100")


def previous_day_range(spark: SparkSession, base: str) -> DataFrame:
    """Range of the symbol's previous UTC day with bars, per H1 bar."""
    return B.previous_day_range(h1_bars(spark, base)).select("symbol", "ts", "prev_day", "prev_range")


def attach_timeframe(spark: SparkSession, base: str, timeframe: str = "4 hours") -> DataFrame:
    """Each H1 bar with the last closed higher-timeframe bar of its symbol."""
    h1 = h1_bars(spark, base)
    higher = B.resample_bars(h1, timeframe)
    return B.attach_timeframe(h1.select("symbol", "ts"), higher).select(
        "symbol", "ts", "higher_ts", "higher_high", "higher_low", "higher_close")


def manual_levels(spark: SparkSession, base: str) -> DataFrame:
    from pricestruct.operators.edits import clean_captured_levels
    from pricestruct.session import read_table as _rt
    return clean_captured_levels(_rt(spark, base, "level_edits"))


def merge_levels(spark: SparkSession, base: str) -> DataFrame:
    """Manual levels first, then grid levels not within 1000 ticks of a kept level."""
    from pricestruct.operators.edits import merge_levels as merge
    tol = specs(spark, base).select("symbol", (F.lit(1000.0) * F.col("tick_size")).alias("tol"))
    return merge(manual_levels(spark, base), grid_levels(spark, base), tol)


def bars_with_tick(spark: SparkSession, base: str) -> DataFrame:
    return h1_bars(spark, base).join(specs(spark, base).select("symbol", "tick_size"), "symbol", "left")


def atr_levels(spark: SparkSession, base: str) -> DataFrame:
    """ATR-scaled grid levels, five nearest on each side of the last close."""
    from pricestruct.operators.detectors import atr_levels as detect
    return detect(bars_with_tick(spark, base), lookback=LOOKBACK)


def volatility_levels(spark: SparkSession, base: str) -> DataFrame:
    """Body-scaled swing buckets, strongest first, spaced by two bodies."""
    from pricestruct.operators.detectors import volatility_levels as detect
    return detect(bars_with_tick(spark, base), lookback=LOOKBACK)


def ranked_touch_levels(spark: SparkSession, base: str) -> DataFrame:
    """Ten most-touched levels on each side of the last close, in both scan
    dialects (newest-first and oldest-first clustering)."""
    from pricestruct.operators.detectors import ranked_touch_levels as rank
    bars, manual = bars_with_tick(spark, base), manual_levels(spark, base)
    return (rank(bars, manual, lookback=LOOKBACK, scan="newest")
            .unionByName(rank(bars, manual, lookback=LOOKBACK, scan="oldest")))


def recent_touch_levels(spark: SparkSession, base: str) -> DataFrame:
    """Manual levels plus touch-counted leader clusters of recent highs and lows."""
    from pricestruct.operators.detectors import recent_touch_levels as detect
    return detect(bars_with_tick(spark, base), manual_levels(spark, base), lookback=LOOKBACK)
