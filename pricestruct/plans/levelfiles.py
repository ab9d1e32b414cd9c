"""Jobs over saved level files: parsing, sets in force, touches, signals and
the tick-level channel strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricestruct.operators import attach as AT
from pricestruct.operators import bars as B
from pricestruct.operators import signals as S
from pricestruct.operators import touches as TC
from pricestruct.plans.market import LOOKBACK, h1_bars, specs, ticks
from pricestruct.session import prepare, read_table
from pricestruct.sources import level_files as LF


def level_lists(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, "level_lists")


def packed_files(spark: SparkSession, base: str) -> DataFrame:
    return LF.packed_level_files(level_lists(spark, base))


def with_tick_size(spark: SparkSession, base: str, rows: DataFrame) -> DataFrame:
    return rows.join(specs(spark, base).select("symbol", "tick_size"), "symbol", "left")


def bars_with_tick(spark: SparkSession, base: str) -> DataFrame:
    return with_tick_size(spark, base, h1_bars(spark, base))


def ingest_level_lists(spark: SparkSession, base: str) -> DataFrame:
    """Kept prices of every level file, in file order."""
    return LF.parse_level_files(level_lists(spark, base))


def bars_in_force(spark: SparkSession, base: str, at: str = "ts", bars: DataFrame | None = None) -> DataFrame:
    """H1 bars with context, tick size and the file level set in force at ``at``.

    Jobs that have written their ``bars`` already pass them on, here and below."""
    bars = B.bar_context(S.with_next_open(with_tick_size(spark, base, h1_bars(spark, base) if bars is None else bars)))
    return AT.attach_levels(bars, packed_files(spark, base), at=at)


def attach_levels(spark: SparkSession, base: str) -> DataFrame:
    """Each H1 bar with the level file in force at its open."""
    bars = h1_bars(spark, base).select("symbol", "ts")
    return AT.attach_levels(bars, packed_files(spark, base)).select("symbol", "ts", "file_name", "levels")


def latest_file_levels(spark: SparkSession, base: str) -> DataFrame:
    files = level_lists(spark, base)
    latest = LF.latest_files(files).select("file_name")
    return LF.parse_level_files(files.join(latest, "file_name"))


def last_bars(spark: SparkSession, base: str, lookback: int = LOOKBACK) -> DataFrame:
    bars = h1_bars(spark, base)
    last = F.max("idx").over(Window.partitionBy("symbol"))
    return bars.withColumn("_last", last).where(F.col("idx") > F.col("_last") - lookback).drop("_last")


def count_touches(spark: SparkSession, base: str, lookback: int = LOOKBACK) -> DataFrame:
    """Touches of each level of each symbol's newest file over its last H1 bars."""
    lv = latest_file_levels(spark, base)
    out = TC.count_touches(lv, last_bars(spark, base, lookback))
    return out.select("symbol", "file_name", "ord", "price",
                      F.coalesce("touches", F.lit(0).cast("long")).alias("touches"))


def last_close(spark: SparkSession, base: str) -> DataFrame:
    return (h1_bars(spark, base).groupBy("symbol")
            .agg(F.max_by("close", "ts").alias("ref")))


def top_levels_per_side(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Ten most-touched newest-file levels above and at-or-below the last close."""
    t = count_touches(spark, base).join(last_close(spark, base), "symbol")
    return TC.top_levels_per_side(t, k).select("symbol", "side", "rank", "ord", "price", "touches")


def closest_levels_per_side(spark: SparkSession, base: str, k: int = 5,
                            max_distance: float | None = None) -> DataFrame:
    """Five nearest newest-file levels above and at-or-below the last close."""
    lv = latest_file_levels(spark, base).join(last_close(spark, base), "symbol")
    return TC.closest_levels_per_side(lv, k, max_distance).select("symbol", "new_ord", "price", "side")


def level_crossings(spark: SparkSession, base: str) -> DataFrame:
    """Every level each H1 close moved across, against the file in force."""
    return S.level_crossings(bars_in_force(spark, base))


def focused(spark: SparkSession, base: str, at: str = "ts", bars: DataFrame | None = None) -> DataFrame:
    b = bars_in_force(spark, base, at, bars)
    return S.focus_level(b, tol=0.5 * F.col("tick_size"))


def focus_level(spark: SparkSession, base: str) -> DataFrame:
    """The one level each H1 bar interacts with: first crossed, else nearest the wick."""
    return focused(spark, base).select("symbol", "ts", "focus", "focus_ord", "via")


def nearest_levels(spark: SparkSession, base: str, gap_ticks: float = 0.0) -> DataFrame:
    """Nearest file levels above and below each H1 close with width and mid."""
    b = bars_in_force(spark, base).where(F.col("levels").isNotNull())
    return S.nearest_levels(b, gap=gap_ticks * F.col("tick_size")).select(
        "symbol", "ts", "upper", "lower", "width", "mid")


def classified(spark: SparkSession, base: str) -> DataFrame:
    return S.classify_signals(focused(spark, base), ref="close")


def classify_signals(spark: SparkSession, base: str) -> DataFrame:
    """Buy/sell signals labelled reversal or continuation at the close."""
    return classified(spark, base).select("symbol", "ts", "focus", "via", "side", "kind", "ref_price")


def sandwiched(spark: SparkSession, base: str) -> DataFrame:
    return S.sandwich_filter(classified(spark, base), gap=0.5 * F.col("tick_size"))


def sandwich_filter(spark: SparkSession, base: str) -> DataFrame:
    """Signals with a level above and a level below the close."""
    return sandwiched(spark, base).select("symbol", "ts", "focus", "side", "kind", "ref_price")


def channel_width_filter(spark: SparkSession, base: str, pct: float = 12.5) -> DataFrame:
    """Signals whose level channel spans at least 12.5% of the previous day's range."""
    sig = classified(spark, base)
    pdr = B.previous_day_range(h1_bars(spark, base)).select("symbol", "ts", "prev_range")
    sig = sig.join(pdr, ["symbol", "ts"], "left")
    out = S.channel_width_filter(sig, tol=0.5 * F.col("tick_size"), pct=pct)
    return out.select("symbol", "ts", "side", "kind", "ref_price", "upper", "lower")


def bracket_targets(spark: SparkSession, base: str, ratio: float = 1.0) -> DataFrame:
    """Sandwiched close signals with a level target and a ratio stop."""
    out = S.bracket_targets(sandwiched(spark, base), gap=2 * F.col("tick_size"), ratio=ratio)
    return out.select("symbol", F.col("ts").alias("signal_ts"), "side", "kind", "entry", "target", "stop")


def next_open_setups(spark: SparkSession, base: str, strategy: str, reversal: bool,
                     bars: DataFrame | None = None) -> DataFrame:
    """Next-open setups of one strategy against the file in force at the bar's
    end, with the next bar's ts (``next_ts``) where the entry happens."""
    f = focused(spark, base, at="end_ts", bars=bars)
    sig = S.classify_signals(f, ref="next_open", on_equal="sell")
    red, green = F.col("colour") == "red", F.col("colour") == "green"
    if reversal:
        keep = ((F.col("side") == 1) & red) | ((F.col("side") == -1) & green)
    else:
        keep = ((F.col("side") == 1) & ~red) | ((F.col("side") == -1) & ~green)
    sig = S.sandwich_filter(sig.where(keep), gap=0.5 * F.col("tick_size"))
    out = S.bracket_targets(sig, gap=2 * F.col("tick_size"), ratio=1.0)
    return out.select("symbol", F.lit(strategy).alias("strategy"), F.col("ts").alias("signal_ts"),
                      "side", F.lit("market").alias("entry_type"), "entry", "target", "stop", "next_ts")


def reversal_entries(spark: SparkSession, base: str) -> DataFrame:
    """Counter-trend setups: buys after red bars, sells after green, at the next open."""
    return next_open_setups(spark, base, "v3a", reversal=True).drop("next_ts")


def continuation_entries(spark: SparkSession, base: str) -> DataFrame:
    """Trend setups: buys unless red, sells unless green, at the next open."""
    return next_open_setups(spark, base, "v3b", reversal=False).drop("next_ts")


def midline_events(spark: SparkSession, base: str, market: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Tick events crossing their channel's midpoint after the last closed H1
    bar tested a channel edge (see :func:`pricestruct.operators.channels.midline_crossings`)."""
    from pricestruct.operators.channels import midline_crossings as mc
    tk, bars = market or (ticks(spark, base), h1_bars(spark, base))
    tk = with_tick_size(spark, base, tk.select("seq", "symbol", "ts", "price"))
    return mc(tk, bars, packed_files(spark, base))


def midline_crossings(spark: SparkSession, base: str) -> DataFrame:
    """Tick-level channel midline crossings."""
    return midline_events(spark, base).select("symbol", "seq", "ts", "price", "prev_price", "upper",
                                              "lower", "mid", "direction")


def breakout_setups(spark: SparkSession, base: str, ratio: float = 1.0) -> DataFrame:
    """Buy-stop above and sell-stop below the channel for every midline event."""
    from pricestruct.operators.channels import breakout_setups as bs
    return bs(midline_events(spark, base), ratio)


def fade_setups(spark: SparkSession, base: str, ratio: float = 1.0) -> DataFrame:
    """Buy-limit at the channel floor and sell-limit at its ceiling per midline event."""
    from pricestruct.operators.channels import fade_setups as fs
    return fs(midline_events(spark, base), ratio)
