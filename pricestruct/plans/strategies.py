"""End-to-end strategy jobs built from the level, signal and outcome operators.

* ``file_level_signals``: saved level files merged with the manual levels in
  force, bar-close signals gated by channel width and bracketed, each
  annotated with how often its level was traded through recently.
* ``rotation_orchestrator``: the four channel strategies from saved level
  files, their fills and outcomes, one open trade per (symbol, strategy),
  and the strategy rotation that decides which of them is live.

Intermediate tables are written under the session's checkpoint folder, so a
lost executor recomputes from the last written stage, not from raw ticks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricestruct.functions.folds import prices_apart
from pricestruct.functions.shipping import ship_module
from pricestruct.operators import attach as AT
from pricestruct.operators import bars as B
from pricestruct.operators import channels as C
from pricestruct.operators import outcomes as O
from pricestruct.operators import rotation as R
from pricestruct.operators import signals as S
from pricestruct.operators.edits import apply_level_edits
from pricestruct.plans import levelfiles as LFJ
from pricestruct.plans.market import h1_bars, ticks
from pricestruct.session import fresh_run_dir, read_table, stage_table

# file levels closer than this to a manual level or an earlier file level are repeats
FILE_LEVEL_EPSILON = 0.0001
TOUCH_LOOKBACK = 3000


def manual_set_in_force(rows: DataFrame, versions: DataFrame, at: str = "ts") -> DataFrame:
    """Adds ``manual_seq``: the edit_seq of the symbol's manual level version
    with the greatest valid_from <= ``at`` (ties by greatest edit_seq); null
    before the first edit.  ``rows`` are bars, bounded per symbol."""
    v = versions.select("symbol", F.col("valid_from").alias("t"), F.lit(0).alias("prio"),
                        F.col("edit_seq").alias("seq"), F.lit(None).cast("timestamp").alias("row_t"))
    r = rows.select("symbol", F.col(at).alias("t"), F.lit(1).alias("prio"),
                    F.lit(None).cast("long").alias("seq"), F.col(at).alias("row_t")).distinct()
    w = (Window.partitionBy("symbol").orderBy("t", "prio", "seq")
         .rowsBetween(Window.unboundedPreceding, 0))
    carried = (v.unionByName(r)
               .withColumn("manual_seq", F.last("seq", ignorenulls=True).over(w))
               .where(F.col("prio") == 1)
               .select("symbol", F.col("row_t").alias(at), "manual_seq"))
    return rows.join(carried, ["symbol", at], "left")


def manual_sets(versions: DataFrame) -> DataFrame:
    """The manual levels of each version, to be joined on (symbol, manual_seq).

    Every version repeats the levels before it, so together they are far larger than the change
    log that Spark judges them by: they are merged in, not sent whole through the driver.
    """
    return versions.select("symbol", F.col("edit_seq").alias("manual_seq"), F.col("levels").alias("manual")).hint("merge")


def merged_level_sets(combos: DataFrame, files: DataFrame, versions: DataFrame) -> DataFrame:
    """The merged level set of each distinct (symbol, file_name, manual_seq).

    Manual levels come first, ascending; file levels follow in file order
    unless within ``FILE_LEVEL_EPSILON`` of a manual level or of a file level
    kept before them.  Merging per combination, not per bar, keeps the fold
    to the few times either source changed.
    Rows: symbol, file_name, manual_seq, levels array<struct<ord, price>>.
    """
    m = manual_sets(versions)
    f = files.select("file_name", F.transform("levels", lambda x: x["price"]).alias("saved"))
    none = F.array().cast("array<double>")
    j = (combos.join(m, ["symbol", "manual_seq"], "left").join(f, "file_name", "left")
         .withColumn("manual", F.coalesce("manual", none)).withColumn("saved", F.coalesce("saved", none)))
    ship_module(__name__)
    far = F.arrow_udf(lambda manual, saved: prices_apart(manual, saved, FILE_LEVEL_EPSILON), "array<double>")
    return j.select("symbol", "file_name", "manual_seq", F.transform(
        F.concat("manual", far("manual", "saved")),
        lambda p, i: F.struct((i + 1).cast("int").alias("ord"), p.alias("price"))).alias("levels"))


def recent_touches(signals: DataFrame, bars: DataFrame, lookback: int = TOUCH_LOOKBACK) -> DataFrame:
    """Adds ``touches``: bars among the signal bar and its ``lookback - 1``
    predecessors with low <= focus <= high.

    Signals meet bars in blocks of ``lookback`` bars of a symbol, so each is counted
    in two blocks at most.
    """
    ship_module(__name__)
    block = lambda idx: F.floor(idx / lookback)
    sig = (signals.select("symbol", F.col("idx").alias("sig_idx"), "focus")
           .withColumn("block", F.explode(F.sequence(
               block(F.greatest(F.col("sig_idx") - (lookback - 1), F.lit(0))), block(F.col("sig_idx"))))))
    b = bars.select("symbol", "idx", "high", "low").withColumn("block", block(F.col("idx")))
    # both sides may come from the same bars; fresh aliases keep their columns apart
    sig, b = (df.select(*[F.col(c).alias(c) for c in df.columns]) for df in (sig, b))
    counts = (sig.groupBy("symbol", "block").cogroup(b.groupBy("symbol", "block"))
              .applyInPandas(lambda s, own: touches_in_block(s, own, lookback), "symbol string, idx long, touches long")
              .groupBy("symbol", "idx").agg(F.sum("touches").alias("touches")))
    return (signals.join(counts, ["symbol", "idx"], "left")
            .withColumn("touches", F.coalesce("touches", F.lit(0).cast("long"))))


def touches_in_block(signals: pd.DataFrame, bars: pd.DataFrame, lookback: int) -> pd.DataFrame:
    """How many of the block's bars each signal counts."""
    bars = bars.sort_values("idx")
    idx, low, high = (bars[c].to_numpy() for c in ("idx", "low", "high"))
    last = signals["sig_idx"].to_numpy()
    begin, end = np.searchsorted(idx, last - lookback, "right"), np.searchsorted(idx, last, "right")
    touches = [np.count_nonzero((low[b:e] <= focus) & (focus <= high[b:e]))
               for b, e, focus in zip(begin, end, signals["focus"].to_numpy())]
    return pd.DataFrame({"symbol": signals["symbol"], "idx": last, "touches": np.array(touches, np.int64)})


def file_level_signals(spark: SparkSession, base: str, pct: float = 12.5, ratio: float = 1.0,
                       bars: DataFrame | None = None) -> DataFrame:
    """Bar-close signals against saved level files merged with manual levels.

    Each H1 bar takes the level file and the manual level version in force at
    its open; the two merge into one set.  The focus level, a buy or sell at
    the close (an equal close gives none), the channel-width gate (at least
    ``pct``% of the previous day's range) and a level target two ticks beyond
    with a mirrored stop follow.  Each setup carries how many of the last
    3000 bars traded through its focus level.  Jobs that have written their
    H1 ``bars`` already pass them on.
    Rows: symbol, signal_ts, side, kind, focus, touches, entry, target, stop.
    """
    run = fresh_run_dir(spark, "file-level-signals")
    bars = LFJ.with_tick_size(spark, base, h1_bars(spark, base) if bars is None else bars)
    bars = stage_table(bars, f"{run}/h1_bars", ["symbol"])
    files = LFJ.packed_files(spark, base)
    versions = apply_level_edits(read_table(spark, base, "level_edits"))
    ctx = B.bar_context(bars)
    ctx = AT.file_in_force(ctx, files.select("symbol", "saved_ts", "file_name"), at="ts")
    ctx = manual_set_in_force(ctx, versions, at="ts")
    # keys of the set in force, non-null so that bars with one source still match
    ctx = (ctx.withColumn("file_name", F.coalesce("file_name", F.lit("")))
           .withColumn("manual_seq", F.coalesce("manual_seq", F.lit(-1).cast("long"))))
    combos = ctx.select("symbol", "file_name", "manual_seq").distinct()
    merged = merged_level_sets(combos, files, versions)
    with_levels = ctx.join(merged, ["symbol", "file_name", "manual_seq"], "inner")
    tick = F.col("tick_size")
    focused = S.focus_level(with_levels, tol=0.5 * tick)
    sig = S.classify_signals(focused, ref="close")
    pdr = B.previous_day_range(bars).select("symbol", "ts", "prev_range")
    sig = S.channel_width_filter(sig.join(pdr, ["symbol", "ts"], "left"), tol=0.5 * tick, pct=pct)
    setups = S.bracket_targets(sig, gap=2 * tick, ratio=ratio)
    # written, since touches are counted for them and then joined to them
    setups = stage_table(setups.select("symbol", "idx", F.col("ts").alias("signal_ts"), "side", "kind", "focus", "entry",
                                       "target", "stop"), f"{run}/untouched")
    out = recent_touches(setups, bars).select("symbol", "signal_ts", "side", "kind", "focus", "touches", "entry", "target",
                                              "stop")
    return stage_table(out, f"{run}/setups", ["symbol"])


TRADE_COLUMNS = ["symbol", "strategy", "setup_id", "entry_type", "side", "signal_ts", "start_ts",
                 "entry", "target", "stop", "reason", "exit_ts", "exit_price", "pnl", "won", "ambiguous"]


def _market_trades(spark: SparkSession, base: str, bars: DataFrame, tk: DataFrame) -> DataFrame:
    """Reversal and continuation setups entered at the next bar's first tick."""
    setups = (LFJ.next_open_setups(spark, base, "v3a", reversal=True, bars=bars)
              .unionByName(LFJ.next_open_setups(spark, base, "v3b", reversal=False, bars=bars)))
    nb = bars.select("symbol", F.col("ts").alias("next_ts"), "first_tick")
    s = (setups.join(nb, ["symbol", "next_ts"], "inner")
         .withColumn("setup_id", F.concat_ws("|", "strategy", "symbol", F.col("signal_ts").cast("string")))
         .withColumn("start_ts", F.col("first_tick.ts"))
         .withColumn("start_seq", F.col("first_tick.seq")))
    return O.label_outcomes(s, tk, bars, deadline_from="next_ts").select(*TRADE_COLUMNS)


def _pending_trades(spark: SparkSession, base: str, bars: DataFrame, tk: DataFrame, run: str) -> DataFrame:
    """Breakout stop and fade limit legs, filled within 24 hours, then labelled from the fill."""
    events = stage_table(LFJ.midline_events(spark, base, (tk, bars)), f"{run}/midline_events")
    legs = C.breakout_setups(events).unionByName(C.fade_setups(events))
    legs = legs.withColumn("setup_id", F.concat_ws("|", "strategy", "symbol", F.col("seq").cast("string"),
                                                   "entry_type"))
    filled = (O.first_touch(legs, tk, bars).where(F.col("status") == "filled")
              .withColumn("start_ts", F.col("fill_ts")).withColumn("start_seq", F.col("fill_seq")))
    return O.label_outcomes(stage_table(filled, f"{run}/fills"), tk, bars).select(*TRADE_COLUMNS)


def rotation_orchestrator(spark: SparkSession, base: str, max_open: int = 1) -> DataFrame:
    """All four channel strategies traded together, with rotation.

    Market setups (reversal v3a, continuation v3b) enter at the next bar's
    open; pending setups (breakout stops v3c, fade limits v3d) enter when
    first reached within 24 hours.  Every trade is labelled target, stop,
    timeout or open.  Per (symbol, strategy) at most ``max_open`` resolved
    trades are open at once, counted from entry.  The rotation then replays
    the kept trades; each trade gets the strategy live at its entry and
    ``taken`` when that is its own strategy.
    Rows: the trade columns plus active_mode, active_strategy, taken.
    """
    run = fresh_run_dir(spark, "rotation-orchestrator")
    tk = stage_table(ticks(spark, base).select("symbol", "ts", "seq", "price"), f"{run}/ticks", ["symbol"])
    bars = stage_table(B.ticks_to_bars(tk, "1 hour"), f"{run}/h1_bars", ["symbol"])
    trades = _market_trades(spark, base, bars, tk).unionByName(_pending_trades(spark, base, bars, tk, run))
    trades = stage_table(trades, f"{run}/outcomes", ["symbol"])
    resolved = trades.where(F.col("reason") != "open")
    by_entry = resolved.withColumnRenamed("signal_ts", "setup_ts").withColumn("signal_ts", F.col("start_ts"))
    kept = O.limit_overlap(by_entry, max_open).drop("signal_ts").withColumnRenamed("setup_ts", "signal_ts")
    kept = stage_table(kept, f"{run}/kept", ["symbol"])
    timeline = R.rotation_timeline(kept)
    return _state_at_entry(kept, timeline)


def _state_at_entry(trades: DataFrame, timeline: DataFrame) -> DataFrame:
    """As-of join of the rotation timeline onto trades at their entry: a
    change at exactly the entry time is already in force."""
    ch = timeline.select("symbol", F.col("ts").alias("t"), F.lit(0).alias("prio"),
                         F.struct("mode", "strategy").alias("st"), F.lit(None).cast("string").alias("sid"))
    tr = trades.select("symbol", F.col("start_ts").alias("t"), F.lit(1).alias("prio"),
                       F.lit(None).cast("struct<mode:string,strategy:string>").alias("st"),
                       F.col("setup_id").alias("sid"))
    w = Window.partitionBy("symbol").orderBy("t", "prio").rowsBetween(Window.unboundedPreceding, 0)
    state = (ch.unionByName(tr).withColumn("cur", F.last("st", ignorenulls=True).over(w))
             .where(F.col("prio") == 1)
             .select(F.col("sid").alias("setup_id"),
                     F.coalesce(F.col("cur.mode"), F.lit("watching")).alias("active_mode"),
                     F.col("cur.strategy").alias("active_strategy")))
    return (trades.join(state, "setup_id", "left")
            .withColumn("taken", F.coalesce((F.col("active_mode") == "active")
                                            & (F.col("active_strategy") == F.col("strategy")), F.lit(False))))


def indicator_signals(spark: SparkSession, base: str, lookback: int = 5000,
                      tolerance_ticks: float = 1000.0) -> DataFrame:
    """Chart-indicator labels at every H1 close.

    Each bar is judged against levels from earlier bars only: the
    touch-counted recent levels of the ``lookback`` bars before it, after the
    manual levels as they stood at its open.  Then the focus level (0.5 tick
    tolerance) and a buy or sell at the close; an equal close gives no row.
    Rows: symbol, ts, focus, via, side, kind.
    """
    from pricestruct.operators import snapshots as SN
    from pricestruct.operators.levels import pack_levels
    run = fresh_run_dir(spark, "indicator-signals")
    bars = stage_table(LFJ.bars_with_tick(spark, base), f"{run}/h1_bars", ["symbol"])
    versions = apply_level_edits(read_table(spark, base, "level_edits"))
    ctx = manual_set_in_force(bars.select("symbol", "ts", "idx", "tick_size"), versions, at="ts")
    manual = manual_sets(versions)
    snaps = (ctx.join(manual, ["symbol", "manual_seq"], "left")
             .select("symbol", (F.col("idx") - 1).alias("e"),
                     (F.lit(tolerance_ticks) * F.col("tick_size")).alias("tol"),
                     F.coalesce("manual", F.array().cast("array<double>")).alias("manual")))
    levels = stage_table(SN.recent_touch_history(bars, snaps, lookback), f"{run}/level_snapshots", ["symbol"])
    packed = pack_levels(levels, ["symbol", "e"]).select("symbol", (F.col("e") + 1).alias("idx"), "levels")
    judged = B.bar_context(bars).join(packed, ["symbol", "idx"], "inner")
    focused = S.focus_level(judged, tol=0.5 * F.col("tick_size"))
    sig = S.classify_signals(focused, ref="close")
    return sig.select("symbol", "ts", "focus", "via", "side", "kind")


def touch_strategy_signals(spark: SparkSession, base: str, lookback: int = 5000,
                           tolerance_ticks: float = 1000.0, k: int = 10, max_open: int = 1) -> DataFrame:
    """Bar-close strategy on ranked touch levels, one open trade at a time.

    Before each H1 bar, levels come from earlier bars only: the manual levels
    in force at its open and the touch-counted founders of the last
    ``lookback`` bars (newest first), ranked to the ``k`` most touched above
    and at or below the previous close.  The bar's focus level, a buy or sell
    at its close, the sandwich check (0.5 tick) and a level target two ticks
    beyond with a mirrored stop make the setup; it is entered at the close,
    labelled from the ticks after it, and kept only while fewer than
    ``max_open`` kept trades of the symbol are still open.
    Rows: symbol, signal_ts, side, kind, focus, entry, target, stop, reason,
    exit_ts, exit_price, pnl, won, ambiguous.
    """
    from pricestruct.operators import snapshots as SN
    from pricestruct.operators.levels import pack_levels
    run = fresh_run_dir(spark, "touch-strategy-signals")
    bars = stage_table(LFJ.bars_with_tick(spark, base), f"{run}/h1_bars", ["symbol"])
    versions = apply_level_edits(read_table(spark, base, "level_edits"))
    ctx = manual_set_in_force(bars.select("symbol", "ts", "idx", "tick_size"), versions, at="ts")
    manual = manual_sets(versions)
    snaps = (ctx.join(manual, ["symbol", "manual_seq"], "left")
             .select("symbol", (F.col("idx") - 1).alias("e"),
                     (F.lit(tolerance_ticks) * F.col("tick_size")).alias("tol"),
                     F.coalesce("manual", F.array().cast("array<double>")).alias("manual")))
    levels = stage_table(SN.recent_touch_history(bars, snaps, lookback, rank_k=k),
                         f"{run}/level_snapshots", ["symbol"])
    packed = pack_levels(levels, ["symbol", "e"]).select("symbol", (F.col("e") + 1).alias("idx"), "levels")
    judged = B.bar_context(bars).join(packed, ["symbol", "idx"], "inner")
    tick = F.col("tick_size")
    sig = S.classify_signals(S.focus_level(judged, tol=0.5 * tick), ref="close")
    sig = S.sandwich_filter(sig, gap=0.5 * tick)
    setups = (S.bracket_targets(sig, gap=2 * tick, ratio=1.0)
              .withColumn("setup_id", F.concat_ws("|", "symbol", F.col("ts").cast("string")))
              .withColumn("signal_ts", F.col("ts"))
              .withColumn("start_ts", F.col("last_ts"))
              .withColumn("start_seq", F.lit(O.MAX_SEQ).cast("long")))
    setups = stage_table(setups.select("setup_id", "symbol", "signal_ts", "side", "kind", "focus", "entry",
                                       "target", "stop", "start_ts", "start_seq"), f"{run}/setups", ["symbol"])
    tk = ticks(spark, base).select("symbol", "ts", "seq", "price")
    labelled = O.label_outcomes(setups, tk, h1_bars(spark, base))
    resolved = stage_table(labelled.where(F.col("reason") != "open"), f"{run}/outcomes")
    kept = O.limit_overlap(resolved, max_open, keys=("symbol",))
    return kept.select("symbol", "signal_ts", "side", "kind", "focus", "entry", "target", "stop", "reason",
                       "exit_ts", "exit_price", "pnl", "won", "ambiguous")
