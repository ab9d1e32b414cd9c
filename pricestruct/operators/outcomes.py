"""Outcome labelling of setups against the ticks that follow them.

Setups meet ticks in stretches of one week of one symbol.  There, a table of the highest and the
lowest price over 1, 2, 4, ... ticks leads every setup to its first hit in a few steps, so the
work grows with setups and ticks, not with their product.  A deadline may fall into a market
closure of any length; the first ticks of the symbol's weeks then give the one that follows it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricestruct.functions.shipping import ship_module
from pricestruct.operators.overlap import one_at_a_time

MAX_SEQ = 9223372036854775807
WEEK_US = 7 * 24 * 3600 * 1_000_000
FOUND = ("hit_us long, hit_seq long, hit_price double, after_us long, after_seq long, after_price double")


def _week(micros: str | Column) -> Column:
    return F.floor((F.col(micros) if isinstance(micros, str) else micros) / WEEK_US)


def first_reaching(prices: np.ndarray, begin: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each window, the first position from ``begin`` on with a price of at least its bound;
    ``len(prices)`` where there is none.  No price reaches a bound that is NaN."""
    highest = [np.append(prices, -np.inf)]       # over 1, 2, 4, ... prices from each position on
    while 1 << len(highest) <= len(prices):
        last, step = highest[-1], 1 << (len(highest) - 1)
        highest.append(np.maximum(last, np.append(last[step:], np.full(step, -np.inf))))
    at = begin.copy()
    for level in range(len(highest) - 1, -1, -1):
        at = np.where(highest[level][at] >= bounds, at, np.minimum(at + (1 << level), len(prices)))
    return at


def hits_in_week(key: str, windows: pa.Table, ticks: pa.Table) -> pa.Table:
    """First hit of each window among one week's ticks, and the first tick from its end on."""
    us, seq, price = (ticks[c].to_numpy() for c in ("us", "seq", "price"))
    order = np.lexsort((seq, us))
    us, seq, price = us[order], seq[order], price[order]
    n, m = len(us), windows.num_rows if len(us) else 0
    start, start_seq, until, upper, lower = (windows[c].to_numpy()[:m] for c in ("start_us", "start_seq", "end_us", "upper", "lower"))
    # windows begin behind all ticks up to their start
    is_window = np.repeat([False, True], [n, m])
    order = np.lexsort((is_window, np.append(seq, start_seq), np.append(us, start)))
    begin = np.empty(m, np.int64)
    begin[order[is_window[order]] - n] = np.cumsum(~is_window[order])[is_window[order]]
    end = np.searchsorted(us, until, "left")
    reach = np.where(np.isnan(price), np.inf, price)
    hit = np.minimum(first_reaching(reach, begin, upper), first_reaching(-reach, begin, -lower))
    columns = {key: windows[key].slice(0, m)}
    for name, at, missing in (("hit", hit, hit >= end), ("after", end, end >= n)):
        at = np.minimum(at, n - 1)
        columns |= {f"{name}_{c}": pa.array(v[at], mask=missing) for c, v in (("us", us), ("seq", seq), ("price", price))}
    return pa.table(columns)


def first_hits(windows: DataFrame, ticks: DataFrame, key: str = "setup_id") -> DataFrame:
    """First tick by (ts, seq) inside each window with a price of at least ``upper`` or at most ``lower``.

    ``windows``: key, symbol, w_start_ts, w_start_seq, w_end (exclusive), upper, lower; a null
    bound is never reached.  Returns key, ``first`` = struct(ts, seq, price), and ``after``, the
    first tick at or after the window's end if the same week has one.
    """
    ship_module(__name__)
    # a bound that is NaN is above all numbers, a null one becomes NaN later on
    bound = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(float("inf"))).alias(c)
    t = (ticks.where("symbol is not null and ts is not null")
         .select("symbol", F.unix_micros("ts").alias("us"), "seq", "price")
         .withColumn("week", _week("us")))
    w = (windows.where(F.col(key).isNotNull() & F.col("symbol").isNotNull())
         .select(key, "symbol", F.unix_micros(F.coalesce("w_start_ts", "w_end")).alias("start_us"),
                 F.coalesce("w_start_seq", F.lit(MAX_SEQ)).alias("start_seq"), F.unix_micros("w_end").alias("end_us"),
                 bound("upper"), bound("lower"))
         .withColumn("week", F.explode(F.sequence(_week("start_us"), _week("end_us")))))
    # both sides may come from the same ticks; fresh aliases keep their columns apart
    t, w = (df.select(*[F.col(c).alias(c) for c in df.columns]) for df in (t, w))
    schema = f"{key} {windows.schema[key].dataType.simpleString()}, {FOUND}"
    found = (w.groupBy("symbol", "week").cogroup(t.groupBy("symbol", "week"))
             .applyInArrow(lambda own, prices: hits_in_week(key, own, prices), schema))
    tick = lambda name: F.min(F.when(F.col(f"{name}_us").isNotNull(), F.struct(
        F.timestamp_micros(f"{name}_us").alias("ts"), F.col(f"{name}_seq").alias("seq"), F.col(f"{name}_price").alias("price"))))
    return found.groupBy(key).agg(tick("hit").alias("first"), tick("after").alias("after"))


def week_starts(bars: DataFrame) -> DataFrame:
    """The first tick of every week that a symbol has ticks in: symbol, ``weeks`` array<struct<ts, seq, price>>."""
    first = F.min(F.struct("first_tick.ts", "first_tick.seq", F.col("open").alias("price"))).alias("first")
    return (bars.where("ts is not null").groupBy("symbol", _week(F.unix_micros("ts")).alias("week")).agg(first)
            .groupBy("symbol").agg(F.collect_list("first").alias("weeks")))


def _barrier_hit(high: Column, low: Column) -> tuple[Column, Column]:
    """Whether prices from ``low`` to ``high`` reach the target, and the stop."""
    side = F.col("side")
    tgt = F.when(side == 1, high >= F.col("target")).otherwise(low <= F.col("target"))
    stp = F.when(side == 1, low <= F.col("stop")).otherwise(high >= F.col("stop"))
    return tgt, stp


def label_outcomes(setups: DataFrame, ticks: DataFrame, bars: DataFrame,
                   horizon_hours: int = 24, key: str = "setup_id",
                   deadline_from: str = "start_ts") -> DataFrame:
    """Label each setup 'target', 'stop', 'timeout' or 'open'.

    ``setups``: key, symbol, side, entry, target, stop, start_ts, start_seq
    (the clock starts strictly after this tick position).  Barriers are
    inclusive and checked on every tick, the deadline tick included; a tick
    reaching both is a 'stop' marked ambiguous.  Without a barrier, the first
    tick at or after ``deadline_from + horizon`` exits as 'timeout' at its price.
    """
    s = setups.withColumn("deadline", F.col(deadline_from) + F.expr(f"INTERVAL {int(horizon_hours)} HOURS"))
    up = F.col("side") == 1
    windows = s.select(key, "symbol", F.col("start_ts").alias("w_start_ts"), F.col("start_seq").alias("w_start_seq"),
                       F.col("deadline").alias("w_end"), F.when(up, F.col("target")).otherwise(F.col("stop")).alias("upper"),
                       F.when(up, F.col("stop")).otherwise(F.col("target")).alias("lower"))
    later = F.array_min(F.filter("weeks", lambda first: first["ts"] >= F.col("deadline")))
    out = (s.join(first_hits(windows, ticks, key), key, "left").join(week_starts(bars), "symbol", "left")
           .withColumn("deadline_tick", F.coalesce("after", later)).drop("after", "weeks"))
    decide = F.coalesce(F.col("first"), F.col("deadline_tick"))
    d_tgt, d_stp = _barrier_hit(decide["price"], decide["price"])
    is_barrier = decide.isNotNull() & (d_tgt | d_stp)
    reason = (F.when(is_barrier & d_stp, "stop").when(is_barrier, "target")
              .when(F.col("deadline_tick").isNotNull(), "timeout").otherwise("open"))
    out = (out.withColumn("reason", reason)
           .withColumn("ambiguous", F.coalesce(is_barrier & d_tgt & d_stp, F.lit(False)))
           .withColumn("exit_ts", F.when(F.col("reason") != "open", decide["ts"]))
           .withColumn("exit_price", F.when(F.col("reason") == "target", F.col("target"))
                       .when(F.col("reason") == "stop", F.col("stop"))
                       .when(F.col("reason") == "timeout", decide["price"]))
           .withColumn("pnl", F.col("side") * (F.col("exit_price") - F.col("entry")))
           .withColumn("won", F.when(F.col("reason") == "target", True)
                       .when(F.col("reason") == "stop", False)
                       .when(F.col("reason") == "timeout", F.col("pnl") > 0)))
    return out.drop("first", "deadline_tick", "deadline")


def first_touch(setups: DataFrame, ticks: DataFrame, bars: DataFrame, horizon_hours: int = 24,
                key: str = "setup_id") -> DataFrame:
    """When price first reached each pending entry within the horizon.

    buy_stop and sell_limit fill at the first tick with price >= entry,
    sell_stop and buy_limit at the first with price <= entry; both bounds of
    the window are strict.  Adds status, fill_ts, fill_seq.
    """
    up = F.col("entry_type").isin("buy_stop", "sell_limit")
    windows = setups.select(key, "symbol",
                            F.col("signal_ts").alias("w_start_ts"),
                            F.lit(MAX_SEQ).cast("long").alias("w_start_seq"),
                            (F.col("signal_ts") + F.expr(f"INTERVAL {int(horizon_hours)} HOURS")).alias("w_end"),
                            F.when(up, F.col("entry")).alias("upper"),
                            F.when(up, None).otherwise(F.col("entry")).alias("lower"))
    hits = first_hits(windows, ticks, key).drop("after")
    return (setups.join(hits, key, "left")
            .withColumn("status", F.when(F.col("first").isNotNull(), "filled").otherwise("expired"))
            .withColumn("fill_ts", F.col("first.ts"))
            .withColumn("fill_seq", F.col("first.seq"))
            .drop("first"))


def limit_overlap(trades: DataFrame, max_open: int = 1,
                  keys=("symbol", "strategy")) -> DataFrame:
    """Keep a trade when fewer than ``max_open`` kept trades are still open at
    its start (exit_ts > signal_ts), in (signal_ts, setup_id) order per key.

    Trades split into independent islands: a trade starting at or after every
    earlier exit begins a new island, since nothing before it can still be
    open.  The order-dependent fold then runs per island over a sorted array.
    With one open trade at most, islands may be as long as the history: then
    every trade points to the next, and ``trades``, read twice, should be written.
    """
    keys = list(keys)
    if max_open == 1:
        return one_at_a_time(trades, keys).select(*trades.columns)
    w = Window.partitionBy(*keys).orderBy("signal_ts", "setup_id")
    prev_max = F.max("exit_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    t = trades.withColumn("_new", F.when(prev_max.isNull() | (F.col("signal_ts") >= prev_max), 1).otherwise(0))
    t = t.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    packed = (t.groupBy(*keys, "_island")
              .agg(F.array_sort(F.collect_list(F.struct("signal_ts", "setup_id", "exit_ts"))).alias("tr")))
    empty = F.filter(F.col("tr"), lambda x: F.lit(False))
    kept = F.aggregate(
        F.col("tr"), empty,
        lambda acc, x: F.when(
            F.size(F.filter(acc, lambda k: k["exit_ts"] > x["signal_ts"])) < max_open,
            F.concat(acc, F.array(x))).otherwise(acc))
    ids = packed.select(F.explode(kept).alias("k")).select(F.col("k.setup_id").alias("setup_id"))
    return trades.join(ids, "setup_id", "inner")
