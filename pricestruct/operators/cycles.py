"""Fixed bull/bear calendar cycles on daily bars.

Days since an anchor, modulo the cycle period, give the phase: the first
``bear_days`` of each cycle are bear, the rest bull.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricestruct.functions.shipping import ship_module

ANCHOR = "2010-02-14"
BEAR_DAYS = 376
BULL_DAYS = 1050


def cycle_phase(daily: DataFrame, anchor: str = ANCHOR, bear_days: int = BEAR_DAYS,
                bull_days: int = BULL_DAYS, inverse: bool = False) -> DataFrame:
    """Adds pos, phase and days_to_flip; dates before the anchor get nulls."""
    period = bear_days + bull_days
    days = F.datediff(F.col("day"), F.to_date(F.lit(anchor)))
    pos = F.when(days >= 0, F.pmod(days, F.lit(period)))
    bull, bear = ("bear", "bull") if inverse else ("bull", "bear")
    return (daily.withColumn("pos", pos.cast("int"))
            .withColumn("phase", F.when(F.col("pos") >= bear_days, bull).when(F.col("pos").isNotNull(), bear))
            .withColumn("days_to_flip", F.when(F.col("pos") >= bear_days, period - F.col("pos"))
                        .when(F.col("pos").isNotNull(), bear_days - F.col("pos")).cast("int")))


def cycle_flips(phased: DataFrame, include_first: bool = True) -> DataFrame:
    """Rows whose phase differs from the previous dated row's: long into bull, short into bear."""
    p = phased.where(F.col("phase").isNotNull())
    w = Window.partitionBy("symbol").orderBy("day")
    prev = F.lag("phase").over(w)
    flip = (prev != F.col("phase")) | (prev.isNull() if include_first else F.lit(False))
    return (p.withColumn("_flip", flip).where("_flip")
            .withColumn("action", F.when(F.col("phase") == "bull", "long").otherwise("short"))
            .drop("_flip"))


LEG_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("leg_no", T.IntegerType()),
    T.StructField("side", T.StringType()), T.StructField("start_day", T.DateType()),
    T.StructField("start_price", T.DoubleType()), T.StructField("end_day", T.DateType()),
    T.StructField("end_reason", T.StringType()),
])


def legs_of(pdf: pd.DataFrame, stop_pct: float = 50.0) -> pd.DataFrame:
    """Leg segmentation of one symbol's daily rows (day, close, phase)."""
    pdf = pdf.sort_values("day")
    sym = pdf["symbol"].iloc[0]
    legs, cur = [], None
    prev_phase = None
    down, up = 1 - stop_pct / 100.0, 1 + stop_pct / 100.0
    for day, close, phase in zip(pdf["day"], pdf["close"], pdf["phase"]):
        side = "long" if phase == "bull" else "short"
        if cur is None:
            cur = [side, day, close]
        elif phase != prev_phase and side != cur[0]:
            legs.append((*cur, day, "flip"))
            cur = [side, day, close]
        elif phase == prev_phase:
            stopped = (cur[0] == "long" and close <= down * cur[2]) or \
                      (cur[0] == "short" and close >= up * cur[2])
            if stopped:
                legs.append((*cur, day, "stop"))
                cur = ["short" if cur[0] == "long" else "long", day, close]
        prev_phase = phase
    if cur is not None:
        legs.append((*cur, None, None))
    return pd.DataFrame([(sym, i + 1, s, d0, p0, d1, r) for i, (s, d0, p0, d1, r) in enumerate(legs)],
                        columns=[f.name for f in LEG_SCHEMA.fields])


def cycle_legs(phased: DataFrame, stop_pct: float = 50.0) -> DataFrame:
    """Long and short legs per symbol from flips and a ``stop_pct`` adverse move.

    One grouped task per symbol over its daily rows (a few hundred per year).
    """
    ship_module(__name__)
    rows = phased.where(F.col("phase").isNotNull()).select("symbol", "day", "close", "phase")
    return rows.groupBy("symbol").applyInPandas(lambda p: legs_of(p, stop_pct), LEG_SCHEMA)


def cycle_calendar(phased: DataFrame, anchor: str = ANCHOR, bear_days: int = BEAR_DAYS,
                   bull_days: int = BULL_DAYS, ahead_days: int = 730) -> DataFrame:
    """Bear and bull intervals per symbol from the cycle holding its first
    dated bar to the interval holding its last bar's date + ``ahead_days``."""
    period = bear_days + bull_days
    a = F.to_date(F.lit(anchor))
    b = (phased.where(F.col("phase").isNotNull()).groupBy("symbol")
         .agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
         .withColumn("horizon", F.date_add("d1", ahead_days))
         .withColumn("k0", F.floor(F.datediff("d0", a) / period).cast("int"))
         .withColumn("k1", F.floor(F.datediff("horizon", a) / period).cast("int")))
    k = b.select("symbol", "horizon", F.explode(F.sequence("k0", "k1")).alias("k"))
    start = F.date_add(a, (F.col("k") * period).cast("int"))
    iv = k.select("symbol", "horizon", F.inline(F.array(
        F.struct(F.lit("bear").alias("phase"), start.alias("start_day"),
                 F.date_add(start, bear_days).alias("end_day")),
        F.struct(F.lit("bull").alias("phase"), F.date_add(start, bear_days).alias("start_day"),
                 F.date_add(start, period).alias("end_day")))))
    return iv.where(F.col("start_day") <= F.col("horizon")).select("symbol", "phase", "start_day", "end_day")


def cycle_trades(legs: DataFrame, daily: DataFrame, instruments: DataFrame, capital: float = 10000.0,
                 pct: float = 50.0) -> DataFrame:
    """Trade the cycle legs at the next day's open, sized from running equity.

    A leg that opens on the symbol's first dated bar is not traded (no signal
    on the first bar).  Each other leg enters at the open of the bar after its
    start day and exits at the open of the bar after its end day; a leg with
    no such bar stays open.  Lots are ``pct``% of the equity before the trade
    over price times contract size (a non-positive size counts as 1), rounded
    to the lot step and clamped to the lot limits; closed trades add
    ``side * lots * contract_size * (exit - entry)`` to the equity.  Equity
    compounds in leg order, so the sizing is a fold over each symbol's legs,
    a few per cycle of several years.
    Rows: symbol, leg_no, side, entry_day, entry_price, exit_day, exit_price,
    exit_reason, equity_before, lots, pnl, equity_after.
    """
    w = Window.partitionBy("symbol").orderBy("day")
    nxt = daily.select("symbol", "day", F.lead("day").over(w).alias("next_day"),
                       F.lead("open").over(w).alias("next_open"))
    first = legs.groupBy("symbol").agg(F.min("start_day").alias("first_day"))
    t = (legs.join(first, "symbol").where(F.col("start_day") > F.col("first_day"))
         .join(nxt.select("symbol", F.col("day").alias("start_day"), F.col("next_day").alias("entry_day"),
                          F.col("next_open").alias("entry_price")), ["symbol", "start_day"], "left")
         .join(nxt.select("symbol", F.col("day").alias("end_day"), F.col("next_day").alias("exit_day"),
                          F.col("next_open").alias("exit_price")), ["symbol", "end_day"], "left")
         .where(F.col("entry_day").isNotNull()))
    spec = instruments.select("symbol", F.when(F.col("contract_size").isNull() | (F.col("contract_size") <= 0), 1.0)
                              .otherwise(F.col("contract_size")).alias("cs"), "lot_step", "lot_min", "lot_max")
    packed = (t.groupBy("symbol")
              .agg(F.array_sort(F.collect_list(F.struct(
                  "leg_no", "side", "entry_day", "entry_price", "exit_day", "exit_price",
                  F.col("end_reason").alias("exit_reason")))).alias("trades"))
              .join(spec, "symbol", "left"))
    out_type = ("array<struct<leg_no:int,side:string,entry_day:date,entry_price:double,exit_day:date,"
                "exit_price:double,exit_reason:string,equity_before:double,lots:double,pnl:double,"
                "equity_after:double>>")
    start = F.struct(F.lit(float(capital)).alias("eq"), F.array().cast(out_type).alias("rows"))

    def step(acc, x):
        eq = acc["eq"]
        raw = eq * (pct / 100.0) / (x["entry_price"] * F.col("cs"))
        stepped = F.round(raw / F.col("lot_step")) * F.col("lot_step")
        lots = F.greatest(stepped, F.col("lot_min"))
        lots = F.when(F.col("lot_max").isNull(), lots).otherwise(F.least(lots, F.col("lot_max")))
        sign = F.when(x["side"] == "long", 1.0).otherwise(-1.0)
        pnl = F.when(x["exit_price"].isNotNull(), sign * lots * F.col("cs") * (x["exit_price"] - x["entry_price"]))
        after = eq + F.coalesce(pnl, F.lit(0.0))
        row = F.struct(x["leg_no"].alias("leg_no"), x["side"].alias("side"), x["entry_day"].alias("entry_day"),
                       x["entry_price"].alias("entry_price"), x["exit_day"].alias("exit_day"),
                       x["exit_price"].alias("exit_price"),
                       F.when(x["exit_price"].isNotNull(), x["exit_reason"]).alias("exit_reason"),
                       eq.alias("equity_before"), lots.cast("double").alias("lots"), pnl.alias("pnl"),
                       after.alias("equity_after"))
        return F.struct(after.alias("eq"), F.concat(acc["rows"], F.array(row)).alias("rows"))

    folded = packed.select("symbol", F.inline(F.aggregate("trades", start, step)["rows"]))
    return folded.select("symbol", "leg_no", "side", "entry_day", "entry_price", "exit_day", "exit_price",
                         "exit_reason", "equity_before", "lots", "pnl", "equity_after")
