"""Bar/level interactions: crossings, focus level, buy/sell signals, filters
and level-based brackets.

Level sets travel with each row as ``array<struct<ord:int, price:double>>``
sorted by ``ord``, so every operator here is a per-row higher-order
expression: no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestruct.functions.exprs import array_prices, nearest_above, nearest_below
from pricestruct.operators.bars import by_symbol


def _crosses(prev_close: Column, close: Column):
    return lambda l: (((prev_close >= l["price"]) & (l["price"] > close))
                      | ((prev_close <= l["price"]) & (l["price"] < close)))


def level_crossings(rows: DataFrame, levels: str = "levels") -> DataFrame:
    """One row per (bar, level) the close moved across.

    Down when ``prev_close >= L > close``, up when ``prev_close <= L < close``:
    leaving a level counts, landing on it does not.
    """
    pc, c = F.col("prev_close"), F.col("close")
    crossed = F.filter(F.col(levels), _crosses(pc, c))
    return (rows.select("symbol", "ts", "prev_close", "close", F.explode(crossed).alias("l"))
            .select("symbol", "ts", F.col("l.ord").alias("ord"), F.col("l.price").alias("price"),
                    F.when(F.col("l.price") > F.col("close"), "down").otherwise("up").alias("direction")))


def focus_level(rows: DataFrame, tol: Column | float, levels: str = "levels",
                wick: str = "nearest") -> DataFrame:
    """Adds ``focus``, ``focus_ord`` and ``via`` ('cross' or 'wick').

    The crossed level with the lowest ord wins.  Otherwise, among levels the
    bar's range reaches within ``tol``, the one nearest the wick (low of a red
    bar, else high), ties by ord; ``wick='first'`` takes the lowest ord.
    Rows without a focus are dropped.
    """
    tol = F.lit(tol) if isinstance(tol, (int, float)) else tol
    pc, c, h, lo = F.col("prev_close"), F.col("close"), F.col("high"), F.col("low")
    crossed = F.get(F.filter(F.col(levels), _crosses(pc, c)), 0)
    wick_px = F.when(c < F.col("open"), lo).otherwise(h)
    near = F.filter(F.col(levels), lambda l: (h >= l["price"] - tol) & (lo <= l["price"] + tol))
    if wick == "first":
        touched = F.get(near, 0)
    else:
        touched = F.array_min(F.transform(near, lambda l: F.struct(
            F.abs(wick_px - l["price"]).alias("d"), l["ord"].alias("ord"), l["price"].alias("price"))))
    return (rows
            .withColumn("_c", crossed).withColumn("_t", touched)
            .withColumn("via", F.when(F.col("_c").isNotNull(), "cross")
                        .when(F.col("_t").isNotNull(), "wick"))
            .where(F.col("via").isNotNull())
            .withColumn("focus", F.coalesce(F.col("_c.price"), F.col("_t.price")))
            .withColumn("focus_ord", F.coalesce(F.col("_c.ord"), F.col("_t.ord")))
            .drop("_c", "_t"))


def with_next_open(bars: DataFrame) -> DataFrame:
    """Adds the open and ts of the symbol's next bar."""
    w = by_symbol()
    return (bars.withColumn("next_open", F.lead("open").over(w))
            .withColumn("next_ts", F.lead("ts").over(w)))


def classify_signals(focused: DataFrame, ref: str = "close", on_equal: str = "none") -> DataFrame:
    """Buy (+1) when the reference price is above the focus, sell (-1) below.

    ``ref='next_open'`` needs a ``next_open`` column (see :func:`with_next_open`);
    rows without it are dropped.  ``on_equal='sell'`` turns an equal price into a
    sell; otherwise it gives no row.  kind is 'R' for a buy on a red bar or a
    sell on a green bar, else 'C' (doji included).
    """
    rp = F.col("close") if ref == "close" else F.col("next_open")
    f = F.col("focus")
    side = F.when(rp > f, 1).when(rp < f, -1)
    if on_equal == "sell":
        side = side.when(rp == f, -1)
    c, o = F.col("close"), F.col("open")
    kind = F.when(((F.col("side") == 1) & (c < o)) | ((F.col("side") == -1) & (c > o)), "R").otherwise("C")
    return (focused.withColumn("ref_price", rp)
            .withColumn("side", side.cast("int"))
            .where(F.col("side").isNotNull())
            .withColumn("kind", kind))


def sandwich_filter(signals: DataFrame, gap: Column | float, levels: str = "levels") -> DataFrame:
    """Keep rows with some level above ``ref_price + gap`` and some below ``ref_price - gap``."""
    g = F.lit(gap) if isinstance(gap, (int, float)) else gap
    p = F.col("ref_price")
    prices = array_prices(levels)
    return signals.where(F.exists(prices, lambda x: x > p + g) & F.exists(prices, lambda x: x < p - g))


def bracket_targets(signals: DataFrame, gap: Column | float, ratio: float = 1.0,
                    levels: str = "levels") -> DataFrame:
    """Target = nearest level beyond ``gap`` in the trade's direction; stop mirrors it by ``ratio``.

    Adds entry, target, stop; rows without a target are dropped.
    """
    entry = F.col("ref_price")
    target = F.when(F.col("side") == 1, nearest_above(levels, entry, gap)).otherwise(
        nearest_below(levels, entry, gap))
    return (signals.withColumn("entry", entry)
            .withColumn("target", target)
            .where(F.col("target").isNotNull())
            .withColumn("stop", F.col("entry") - (F.col("target") - F.col("entry")) / F.lit(float(ratio))))


def nearest_levels(rows: DataFrame, gap: Column | float = 0.0, price: str = "close",
                   levels: str = "levels") -> DataFrame:
    """Adds upper/lower (nearest levels beyond ``gap``), width and mid."""
    u = nearest_above(levels, price, gap)
    lo = nearest_below(levels, price, gap)
    return (rows.withColumn("upper", u).withColumn("lower", lo)
            .withColumn("width", F.col("upper") - F.col("lower"))
            .withColumn("mid", (F.col("upper") + F.col("lower")) / 2))


def channel_width_filter(signals: DataFrame, tol: Column | float, pct: float = 12.5,
                         levels: str = "levels") -> DataFrame:
    """Keep rows whose level channel around ref_price is at least ``pct``% of
    the previous day's range (``prev_range``; null counts as 0)."""
    out = nearest_levels(signals, tol, price="ref_price", levels=levels)
    rng = F.coalesce(F.col("prev_range"), F.lit(0.0))
    return out.where(F.col("upper").isNotNull() & F.col("lower").isNotNull()
                     & ((F.col("upper") - F.col("lower")) >= F.lit(pct / 100.0) * rng))
