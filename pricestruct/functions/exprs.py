"""Small column-expression helpers (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def colour(open_: str | Column = "open", close: str | Column = "close") -> Column:
    """'red' if close < open, 'green' if close > open, else 'doji'."""
    o, c = col(open_), col(close)
    return F.when(c < o, "red").when(c > o, "green").otherwise("doji")


def round_half_away(x: str | Column, scale: int = 0) -> Column:
    """Round the binary double half away from zero at ``scale`` decimals.

    Spark's ``round`` rounds the shortest decimal string of a double, so
    2.036135 (stored just below the half) would go up; this rounds the value
    actually stored, like C ``round`` on ``x * 10^scale``.
    """
    v = col(x)
    f = float(10 ** scale)
    return F.signum(v) * F.floor(F.abs(v) * f + 0.5) / f


def hour_start(ts: str | Column) -> Column:
    return F.date_trunc("hour", col(ts))


def day_start(ts: str | Column) -> Column:
    return F.date_trunc("day", col(ts))


def one_day() -> Column:
    return F.expr("INTERVAL 1 DAY")


def ceil_day(ts: str | Column) -> Column:
    """The first UTC midnight at or after ``ts``."""
    t = col(ts)
    d = F.date_trunc("day", t)
    return F.when(d == t, d).otherwise(d + F.expr("INTERVAL 1 DAY"))


def safe_div(a: str | Column, b: str | Column) -> Column:
    return F.try_divide(col(a), col(b))


def array_prices(levels: str | Column) -> Column:
    """Prices of an ``array<struct<ord, price>>`` level set."""
    return F.transform(col(levels), lambda l: l["price"])


def nearest_above(levels: str | Column, price: str | Column, gap: str | Column | float = 0.0) -> Column:
    """Least level price strictly above ``price + gap``; null if none."""
    p, g = col(price), F.lit(gap) if isinstance(gap, (int, float)) else col(gap)
    return F.array_min(F.filter(array_prices(levels), lambda x: x > p + g))


def nearest_below(levels: str | Column, price: str | Column, gap: str | Column | float = 0.0) -> Column:
    """Greatest level price strictly below ``price - gap``; null if none."""
    p, g = col(price), F.lit(gap) if isinstance(gap, (int, float)) else col(gap)
    return F.array_max(F.filter(array_prices(levels), lambda x: x < p - g))
