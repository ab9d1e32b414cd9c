"""Daily equity, aligned returns, features and performance measures.

Series windows are partitioned by (portfolio, strategy) over days, and
cross-sections by (portfolio, day); both are bounded by the calendar length.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("portfolio", "strategy")


def _ws(order: str = "day") -> Window:
    return Window.partitionBy(*SERIES).orderBy(order)


def _upto(order: str = "day") -> Window:
    return _ws(order).rowsBetween(Window.unboundedPreceding, 0)


def daily_equity(curves: DataFrame) -> DataFrame:
    """One row per calendar day from a curve's first to last point date; the
    value is the latest point at or before that day's midnight (null if none)."""
    pts = curves.withColumn("_from", F.to_date(F.date_trunc("day", "ts")))
    # a point at exactly midnight applies to that day, otherwise from the next
    pts = pts.withColumn("_from", F.when(F.date_trunc("day", "ts") == F.col("ts"), F.col("_from"))
                         .otherwise(F.date_add("_from", 1)))
    per_day = pts.groupBy(*SERIES, F.col("_from").alias("day")).agg(F.max_by("equity", "ts").alias("_v"))
    bounds = curves.groupBy(*SERIES).agg(F.to_date(F.min("ts")).alias("d0"), F.to_date(F.max("ts")).alias("d1"))
    cal = bounds.select(*SERIES, F.explode(F.sequence("d0", "d1")).alias("day"))
    return (cal.join(per_day, [*SERIES, "day"], "left")
            .withColumn("equity", F.last("_v", ignorenulls=True).over(_upto()))
            .drop("_v"))


def align_equity(daily: DataFrame) -> DataFrame:
    """Common daily calendar per portfolio, from the first day every strategy
    has a value to the last day of any; values carried forward flat."""
    d = daily.withColumn("_v", F.last("equity", ignorenulls=True).over(_upto()))
    per_s = (d.groupBy(*SERIES)
             .agg(F.min(F.when(F.col("_v").isNotNull(), F.col("day"))).alias("first_valued"),
                  F.min("day").alias("d0"), F.max("day").alias("d1")))
    pw = Window.partitionBy("portfolio")
    per_s = (per_s.withColumn("start", F.max("first_valued").over(pw))
             .withColumn("end", F.max("d1").over(pw))
             .withColumn("missing", F.max(F.col("first_valued").isNull().cast("int")).over(pw)))
    cal = (per_s.where(F.col("missing") == 0)
           .select(*SERIES, "start", F.explode(F.sequence("d0", "end")).alias("day")))
    return (cal.join(d.select(*SERIES, "day", "_v"), [*SERIES, "day"], "left")
            .withColumn("equity", F.last("_v", ignorenulls=True).over(_upto()))
            .where(F.col("day") >= F.col("start"))
            .select(*SERIES, "day", "equity"))


def daily_returns(aligned: DataFrame) -> DataFrame:
    """``equity / previous - 1``; 0 on the first calendar day; null after a zero."""
    prev = F.lag("equity").over(_ws())
    ret = F.when(prev.isNull(), F.lit(0.0)).otherwise(F.try_divide(F.col("equity"), prev) - 1)
    return aligned.withColumn("ret", ret)


def return_features(returns: DataFrame, window: int = 10) -> DataFrame:
    """lag1: yesterday's return (0 on the first day, null if that return is); vol10: sample deviation
    of the ``window`` returns ending yesterday (0 until that many exist)."""
    w = _ws()
    prior = w.rowsBetween(-window, -1)
    vol = F.when(F.count(F.lit(1)).over(prior) == window, F.stddev_samp("ret").over(prior))
    return (returns.withColumn("lag1", F.when(F.row_number().over(w) == 1, F.lit(0.0)).otherwise(F.lag("ret").over(w)))
            .withColumn("vol10", F.coalesce(vol, F.lit(0.0))))


def cumulative_return(returns: DataFrame, rebase: bool = False, keys=SERIES) -> DataFrame:
    """``100 * (product(1 + ret) - 1)`` up to each day; ``rebase`` leaves out the first day's return."""
    w = Window.partitionBy(*keys).orderBy("day")
    growth = F.when(F.row_number().over(w) == 1, F.lit(1.0)).otherwise(1 + F.col("ret")) if rebase \
        else 1 + F.col("ret")
    return (returns.withColumn("_g", growth)
            .withColumn("curve", 100 * (F.product("_g").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1))
            .drop("_g"))


def drawdown(curve: DataFrame, keys=SERIES) -> DataFrame:
    """Curve minus its running peak (the peak starts at the first day's value)."""
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return curve.withColumn("drawdown", F.col("curve") - F.max("curve").over(w))


def performance_summary(returns: DataFrame, keys=SERIES) -> DataFrame:
    """Final return, maximum drawdown, day count and win rates per series."""
    dd = drawdown(cumulative_return(returns, keys=keys), keys=keys)
    pos = F.count_if(F.col("ret") > 0)
    nz = F.count_if(F.col("ret") != 0)
    n = F.count(F.lit(1))
    return (dd.groupBy(*keys)
            .agg(n.alias("days"),
                 F.max_by("curve", "day").alias("final_return"),
                 F.min("drawdown").alias("max_drawdown"),
                 (100.0 * pos / n).alias("win_rate_all"),
                 F.when(nz == 0, F.lit(0.0)).otherwise(100.0 * pos / nz).alias("win_rate_nonzero"),
                 (100.0 * nz / n).alias("active_share")))


def risk_ratios(returns: DataFrame, summary: DataFrame, periods: int = 252, keys=SERIES) -> DataFrame:
    """Sharpe, profit factor (gains over losses) and recovery factor."""
    sd = F.stddev_samp("ret")
    neg = F.sum(F.when(F.col("ret") < 0, F.col("ret")))
    agg = (returns.groupBy(*keys)
           .agg(F.when(sd > 0, F.avg("ret") / sd * math.sqrt(periods)).alias("sharpe"),
                F.when(F.count_if(F.col("ret") < 0) > 0,
                       F.coalesce(F.sum(F.when(F.col("ret") > 0, F.col("ret"))), F.lit(0.0)) / F.abs(neg))
                .alias("profit_factor")))
    return (agg.join(summary.select(*keys, "final_return", "max_drawdown"), list(keys))
            .withColumn("recovery", F.col("final_return") / (F.abs("max_drawdown") + 0.1))
            .select(*keys, "sharpe", "profit_factor", "recovery"))


def compare_curves(curves: DataFrame, days: DataFrame) -> DataFrame:
    """Performance of every curve over exactly the given (portfolio, day) rows.

    ``curves``: portfolio, kind, name, day, ret.  A day that a curve lacks, or has without a
    return, counts as 0.  ``max_drawdown`` is in positive points.
    """
    keys = ("portfolio", "kind", "name")
    every = days.join(curves.select(*keys).distinct(), "portfolio")
    full = (every.join(curves.select(*keys, "day", "ret"), [*keys, "day"], "left")
            .withColumn("ret", F.coalesce("ret", F.lit(0.0))))
    summary = performance_summary(full, keys)
    return (summary.join(risk_ratios(full, summary, keys=keys), list(keys))
            .select(*keys, F.col("final_return").alias("total_return"), F.abs("max_drawdown").alias("max_drawdown"),
                    "sharpe", "profit_factor", "recovery", F.col("win_rate_all").alias("win_days")))


def best_strategy(returns: DataFrame) -> DataFrame:
    """Each (portfolio, day)'s highest-return strategy, ties by name."""
    r = returns.where(F.col("ret").isNotNull())
    return (r.groupBy("portfolio", "day")
            .agg(F.min_by("strategy", F.struct(-F.col("ret"), F.col("strategy"))).alias("label"),
                 F.max("ret").alias("best_ret")))


def time_split(days: DataFrame, fraction: float = 0.7, train_days: int = 90) -> DataFrame:
    """Number each portfolio's days i = 0..n-1; ``s = floor(n * fraction)``;
    rows [s - train_days, s) are 'train', [s, n) 'test'; s < train_days gives none."""
    w = Window.partitionBy("portfolio").orderBy("day")
    d = (days.select("portfolio", "day").distinct()
         .withColumn("i", (F.row_number().over(w) - 1).cast("int"))
         .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("portfolio")))
         .withColumn("s", F.floor(F.col("n").cast("double") * F.lit(float(fraction))).cast("int")))
    role = (F.when(F.col("i") >= F.col("s"), "test")
            .when(F.col("i") >= F.col("s") - train_days, "train"))
    return (d.withColumn("role", role)
            .where(F.col("role").isNotNull() & (F.col("s") >= train_days))
            .select("portfolio", "day", "i", "role"))


def standardize_features(features: DataFrame, split: DataFrame) -> DataFrame:
    """Z-scores with the mean and population deviation of each portfolio's
    training rows only; a zero deviation becomes 1."""
    f = features.join(split, ["portfolio", "day"], "inner")
    train = f.where(F.col("role") == "train")
    stats = (train.groupBy("portfolio", "strategy")
             .agg(F.avg("lag1").alias("m1"), F.stddev_pop("lag1").alias("s1"),
                  F.avg("vol10").alias("m2"), F.stddev_pop("vol10").alias("s2")))
    z = lambda v, m, s: (F.col(v) - F.col(m)) / F.when(F.col(s) == 0, 1.0).otherwise(F.col(s))
    return (f.join(stats, ["portfolio", "strategy"], "left")
            .withColumn("z_lag1", z("lag1", "m1", "s1"))
            .withColumn("z_vol10", z("vol10", "m2", "s2"))
            .select("portfolio", "day", "strategy", "role", "i", "z_lag1", "z_vol10"))
