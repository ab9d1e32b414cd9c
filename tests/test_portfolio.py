"""Equity curves, returns, the daily selection, deals, level edits, rotation and cycles on
hand-made rows."""

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from pricestruct.operators import cycles, returns

SERIES = "portfolio string, strategy string"
JAN = lambda day, hour=0: dt.datetime(2024, 1, day, hour)


def series(spark, values, column="ret"):
    """Daily values by strategy, from 1 January on."""
    rows = [("P", s, JAN(i + 1).date(), v) for s, own in values.items() for i, v in enumerate(own)]
    return spark.createDataFrame(rows, f"{SERIES}, day date, {column} double")


def by_day(df, *columns, strategy="a"):
    return [tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]]
            for r in df.filter(f"strategy = '{strategy}'").orderBy("day").collect()]


def test_daily_equity_is_the_last_point_before_midnight(spark):
    points = [("P", "a", JAN(1, 10), 100.0), ("P", "a", JAN(3), 110.0), ("P", "a", JAN(3, 12), 120.0), ("P", "b", JAN(2), 50.0)]
    daily = returns.daily_equity(spark.createDataFrame(points, f"{SERIES}, ts timestamp, equity double"))
    assert by_day(daily, "equity") == [None, 100.0, 110.0]
    aligned = returns.align_equity(daily)
    assert by_day(aligned, "equity") == [100.0, 110.0]
    assert by_day(aligned, "equity", strategy="b") == [50.0, 50.0]
    assert by_day(returns.daily_returns(aligned), "ret") == pytest.approx([0.0, 0.1])


def test_return_after_a_zero_is_missing(spark):
    got = by_day(returns.daily_returns(series(spark, {"a": [4.0, 0.0, 2.0, 3.0]}, "equity")), "ret")
    assert got == [0.0, -1.0, None, 0.5]


def test_features_use_earlier_days_only(spark):
    got = by_day(returns.return_features(series(spark, {"a": [0.1, 0.3, 0.2, 0.9]}), window=2), "lag1", "vol10")
    spread = [0.0, 0.0, np.std([0.1, 0.3], ddof=1), np.std([0.3, 0.2], ddof=1)]
    assert [x for x, _ in got] == [0.0, 0.1, 0.3, 0.2]
    assert [x for _, x in got] == pytest.approx(spread)


def test_headline_figures(spark):
    daily = series(spark, {"a": [0.10, -0.10, 0.0, 0.05], "b": [0.0, 0.0, 0.0, 0.0]})
    summary = returns.performance_summary(daily)
    row, flat = summary.orderBy("strategy").collect()
    assert (row.days, row.final_return, row.max_drawdown) == (4, pytest.approx(3.95), pytest.approx(-11))
    assert (row.win_rate_all, row.win_rate_nonzero, row.active_share) == (50, pytest.approx(200 / 3), 75)
    assert (flat.final_return, flat.max_drawdown, flat.win_rate_nonzero) == (0, 0, 0)
    row, flat = returns.risk_ratios(daily, summary).orderBy("strategy").collect()
    own = [0.10, -0.10, 0.0, 0.05]
    assert row.sharpe == pytest.approx(np.mean(own) / np.std(own, ddof=1) * math.sqrt(252))
    assert (row.profit_factor, row.recovery) == (pytest.approx(1.5), pytest.approx(3.95 / 11.1))
    assert (flat.sharpe, flat.profit_factor, flat.recovery) == (None, None, 0)


def test_best_strategy_ignores_missing_returns_and_breaks_ties_by_name(spark):
    daily = series(spark, {"a": [0.1, None, None], "b": [0.1, -0.2, None], "c": [0.0, -0.3, None]})
    got = returns.best_strategy(daily).orderBy("day").collect()
    assert [(r.label, r.best_ret) for r in got] == [("a", 0.1), ("b", -0.2)]


def test_split_and_scaling_learn_from_training_days_only(spark):
    daily = series(spark, {"a": [0.1, 0.3, 0.2, 0.9, 0.4]})
    split = returns.time_split(daily, fraction=0.5, train_days=2)
    assert [r.role for r in split.orderBy("i").collect()] == ["train", "train", "test", "test", "test"]
    assert returns.time_split(daily, fraction=0.5, train_days=3).count() == 0
    features = daily.selectExpr("portfolio", "strategy", "day", "ret AS lag1", "1D AS vol10")
    got = by_day(returns.standardize_features(features, split), "z_lag1", "z_vol10")
    assert [x for x, _ in got] == pytest.approx([-1, 1, 0, 7, 2])
    assert [x for _, x in got] == [0] * 5


def test_curves_are_compared_over_the_same_days(spark):
    rows = [("P", "strategy", "a", 1, 9.0), ("P", "strategy", "a", 2, 0.5), ("P", "strategy", "a", 3, -0.5),
            ("P", "strategy", "a", 4, None), ("P", "selector", "m", 3, 0.25), ("Q", "strategy", "a", 2, 1.0)]
    curves = spark.createDataFrame([(*r[:3], JAN(r[3]).date(), r[4]) for r in rows],
                                   "portfolio string, kind string, name string, day date, ret double")
    days = spark.createDataFrame([("P", JAN(d).date()) for d in (2, 3, 4, 5)], "portfolio string, day date")
    got = {(r.portfolio, r.name): r for r in returns.compare_curves(curves, days).collect()}
    assert set(got) == {("P", "a"), ("P", "m")}
    a, m = got["P", "a"], got["P", "m"]
    assert (a.total_return, a.max_drawdown, a.profit_factor, a.win_days) == pytest.approx((-25.0, 75.0, 1.0, 25.0))
    assert a.recovery == pytest.approx(-25 / 75.1) and a.sharpe == 0.0
    assert (m.total_return, m.max_drawdown, m.profit_factor, m.win_days) == (25.0, 0.0, None, 25.0)


def test_cycle_phases_flips_legs_and_calendar(spark):
    closes = [9.0, 10.0, 16.0, 12.0, 12.0, 5.0, 12.0, 12.0]
    daily = spark.createDataFrame([("A", JAN(i + 1).date(), c) for i, c in enumerate(closes)], "symbol string, day date, close double")
    phased = cycles.cycle_phase(daily, anchor="2024-01-02", bear_days=2, bull_days=3)
    got = phased.orderBy("day").collect()
    assert [(r.phase, r.days_to_flip) for r in got] == [
        (None, None), ("bear", 2), ("bear", 1), ("bull", 3), ("bull", 2), ("bull", 1), ("bear", 2), ("bear", 1)]
    assert [(r.day.day, r.action) for r in cycles.cycle_flips(phased).orderBy("day").collect()] == [
        (2, "short"), (4, "long"), (7, "short")]
    # the flip on day 7 keeps the side that the stop on day 6 chose
    legs = cycles.cycle_legs(phased).orderBy("leg_no").collect()
    assert [(r.side, r.start_day.day, r.end_reason) for r in legs] == [
        ("short", 2, "stop"), ("long", 3, "stop"), ("short", 6, "stop"), ("long", 8, None)]
    spans = cycles.cycle_calendar(phased, "2024-01-02", 2, 3, ahead_days=3).orderBy("start_day").collect()
    assert [(r.phase, r.start_day.day, r.end_day.day) for r in spans] == [
        ("bear", 2, 4), ("bull", 4, 7), ("bear", 7, 9), ("bull", 9, 12)]
