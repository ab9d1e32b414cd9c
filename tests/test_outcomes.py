"""Outcome labels against a plain scan of the ticks, and features of the coming day."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricestruct.operators import outcomes as O
from pricestruct.operators import returns as RT
from pricestruct.operators.bars import ticks_to_bars

T0 = dt.datetime(2024, 3, 5)
DAY = dt.timedelta(days=1)


def _plain_label(setup, ticks):
    """(reason, exit_ts, exit_price, ambiguous) by walking the ticks one by one."""
    _, side, _, target, stop, start = setup
    for ts, _, price in sorted(ticks):
        if ts <= start:
            continue
        won, lost = side * (price - target) >= 0, side * (price - stop) <= 0
        if won or lost:
            return ("stop", ts, stop, won) if lost else ("target", ts, target, False)
        if ts >= start + DAY:
            return "timeout", ts, price, False
    return "open", None, None, False


def test_labels_equal_a_plain_scan(spark):
    # made-up prices: three days, with a closure of 30 hours that deadlines fall into
    rnd = random.Random(5)
    ticks, price = [], 100
    for i in range(900):
        ts = T0 + dt.timedelta(minutes=5 * i + (30 * 60 if i > 300 else 0))
        price += rnd.choice([-1, 0, 0, 1])
        ticks.append((ts, i, float(price)))
    setups = []
    for k in range(120):
        start, seq, entry = ticks[rnd.randrange(len(ticks))]
        side, reach = rnd.choice([1, -1]), rnd.choice([0, 2, 5, 12, 60])
        setups.append((k, side, entry, entry + side * reach, entry - side * reach, start))
    t = spark.createDataFrame([("AAA", *x) for x in ticks], "symbol string, ts timestamp, seq long, price double")
    t = t.withColumn("volume", F.lit(1).cast("long"))
    s = spark.createDataFrame([("AAA", *x) for x in setups], "symbol string, setup_id long, side int, entry double, "
                              "target double, stop double, start_ts timestamp")
    s = s.withColumn("start_seq", F.lit(O.MAX_SEQ).cast("long"))
    got = {r.setup_id: (r.reason, r.exit_ts, r.exit_price, r.ambiguous)
           for r in O.label_outcomes(s, t, ticks_to_bars(t, "1 hour")).collect()}
    want = {x[0]: _plain_label(x, ticks) for x in setups}
    assert got == want
    assert {x[0] for x in want.values()} == {"target", "stop", "timeout", "open"}
    assert any(x[3] for x in want.values())


def test_a_missing_return_stays_missing(spark):
    r = spark.createDataFrame([("p", "a", dt.date(2024, 1, d), ret) for d, ret in ((1, 0.0), (2, None), (3, 0.5))],
                              "portfolio string, strategy string, day date, ret double")
    assert [x.lag1 for x in RT.return_features(r).orderBy("day").collect()] == [0.0, 0.0, None]


def test_first_price_reaching_a_bound():
    prices = np.array([3.0, 1, 4, 1, 5, 9, 2, 6])
    for begin in range(9):
        for bound in (0.0, 2, 4, 5.5, 9, 10, np.nan):
            want = next((i for i in range(begin, 8) if prices[i] >= bound), 8)
            assert O.first_reaching(prices, np.array([begin]), np.array([bound])).tolist() == [want]
