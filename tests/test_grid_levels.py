import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from pricestruct.operators import levels as LV
from tests.naive import replay_grid


def _walk_bars(seed, n, symbol, start=dt.datetime(2024, 1, 1)):
    rnd = random.Random(seed)
    rows, price, t = [], 100.0, start
    for i in range(n):
        o = price
        c = round(o + rnd.gauss(0, 4), 2)
        h = round(max(o, c) + abs(rnd.gauss(0, 2)), 2)
        lo = round(min(o, c) - abs(rnd.gauss(0, 2)), 2)
        rows.append((symbol, t, t + dt.timedelta(hours=1), i, o, h, lo, c, 1))
        price = c
        # irregular gaps, including whole days, so snapshots skip and repeat
        t += dt.timedelta(hours=rnd.choice([1, 1, 1, 2, 5, 30]))
    return rows


def _bars_df(spark, rows, grid=10.0, min_dist=20.0):
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, end_ts timestamp, idx long, "
                                     "open double, high double, low double, close double, volume long")
    return df.withColumn("grid", F.lit(grid)).withColumn("min_dist", F.lit(min_dist))


@pytest.mark.parametrize("lookback", [40, 5000])
def test_latest_window_matches_replay(spark, lookback):
    rows = _walk_bars(7, 300, "AAA") + _walk_bars(8, 2, "BBB") + _walk_bars(9, 150, "CCC")
    got = (LV.grid_levels(_bars_df(spark, rows), lookback=lookback)
           .orderBy("symbol", "ord").collect())
    for sym in ("AAA", "BBB", "CCC"):
        sub = [r for r in rows if r[0] == sym][-lookback:]
        want = replay_grid([r[5] for r in sub], [r[6] for r in sub], 10.0, 20.0)
        mine = [(r.price, r.taps, r.strength) for r in got if r.symbol == sym]
        assert len(mine) == len(want), sym
        for a, b in zip(mine, want):
            assert a[0] == pytest.approx(b[0]) and a[1] == b[1] and a[2] == pytest.approx(b[2])


def test_daily_history_matches_replay(spark):
    lookback = 60
    rows = _walk_bars(11, 400, "AAA") + _walk_bars(12, 90, "BBB")
    bars = _bars_df(spark, rows)
    got = LV.grid_level_history(bars, lookback=lookback).collect()
    by_snap = {}
    for r in got:
        by_snap.setdefault((r.symbol, r.as_of), []).append(r)
    cal = LV.snapshot_calendar(bars).collect()
    checked = 0
    for c in cal:
        sub = [r for r in rows if r[0] == c.symbol and r[2] <= c.as_of][-lookback:]
        want = replay_grid([r[5] for r in sub], [r[6] for r in sub], 10.0, 20.0)
        mine = sorted(by_snap.get((c.symbol, c.as_of), []), key=lambda r: r.ord)
        assert [(m.price, m.taps) for m in mine] == [(w[0], w[1]) for w in want], (c.symbol, c.as_of)
        for m, w in zip(mine, want):
            assert m.strength == pytest.approx(w[2])
        checked += 1
    assert checked > 100


def test_future_bars_do_not_change_past_snapshots(spark):
    rows = _walk_bars(21, 300, "AAA")
    full = LV.grid_level_history(_bars_df(spark, rows), lookback=80)
    cut = rows[:200]
    part = LV.grid_level_history(_bars_df(spark, cut), lookback=80)
    last_cut = max(r[2] for r in cut)
    a = sorted(tuple(r) for r in full.where(F.col("as_of") <= F.lit(last_cut)).collect())
    b = sorted(tuple(r) for r in part.where(F.col("as_of") <= F.lit(last_cut)).collect())
    # the truncated history's final snapshot may sit after its last bar; compare shared times
    shared = {r[1] for r in b} & {r[1] for r in a}
    assert [r for r in a if r[1] in shared] == [r for r in b if r[1] in shared]


def _plain_two_timeframes(rows, lookback, grid=10.0):
    """Levels as a plain loop over one symbol's bars finds them."""
    coarse = {}
    for r in rows:
        start = r[1].replace(hour=r[1].hour // 4 * 4)
        high, low = coarse.get(start, (r[5], r[6]))
        coarse[start] = max(high, r[5]), min(low, r[6])
    coarse = [coarse[k] for k in sorted(coarse)]
    base = [(r[5], r[6]) for r in rows][-lookback:]
    seen = {}
    for tier, bars in enumerate((coarse[-(lookback // 4):], base)):
        for i in range(1, len(bars) - 1):
            (h0, l0), (h, lo), (h1, l1) = bars[i - 1:i + 2]
            for price in [h] * (h > h0 and h > h1) + [lo] * (lo < l0 and lo < l1):
                level = seen.setdefault(int(price / grid + 0.5), {"taps": 0, "anchored": tier == 0})
                level["taps"] += 1
                level["last"] = i
    oldest = coarse[-(lookback // 4):][:100]
    zone = 0.5 * sum(h - lo for h, lo in oldest) / len(oldest)
    kept = []
    for anchored, distance in ((True, 0), (False, zone)):
        for bucket, level in seen.items():
            strength = level["taps"] * math.exp(-0.0005 * (len(base) - level["last"]))
            if level["anchored"] == anchored and level["taps"] >= 3 and strength >= 1.5 \
                    and all(abs(k[0] - bucket * grid) >= distance for k in kept):
                kept.append((bucket * grid, level["taps"], strength, anchored))
    return kept


@pytest.mark.parametrize("lookback", [120, 5000])
def test_two_timeframes_match_a_plain_loop(spark, lookback):
    # made-up prices far above 0, in steps of one hour so that 4-hour bars differ from H1 bars
    rows = {s: [(s, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), None, i, *[x + 500 for x in r[4:8]], 1)
                for i, r in enumerate(_walk_bars(seed, 600, s))] for seed, s in ((3, "AAA"), (4, "BBB"))}
    bars = _bars_df(spark, [(*r[:2], r[1] + dt.timedelta(hours=1), *r[3:]) for s in rows.values() for r in s])
    got = LV.multi_timeframe_levels(bars, lookback=lookback).orderBy("symbol", "ord").collect()
    for s in rows:
        want = _plain_two_timeframes(rows[s], lookback)
        mine = [(r.price, r.taps, r.strength, r.anchored) for r in got if r.symbol == s]
        assert want and [x[:2] + x[3:] for x in mine] == [x[:2] + x[3:] for x in want]
        assert [x[2] for x in mine] == pytest.approx([x[2] for x in want])
