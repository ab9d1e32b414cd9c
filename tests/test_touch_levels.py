import random

import pytest
from pyspark.sql import functions as F

from pricestruct.operators.detectors import ranked_touch_levels, recent_touch_levels
from tests.test_grid_levels import _bars_df, _walk_bars


def _founders(bars, tol, newest_first):
    pts = []
    seq = list(reversed(bars)) if newest_first else bars
    for b in seq:
        pts += [b[5], b[6]]
    founders = []
    for p in pts:
        if not any(abs(f - p) <= tol for f in founders):
            founders.append(p)
    return founders


def _touches(bars, price):
    return sum(1 for b in bars if b[6] <= price <= b[5])


def _expected(bars, manual, tol, scan, k=10, min_touches=3):
    cands = [(0, i, p) for i, p in enumerate(sorted(manual))]
    for i, f in enumerate(_founders(bars, tol, scan == "newest")):
        if _touches(bars, f) < min_touches:
            continue
        if scan == "oldest" and any(abs(m - f) <= tol for m in manual):
            continue
        cands.append((1, i, f))
    ref = bars[-1][7]
    out = {}
    for side in ("above", "below"):
        rows = [c for c in cands if (c[2] > ref) == (side == "above")]
        rows.sort(key=lambda c: (-_touches(bars, c[2]), c[0], c[1]))
        out[side] = [(c[2], _touches(bars, c[2])) for c in rows[:k]]
    first, second = ("above", "below") if scan == "newest" else ("below", "above")
    return out[first] + out[second]


@pytest.mark.parametrize("scan", ["newest", "oldest"])
def test_ranked_touch_levels_match_brute_force(spark, scan):
    rows = _walk_bars(71, 200, "AAA") + _walk_bars(72, 60, "BBB")
    bars = _bars_df(spark, rows).drop("grid", "min_dist").withColumn("tick_size", F.lit(0.01))
    rnd = random.Random(9)
    manual = [("AAA", round(rnd.uniform(60, 140), 2)) for _ in range(6)] + [("AAA", 100.0)]
    mdf = spark.createDataFrame(manual, "symbol string, price double")
    got = ranked_touch_levels(bars, mdf, lookback=150, tolerance_ticks=300.0, scan=scan).collect()
    for sym in ("AAA", "BBB"):
        sub = [r for r in rows if r[0] == sym][-150:]
        want = _expected(sub, [p for s, p in manual if s == sym], 3.0, scan)
        mine = sorted((r for r in got if r.symbol == sym), key=lambda r: r.ord)
        assert [(m.price, m.touches) for m in mine] == want, sym


def test_recent_touch_levels_keep_manual_first(spark):
    rows = _walk_bars(73, 150, "AAA")
    bars = _bars_df(spark, rows).drop("grid", "min_dist").withColumn("tick_size", F.lit(0.01))
    mdf = spark.createDataFrame([("AAA", 95.0), ("AAA", 90.0)], "symbol string, price double")
    got = sorted(recent_touch_levels(bars, mdf, lookback=100, tolerance_ticks=300.0).collect(),
                 key=lambda r: r.ord)
    sub = rows[-100:]
    auto = [f for f in _founders(sub, 3.0, True)
            if _touches(sub, f) >= 3 and not any(abs(m - f) <= 3.0 for m in (90.0, 95.0))]
    assert [r.price for r in got] == ([90.0, 95.0] + auto)[:30]
    assert [r.source for r in got[:2]] == ["manual", "manual"]
