import datetime as dt
import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pricestruct.functions.folds import prices_apart
from pricestruct.plans import strategies as ST

T0 = dt.datetime(2024, 1, 1)


def test_manual_set_in_force_takes_latest_version_at_or_before(spark):
    versions = spark.createDataFrame([
        ("AAA", 1, T0 + dt.timedelta(hours=2)),
        ("AAA", 2, T0 + dt.timedelta(hours=5)),
        ("AAA", 3, T0 + dt.timedelta(hours=5)),   # same time: the later edit wins
        ("BBB", 7, T0 + dt.timedelta(hours=1)),
    ], "symbol string, edit_seq long, valid_from timestamp")
    rows = spark.createDataFrame([(s, T0 + dt.timedelta(hours=h)) for s in ("AAA", "BBB", "CCC")
                                  for h in range(8)], "symbol string, ts timestamp")
    got = {(r.symbol, r.ts.hour): r.manual_seq for r in ST.manual_set_in_force(rows, versions).collect()}
    assert [got[("AAA", h)] for h in range(8)] == [None, None, 1, 1, 1, 3, 3, 3]
    assert [got[("BBB", h)] for h in range(8)] == [None] + [7] * 7
    assert all(got[("CCC", h)] is None for h in range(8))


def test_merged_sets_put_manual_first_and_drop_repeats(spark):
    files = spark.createDataFrame([
        ("f1", [(1, 10.0), (2, 12.0), (3, 10.00005), (4, 12.0), (5, 15.0)]),
    ], "file_name string, levels array<struct<ord:int,price:double>>")
    versions = spark.createDataFrame([("AAA", 4, [11.0, 15.00001])],
                                     "symbol string, edit_seq long, levels array<double>")
    combos = spark.createDataFrame([("AAA", "f1", 4), ("AAA", "f1", -1), ("AAA", "", 4), ("AAA", "", -1)],
                                   "symbol string, file_name string, manual_seq long")
    got = {(r.file_name, r.manual_seq): [(x.ord, x.price) for x in r.levels]
           for r in ST.merged_level_sets(combos, files, versions).collect()}
    assert got[("f1", 4)] == [(1, 11.0), (2, 15.00001), (3, 10.0), (4, 12.0)]
    assert got[("f1", -1)] == [(1, 10.0), (2, 12.0), (3, 15.0)]
    assert got[("", 4)] == [(1, 11.0), (2, 15.00001)]
    assert got[("", -1)] == []


def test_recent_touches_match_brute_force(spark):
    rnd = random.Random(5)
    bars = []
    for sym in ("AAA", "BBB"):
        for i in range(700):
            lo = rnd.randint(0, 20)
            bars.append((sym, i, float(lo + rnd.randint(0, 5)), float(lo)))
    bdf = spark.createDataFrame(bars, "symbol string, idx long, high double, low double")
    sigs = [(s, i, float(rnd.randint(0, 25))) for s in ("AAA", "BBB") for i in rnd.sample(range(700), 60)]
    sdf = spark.createDataFrame(sigs, "symbol string, idx long, focus double")
    got = {(r.symbol, r.idx): r.touches for r in ST.recent_touches(sdf, bdf, lookback=150).collect()}
    for s, i, f in sigs:
        want = sum(1 for b in bars if b[0] == s and i - 150 < b[1] <= i and b[3] <= f <= b[2])
        assert got[(s, i)] == want


def test_orchestrator_keeps_one_open_trade_per_strategy(spark, data_root):
    out = ST.rotation_orchestrator(spark, os.path.join(data_root, "odd")).collect()
    by_key = {}
    for r in out:
        assert r.reason != "open" and r.exit_ts is not None and r.start_ts is not None
        assert r.taken == (r.active_mode == "active" and r.active_strategy == r.strategy)
        by_key.setdefault((r.symbol, r.strategy), []).append(r)
    for trades in by_key.values():
        trades.sort(key=lambda r: (r.start_ts, r.setup_id))
        for a, b in zip(trades, trades[1:]):
            assert b.start_ts >= a.exit_ts
    assert len({r.setup_id for r in out}) == len(out)


def test_prices_are_kept_apart_from_anchors_and_each_other():
    rng = np.random.default_rng(3)
    anchors = [sorted(rng.uniform(1, 2, n).round(2)) for n in (0, 1, 30, 0, 30)]
    saved = [list(rng.uniform(1, 2, n).round(3)) for n in (200, 50, 200, 0, 3)]
    expected = []
    for fixed, prices in zip(anchors, saved):
        kept = []
        for p in prices:
            if all(abs(a - p) >= 0.004 for a in fixed + kept):
                kept.append(p)
        expected.append(kept)
    lists = [pa.array(x, pa.list_(pa.float64())) for x in (anchors, saved)]
    assert prices_apart(*lists, 0.004).to_pylist() == expected
    assert prices_apart(*(x.slice(2) for x in lists), 0.004).to_pylist() == expected[2:]
    assert prices_apart(*(x.slice(0, 0) for x in lists), 0.004).to_pylist() == []
