"""Crossings, focus levels, signals, brackets and channels on hand-made prices."""

import datetime as dt
import random

import pytest

from pricestruct.operators import attach, signals, touches

LEVELS = "levels array<struct<ord:int,price:double>>"
BAR = f"symbol string, ts int, prev_close double, open double, high double, low double, close double, {LEVELS}"


def numbered(*prices):
    return [(i + 1, float(p)) for i, p in enumerate(prices)]


def signal_rows(spark, *rows):
    """Rows of (side, ref_price, prev_range, levels)."""
    return spark.createDataFrame(rows, f"side int, ref_price double, prev_range double, {LEVELS}")


def test_leaving_a_level_crosses_it_and_landing_does_not(spark):
    levels = numbered(2, 1.5, 1, 3)
    bars = spark.createDataFrame([("A", 1, 1.0, 1.0, 2.0, 1.0, 2.0, levels),
                                  ("A", 2, 2.0, 2.0, 2.0, 1.0, 1.0, levels)], BAR)
    got = {(r.ts, r.ord, r.price, r.direction) for r in signals.level_crossings(bars).collect()}
    assert got == {(1, 2, 1.5, "up"), (1, 3, 1.0, "up"), (2, 1, 2.0, "down"), (2, 2, 1.5, "down")}


@pytest.mark.parametrize("wick, touched", [("nearest", 2.75), ("first", 1.75)])
def test_focus_is_the_first_crossed_level_or_one_near_the_wick(spark, wick, touched):
    bars = spark.createDataFrame([("A", 1, 1.0, 1.0, 2.0, 1.0, 2.0, numbered(1.75, 1.25)),
                                  ("A", 2, 2.0, 2.0, 2.5, 1.875, 2.125, numbered(1.75, 2.75)),
                                  ("A", 3, 2.0, 2.0, 2.5, 1.875, 2.125, numbered(9)),
                                  ("A", 4, 2.0, 2.0, 2.5, 1.875, 2.125, [])], BAR)
    got = {r.ts: (r.focus, r.via) for r in signals.focus_level(bars, 0.25, wick=wick).collect()}
    assert got == {1: (1.75, "cross"), 2: (touched, "wick")}


def test_signals_follow_the_side_of_the_focus(spark):
    rows = [(1, 3.0, 2.0, 1.0, 0.5), (2, 1.0, 2.0, 1.0, 1.0), (3, 2.0, 2.0, 1.0, None), (4, 0.5, 1.0, 2.0, 2.5),
            (5, 1.0, 2.0, 2.0, 2.0)]
    focused = spark.createDataFrame(rows, "ts int, open double, close double, focus double, next_open double")
    read = lambda **options: {r.ts: (r.side, r.kind) for r in signals.classify_signals(focused, **options).collect()}
    assert read() == {1: (1, "R"), 2: (1, "C"), 3: (1, "C"), 4: (-1, "R")}
    assert read(on_equal="sell") == read() | {5: (-1, "R")}
    assert read(ref="next_open") == {1: (-1, "C"), 4: (1, "C")}


def test_filters_need_levels_on_both_sides_and_a_wide_channel(spark):
    rows = signal_rows(spark, (1, 2.0, 8.0, numbered(1.5, 2.5)), (1, 2.0, 8.5, numbered(1.5, 2.5)),
                       (1, 2.0, None, numbered(1.75, 2.25)), (1, 2.0, 1.0, numbered(3, 4)))
    assert signals.sandwich_filter(rows, 0.25).count() == 2
    kept = signals.channel_width_filter(rows, 0.0).collect()
    assert [r.prev_range for r in kept] == [8.0, None]


def test_brackets_reach_for_the_next_level(spark):
    levels = numbered(2.25, 3, 1)
    rows = signal_rows(spark, (1, 2.0, None, levels), (-1, 2.0, None, levels), (1, 5.0, None, levels))
    got = {(r.side, r.target, r.stop) for r in signals.bracket_targets(rows, 0.5, ratio=2.0).collect()}
    assert got == {(1, 3.0, 1.5), (-1, 1.0, 2.5)}


def test_newest_file_is_in_force(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    files = spark.createDataFrame([("a", "A", at(2), numbered(1)), ("b", "A", at(4), numbered(2)), ("c", "A", at(4), [])],
                                  f"file_name string, symbol string, saved_ts timestamp, {LEVELS}")
    rows = spark.createDataFrame([("A", at(1)), ("A", at(2)), ("A", at(3)), ("A", at(5)), ("B", at(5))],
                                 "symbol string, ts timestamp")
    got = {(r.symbol, r.ts.day): (r.file_name, r.levels) for r in attach.attach_levels(rows, files).collect()}
    assert {k: v[0] for k, v in got.items()} == {("A", 1): None, ("A", 2): "a", ("A", 3): "a", ("A", 5): "c", ("B", 5): None}
    assert got["A", 5][1] == [] and got["A", 1][1] is None


def test_levels_ranked_on_each_side(spark):
    rows = [("A", i, float(p), n, 10.0) for i, (p, n) in enumerate([(11, 3), (12, 3), (13, 9), (10, 1), (8, 2), (9, 2)])]
    levels = spark.createDataFrame(rows, "symbol string, ord int, price double, touches long, ref double")
    top = touches.top_levels_per_side(levels, 2).collect()
    assert {(r.side, r.rank, r.price) for r in top} == {("above", 1, 13.0), ("above", 2, 11.0), ("below", 1, 8.0), ("below", 2, 9.0)}
    near = touches.closest_levels_per_side(levels, 2).orderBy("new_ord").collect()
    assert [(r.new_ord, r.price) for r in near] == [(1, 11.0), (2, 12.0), (3, 10.0), (4, 9.0)]
