import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tests.test_grid_levels import _bars_df, _walk_bars


def test_latest_window_volatility_levels_match_replay(spark):
    from pricestruct.operators.detectors import volatility_levels
    from tests.naive import replay_volatility
    rows = _walk_bars(61, 300, "AAA") + _walk_bars(62, 24, "BBB") + _walk_bars(63, 90, "CCC")
    bars = _bars_df(spark, rows).drop("grid", "min_dist").withColumn("tick_size", F.lit(0.01))
    got = volatility_levels(bars, lookback=120).collect()
    for sym in ("AAA", "BBB", "CCC"):
        sub = [r for r in rows if r[0] == sym][-120:]
        want = replay_volatility([r[4] for r in sub], [r[5] for r in sub], [r[6] for r in sub],
                                 [r[7] for r in sub], 0.01)
        mine = sorted((r for r in got if r.symbol == sym), key=lambda r: r.ord)
        assert [(m.taps, round(m.price, 9)) for m in mine] == [(w[1], round(w[0], 9)) for w in want], sym
