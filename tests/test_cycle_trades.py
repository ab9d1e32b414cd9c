import datetime as dt

import pytest

from pricestruct.operators.cycles import cycle_trades

D0 = dt.date(2024, 1, 1)


def _day(n):
    return D0 + dt.timedelta(days=n)


def test_cycle_trades_compound_and_skip_the_first_bar(spark):
    daily = spark.createDataFrame(
        [("AAA", _day(i), 100.0 + i, 100.0 + i) for i in range(12)]
        + [("BBB", _day(i), 50.0, 50.0) for i in range(4)],
        "symbol string, day date, open double, close double")
    legs = spark.createDataFrame([
        ("AAA", 1, "long", _day(0), 100.0, _day(3), "flip"),     # first bar: not traded
        ("AAA", 2, "short", _day(3), 103.0, _day(7), "stop"),
        ("AAA", 3, "long", _day(7), 107.0, _day(11), "flip"),     # no bar after day 11: stays open
        ("BBB", 1, "long", _day(0), 50.0, None, None),
        ("BBB", 2, "short", _day(2), 50.0, None, None),
    ], "symbol string, leg_no int, side string, start_day date, start_price double, end_day date, "
       "end_reason string")
    specs = spark.createDataFrame([("AAA", 2.0, 0.01, 0.01, 5.0), ("BBB", 0.0, 0.1, 0.1, None)],
                                  "symbol string, contract_size double, lot_step double, lot_min double, "
                                  "lot_max double")
    got = {(r.symbol, r.leg_no): r for r in cycle_trades(legs, daily, specs).collect()}
    assert set(got) == {("AAA", 2), ("AAA", 3), ("BBB", 2)}
    a2 = got[("AAA", 2)]
    assert (a2.entry_day, a2.entry_price, a2.exit_day, a2.exit_price) == (_day(4), 104.0, _day(8), 108.0)
    lots2 = round(10000 * 0.5 / (104.0 * 2.0) / 0.01) * 0.01
    assert a2.lots == pytest.approx(min(lots2, 5.0))
    assert a2.pnl == pytest.approx(-1 * a2.lots * 2.0 * 4.0)
    a3 = got[("AAA", 3)]
    assert a3.equity_before == pytest.approx(10000 + a2.pnl)
    assert a3.exit_day is None and a3.pnl is None and a3.exit_reason is None
    assert a3.lots == pytest.approx(min(round(a3.equity_before * 0.5 / (108.0 * 2.0) / 0.01) * 0.01, 5.0))
    b2 = got[("BBB", 2)]
    # a non-positive contract size counts as 1 and no upper lot limit applies
    assert b2.lots == pytest.approx(round(10000 * 0.5 / 50.0 / 0.1) * 0.1)
