"""Readers on damaged input, all of it made up for the tests."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from pricestruct.operators import bars as B
from pricestruct.plans import market
from pricestruct.session import fresh_run_dir
from pricestruct.sources import bar_exports, equity_exports, level_files
from pricestruct.streaming.market import MarketStream

T0 = dt.datetime(2025, 1, 6, 10)


def test_equity_exports_with_short_lines(spark):
    head = "<DATE>\t<BALANCE>\t<EQUITY>\t<DEPOSIT LOAD>\r\n"
    good = head + "2025.01.06 10:00\t1\t100.5\t0\r\n2025.01.07\r\n2025.01.06 10:00\t1\t7\t0\r\n2025.01.08 00:00\tx\r\n"
    utf16 = lambda text: b"\xff\xfe" + text.encode("utf-16-le")
    rows = [("P/a.csv", T0, utf16(good)), ("P/b.csv", T0, utf16(good) + b"\x31"), ("P/c.csv", T0, utf16("no header\n1\n")),
            ("P/d.csv", T0, b""), ("P/e.csv", T0, good.encode())]
    files = spark.createDataFrame(rows, "file_name string, modified_ts timestamp, content binary")
    curves = equity_exports.equity_curves(files).collect()
    assert [(r.portfolio, r.strategy, r.ts, r.equity) for r in curves] == [("P", "a", T0, 100.5)]
    reasons = {r.file_name: r.reason for r in equity_exports.audit_exports(files).collect()}
    assert reasons == {"P/a.csv": None, "P/b.csv": "truncated", "P/c.csv": "header", "P/d.csv": "encoding",
                       "P/e.csv": "encoding"}


def test_first_line_of_a_time_wins(spark):
    lines = ["Time,Open,High,Low,Close", "2025-01-06 10:00,1,2,1,2", "2025-01-06 10:00,5,6,5,6",
             "2025-01-06 10:00,1,2,1,2", "2025-01-06"]
    rows = [("v/EURUSD_H1_2025.csv", n, line) for n, line in enumerate(lines, 1)]
    bars, rejected = bar_exports.parse_bar_exports(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert [(r.symbol, r.timeframe, r.ts, r.open, r.close) for r in bars.collect()] == [("EURUSD", "H1", T0, 1.0, 2.0)]
    assert [r.line_no for r in rejected.collect()] == [5]


def test_later_vendors_only_fill_holes(spark):
    hour = lambda h: T0 + dt.timedelta(hours=h)
    rows = [("b.csv", "X", "H1", hour(0), 1.0, 3.0, 1.0, 2.5, 7), ("a.csv", "X", "H1", hour(0), 1.0, 2.0, 1.0, 2.0, None),
            ("b.csv", "X", "H1", hour(2), 4.0, 4.0, 4.0, 4.0, 9), ("c.csv", "X", "D1", hour(0), 5.0, 5.0, 5.0, 5.0, 1)]
    bars = spark.createDataFrame(rows, "file_name string, symbol string, timeframe string, ts timestamp, open double, "
                                       "high double, low double, close double, volume long")
    got = {(r.timeframe, r.ts): (r.close, r.volume, r.file_name, r.files, r.close_spread)
           for r in bar_exports.merge_vendors(bars).collect()}
    assert got == {("H1", hour(0)): (2.0, None, "a.csv", 2, 0.5), ("H1", hour(2)): (4.0, 9, "b.csv", 1, 0.0),
                   ("D1", hour(0)): (5.0, 1, "c.csv", 1, 0.0)}


def test_unparsable_level_file_is_an_empty_set(spark):
    rows = [("a.json", "X", T0, "[1.5, 2"), ("b.json", "Y", T0, "[1.5]")]
    files = level_files.packed_level_files(
        spark.createDataFrame(rows, "file_name string, symbol string, saved_ts timestamp, body string"))
    levels = {r.symbol: [p.price for p in r.levels] for r in files.collect()}
    assert levels == {"X": [], "Y": [1.5]}


def test_forming_bars_end_as_the_finished_ones(spark, sf001):
    ticks = market.ticks(spark, sf001).filter("symbol = 'XAUUSD' or seq % 5 = 0")
    rows = sorted(B.forming_bars(ticks).collect(), key=lambda r: (r.symbol, r.ts, r.seq))
    done = {(r.symbol, r.ts): r for r in B.ticks_to_bars(ticks).collect()}
    close = None
    for (symbol, ts), hour in itertools.groupby(rows, key=lambda r: (r.symbol, r.bar_ts)):
        hour = list(hour)
        bar = done.pop((symbol, ts))
        prices = [r.close for r in hour]
        close = None if bar.idx == 0 else close
        for n, r in enumerate(hour, 1):
            assert (r.open, r.high, r.low) == (prices[0], max(prices[:n]), min(prices[:n]))
            assert r.prev_close == close
        assert (hour[-1].high, hour[-1].low, hour[-1].close) == (bar.high, bar.low, bar.close)
        close = bar.close
    assert not done


def test_quarantine_and_clean_prices_make_up_the_quotes(spark, sf001):
    quotes = spark.read.parquet(f"{sf001}/quotes.parquet")
    kept_out = market.quarantined_quotes(spark, sf001)
    assert kept_out.filter("reason is null or price > 0").count() == 0
    assert kept_out.count() + quotes.filter("price > 0").count() == quotes.count()


def test_closing_a_stream_twice_keeps_its_outcomes(spark, sf001, tmp_path):
    specs = spark.read.parquet(f"{sf001}/instrument_specs.parquet").select("symbol", "tick_size")
    counts = [MarketStream(spark, sf001, {"outcomes"}, specs, run_dir=str(tmp_path / "run")).run()
              .table("outcomes").agg(F.count("*"), F.countDistinct("setup_id")).first() for _ in range(2)]
    assert counts[0] == counts[1] and counts[0][0] == counts[0][1] > 0


def test_exported_levels_read_back(spark):
    levels = {"AAA": [1.1, 2.0, 1234567.25], "BBB": []}
    rendered = level_files.render_level_files(spark.createDataFrame(list(levels.items()), "symbol string, levels array<double>"))
    folder = fresh_run_dir(spark, "test-levels")
    level_files.write_level_files(rendered, folder)
    for fmt in ("json", "txt"):
        files = level_files.written_level_files(spark, folder, fmt).withColumn("saved_ts", F.current_timestamp())
        got = {r.symbol: [x.price for x in r.levels] for r in level_files.packed_level_files(files).collect()}
        assert got == levels


def test_prices_print_short(spark):
    prices = [100.0, 1.1, 0.1 + 0.2, 12345678.5, 1e7, 0.00015, 1850.2]
    row = level_files.render_level_files(spark.createDataFrame([("A", prices)], "symbol string, levels array<double>")).first()
    assert row.csv_text == "100,1.1,0.30000000000000004,12345678.5,10000000,0.00015,1850.2"
    assert [float(p) for p in row.csv_text.split(",")] == prices
