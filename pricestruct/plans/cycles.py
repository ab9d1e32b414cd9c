"""Jobs over vendor bar exports: typed bars and calendar cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestruct.operators import cycles as C
from pricestruct.session import fresh_run_dir, prepare, read_table, stage_table
from pricestruct.sources import bar_exports as BX


def parsed_exports(spark: SparkSession, base: str):
    prepare(spark)
    return BX.parse_bar_exports(read_table(spark, base, "bar_exports"))


def ingest_bar_exports(spark: SparkSession, base: str) -> DataFrame:
    """One typed bar per parsable vendor export line, written by symbol and timeframe."""
    return stage_table(parsed_exports(spark, base)[0], fresh_run_dir(spark, "vendor-bars"), ["symbol", "timeframe"])


def rejected_bar_lines(spark: SparkSession, base: str) -> DataFrame:
    """Export lines that gave no bar, with the reason."""
    return parsed_exports(spark, base)[1]


def vendor_bar_history(spark: SparkSession, base: str) -> DataFrame:
    """One bar history per symbol and timeframe from all vendors' exports, with their disagreement."""
    return BX.merge_vendors(parsed_exports(spark, base)[0])


def daily_bars(spark: SparkSession, base: str) -> DataFrame:
    """D1 bars, one per (symbol, UTC date), from the alphabetically first file."""
    b = parsed_exports(spark, base)[0].where(F.col("timeframe") == "D1")
    return (b.withColumn("day", F.to_date("ts"))
            .groupBy("symbol", "day")
            .agg(F.min_by(F.struct("open", "high", "low", "close"), "file_name").alias("b"))
            .select("symbol", "day", "b.open", "b.high", "b.low", "b.close"))


def phased(spark: SparkSession, base: str, inverse: bool = False) -> DataFrame:
    return C.cycle_phase(daily_bars(spark, base), inverse=inverse)


def cycle_phase(spark: SparkSession, base: str) -> DataFrame:
    """Bull/bear phase of every daily bar with days to the next boundary."""
    return phased(spark, base).select("symbol", "day", "close", "pos", "phase", "days_to_flip")


def cycle_flips(spark: SparkSession, base: str) -> DataFrame:
    """Daily bars where the phase changes: long into bull, short into bear."""
    return C.cycle_flips(phased(spark, base)).select("symbol", "day", "phase", "action", "close")


def cycle_legs(spark: SparkSession, base: str) -> DataFrame:
    """Long and short legs per symbol by flips and a 50% adverse move."""
    return C.cycle_legs(phased(spark, base))


def cycle_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Bull and bear intervals per symbol up to two years past its last bar."""
    return C.cycle_calendar(phased(spark, base))


def cycle_trader(spark: SparkSession, base: str, capital: float = 10000.0, pct: float = 50.0) -> DataFrame:
    """Cycle legs traded at the next day's open, sized from compounding equity."""
    p = phased(spark, base)
    specs = read_table(spark, base, "instrument_specs")
    return C.cycle_trades(C.cycle_legs(p), daily_bars(spark, base), specs, capital, pct)
