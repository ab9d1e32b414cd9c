"""Vendor OHLC CSV exports, stored one physical line per row.

Each file's first line is its header.  The header decides the delimiter and
which column plays which role; the result is a small per-file table joined
back to the lines, so parsing stays row-local and needs one shuffle only to
drop repeated lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted timestamp layouts, tried in this order.
TIMESTAMP_FORMATS = [
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy.MM.dd HH:mm:ss",
    "dd.MM.yyyy HH:mm:ss.SSS",
]

# Header aliases per role (exact spellings; each role also accepts its own
# name in any case where noted below).
DATE_NAMES = ["Time", "time", "datetime", "Local time", "TIMESTAMP", "<DATE>"]
TIME_NAMES = ["<TIME>", "TIME"]
PRICE_NAMES = {
    "open": ["O", "<OPEN>"],
    "high": ["H", "<HIGH>"],
    "low": ["L", "<LOW>"],
    "close": ["C", "<CLOSE>"],
}
VOLUME_NAMES = ["volume", "Volume", "Tick volume", "V", "vol", "<TICKVOL>", "<VOL>", "TICKVOL"]


def _first_match(fields: Column, pred) -> Column:
    """1-based position of the leftmost field satisfying ``pred`` (0 if none)."""
    return F.array_position(F.transform(fields, pred), True)


def _price_alias(role: str, names: list[str]):
    return lambda f: (F.lower(f) == role) | f.isin(*names)


def _header_roles(headers: DataFrame) -> DataFrame:
    h = F.regexp_replace(F.col("header"), "\r$", "")
    delim = (F.when(F.instr(h, "\t") > 0, F.lit("\t")).when(F.instr(h, ";") > 0, F.lit(";"))
             .otherwise(F.lit(",")))
    out = headers.withColumn("delim", delim).withColumn(
        "fields", F.transform(F.split(h, F.col("delim")), lambda f: F.trim(f)))
    fields = F.col("fields")
    out = out.withColumn("date_pos", _first_match(
        fields, lambda f: f.isin(*DATE_NAMES) | (F.lower(f) == "date")))
    out = out.withColumn("time_pos", _first_match(fields, lambda f: f.isin(*TIME_NAMES)))
    for role, names in PRICE_NAMES.items():
        out = out.withColumn(f"{role}_pos", _first_match(fields, _price_alias(role, names)))
    out = out.withColumn("volume_pos", _first_match(fields, lambda f: f.isin(*VOLUME_NAMES)))
    return out.drop("header", "fields")


def _field(parts: Column, pos: str) -> Column:
    return F.when(F.col(pos) > 0, F.trim(F.try_element_at(parts, F.col(pos).cast("int"))))


def parse_bar_exports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns (bars, rejected).

    bars: file_name, symbol, timeframe, ts, open, high, low, close, volume -
    one row per ts of a file, from the first line that parses completely.
    rejected: file_name, line_no, line, reason.
    """
    ln = (lines.dropDuplicates(["file_name", "line_no"])
          .withColumn("line", F.regexp_replace("line", "\r$", "")))
    headers = ln.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    roles = _header_roles(headers)
    data = ln.where(F.col("line_no") > 1).join(roles, "file_name", "inner")
    parts = F.split(F.col("line"), F.col("delim"))
    date_s = _field(parts, "date_pos")
    time_s = _field(parts, "time_pos")
    stamp = F.when(time_s.isNotNull(), F.concat_ws(" ", date_s, time_s)).otherwise(date_s)
    ts = F.coalesce(*[F.try_to_timestamp(stamp, F.lit(f)) for f in TIMESTAMP_FORMATS])
    parsed = data.select(
        "file_name", "line_no", "line",
        ts.alias("ts"),
        *[_field(parts, f"{r}_pos").try_cast("double").alias(r) for r in PRICE_NAMES],
        _field(parts, "volume_pos").try_cast("double").cast("long").alias("volume"))
    complete = (F.col("ts").isNotNull() & F.col("open").isNotNull() & F.col("high").isNotNull()
                & F.col("low").isNotNull() & F.col("close").isNotNull())
    reason = (F.when(F.trim("line") == "", "empty line").when(~complete, "unparsable or short line"))
    rejected = parsed.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")
    base = F.regexp_extract(F.col("file_name"), r"([^/]+)$", 1)
    good = (parsed.where(complete)
            .groupBy("file_name", "ts")
            .agg(F.min_by(F.struct("open", "high", "low", "close", "volume"), "line_no").alias("b"))
            .select("file_name",
                    F.regexp_extract(base, r"^([^_]+)_", 1).alias("symbol"),
                    F.regexp_extract(base, r"^[^_]+_([^_]+)_", 1).alias("timeframe"),
                    "ts", "b.open", "b.high", "b.low", "b.close", "b.volume"))
    return good, rejected


def merge_vendors(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, timeframe, ts) of all files' ``bars``.

    A bar comes whole from the alphabetically first file that has it, so files named later
    only fill holes.  ``files`` and ``close_spread`` show how many files have the bar and how
    far their closes lie apart.
    """
    values = ["open", "high", "low", "close", "volume", "file_name"]
    return (bars.groupBy("symbol", "timeframe", "ts")
            .agg(F.min_by(F.struct(*values), "file_name").alias("b"), F.count(F.lit(1)).alias("files"),
                 (F.max("close") - F.min("close")).alias("close_spread"))
            .select("symbol", "timeframe", "ts", "b.*", "files", "close_spread"))
