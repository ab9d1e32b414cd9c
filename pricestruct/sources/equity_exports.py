"""Strategy-tester equity exports -> long (portfolio, strategy, ts, equity) curves.

Each export is one row holding the whole file (a few hundred KB), so decoding
and splitting are per-row array work; the only shuffle is the per-timestamp
deduplication keyed by (portfolio, strategy, ts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy.MM.dd HH:mm"


def _bom16(content: Column) -> Column:
    head = F.hex(F.substring(content, 1, 2))
    return head.isin("FFFE", "FEFF")


def _even(content: Column) -> Column:
    """Content cut to an even byte length so a truncated UTF-16 tail cannot fail decoding."""
    n = F.octet_length(content)
    return F.substring(content, 1, n - F.pmod(n, F.lit(2)))


def decoded_exports(files: DataFrame) -> DataFrame:
    """Adds encoding, lines (CR stripped), header fields, delimiter and the
    positions of DATE and EQUITY (0 when absent)."""
    c = F.col("content")
    is16 = _bom16(c)
    as_utf8 = c.cast("string")
    encoding = (F.when(F.octet_length(c) == 0, "empty").when(is16, "utf-16")
                .when(F.is_valid_utf8(as_utf8), "utf-8").otherwise("latin-1"))
    text = (F.when(is16, F.decode(_even(c), "UTF-16"))
            .when(F.is_valid_utf8(as_utf8), as_utf8)
            .otherwise(F.decode(c, "ISO-8859-1")))
    lines = F.split(F.regexp_replace(text, "\r", ""), "\n")
    header = F.get(lines, 0)
    delim = F.when(F.instr(header, "\t") > 0, F.lit("\t")).otherwise(F.lit(","))
    out = (files.withColumn("encoding", encoding)
           .withColumn("lines", F.when(F.col("encoding") != "empty", lines))
           .withColumn("delim", delim)
           .withColumn("columns", F.transform(
               F.split(F.get(F.col("lines"), 0), F.col("delim")),
               lambda f: F.trim(F.regexp_replace(f, "[<>]", ""))))
           .withColumn("date_pos", F.array_position("columns", "DATE"))
           .withColumn("eq_pos", F.array_position("columns", "EQUITY"))
           .withColumn("data", F.filter(F.slice("lines", 2, 1 << 30), lambda l: F.trim(l) != "")))
    return out


def _points(decoded: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), F.col("delim"))
    return (decoded.select("file_name", "delim", "date_pos", "eq_pos",
                           F.posexplode("data").alias("line_no", "line"))
            .withColumn("ts", F.try_to_timestamp(F.trim(F.get(parts, F.col("date_pos").cast("int") - 1)),
                                                 F.lit(DATE_FORMAT)))
            .withColumn("equity", F.trim(F.get(parts, F.col("eq_pos").cast("int") - 1))
                        .try_cast("double")))


def audit_exports(files: DataFrame) -> DataFrame:
    """One row per export: encoding, header columns, data rows, time range,
    whether the curve loader takes rows from it and, if not, why."""
    d = decoded_exports(files)
    has_header = (F.col("date_pos") > 0) & (F.col("eq_pos") > 0)
    pts = (_points(d.where((F.col("encoding") == "utf-16") & has_header))
           .groupBy("file_name")
           .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                F.count_if(F.col("ts").isNotNull() & F.col("equity").isNotNull()).alias("good_rows")))
    d = d.join(pts, "file_name", "left")
    odd = F.pmod(F.octet_length("content"), F.lit(2)) == 1
    reason = (F.when(F.col("encoding") != "utf-16", "encoding")
              .when(~has_header, "header")
              .when(F.coalesce(F.col("good_rows"), F.lit(0)) == 0, "no rows")
              .when(odd, "truncated"))
    return d.select("file_name", "encoding",
                    F.coalesce("columns", F.array().cast("array<string>")).alias("columns"),
                    F.coalesce(F.size("data"), F.lit(0)).cast("long").alias("data_rows"),
                    "first_ts", "last_ts", reason.isNull().alias("usable"), reason.alias("reason"))


def equity_curves(files: DataFrame) -> DataFrame:
    """Long curves from usable exports: one row per (portfolio, strategy, ts),
    the earliest line winning where a timestamp repeats."""
    audit = audit_exports(files).where("usable").select("file_name")
    d = decoded_exports(files.join(audit, "file_name", "left_semi"))
    pts = _points(d).where(F.col("ts").isNotNull() & F.col("equity").isNotNull())
    name = F.col("file_name")
    pts = (pts.withColumn("portfolio", F.regexp_extract(name, r"^(.*)/[^/]*$", 1))
           .withColumn("strategy", F.regexp_replace(F.regexp_extract(name, r"([^/]*)$", 1), r"\.csv$", "")))
    return (pts.groupBy("portfolio", "strategy", "ts")
            .agg(F.min_by("equity", "line_no").alias("equity")))
