"""Saved support/resistance level files in three layouts.

* ``.txt``  one comma-separated line, possibly wrapped in double quotes;
* ``.json`` a JSON array of numbers;
* ``.set``  one price per line, commas as thousands separators, blank lines.

Tokens are kept when they parse as a number with ``0 < price < 1e9``; stray
Unix timestamps, zeros, negatives and junk are dropped.  File order is data:
``ord`` is a token's 1-based position among the kept tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_PRICE = 1e9


def _tokens(body: Column, file_name: Column) -> Column:
    ext = F.lower(F.regexp_extract(file_name, r"\.([A-Za-z0-9]+)$", 1))
    line = F.regexp_replace(F.trim(body), r'^"|"$', "")
    txt = F.transform(F.split(line, ","), lambda t: F.trim(t))
    js = F.from_json(body, "array<string>")
    lines = F.split(F.regexp_replace(body, "\r", ""), "\n")
    st = F.filter(F.transform(lines, lambda t: F.regexp_replace(F.trim(t), ",", "")),
                  lambda t: t != "")
    return (F.when(ext == "txt", txt).when(ext == "json", js).when(ext == "set", st))


def parse_level_files(files: DataFrame) -> DataFrame:
    """Rows (file_name, symbol, saved_ts, ord, price) from level_lists rows."""
    prices = F.filter(
        F.transform(_tokens(F.col("body"), F.col("file_name")),
                    lambda t: F.trim(t).try_cast("double")),
        lambda p: p.isNotNull() & (p > 0) & (p < MAX_PRICE))
    return (files.select("file_name", "symbol", "saved_ts", F.posexplode(prices).alias("pos", "price"))
            .select("file_name", "symbol", "saved_ts", (F.col("pos") + 1).cast("int").alias("ord"),
                    "price"))


def packed_level_files(files: DataFrame) -> DataFrame:
    """One row per file with ``levels`` = array<struct<ord, price>> in file order
    (empty when no token was kept, also where the file cannot be parsed)."""
    prices = F.filter(
        F.transform(_tokens(F.col("body"), F.col("file_name")),
                    lambda t: F.trim(t).try_cast("double")),
        lambda p: p.isNotNull() & (p > 0) & (p < MAX_PRICE))
    with_pos = F.transform(prices, lambda p, i: F.struct((i + 1).cast("int").alias("ord"),
                                                         p.alias("price")))
    none = F.array().cast("array<struct<ord:int,price:double>>")
    return files.select("file_name", "symbol", "saved_ts", F.coalesce(with_pos, none).alias("levels"))


def latest_files(files: DataFrame) -> DataFrame:
    """Each symbol's newest file (greatest saved_ts, ties by greatest file_name)."""
    return (files.groupBy("symbol")
            .agg(F.max_by("file_name", F.struct("saved_ts", "file_name")).alias("file_name")))


def shortest_decimal(price: Column) -> Column:
    """The fewest digits that read back to the same double, without exponent or needless zeros."""
    digits = price.cast("string").cast("decimal(38,20)").cast("string")
    return F.regexp_replace(digits, r"\.?0+$", "")


def render_level_files(levels: DataFrame) -> DataFrame:
    """Per symbol: ascending prices as a JSON array and as a comma-separated line.

    Prices print as the shortest decimal that reads back to the same double.
    Expects ``symbol`` and ``levels`` (array<double>, ascending).
    """
    return levels.select(
        "symbol",
        F.size("levels").cast("int").alias("n_levels"),
        F.concat(F.lit("["), F.array_join(F.transform("levels", shortest_decimal), ", "),
                 F.lit("]")).alias("json_text"),
        F.array_join(F.transform("levels", shortest_decimal), ",").alias("csv_text"))


def write_level_files(rendered: DataFrame, path: str) -> None:
    """Write one ``.json`` and one ``.txt`` file per symbol under ``path/<fmt>/symbol=...``."""
    for col, fmt in (("json_text", "json"), ("csv_text", "txt")):
        (rendered.select("symbol", F.col(col).alias("value"))
         .repartition("symbol")
         .write.mode("overwrite").partitionBy("symbol")
         .text(f"{path.rstrip('/')}/{fmt}"))


def written_level_files(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Files of :func:`write_level_files` as file_name, symbol and body, to be parsed like
    any other level file."""
    return (spark.read.schema("body string, symbol string").option("wholetext", True).text(f"{path.rstrip('/')}/{fmt}")
            .select(F.concat("symbol", F.lit(f".{fmt}")).alias("file_name"), "symbol", "body"))
