"""Block lists for crawled pages, held as a cascade of Bloom filters.

The first filter encodes the listed keys.  Some keys of the corpus that are not listed
pass it by chance; the second filter encodes those, the third the listed keys that pass
the second, and so on until a filter lets nothing pass wrongly.  As every key of the
corpus took part, the cascade answers exactly for all of them, and pages are judged
without a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestruct.functions.shipping import ship_module
from pricestruct.llm.staging import stage

ship_module(__name__)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Rules by host and path prefix; they come before the block list.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# A host label that holds one of these words puts its domain on the block list.
BLOCKED_WORDS = ("adult", "casino", "bets", "pills", "spam", "ads")

# Largest filter that is sent to every executor (32 MB holds about 100 million keys at the
# rates used here); longer lists are joined by key instead.
MAX_FILTER_BYTES = 32 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class BloomLevel:
    """One filter: ``n_bits`` bits in 64-bit words, ``n_hashes`` places per key."""

    level: int
    n_bits: int
    n_hashes: int
    words: np.ndarray | None = None

    @classmethod
    def sized(cls, level: int, n_keys: int, rate: float) -> "BloomLevel":
        bits = max(64, math.ceil(-n_keys * math.log(rate) / math.log(2) ** 2))
        return cls(level, bits, max(1, round(-math.log2(rate))))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Bit places of each key hash, one row per hash function."""
        with np.errstate(over="ignore"):
            first = mixed(keys + np.uint64(2 * self.level + 1) * np.uint64(0x9E3779B97F4A7C15))
            step = mixed(first) | np.uint64(1)
            turns = np.arange(self.n_hashes, dtype=np.uint64)[:, None]
            return (first + turns * step) % np.uint64(self.n_bits)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = self.places(keys)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)

    def filled(self, keys: DataFrame) -> "BloomLevel":
        """The filter with the hashes of ``keys`` in it: every task sets bits in the words
        its keys fall on, equal words of all tasks are joined by OR."""
        empty = self

        def partial(batches):
            for batch in batches:
                at = empty.places(batch["key_hash"].to_numpy(np.int64).view(np.uint64)).ravel()
                word, inverse = np.unique(at >> np.uint64(6), return_inverse=True)
                bits = np.zeros(len(word), np.uint64)
                np.bitwise_or.at(bits, inverse, np.uint64(1) << (at & np.uint64(63)))
                yield pd.DataFrame({"word": word.astype(np.int64), "bits": bits.view(np.int64)})

        rows = (keys.select("key_hash").mapInPandas(partial, "word long, bits long")
                .groupBy("word").agg(F.expr("bit_or(bits)").alias("bits")).toPandas())
        words = np.zeros((self.n_bits + 63) // 64, np.uint64)
        words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
        return BloomLevel(self.level, self.n_bits, self.n_hashes, words)


def is_listed(levels: list[BloomLevel], keys: np.ndarray) -> np.ndarray:
    """The cascade's answer: the first filter that lacks a key decides by its place."""
    listed = np.full(len(keys), len(levels) % 2 == 1)
    open_ = np.arange(len(keys))
    for level in levels:
        held = level.holds(keys[open_])
        listed[open_[~held]] = level.level % 2 == 0
        open_ = open_[held]
    return listed


def build_cascade(universe: DataFrame) -> list[BloomLevel] | None:
    """Filters that tell exactly which keys of ``universe`` (key_hash, listed) are listed.

    An empty list gives no filters, which lets nothing be listed.  The result is None if a
    listed and an unlisted key share their hash, as no filter can tell them apart.
    """
    size = {r["listed"]: r["n"] for r in universe.groupBy("listed").agg(F.count(F.lit(1)).alias("n")).collect()}
    inside, outside = size.get(True, 0), size.get(False, 0)
    levels: list[BloomLevel] = []
    encode, n_keys = universe.filter("listed"), inside
    other = universe.filter("not listed")
    rate = min(0.5, inside * math.sqrt(0.5) / max(outside, 1)) if inside else 0.5
    while n_keys:
        if len(levels) == 64:
            return None
        level = BloomLevel.sized(len(levels) + 1, n_keys, rate).filled(encode)
        levels.append(level)
        passes = _tester(lambda keys, level=level: level.holds(keys))
        wrong = stage(other.filter(passes("key_hash")), "cascade-level")
        other, encode, n_keys, rate = encode, wrong, wrong.count(), 0.5
    return levels


def _tester(test):
    @F.pandas_udf("boolean")
    def passes(keys: pd.Series) -> pd.Series:
        return pd.Series(test(keys.to_numpy(np.int64).view(np.uint64)))
    return passes


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without a scheme."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose domain covers the host and whose path starts the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def domains(host: Column) -> Column:
    """A host and all domains above it."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def listed_domains(hosts: DataFrame, words: tuple[str, ...]) -> DataFrame:
    """Domains whose first label holds one of ``words``, out of the given hosts."""
    pattern = r"^([^.]*-)?(" + "|".join(words) + r")(-[^.]*)?\."
    return (hosts.select(F.explode(domains(F.col("host"))).alias("domain"))
            .filter(F.col("domain").rlike(pattern)).distinct())


def judge(pages: DataFrame, listed: DataFrame, rules: dict[str, str] = RULES, url_col: str = "url",
          max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (columns of these names are replaced).

    ``listed`` (domain) is the block list: it blocks a domain and all hosts below it.
    Rules come first; a page that no rule fits and whose host is not listed is allowed, as
    is one without a URL.  Lists that outgrow ``max_filter_bytes``, or that filters
    can't tell apart, are joined by key.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col("_url"))
    pages = (pages.withColumn("_url", F.col(url_col).cast("string")).withColumns({"host": host, "path": path})
             .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).drop("_url"))
    universe = stage(pages.select("host").distinct(), "url-hosts")
    keys = universe.select(F.explode(domains(F.col("host"))).alias("domain")).distinct()
    marked = keys.join(listed.select("domain", F.lit(True).alias("listed")).distinct(), "domain", "left")
    marked = stage(marked.select("domain", F.xxhash64("domain").alias("key_hash"),
                                 F.coalesce("listed", F.lit(False)).alias("listed")), "url-keys")
    n_listed, n_keys = marked.filter("listed").count(), marked.count()
    first = BloomLevel.sized(1, n_listed, min(0.5, max(n_listed, 1) / max(n_keys, 1)))
    levels = build_cascade(marked) if first.n_bits // 8 <= max_filter_bytes else None
    if levels is None:
        hit = (universe.select("host", F.explode(domains(F.col("host"))).alias("domain"))
               .join(marked.filter("listed"), "domain", "left_semi").select("host").distinct())
        pages = pages.join(hit.withColumn("_hit", F.lit(True)), "host", "left")
        blocked = F.col("_hit").isNotNull()
    else:
        cascade = spark.sparkContext.broadcast(levels)

        @F.pandas_udf("boolean")
        def any_listed(keys: pd.Series) -> pd.Series:
            sizes = keys.str.len().to_numpy()
            flat = np.concatenate([*keys, np.empty(0, np.int64)]).astype(np.int64).view(np.uint64)
            hits = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[is_listed(cascade.value, flat)],
                               minlength=len(sizes))
            return pd.Series(hits > 0)

        blocked = any_listed(F.transform(domains(F.col("host")), lambda d: F.xxhash64(d)))
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)
    return (pages.withColumn("_blocked", blocked)
            .withColumn("verdict", F.coalesce(verdict, F.when(F.col("_blocked"), "block").otherwise("allow")))
            .drop("_blocked", "_hit"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge every stored page by the rules and by a block list drawn from its hosts' names."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url")
    hosts = pages.select(split_url(F.col("url"))[0].alias("host")).distinct()
    return judge(pages, listed_domains(hosts, BLOCKED_WORDS)).select("page_id", "host", "path", "rule", "verdict")
