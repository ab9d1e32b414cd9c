"""Credentials in texts: three fixed forms, and strings too random to be words.

Everything runs as column expressions.  Spark has no function that gives the position of
every match of a pattern, so positions are summed up from the lengths of the matches and
of the pieces that the same pattern splits the text into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestruct.llm.staging import whole_text

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

# The symbols a candidate may hold; a symbol's place here is its place in the counts.
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

# Least entropy in bits of one window, by the character class of the candidate: 99 of 100
# random strings of 20 characters reach it.
CLASS_FLOORS = ((r"^[0-9a-fA-F]+$", 2.9), (r"^[0-9a-z_=-]+$|^[0-9A-Z_=-]+$", 3.4), (r".", 3.64))

# Never secrets, however random: words without digits or with a number after them, numbers,
# dates and ids with dashes, paths, and strings that call themselves samples.  Quantifiers that
# never give back (++) keep the time in proportion to the length.
ALLOWED = (r"^[^0-9]+$", r"^[0-9_=+/-]+$", r"^[a-z]+[0-9]{1,4}$",
           r"^(?:[A-Za-z]*+[0-9]{0,4}+[_=+/-]++)++[A-Za-z]*+[0-9]{0,4}+$",
           r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"^(?=/?[0-9]*+[a-z_-])/?[a-z0-9_-]++(?:/[a-z0-9_-]++)++/?$", r"(?i)example|sample|dummy|placeholder")

BLOCK = 256       # spans gathered before they are put away, as each one added copies those gathered

SPAN = "struct<start:int,rank:int,end:int>"
NONE = f"array<{SPAN}>"


def _spans(text: Column, pattern: str, rank: int, keep=None, group: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern``, in order.

    ``keep(match, value of group)`` drops matches after they took their place.
    """
    gaps = F.split(text, pattern, -1)
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
                         F.transform(gaps, lambda g: F.length(g)).alias("gap"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        good = part["hit"].isNotNull()
        if keep is not None:
            good = good & keep(part["hit"], part["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        full = F.size(state["found"]) >= BLOCK
        found = F.when(full, F.array().cast(NONE)).otherwise(state["found"])
        return F.struct(end.alias("at"), F.when(good, F.array_append(found, span)).otherwise(found).alias("found"),
                        F.when(full, F.array_append(state["blocks"], state["found"])).otherwise(state["blocks"]).alias("blocks"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(NONE).alias("found"), F.array().cast(f"array<{NONE}>").alias("blocks"))
    found = F.aggregate(parts, empty, add, lambda state: F.flatten(F.array_append(state["blocks"], state["found"])))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(NONE))


def _x_log_x(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)))).otherwise(F.lit(0.0))


def peak_entropy(candidate: Column, window: int) -> Column:
    """Largest Shannon entropy in bits over all windows of ``window`` characters.

    The symbol counts move with the window: one count goes up and one down a step, and
    the sum of count * log2(count) is mended by those two terms alone.
    """
    places = F.transform(F.split(candidate, ""), lambda c: F.instr(F.lit(SYMBOLS), c))
    # each step gets the symbol that enters the window and the one that leaves it, 0 for none
    steps = F.filter(F.arrays_zip(places.alias("new"), F.concat(F.array_repeat(F.lit(0), window), places).alias("old")),
                     lambda s: s["new"] > 0)

    def step(state: Column, moved: Column) -> Column:
        new, old, at = moved["new"], moved["old"], state["at"] + 1
        had = F.element_at(state["counts"], new)
        left = F.element_at(state["counts"], F.greatest(old, F.lit(1))) + F.when(old == new, 1).otherwise(0)
        counts = F.transform(state["counts"], lambda n, k: n + F.when(k == new - 1, 1).otherwise(0)
                             - F.when(k == old - 1, 1).otherwise(0))
        total = (state["total"] + _x_log_x(had + 1) - _x_log_x(had)
                 + F.when(old > 0, _x_log_x(left - 1) - _x_log_x(left)).otherwise(0.0))
        return F.struct(counts.alias("counts"), total.alias("total"),
                        F.when(at >= window, F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
                        at.alias("at"))

    start = F.struct(F.array_repeat(F.lit(0), len(SYMBOLS)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(float("inf")).alias("least"), F.lit(0).alias("at"))
    return F.aggregate(steps, start, step, lambda state: F.log2(F.lit(float(window))) - state["least"] / window)


def _is_random(candidate: Column, window: int) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | candidate.rlike(pattern)
    floor = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASS_FLOORS):
        floor = F.when(candidate.rlike(pattern), F.lit(bits)).otherwise(floor)
    return F.when(allowed, F.lit(False)).otherwise(peak_entropy(candidate, window) >= floor)


def find_secrets(docs: DataFrame, text_col: str = "text", window: int = 20) -> DataFrame:
    """Add ``secret_spans``: array of (start, rank, end) by start, then kind.

    ``rank`` is the place of the span's kind in ``KINDS``; positions count code points and
    ``end`` is exclusive.  A random string inside a span of another kind is not listed
    again.  A null or empty text has no spans; a column named ``secret_spans`` is replaced.
    """
    text = F.col("_text")
    fixed = F.concat(_spans(text, ASSIGN, 0, lambda hit, value: F.length(value) >= 12, group=2),
                     _spans(text, ACCESS, 1), _spans(text, HEX, 2))
    known = F.col("_fixed")
    extra = F.filter(F.col("_random"), lambda s: ~F.exists(
        known, lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"])))
    return (docs.withColumn("_text", whole_text(text_col))
            .withColumn("_fixed", fixed)
            .withColumn("_random", _spans(text, CANDIDATE, 3, lambda hit, _: _is_random(hit, window)))
            .withColumn("secret_spans", F.sort_array(F.concat(known, extra)))
            .drop("_text", "_fixed", "_random"))


def spell(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def redact(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret by ``mask``; texts without one stay as they are, null too."""
    text = F.col(text_col)

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] >= state["at"], F.struct(
            span["end"].alias("at"), F.concat(state["out"], before, F.lit(mask)).alias("out"),
        )).otherwise(F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("secret_spans", start, cut, lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return (find_secrets(docs, text_col)
            .withColumn(text_col, F.when(F.size("secret_spans") > 0, clean).otherwise(text))
            .select(*docs.columns))


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every stored document: counts, a digest of the fixed forms, all spans."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    spans = F.col("secret_spans")
    count = lambda rank: F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")
    return find_secrets(docs).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(spell(F.filter(spans, lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
        spell(spans).alias("spans"), count(3).alias("n_entropy"))
