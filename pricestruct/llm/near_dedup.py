"""Near copies of documents: texts that share at least 0.8 of their five-word runs, repeated
ones counted as often as they occur.

Weighted MinHash signatures, cut into bands, bring likely pairs together; the runs
themselves decide.  Texts of the same words are handled as one from the start.  In a band
bucket with few texts all are compared.  In a larger one each is compared with a leader,
then, as long as that joins many, with the text that has the most links so far: the
original of a large family of copies soon leads its buckets, and the work stays in
proportion to the bucket.  Where a large bucket still holds several groups, such as pages
with much common boilerplate, its texts are joined on their rarest runs, which finds every
pair that is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricestruct.functions.shipping import ship_module
from pricestruct.llm.components import components
from pricestruct.llm.dart_minhash import STEP, mixed, signatures
from pricestruct.llm.staging import send_few_texts, stage

ship_module(__name__)

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 6      # finds a pair at 0.8 with probability 0.999, one at 0.5 with 0.3
SMALL_BUCKET = 6         # texts that are all compared with one another
TOGETHER = 1 << 20       # characters of texts that are sketched together
RUN_TEXTS = 1024         # texts with one run that a task pairs with as many others
FEW_LINKS = 100          # leaders that find no more are the last; a join finds the other pairs

WORD = re.compile(r"\w+")
# Latin-1 with blanks for all that is in no word
PLAIN = bytes(i if WORD.match(chr(i)) else 32 for i in range(256))


def words_of(text: str) -> list[str]:
    """The words in small letters; texts in Latin-1 take a shorter way to the same."""
    text = text.lower()
    try:
        return text.encode("latin-1").translate(PLAIN).decode("latin-1").split()
    except UnicodeEncodeError:
        return WORD.findall(text)


def sketch(texts: list[str]) -> pd.DataFrame:
    """Digest of the words, a key for each band, and the runs as sorted 32-bit hashes, of up to
    256 texts at once.

    A text shorter than a run is one run.  Repeated runs weigh by their count, and each
    repetition has a hash of its own, so that shares of hashes are shares of weight.
    """
    words = [words_of(text) for text in texts]
    out = [(None, [], None)] * len(texts)
    some = [i for i, own in enumerate(words) if own]
    if not some:
        return pd.DataFrame(out, columns=["digest", "bands", "runs"])
    filled = [words[i] + [""] * (WORDS - len(words[i])) for i in some]
    sizes = np.array([len(own) for own in filled])
    codes = pd.util.hash_array(np.array([w for own in filled for w in own], object), categorize=False)
    n = len(codes) - WORDS + 1
    runs = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(WORDS):
            runs = mixed(runs + codes[i:i + n])
    text = np.repeat(np.arange(len(some), dtype=np.uint64), sizes)
    whole = text[:n] == text[WORDS - 1:]
    runs = np.sort(text[:n][whole] << np.uint64(56) | runs[whole] >> np.uint64(8))
    first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
    runs, counts = runs[first], np.diff(np.append(first, len(runs)))
    text, runs = runs >> np.uint64(56), runs & np.uint64((1 << 56) - 1)

    signs = signatures(text.astype(np.int64), runs, counts.astype(float), len(some), BANDS * ROWS).reshape(-1, BANDS, ROWS)
    with np.errstate(over="ignore"):
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(some), 1))
        for i in range(ROWS):
            keys = mixed(keys * np.uint64(31) + signs[:, :, i])
        turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        short = mixed(np.repeat(runs, counts) + turn.astype(np.uint64) * STEP) >> np.uint64(32)
    short = np.sort(np.repeat(text, counts) << np.uint64(32) | short)
    short = short[np.append(True, short[1:] != short[:-1])]
    ends = np.searchsorted(short >> np.uint64(32), np.arange(1, len(some), dtype=np.uint64))
    packed = np.split(short.astype(np.uint32), ends)
    for i, bands, own in zip(some, keys.view(np.int64), packed):
        out[i] = blake2b(" ".join(words[i]).encode(), digest_size=16).digest(), bands, own.tobytes()
    return pd.DataFrame(out, columns=["digest", "bands", "runs"])


def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Sketch texts together as long as they are not many or long.

    Of equal texts in a batch all get the digest, but only the first gets bands and runs.
    """
    for batch in batches:
        codes, texts = pd.factorize(batch.fillna(""))
        ends = np.cumsum([len(t) for t in texts]) // TOGETHER
        groups = groupby(range(len(texts)), lambda i: (ends[i], i // 256))
        found = [row for _, group in groups for row in sketch([texts[i] for i in group]).itertuples(index=False, name=None)]
        again = pd.Series(codes).duplicated()
        yield pd.DataFrame([(found[code][0], None, None) if repeated else found[code] for code, repeated in zip(codes, again)],
                           columns=["digest", "bands", "runs"])


def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    def jaccard(a: bytes, b: bytes) -> float:
        a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        both = len(np.intersect1d(a, b, assume_unique=True))
        return both / (len(a) + len(b) - both)
    return pd.Series([jaccard(a, b) for a, b in zip(left, right)], dtype="float64")


def compared(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Similarity of every pair (a, b)."""
    score = F.pandas_udf(similarity, "double")
    left = runs.toDF("a", "left_runs")
    right = runs.toDF("b", "right_runs")
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", score("left_runs", "right_runs").alias("similarity")))


def ordered(left, right) -> list:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def rare_runs(texts: DataFrame, runs: DataFrame, threshold: float) -> DataFrame:
    """The rarest runs of every text (digest, component), as many as a partner must meet.

    Runs are placed from the rarest among ``texts`` to the most common, ties by hash.  Two
    texts at ``threshold`` first meet within the places given here, and within the fewer
    places marked ``early`` of the smaller text.
    """
    @F.pandas_udf("array<int>")
    def numbers(packed: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(b, np.int32) for b in packed], dtype=object)

    size = (F.length("runs") / 4).cast("int").alias("size")
    found = texts.join(runs, "digest").select("digest", "component", size, F.explode(numbers("runs")).alias("run"))
    found = stage(found, "text-runs")
    common = found.groupBy("run").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    # a run of one text only takes up a place
    text = Window.partitionBy("digest")
    alone = F.col("size") - F.count(F.lit(1)).over(text)
    placed = found.join(common, "run").withColumn("place", alone + F.row_number().over(text.orderBy("texts", "run")))
    places = lambda share: F.floor(F.col("size") * (1 - share) + 1e-6) + 1
    return (placed.filter(F.col("place") <= places(threshold))
            .select("run", "digest", "component", "size", "place",
                    (F.col("place") <= places(2 * threshold / (1 + threshold))).alias("early")))


def pairs_between_groups(texts: DataFrame, runs: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of texts in different components, among them all at ``threshold``.

    One text of such a pair is outside the run's largest component, so a family of copies
    is never paired with itself.  Runs of many texts are split over tasks on both sides.
    """
    rare = stage(rare_runs(texts, runs, threshold), "rare-runs")
    parts = lambda texts: F.ceil(texts / RUN_TEXTS).cast("int")
    sizes = (rare.groupBy("run", "component").agg(F.count(F.lit(1)).alias("n"), F.max("early").alias("early"))
             .groupBy("run").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                 F.sum("n").alias("all"), F.max("n").alias("most"), F.max("early").alias("early"))
             .filter("early and all > most")
             .select("run", "largest", parts(F.col("all") - F.col("most")).alias("lefts"), parts(F.col("all")).alias("rights")))
    rare = rare.join(sizes, "run")
    own = lambda count: F.pmod(F.xxhash64("digest"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["digest", "component", "size", "place", "early"]
    left = (rare.filter("component <> largest").withColumn("l", own("lefts")).withColumn("r", every("rights"))
            .select("run", "l", "r", F.struct(*columns).alias("x")))
    right = (rare.withColumn("r", own("rights")).withColumn("l", every("lefts"))
             .select("run", "l", "r", F.struct(*columns).alias("y")))
    # what both can still share from this run on, against what the threshold asks for
    rest = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")) + 1
    enough = rest + 1e-6 >= (F.col("x.size") + F.col("y.size")) * (threshold / (1 + threshold))
    early = F.when(F.col("x.size") <= F.col("y.size"), F.col("x.early")).otherwise(F.col("y.early"))
    return (left.join(right, ["run", "l", "r"]).filter((F.col("x.component") != F.col("y.component")) & early & enough)
            .select(*ordered(F.col("x.digest"), F.col("y.digest"))).distinct())


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                threshold: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for every document; a class is named by its smallest id.

    Documents are in one class when a chain of pairs at ``threshold`` or more joins them.
    Case and punctuation don't count.  A document without words, null or empty, is a class
    of its own.  Repeated rows fall in one class, as any copies do.  Other columns of
    ``docs`` are ignored; an empty table gives no rows.
    """
    send_few_texts(docs.sparkSession)
    sketched = F.pandas_udf(sketches, "digest binary, bands array<long>, runs binary")
    rows = docs.select(F.col(id_col).alias("doc_id"), sketched(F.col(text_col).cast("string")).alias("s"))
    rows = stage(rows.select("doc_id", "s.*"), "sketches")
    # most bands have one text; the others are counted again without copies
    size = F.count(F.lit(1)).over(Window.partitionBy("band"))
    shared = (rows.select("digest", F.explode("bands").alias("band")).withColumn("size", size).filter("size > 1")
              .select("digest", "band").distinct())
    members = stage(shared.withColumn("size", size).filter("size > 1"), "buckets")
    runs = stage(rows.filter("runs is not null").select("digest", "runs")
                 .join(members.select("digest").distinct(), "digest", "left_semi")
                 .groupBy("digest").agg(F.first("runs").alias("runs")), "runs")

    small = members.filter(F.col("size") <= SMALL_BUCKET).select("band", "digest")
    within = (small.toDF("band", "a").join(small.toDF("band", "b"), "band").filter("a < b").select("a", "b"))
    large = members.filter(F.col("size") > SMALL_BUCKET)
    leaders = large.groupBy("band").agg(F.min("digest").alias("leader"))
    led = large.join(leaders, "band").filter("digest > leader").select("leader", "digest")
    pairs = within.union(led).distinct()
    seen = stage(compared(pairs, runs), "links")
    while True:
        links = seen.filter(F.col("similarity") >= threshold)
        groups = components(links)
        degrees = links.select(F.explode(F.array("a", "b")).alias("digest")).groupBy("digest").count()
        placed = (large.select("band", "digest").join(groups.withColumnRenamed("node", "digest"), "digest", "left")
                  .join(degrees, "digest", "left")
                  .select("band", "digest", F.coalesce("component", "digest").alias("component"),
                          F.coalesce("count", F.lit(0)).alias("degree")))
        leaders = placed.groupBy("band").agg(F.max_by(F.struct("digest", "component"), F.struct("degree", "digest")).alias("top"))
        pairs = (placed.join(leaders, "band").filter("component <> top.component")
                 .select(*ordered(F.col("digest"), F.col("top.digest"))).distinct()
                 .join(seen, ["a", "b"], "left_anti"))
        new = stage(compared(pairs, runs), "links")
        seen = seen.union(new)
        found = new.filter(F.col("similarity") >= threshold).count()
        if found <= FEW_LINKS:
            break
    several = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    texts = stage(placed.join(several, "band", "left_semi").select("digest", "component").distinct(), "ungrouped")
    links = seen.filter(F.col("similarity") >= threshold)
    if texts.head(1):
        pairs = pairs_between_groups(texts, runs, threshold).join(seen, ["a", "b"], "left_anti")
        new = stage(compared(pairs, runs).filter(F.col("similarity") >= threshold), "links")
        found += len(new.head(1))
        links = links.union(new)
    if found:
        groups = components(links)
    named = (rows.select("doc_id", "digest").join(groups.withColumnRenamed("node", "digest"), "digest", "left")
             .select("doc_id", F.coalesce("component", "digest").alias("component")))
    classes = named.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return named.join(classes, "component", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """Near copies among all stored documents."""
    return near_copies(spark.read.parquet(f"{base}/documents.parquet"))
