"""Lines that documents have in common, removed everywhere but in the first place.

All documents are read as sequences of line ids.  The suffixes of these sequences are put
in order by their first line, then by their first two, four and so on, each order made by
sorting pairs of places in the one before.  Suffixes that share a place in an order begin
with the same lines: they are an interval of the suffix array with that common prefix.  In
each interval all copies but the earliest are later copies, and their lines go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricestruct.llm.staging import stage, whole_text

MIN_CHARS = 20     # characters that a repeated run of lines has at least

SEQUENCE = ("doc", "segment")


def document_key(id_col: str, text_col: str) -> Column:
    """Tells documents apart and puts them in order, also where ids are null or repeated."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(whole_text(text_col)).alias("text"))


def bare(line: Column) -> Column:
    """A line without the white space around it."""
    return F.trim(F.translate(line, "\t\r", "  "))


def in_order(keys: DataFrame, *columns: str) -> DataFrame:
    """Number distinct ``keys`` in the order of ``columns``: each task sorts one range of
    them, and row numbers grow from task to task."""
    place = F.monotonically_increasing_id().alias("place")
    return stage(keys.repartitionByRange(*columns).sortWithinPartitions(*columns).select(*columns, place), "places")


def repeated_sequences(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Stretches of lines that all occur more than once: doc, segment, line_no, size, place.

    ``line_no`` counts the lines that are not blank, so that a run goes on over blank ones.
    Lines that occur once end a stretch, as no repeated run goes over them.
    """
    filled = F.filter(F.transform(F.split(whole_text(text_col), "\n"), bare), lambda x: x != "")
    line = F.posexplode(filled).alias("line_no", "line")
    lines = (docs.select(document_key(id_col, text_col).alias("doc"), line)
             .select("doc", "line_no", F.length("line").alias("size"), F.unhex(F.md5("line")).alias("line_id")))
    lines = stage(lines, "lines")
    repeated = lines.groupBy("line_id").count().filter("count > 1").select("line_id")
    found = lines.join(in_order(repeated, "line_id"), "line_id").drop("line_id").dropDuplicates(["doc", "line_no"])
    count = F.row_number().over(Window.partitionBy("doc").orderBy("line_no"))
    return stage(found.withColumn("segment", F.col("line_no") - count), "sequences")


def shortest_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """Add ``ahead`` and ``behind``: how many lines from each one on, and up to it, make
    ``min_chars`` characters; null where the stretch has too few.

    Every repeated run that is long enough is made up of such shortest ones.
    """
    line = Window.partitionBy(*SEQUENCE).orderBy("line_no")
    until = F.sum("size").over(line)
    lines = lines.withColumn("until", until).withColumn("before", F.col("until") - F.col("size"))
    total = F.max("until").over(Window.partitionBy(*SEQUENCE))
    ahead = F.count(F.lit(1)).over(Window.partitionBy(*SEQUENCE).orderBy("before").rangeBetween(0, min_chars - 1))
    behind = F.count(F.lit(1)).over(Window.partitionBy(*SEQUENCE).orderBy("until").rangeBetween(1 - min_chars, 0))
    return (lines.withColumn("ahead", F.when(total - F.col("before") >= min_chars, ahead))
            .withColumn("behind", F.when(F.col("until") >= min_chars, behind)).drop("until", "before"))


def later_copies(lines: DataFrame, prefix: int) -> DataFrame:
    """(doc, line_no) of the lines in later copies of runs of ``prefix`` to 2 * prefix - 1
    lines.  ``place`` orders suffixes by their first ``prefix`` lines; two places that
    overlap name a longer run."""
    onward = Window.partitionBy(*SEQUENCE).orderBy("line_no").rowsBetween(0, prefix - 1)
    starts = lines.select("doc", "line_no", F.collect_list(F.coalesce("place", F.lit(-1))).over(onward).alias("places"))
    # a run that ends at a line starts behind - 1 lines earlier
    runs = lines.select("doc", F.explode(F.array(
        F.struct(F.col("line_no").cast("long").alias("line_no"), F.col("ahead").alias("n")),
        F.struct((F.col("line_no") - F.col("behind") + 1).alias("line_no"), F.col("behind").alias("n")))).alias("run"))
    wanted = runs.select("doc", "run.*").filter((F.col("n") >= prefix) & (F.col("n") < 2 * prefix)).distinct()
    named = wanted.join(starts, ["doc", "line_no"])
    named = named.select("doc", "line_no", "n", F.col("places")[0].alias("head"),
                         F.get("places", (F.col("n") - prefix).cast("int")).alias("tail")).filter("head >= 0 and tail >= 0")
    interval = ["n", "head", "tail"]
    first = (named.groupBy(*interval).agg(F.min(F.struct("doc", "line_no")).alias("first"), F.count(F.lit(1)).alias("copies"))
             .filter("copies > 1").drop("copies"))
    return (named.join(first, interval).filter(F.struct("doc", "line_no") > F.col("first"))
            .select("doc", F.explode(F.sequence("line_no", F.col("line_no") + F.col("n") - 1)).alias("line_no")))


def doubled(lines: DataFrame, prefix: int) -> DataFrame:
    """Order the suffixes by twice as many lines; a place is null where no other suffix
    begins with them."""
    ahead = F.lead("place", prefix).over(Window.partitionBy(*SEQUENCE).orderBy("line_no"))
    pairs = lines.withColumn("tail", ahead).withColumnRenamed("place", "head")
    keys = pairs.groupBy("head", "tail").count().filter("count > 1 and head is not null and tail is not null")
    return stage(pairs.join(in_order(keys.select("head", "tail"), "head", "tail"), ["head", "tail"], "left")
                 .drop("head", "tail"), "sequences")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc, line_nos): the lines of each document that lie in a later copy of a run with
    ``min_chars`` characters or more, counted without blank lines."""
    lines = shortest_runs(repeated_sequences(docs, id_col, text_col), min_chars)
    lines = stage(lines, "sequences")
    longest = lines.agg(F.max(F.greatest("ahead", "behind"))).first()[0] or 0
    prefix, found = 1, None
    while prefix <= longest:
        copies = later_copies(lines, prefix)
        found = copies if found is None else found.union(copies)
        prefix *= 2
        if prefix <= longest:
            lines = doubled(lines, prefix // 2)
    if found is None:
        found = lines.select("doc", "line_no").limit(0)
    return found.groupBy("doc").agg(F.collect_set("line_no").alias("line_nos"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_chars: int = MIN_CHARS) -> DataFrame:
    """Delete later copies of repeated lines from every text; adds ``n_removed``.

    Lines are equal when they agree without the white space around them.  Blank lines stay,
    and a repeated run may go over them.  The copy in the
    document with the smallest id (null first) stays, within a document the first.  Rows
    that repeat both id and text keep the same lines.  Null and empty texts stay as they
    are; a text that loses all its lines becomes empty or keeps blank lines.  A column
    named n_removed is replaced.
    """
    gone = repeated_lines(docs, id_col, text_col, min_chars)
    lines = F.transform(F.split(text_col, "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line")))
    blank = F.filter(lines, lambda x: bare(x["line"]) == "")
    filled = F.filter(F.filter(lines, lambda x: bare(x["line"]) != ""), lambda _, n: ~F.array_contains("line_nos", n))
    left = F.transform(F.sort_array(F.concat(blank, filled)), lambda x: x["line"])
    joined = docs.drop("n_removed").withColumn("doc", document_key(id_col, text_col)).join(gone, "doc", "left")
    return (joined.withColumn(text_col, F.when(F.col("line_nos").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n")))
            .withColumn("n_removed", F.coalesce(F.size("line_nos"), F.lit(0))).drop("doc", "line_nos"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """All stored documents without the lines that earlier ones have."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_removed", "text")
