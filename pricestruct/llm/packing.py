"""Packing of documents into training sequences of fixed length.

Documents longer than a sequence are cut; what does not fill a sequence goes to the
tightest one with room for it.  No sequence gets two documents of one source or of one
group of copies.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestruct.functions.shipping import ship_module
from pricestruct.llm.line_dedup import document_key
from pricestruct.llm.near_dedup import near_copies
from pricestruct.llm.staging import stage, whole_text

ship_module(__name__)

CAPACITY = 8192       # byte tokens in a sequence
SHARD_PIECES = 4096   # pieces that one task packs together


class Bins:
    """Open sequences by the room they have left.

    Each carries bitmaps of the sources and of the copy groups in it.  A piece goes to the
    first sequence from its own size upward that has neither its source nor its group.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: list[tuple[int, int]] = []   # (room left, number), sorted
        self.sources: list[int] = []             # bitmap by number
        self.groups: list[int] = []

    def place(self, size: int, source: int, group: int) -> tuple[int, int]:
        """Number of the chosen sequence and the piece's offset in it; ``source`` and
        ``group`` are bitmaps, 0 for none."""
        for at in range(bisect_left(self.rooms, (size, -1)), len(self.rooms)):
            room, number = self.rooms[at]
            if not (self.sources[number] & source or self.groups[number] & group):
                del self.rooms[at]
                break
        else:
            room, number = self.capacity, len(self.sources)
            self.sources.append(0)
            self.groups.append(0)
        self.sources[number] |= source
        self.groups[number] |= group
        if room > size:
            insort(self.rooms, (room - size, number))
        return number, self.capacity - room


def pack_shard(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack one shard, largest pieces first."""
    pieces = pieces.sort_values(["length", "source", "copies", "doc_id", "piece"],
                                ascending=[False, True, True, True, True], kind="stable")
    bits = lambda column: [0 if code < 0 else 1 << code for code in pd.factorize(column)[0].tolist()]
    groups = [copies | cluster << len(pieces) for copies, cluster in zip(bits(pieces["copies"]), bits(pieces["cluster"]))]
    bins = Bins(capacity)
    placed = [bins.place(*row) for row in zip(pieces["length"].tolist(), bits(pieces["source"]), groups)]
    return pieces.assign(bin=[number for number, _ in placed], bin_offset=[offset for _, offset in placed])


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
            cluster_col: str | None = None) -> DataFrame:
    """What packing needs to know of every document: a small row without the text."""
    text = whole_text(text_col)
    cluster = F.lit(None).cast("long") if cluster_col is None else F.col(cluster_col)
    # ids travel as text: pandas would round large ones beside a null
    return docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       F.xxhash64(text).alias("copies"), cluster.alias("cluster"), F.octet_length(text).alias("size"))


def pack(docs: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", cluster_col: str | None = None) -> DataFrame:
    """Assign every byte of every text to a sequence of at most ``capacity`` bytes.

    Returns doc_id, piece (from 0), piece_start (byte in the text), length, sequence_id and
    sequence_offset.  Null and empty texts have no bytes and give no rows; a null source
    conflicts with none.  Equal texts are copies of one another, and so are texts with the
    same value in ``cluster_col``, if given.  Other columns of ``docs`` are ignored.
    """
    return pack_measured(measure(docs, id_col, text_col, source_col, cluster_col), capacity)


def pack_measured(sizes: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack the documents that ``sizes`` describes, as :func:`measure` does.

    Documents are dealt into shards by id, about ``SHARD_PIECES`` pieces each, and every
    shard is packed by itself, so that no task grows with the corpus.
    """
    named = F.when(F.col("cluster").isNotNull(), F.hex(F.xxhash64("cluster")))
    sizes = stage(sizes.withColumn("cluster", named), "sizes")
    total = sizes.agg(F.sum(F.ceil(F.col("size") / capacity))).first()[0] or 0
    shards = max(1, round(int(total) / SHARD_PIECES))
    piece = F.explode(F.sequence(F.lit(0), F.ceil(F.col("size") / capacity).cast("int") - 1))
    pieces = (sizes.filter("size > 0").withColumn("piece", piece)
              .withColumn("piece_start", F.col("piece") * F.lit(capacity))
              .withColumn("length", F.least(F.lit(capacity), F.col("size") - F.col("piece_start")))
              .withColumn("shard", F.pmod(F.xxhash64("doc_id", "copies", "piece"), F.lit(shards))))
    columns = "doc_id string, piece int, piece_start int, length int, shard long, bin int, bin_offset int"
    names = [c.split()[0] for c in columns.split(", ")]
    packed = (pieces.select("doc_id", "source", "copies", "cluster", "piece", "piece_start", "length", "shard")
              .groupBy("shard").applyInPandas(lambda shard: pack_shard(shard, capacity)[names], columns))
    return packed.select(F.col("doc_id").cast("long").alias("doc_id"), "piece", "piece_start", "length",
                         F.concat_ws("-", "shard", "bin").alias("sequence_id"),
                         F.col("bin_offset").alias("sequence_offset"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack all stored documents, near copies apart from each other."""
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumn("key", document_key("doc_id", "text"))
    classes = near_copies(docs, "key").distinct().toDF("cluster", "class_id")
    sizes = measure(docs, cluster_col="key")
    return pack_measured(sizes.join(classes, "cluster").withColumn("cluster", F.col("class_id")).drop("class_id"))
