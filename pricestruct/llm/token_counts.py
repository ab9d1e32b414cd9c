"""Lengths of the documents in flat token files.

Such a file is one run of token ids, all of the same width, with an end-of-document id
after each document and no index beside it.  Blocks of a file are searched by different
tasks; where the last document before a block began is then found by a running maximum
over the blocks' last separators.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricestruct.functions.shipping import ship_module

ship_module(__name__)

BLOCK_TOKENS = 4 << 20


def separators(path: str, start: int, stop: int, separator: int, dtype: str) -> np.ndarray:
    """Places of the separators among the tokens ``start`` to ``stop`` of a file."""
    store, name = fs.FileSystem.from_uri(path)
    width = np.dtype(dtype).itemsize
    with store.open_input_file(name) as file:
        data = file.read_at((stop - start) * width, start * width)
    return start + np.flatnonzero(np.frombuffer(data, dtype) == separator)


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row for every document of the token files (``*.bin``) under ``folder``.

    Returns file, doc_no (from 0), first_token, n_tokens and closed.  Tokens after a file's
    last separator are a document that is not closed; a separator that follows another at
    once ends an empty document.  An empty file has no documents.
    """
    width = np.dtype(dtype).itemsize
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.bin")
             .option("recursiveFileLookup", "true").load(folder)
             .select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("size")).filter("size > 0"))
    last = F.floor((F.col("size") - 1) / block_tokens)
    blocks = (files.select("file", "size", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
              .repartition(F.col("file"), F.col("block")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                start = row.block * block_tokens
                stop = min(row.size, start + block_tokens)
                ends = separators(row.file, start, stop, separator, dtype)
                if stop == row.size and (not len(ends) or ends[-1] != stop - 1):
                    ends = np.append(ends, stop)     # the end of an open document
                yield pd.DataFrame({"file": [row.file], "block": [row.block], "size": [row.size], "ends": [ends]})

    found = blocks.mapInPandas(search, "file string, block long, size long, ends array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "file", "size", "ends",
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("carried_end"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("carried_docs"))
    docs = stitched.select("file", "size", "carried_end", "carried_docs", "ends", F.posexplode("ends").alias("at", "end"))
    first = 1 + F.when(F.col("at") == 0, F.col("carried_end")).otherwise(F.get("ends", F.col("at") - 1))
    return docs.select("file", (F.col("carried_docs") + F.col("at")).alias("doc_no"), first.alias("first_token"),
                       (F.col("end") - first).alias("n_tokens"), (F.col("end") < F.col("size")).alias("closed"))
