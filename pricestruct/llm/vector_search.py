"""Nearest vectors by cosine, from inverted lists scanned a few dimensions at a time.

All vectors are turned by one random rotation, after which any few dimensions hold a fair
sample of a distance.  Within a list, candidates are compared on one block of dimensions
after another, and a candidate is given up as soon as a test on its partial distance says
that the full one cannot be among the nearest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricestruct.functions.shipping import ship_module
from pricestruct.llm.staging import stage

ship_module(__name__)

SAMPLE = 16384       # vectors that the lists are fitted to, at most
MAX_LISTS = 4096
PART_ROWS = 8192     # vectors of a list that one task scans together
DIMENSIONS = 16      # dimensions added to a partial distance in one go
DOUBT = 2.1          # width of the test; larger gives up later
RECALL = 0.98        # share of true neighbours that the probed lists are to hold


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors in double precision at length 1, without overflow on the way."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Lists:
    """Centres of the inverted lists, how many a query probes, the rotation, and a few
    stored vectors that give every query a first bound."""

    centres: np.ndarray
    probes: int
    rotation: np.ndarray
    known: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, n_stored: int, k: int, seed: int = 11) -> "Lists":
        """Cluster a sample, then find the number of lists that hold ``RECALL`` of the true
        neighbours of sample vectors."""
        rng = np.random.default_rng(seed)
        points = unit(vectors)
        n_lists = min(MAX_LISTS, max(1, math.isqrt(n_stored) // 4), max(1, len(points) // 8))
        centres = points[rng.choice(len(points), n_lists, replace=False)]
        for _ in range(10):
            own = np.argmax(points @ centres.T, axis=1)
            sums = np.stack([np.bincount(own, points[:, d], n_lists) for d in range(points.shape[1])], axis=1)
            size = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
            centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
        own = np.argmax(points @ centres.T, axis=1)
        asked = points[rng.choice(len(points), min(512, len(points)), replace=False)]
        near = np.argsort(-(asked @ points.T), axis=1)[:, 1:k + 1]
        place = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)
        needed = np.sort(np.take_along_axis(place, own[near], axis=1), axis=None)
        probes = 1 + int(needed[math.ceil(RECALL * len(needed)) - 1]) if len(needed) else n_lists
        rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
        return cls(centres, probes, rotation, points[:1024])

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        return np.argsort(-(unit(vectors) @ self.centres.T), axis=1, kind="stable")[:, :count]


def scan(query: np.ndarray, columns: np.ndarray, bound: float) -> np.ndarray:
    """Places of the candidates that may lie within the squared distance ``bound``.

    ``columns`` holds one rotated dimension a row.  Of a distance d over all D dimensions,
    m rotated ones hold about m / D; a candidate goes once its part is larger than that
    share of the bound, widened by the doubt that is left after m dimensions.
    """
    total = len(query)
    alive = np.arange(columns.shape[1])
    part = np.zeros(len(alive))
    for at in range(0, total, DIMENSIONS):
        gap = columns[at:at + DIMENSIONS, alive] - query[at:at + DIMENSIONS, None]
        part += (gap * gap).sum(axis=0)
        seen = min(at + DIMENSIONS, total)
        share = 1.0 if seen == total else seen / total * (1 + DOUBT / math.sqrt(seen)) ** 2
        stays = part <= bound * share + 1e-12
        alive, part = alive[stays], part[stays]
    return alive


def search_part(stored: pd.DataFrame, asked: pd.DataFrame, lists: Lists, k: int) -> pd.DataFrame:
    """The k nearest stored vectors of one part of a list for every query sent to it."""
    rows: list[tuple] = []
    if len(stored) and len(asked):
        points, queries = unit(np.stack(stored["vec"])), unit(np.stack(asked["vec"]))
        first = stored["first_id"].to_numpy()
        columns = np.ascontiguousarray((points @ lists.rotation).T)
        turned = queries @ lists.rotation
        bounds = 2 - 2 * queries @ lists.known.T
        bounds = np.sort(bounds, axis=1)[:, k - 1] if bounds.shape[1] >= k else np.full(len(queries), 4.0)
        for i, query_id in enumerate(asked["first_id"]):
            found = scan(turned[i], columns, bounds[i] + 1e-9)
            score = (points[found] * queries[i]).sum(axis=1)
            best = np.lexsort((first[found], -score))[:k]
            rows += zip([query_id] * len(best), first[found[best]], score[best])
    return pd.DataFrame(rows, columns=["query_first", "first_id", "score"])


def usable(vectors: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """(id, vec) of the vectors that have a direction."""
    vec = F.col(vec_col)
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(vec.isNotNull() & finite & F.exists(vec, lambda x: x != 0))
            .select(F.col(id_col).alias("vec_id"), F.transform(vec, lambda x: x + F.lit(0).cast("float")).alias("vec")))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id",
                       vec_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every row that the condition ``is_query`` picks.

    Returns query_id, rank (from 1), vec_id, score: the cosine of the original vectors, the
    largest first, ties to the smaller id.  Vectors that are null, zero or hold a null or
    non-finite component take no part, nor do those of another length than the most common
    one.  With fewer candidates all are returned.

    Equal vectors are searched as one, by their k + 1 smallest ids, so that a vector that
    fills a large part of the table costs no more than any other.
    """
    rows = usable(vectors, id_col, vec_col)
    lengths = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    rows = rows.filter(F.size("vec") == (lengths[0]["n"] if lengths else 0))
    turn = F.row_number().over(Window.partitionBy("vec").orderBy("vec_id"))
    groups = stage(rows.withColumn("turn", turn).filter(F.col("turn") <= k + 1).groupBy("vec")
                   .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                   .withColumn("first_id", F.col("ids")[0]), "vector-groups")
    n_stored = groups.count()
    empty = "query_id long, rank int, vec_id long, score double"
    if not n_stored:
        return vectors.sparkSession.createDataFrame([], empty)
    sample = groups.orderBy(F.xxhash64("first_id")).limit(SAMPLE).select("first_id", "vec").toPandas()
    lists = Lists.fit(np.stack(sample["vec"]), n_stored, k + 1)
    known_ids = sample["first_id"].to_numpy()[:len(lists.known)]

    @F.pandas_udf("array<struct<first_id: long, score: double>>")
    def nearest_known(vec: pd.Series) -> pd.Series:
        found = []
        for query in unit(np.stack(vec)):
            score = (lists.known * query).sum(axis=1)
            best = np.lexsort((known_ids, -score))[:k + 1]
            found.append([{"first_id": int(known_ids[i]), "score": float(score[i])} for i in best])
        return pd.Series(found)

    @F.pandas_udf("array<int>")
    def list_numbers(vec: pd.Series, count: pd.Series) -> pd.Series:
        return pd.Series(list(lists.nearest(np.stack(vec), int(count.iloc[0])).astype(np.int32)))

    stored = groups.withColumn("list", list_numbers("vec", F.lit(1))[0])
    sizes = stored.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"))
    sizes = F.broadcast(stage(sizes, "list-sizes"))          # one row a list
    stored = stored.join(sizes, "list").select(
        "list", F.pmod(F.xxhash64("first_id"), "parts").cast("int").alias("part"), "first_id", "vec")
    queries = stage(vectors.filter(is_query).select(F.col(id_col).alias("vec_id"))
                    .join(rows, "vec_id").join(groups.select("vec", "first_id"), "vec")
                    .select(F.col("vec_id").alias("query_id"), F.col("first_id").alias("query_first"), "vec"),
                    "vector-queries")
    distinct = queries.groupBy("query_first").agg(F.first("vec").alias("vec"))
    asked = (distinct
             .select(F.col("query_first").alias("first_id"), "vec",
                     F.explode(list_numbers("vec", F.lit(lists.probes))).alias("list"))
             .join(sizes, "list")
             .select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "first_id", "vec"))
    found = (stored.groupBy("list", "part").cogroup(asked.groupBy("list", "part"))
             .applyInPandas(lambda s, a: search_part(s, a, lists, k + 1),
                            "query_first long, first_id long, score double"))
    # the vectors behind the first bound may lie in lists that are not probed
    known = distinct.select("query_first", F.explode(nearest_known("vec")).alias("near")).select("query_first", "near.*")
    found = found.union(known).groupBy("query_first", "first_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_first").orderBy(F.desc("score"), "first_id")
    nearest = found.withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= k + 1)
    members = nearest.join(groups.select("first_id", "ids"), "first_id").select("query_first", "ids", "score")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.drop("vec").join(members, "query_first")
            .select("query_id", F.explode("ids").alias("vec_id"), "score").filter("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Five nearest embeddings of every fiftieth one, out of all."""
    return nearest_neighbours(spark.read.parquet(f"{base}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
