"""Hard negatives: rows of other labels that score nearly as high as a row of the same label.

Scores are exact integers, yet come from float32 matrix products.  The components are taken
modulo a few primes, small enough for every product to be exact; the Chinese remainder
theorem then gives back the signed score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricestruct.functions.shipping import ship_module
from pricestruct.llm.staging import stage

ship_module(__name__)

PART_ROWS = 8192       # rows that one task scores together
PART_ANCHORS = 16384   # anchors that meet them there
STEP = 256             # anchors scored in one go
DIMENSIONS = 1024      # dimensions summed before the next reduction
LARGEST = 2.0 ** 56    # squared length up to which a hundred times a score fits in 64 bits


def primes_from(limit: int) -> list[int]:
    """Odd primes below ``limit``, the largest first."""
    return [p for p in range(limit - 1, 2, -1) if p % 2 and all(p % d for d in range(3, math.isqrt(p) + 1, 2))]


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from -prime / 2 to prime / 2."""
    half = prime // 2
    return (values + half) % prime - half


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of integer matrices, exactly.

    A remainder is at most half a prime, so a sum over the dimensions taken together stays
    below 2 ** 24, where float32 still holds every integer.  Primes are added until their
    product exceeds the range that the lengths of the rows leave for a score.
    """
    lengths = [math.sqrt(max(int((m * m).sum(axis=1).max()), 1)) for m in (left, right)]
    span = 2.001 * lengths[0] * lengths[1] + 1
    width = min(left.shape[1], DIMENSIONS)
    scores, unit = np.zeros((len(left), len(right)), np.int64), 1
    for prime in primes_from(int(2 * math.sqrt(2 ** 24 / max(width, 1)))):
        if unit > span:
            break
        a, b = (centred(m, prime).astype(np.float32) for m in (left, right))
        rest = np.zeros(scores.shape, np.int64)
        for at in range(0, a.shape[1], DIMENSIONS):
            rest += (a[:, at:at + DIMENSIONS] @ b[:, at:at + DIMENSIONS].T).astype(np.int64)
        # the digit of the score in the mixed base of the primes so far
        scores += unit * centred((rest - scores) % prime * pow(unit, -1, prime), prime)
        unit *= prime
    return scores


def scored(rows: pd.DataFrame, anchors: pd.DataFrame, scale: float):
    """(anchors, rows by id, their scores), a few anchors at a time."""
    if not len(rows) or not len(anchors):
        return
    rows = rows.sort_values("vec_id")
    whole = [np.floor(scale * np.stack(t["vec"]).astype(np.float64)).astype(np.int64) for t in (rows, anchors)]
    for at in range(0, len(anchors), STEP):
        yield anchors.iloc[at:at + STEP], rows, exact_products(whole[1][at:at + STEP], whole[0])


def best_positives(rows: pd.DataFrame, anchors: pd.DataFrame, scale: float, count: int) -> pd.DataFrame:
    """The highest-scoring other rows for each anchor; ``rows`` share the anchors' label."""
    found = []
    for some, stored, scores in scored(rows, anchors, scale):
        ids = stored["vec_id"].to_numpy()
        for anchor, score in zip(some["vec_id"], scores):
            best = np.argsort(-score, kind="stable")[:count + 1]
            best = best[ids[best] != anchor][:count]
            found += zip([anchor] * len(best), ids[best], score[best])
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])


def best_negatives(rows: pd.DataFrame, anchors: pd.DataFrame, scale: float, count: int, low: int,
                   high: int) -> pd.DataFrame:
    """For each anchor and positive, the highest-scoring rows of other labels in the window."""
    found = []
    for some, stored, scores in scored(rows, anchors, scale):
        ids, labels = stored["vec_id"].to_numpy(), stored["label"].to_numpy()
        for anchor, label, positives, score in zip(some["vec_id"], some["label"], some["positives"], scores):
            tops = [p["positive_score"] for p in positives]
            others = np.flatnonzero((labels != label) & (100 * score >= low * min(tops)) & (100 * score <= high * max(tops)))
            others = others[np.argsort(-score[others], kind="stable")]
            for p, top in zip(positives, tops):
                first = np.searchsorted(-100 * score[others], -high * top)
                fits = others[first:first + count]
                fits = fits[100 * score[fits] >= low * top]
                found += zip([anchor] * len(fits), [p["positive_id"]] * len(fits), [top] * len(fits), ids[fits],
                             score[fits])
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def usable(vectors: DataFrame, scale: float) -> DataFrame:
    """(vec_id, label, vec) of the rows that can be scored, one for each id."""
    vec = F.col("embedding")
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate(vec, F.lit(0.0), lambda total, x: total + F.pow(F.floor(scale * x.cast("double")), F.lit(2.0)))
    rows = vectors.filter("vec_id is not null and label is not null and embedding is not null").filter(finite)
    rows = rows.filter((F.size(vec) > 0) & (square < LARGEST)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), vec.alias("vec"))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vec")).alias("row")).select("vec_id", "row.*")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: float = 256.0) -> DataFrame:
    """The best rows of other labels for every anchor and each of its positives.

    ``vectors`` has vec_id, label and embedding; other columns are ignored.  ``is_anchor``
    is a condition on vec_id.  A score is the inner product of the components
    floor(``scale`` * x).  An anchor's positives are the ``positives`` other rows of its label
    with the highest scores.  Negatives have ``low`` to ``high`` percent of a positive's score;
    the ``negatives`` highest are returned.  Ties go to the smaller id; where there are fewer
    rows, all are returned.

    Rows with a null id or label take no part, nor do vectors that are null or empty, hold a
    null or non-finite component, have another length than most, or are so long that a score
    could exceed 64 bits.  Of rows with the same id the one with the smallest label and vector
    counts.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    rows = stage(usable(vectors, scale), "scored-vectors")
    lengths = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    rows = rows.filter(F.size("vec") == (lengths[0]["n"] if lengths else 0))
    anchors = rows.filter(is_anchor)
    parts = max(1, math.ceil(rows.count() / PART_ROWS))
    groups = max(1, math.ceil(anchors.count() / PART_ANCHORS))

    # every part of the rows meets every group of anchors in a task of its own
    def dealt(table: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))))

    stored = dealt(rows, "part", parts, "group", groups)
    asked = dealt(anchors, "group", groups, "part", parts)
    alike = (stored.groupBy("label", "part", "group").cogroup(asked.groupBy("label", "part", "group"))
             .applyInPandas(lambda r, a: best_positives(r, a, scale, positives),
                            "anchor_id long, positive_id long, positive_score long"))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    tops = (alike.withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= positives)
            .groupBy(F.col("anchor_id").alias("vec_id"))
            .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asked = dealt(stage(anchors.join(tops, "vec_id"), "anchors"), "group", groups, "part", parts)
    found = (stored.groupBy("part", "group").cogroup(asked.groupBy("part", "group"))
             .applyInPandas(lambda r, a: best_negatives(r, a, scale, negatives, low, high),
                            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
