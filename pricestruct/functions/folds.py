"""Order-dependent folds over short, bounded arrays.

Greedy spacing and leader clustering decide each element from what was kept
before it, so no window function expresses them.  They run as Spark's
higher-order ``aggregate`` over an explicitly sorted array that holds one
snapshot's candidates (a few hundred at most), never a whole table.
"""

from __future__ import annotations

from bisect import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def greedy_spacing(candidates: Column, min_distance: Column, price_field: str = "price") -> Column:
    """Keep a candidate unless it is closer than ``min_distance`` to one kept earlier.

    ``candidates`` must already be sorted in priority order.  Exactly
    ``min_distance`` apart is kept.  Returns the kept elements in order.
    """
    empty = F.filter(candidates, lambda x: F.lit(False))
    return F.aggregate(
        candidates,
        empty,
        lambda acc, x: F.when(
            F.exists(acc, lambda k: F.abs(k[price_field] - x[price_field]) < min_distance),
            acc,
        ).otherwise(F.concat(acc, F.array(x))),
    )


def suppress_near(candidates: Column, anchors: Column, tolerance: Column,
                  price_field: str = "price", inclusive: bool = True) -> Column:
    """Drop candidates near an anchor price or near a candidate kept before them."""
    def near(a, b):
        d = F.abs(a - b)
        return d <= tolerance if inclusive else d < tolerance

    empty = F.filter(candidates, lambda x: F.lit(False))
    return F.aggregate(
        candidates,
        empty,
        lambda acc, x: F.when(
            F.exists(anchors, lambda a: near(a, x[price_field]))
            | F.exists(acc, lambda k: near(k[price_field], x[price_field])),
            acc,
        ).otherwise(F.concat(acc, F.array(x))),
    )


def prices_apart(anchors: pa.Array, candidates: pa.Array, tolerance: float) -> pa.Array:
    """For columns of price lists, what :func:`suppress_near` keeps where ``tolerance`` itself is apart.

    ``anchors`` ascend, so only the two next to a price can be near it.
    """
    def lists(column: pa.Array) -> list[np.ndarray]:
        ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
        return np.split(column.flatten().to_numpy(zero_copy_only=False), ends[:-1])

    kept = []
    for fixed, prices in zip(lists(anchors), lists(candidates)) if len(anchors) else ():
        if len(fixed):
            at = np.searchsorted(fixed, prices)
            near = [np.abs(fixed[np.clip(i, 0, len(fixed) - 1)] - prices) < tolerance for i in (at - 1, at)]
            prices = prices[~(near[0] | near[1])]
        if (np.diff(np.sort(prices)) < tolerance).any():
            apart, ascending = [], []
            for price in prices.tolist():
                at = bisect(ascending, price)
                if not any(abs(other - price) < tolerance for other in ascending[max(at - 1, 0):at + 1]):
                    apart.append(price)
                    ascending.insert(at, price)
            prices = np.array(apart)
        kept.append(prices)
    return pa.array(kept, pa.list_(pa.float64()))
