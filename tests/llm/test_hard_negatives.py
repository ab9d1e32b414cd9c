"""Hard negatives against a plain version on integers."""

import numpy as np
from pyspark.sql import functions as F

from pricestruct.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def plain(rows, step, positives=5, negatives=10):
    """Every score of every anchor, by Python's own integers."""
    whole = {i: (label, [int(np.floor(256 * float(x))) for x in vec]) for i, label, vec in rows}
    for anchor in sorted(i for i in whole if i % step == 0):
        label, own = whole[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, vec)), i) for i, (_, vec) in whole.items() if i != anchor)
        for top, positive in [s for s in scored if whole[s[1]][0] == label][:positives]:
            fits = [(s, i) for s, i in scored if whole[i][0] != label and -30 * top <= -100 * s <= -90 * top]
            for rank, (score, i) in enumerate(fits[:negatives], 1):
                yield anchor, positive, rank, i, -top, -score


def test_products_are_exact():
    rng = np.random.default_rng(5)
    for size, dims in ((100, 1), (10 ** 4, 64), (10 ** 6, 3000), (2 ** 25, 8)):
        left, right = (rng.integers(-size, size + 1, (n, dims)) for n in (7, 9))
        want = np.array([[sum(int(a) * int(b) for a, b in zip(x, y)) for y in right] for x in left])
        assert (H.exact_products(left, right) == want).all()


def test_negatives_by_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(4, 12))
    labels = np.where(rng.random(900) < 0.4, 0, rng.integers(0, 4, 900))
    vectors = (centres[labels] + rng.normal(size=(900, 12))).astype(np.float32)
    vectors[300:600] = vectors[300]                     # one vector fills a third of the table
    rows = [(i, int(labels[i]), vectors[i].tolist()) for i in range(900)]
    odd = [(1000, None, [1.0] * 12), (1010, 1, None), (1020, 1, [float("inf")] * 12), (1030, 1, [None] * 12),
           (1040, 1, [1.0]), (None, 1, [1.0] * 12), (1050, 1, [3e38] * 12), (1060, 1, []), rows[10]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    monkeypatch.setattr(H, "PART_ROWS", 250)            # several parts and groups
    monkeypatch.setattr(H, "PART_ANCHORS", 40)
    got = H.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(plain(rows, 10))


def test_few_rows(spark):
    table = spark.createDataFrame([(0, 1, [1.0], ""), (1, 1, [1.0], ""), (2, 2, [0.5], "")], SCHEMA)
    assert [tuple(r) for r in H.hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert H.hard_negatives(table.limit(0), F.lit(True)).count() == 0
