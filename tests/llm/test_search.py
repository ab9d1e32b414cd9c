"""URL filters and vector search against plain versions."""

import numpy as np
from pyspark.sql import functions as F

from pricestruct.llm import url_filter, vector_search


def test_rules_and_lists(spark):
    urls = ["http://WWW.a.Example.net/en/x?q", "http://b.net/", "http://b.net", "https://example.com/de/#a",
            "http://myexample.com/de/", "http://x.org/fr/", "http://best-casino.org/", "http://m.best-casino.org/fr/a",
            "no url", None, "http://É.com?x", "://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit(5))
    listed = spark.createDataFrame([("best-casino.org",)], "domain string")
    for limit in (url_filter.MAX_FILTER_BYTES, 0):     # by filters, and by a join
        rows = url_filter.judge(pages, listed, max_filter_bytes=limit).orderBy("page_id").collect()
        assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
            ("www.a.example.net", "/en/x", "example.net/en/", "allow"), ("b.net", "/", "net/", "block"),
            ("b.net", "", None, "allow"), ("example.com", "/de/", "example.com/de/", "block"),
            ("myexample.com", "/de/", None, "allow"), ("x.org", "/fr/", "org/fr/", "allow"),
            ("best-casino.org", "/", None, "block"), ("m.best-casino.org", "/fr/a", "org/fr/", "allow"),
            ("", "", None, "allow"), ("", "", None, "allow"), ("É.com", "", None, "allow"), ("", "", None, "allow")]
    assert url_filter.judge(pages.limit(0), listed).count() == 0


def test_cascade_is_exact(spark):
    keys = spark.range(6000).select(F.xxhash64("id").alias("key_hash"), (F.col("id") % 7 == 0).alias("listed"))
    levels = url_filter.build_cascade(keys)
    rows = keys.toPandas()
    got = url_filter.is_listed(levels, rows["key_hash"].to_numpy().view(np.uint64))
    assert len(levels) > 2 and (got == rows["listed"]).all()
    assert url_filter.build_cascade(keys.filter("not listed")) == []


def test_neighbours_by_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[1000:2000] = vectors[0]                     # one vector fills a third of the table
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [1.0, 2.0]), (5200, [None] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest_neighbours(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = vector_search.unit(vectors)
    assert len(got) == 60 * 5
    hits = 0
    for query, found in got.sort_values("rank").groupby("query_id"):
        score = np.round((unit * unit[query]).sum(axis=1), 12)
        score[query] = -2
        best = np.lexsort((np.arange(3000), -score))[:5]
        hits += len(set(best) & set(found["vec_id"]))
        assert np.allclose(found["score"], score[found["vec_id"]]) and found["score"].is_monotonic_decreasing
    assert hits >= 0.9 * 300
    alike = got[got["query_id"] == 1500].sort_values("rank")
    assert alike["vec_id"].tolist() == [0, 1000, 1001, 1002, 1003]


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    got = vector_search.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 2), (2, 1)]
    assert vector_search.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_every_query_gets_all_its_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=24).tolist()) for i in range(500)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    counts = vector_search.nearest_neighbours(vectors, F.col("vec_id") >= 0).groupBy("query_id").count().collect()
    assert len(counts) == 500 and {r["count"] for r in counts} == {5}
