"""Jobs: each reads stored tables under a base folder and returns a DataFrame.

Every job has the signature ``job(spark, base) -> DataFrame`` and is lazy; the
caller decides whether to collect, count or write the result.
"""
