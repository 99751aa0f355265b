"""Searches over sorted lists against all inner products."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from loglens.llm.vector_search import search_vectors

SCHEMA = "vec_id bigint, embedding array<float>, rank string"


def all_products(rows, wanted, k):
    fit = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i, q in dict(reversed(fit)).items():
        if wanted(i):
            scores = [(-min(max(sum(a * b for a, b in zip(q, v)), -(2**63)), 2**63 - 1), j) for j, v in fit if j != i and len(v) == len(q)]
            found |= {(i, n + 1, j, -s) for n, (s, j) in enumerate(sorted(scores)[:k])}
    return found


def check(spark, rows, every, k):
    got = search_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0, k=k)
    assert {tuple(r) for r in got.collect()} == all_products(rows, lambda i: i % every == 0, k)


def test_matches_all_products(spark):
    rng = random.Random(2)
    value = lambda: rng.choice([0.0, 0.5, -0.25, round(rng.gauss(0, 1) * 64) / 64])
    centres = [[value() for _ in range(6)] for _ in range(9)]
    rows = [(i, [x + value() / 8 for x in rng.choice(centres)], "a") for i in range(1500)]
    check(spark, rows, 50, 10)
    check(spark, rows[:7], 2, 10)


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 2.0], None), (2, [1.0, 2.0], None), (1, [1.0, 2.0], None), (3, None, ""), (4, [None, 1.0], ""), (5, [float("nan"), 1.0], ""),
        (6, [float("-inf"), 1.0], ""), (7, [], ""), (None, [1.0, 1.0], ""), (8, [3.0], ""), (10, [1.0], ""), (12, [0.0, 0.0], ""), (9, [3e38, 1.0], ""), (14, [20000.0, -1.5], ""),
        (16, [2e4, 7e5], ""), (18, [-1e30, 0.0], ""),
    ]
    check(spark, rows, 2, 2)
    assert search_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_stored_vectors(spark, small_tables):
    rows = [(r.vec_id, r.embedding, "") for r in spark.read.parquet(f"{small_tables}/embeddings.parquet").collect()]
    check(spark, rows, 10, 10)
