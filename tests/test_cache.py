"""The hit curve on made-up requests, against caches that are played through request by request."""

from __future__ import annotations

import random
from collections import OrderedDict

import numpy as np

from loglens import jobs
from loglens.operators.cache import cache_hit_curve, smaller_before

VIEW = (
    "file string, line_no bigint, year int, month int, day int, hour int, minute int, second int, "
    "method string, endpoint string, response_code int"
)


def played(endpoints):
    rows, size = set(), 1
    while endpoints:
        cache, hits = OrderedDict(), 0
        for endpoint in endpoints:
            hits += endpoint in cache
            cache[endpoint] = cache.pop(endpoint, None)
            if len(cache) > size:
                cache.popitem(last=False)
        rows.add((size, len(endpoints), hits, hits / len(endpoints)))
        if size >= len(set(endpoints)):
            break
        size *= 2
    return rows


def test_counts_before():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 7, 64, 200):
        keys = rng.integers(0, 40, n)
        assert smaller_before(keys).tolist() == [int((keys[:i] <= k).sum()) for i, k in enumerate(keys)]


def test_curve(spark, monkeypatch):
    monkeypatch.setattr("loglens.operators.cache.BLOCK", 37)
    rng = random.Random(2)
    rows = [("f", i, 2026, 6, 1 + i // 300, rng.randrange(24), 0, 0, "GET", f"/{int(rng.paretovariate(0.6))}", 200) for i in range(700)]
    rows += [("f", 900, 2026, 6, 31, 0, 0, 0, "GET", "/1", 200), ("f", 901, 2026, 6, 1, 0, 0, 0, "POST", "/1", 200), ("f", 902, 2026, 6, 1, 0, 0, 0, "GET", "/1", 404)]
    ordered = [r[9] for r in sorted(rows[:700], key=lambda r: (r[4], r[5], r[0], r[1]))]
    logs = spark.createDataFrame(rows, VIEW)
    assert {tuple(r) for r in cache_hit_curve(logs).collect()} == played(ordered)
    assert cache_hit_curve(logs.limit(0)).count() == 0


def test_stored_requests(spark, small_tables):
    stored = jobs.run_cache_hit_curve(spark, small_tables).orderBy("capacity").collect()
    assert stored[0].capacity == 1 and [r.hits for r in stored] == sorted(r.hits for r in stored)
