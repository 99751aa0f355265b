"""Operators without reference SQL: estimates against exact answers, models on held-out hosts,
and iterative or stateful operators against brute force on small made-up inputs."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data_dir, lines_df
from loglens import jobs
from loglens.functions.keys import normalized_host
from loglens.operators import graph, hosts, ingest, labels, models, ranking, sketches, traffic


@pytest.fixture(scope="module")
def logs(spark, small_tables):
    return jobs.access_records(spark, small_tables).cache()


def test_approx_daily_unique_hosts_within_five_percent(logs):
    exact = {r.log_date: r.unique_hosts for r in traffic.daily_unique_hosts(logs).collect()}
    est = {r.log_date: r.unique_hosts_estimate for r in sketches.approx_daily_unique_hosts(logs).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distinct_estimates_within_five_percent_at_larger_scale(spark):
    logs = jobs.access_records(spark, data_dir("sf0.1"))
    exact = {r.host: r.distinct_endpoints for r in hosts.distinct_endpoints_per_host(logs).collect()}
    est = {r.host: r.distinct_endpoints_estimate for r in sketches.approx_distinct_endpoints_per_host(logs).collect()}
    assert all(abs(est[h] - exact[h]) <= 0.05 * exact[h] for h in exact)
    days = {r.log_date: r.unique_hosts for r in traffic.daily_unique_hosts(logs).collect()}
    day_est = {r.log_date: r.unique_hosts_estimate for r in sketches.approx_daily_unique_hosts(logs).collect()}
    assert all(abs(day_est[d] - days[d]) <= 0.05 * days[d] for d in days)


def test_approx_distinct_endpoints_within_five_percent(logs):
    exact = {r.host: r.distinct_endpoints for r in hosts.distinct_endpoints_per_host(logs).collect()}
    est = {r.host: r.distinct_endpoints_estimate for r in sketches.approx_distinct_endpoints_per_host(logs).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_approx_top_endpoints_heavy_hitters(logs):
    n = logs.count()
    true = {r.endpoint: r.n for r in logs.groupBy("endpoint").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.endpoint: r.requests_estimate for r in sketches.approx_top_endpoints(logs).collect()}
    for e, f in true.items():
        if f >= 0.01 * n:
            assert e in got
        if f < 0.009 * n:
            assert e not in got
    for e, est in got.items():
        assert abs(est - true[e]) <= 0.001 * n


def _rank_ok(sizes, q, v, slack):
    n = len(sizes)
    rank = sum(1 for s in sizes if s <= v)
    return (q - slack) * n <= rank <= (q + slack) * n or (v in sizes and slack == 0)


def test_quantiles_exact_and_approx(logs):
    sizes = sorted(r.content_size for r in logs.select("content_size").collect())
    n = len(sizes)
    exact = {r.quantile: r.content_size for r in sketches.content_size_quantiles(logs).collect()}
    for q in (0.5, 0.9, 0.99):
        assert exact[q] == sizes[math.ceil(q * n) - 1]
    approx = {r.quantile: r.content_size for r in sketches.approx_content_size_quantiles(logs).collect()}
    for q, v in approx.items():
        assert v in sizes
        rank = sum(1 for s in sizes if s <= v)
        assert (q - 0.01) * n <= rank <= (q + 0.01) * n


def test_exact_quantiles_on_made_up_sizes(spark):
    sizes = [-5, 0, 0, 0, 7, 7, 9, 100, 100, 2**62]
    df = spark.createDataFrame([(s,) for s in sizes], "content_size BIGINT")
    got = {r.quantile: r.content_size for r in sketches.content_size_quantiles(df).collect()}
    assert got == {0.5: 7, 0.9: 100, 0.99: 2**62}
    assert sketches.content_size_quantiles(df.limit(0)).count() == 0


def test_bot_classifier_on_held_out_hosts(spark):
    """Train on the labels of half the hosts and rank the other half (large enough to hold dozens of bots)."""
    tables = data_dir("sf0.1")
    logs = jobs.access_records(spark, tables)
    history = jobs.host_labels(spark, tables)
    half = F.abs(F.xxhash64(normalized_host("host"))) % 2
    scores = models.bot_host_classifier(logs, history.where(half == 0))
    assert scores.where(~F.col("bot_probability").between(0, 1)).count() == 0
    assert scores.count() == logs.select("host").distinct().count()
    held_out = labels.current_host_labels(history.where(half == 1)).select(
        F.col("host").alias("nh"), (F.col("label") == "bot").cast("double").alias("y")
    )
    volume = logs.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    scored = scores.join(volume, "host").where("n >= 20").withColumn("nh", normalized_host("host")).join(held_out, "nh")
    assert scored.where("y = 1").count() >= 20
    auc = BinaryClassificationEvaluator(rawPredictionCol="bot_probability", labelCol="y").evaluate(scored)
    assert auc >= 0.75


def test_clusters_and_forecast_shapes(logs):
    seg = models.host_behavior_clusters(logs, k=4)
    assert seg.count() == logs.select("host").distinct().count()
    assert seg.where(~F.col("segment").between(0, 3)).count() == 0
    fc = models.daily_request_forecast(logs, horizon=7).orderBy("log_date").collect()
    assert len(fc) == 7 and all(r.forecast_requests >= 0 for r in fc)
    assert fc[0].log_date == "2026-07-01"


def test_link_rank_solves_the_fixed_point(spark):
    edges = [("/", "/a", 3), ("/", "/b", 1), ("/a", "/b", 2), ("/b", "/", 1), ("/c", "/a", 5), ("/a", "/d", 1)]
    df = spark.createDataFrame(edges, "source_path STRING, endpoint STRING, requests BIGINT")
    got = {r.endpoint: r.rank for r in graph.link_rank(df, tolerance=1e-13).collect()}
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = defaultdict(float)
    for u, _, w in edges:
        out[u] += w
    for u, v, w in edges:
        m[idx[v], idx[u]] += w / out[u]
    dangling = np.array([0.0 if out[v] else 1.0 for v in nodes])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (m @ r + dangling @ r / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-9


def test_user_components_match_union_find(spark):
    # Made-up hosts and user names for the test.
    pairs = [("h1", "ann"), ("h2", "ann"), ("h2", "bob"), ("h3", "bob"), ("h4", "cy"), ("h5", "-"), ("h6", "dee"),
             ("h7", "dee"), ("h7", "ed"), ("h8", "ed"), ("h3", "fay"), ("h9", "fay")]
    lines = [f'{h} - {u} [01/Jun/2026:10:00:00 -0400] "GET / HTTP/1.0" 200 1' for h, u in pairs]
    got = {r.host: r.component for r in hosts.host_user_components(ingest.parse_access_log(lines_df(spark, lines))).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_user = defaultdict(list)
    for h, u in pairs:
        if u != "-":
            by_user[u].append(h)
            find(h)
    for hs in by_user.values():
        for h in hs[1:]:
            parent[find(h)] = find(hs[0])
    groups = defaultdict(list)
    for h in parent:
        groups[find(h)].append(h)
    expected = {h: min(g) for g in groups.values() for h in g}
    assert got == expected


def test_sessions_match_a_single_ordered_pass(spark):
    stamps = ["01/Jun/2026:23:50:00", "02/Jun/2026:00:20:00", "02/Jun/2026:00:50:01", "02/Jun/2026:00:50:01",
              "02/Jun/2026:05:00:00", "31/Jun/2026:01:00:00", "02/Jun/2026:05:29:59"]
    lines = [f'h - - [{s} -0400] "GET / HTTP/1.0" 200 1' for s in stamps]
    lines += ['g - - [02/Jun/2026:00:20:00 -0400] "GET / HTTP/1.0" 200 1']
    got = sorted(tuple(r) for r in hosts.host_sessions(ingest.parse_access_log(lines_df(spark, lines))).collect())
    def ts(s):
        return datetime.strptime(s, "%Y-%m-%d %H:%M:%S")

    assert got == [
        ("g", ts("2026-06-02 00:20:00"), ts("2026-06-02 00:20:00"), 1),
        ("h", ts("2026-06-01 23:50:00"), ts("2026-06-02 00:20:00"), 2),
        ("h", ts("2026-06-02 00:50:01"), ts("2026-06-02 00:50:01"), 2),
        ("h", ts("2026-06-02 05:00:00"), ts("2026-06-02 05:29:59"), 2),
    ]


def test_top_k_per_group_matches_sorting(spark):
    rows = [(d, f"k{i}", (i * 7 + len(d)) % 5) for d in ("a", "b", "c") for i in range(40)]
    df = spark.createDataFrame(rows, "g STRING, key STRING, requests BIGINT")
    got = sorted(tuple(r) for r in ranking.top_k_per_group(df, "g", "key", 3).select("g", "rank", "key", "requests").collect())
    expected = []
    for d in ("a", "b", "c"):
        best = sorted([r for r in rows if r[0] == d], key=lambda r: (-r[2], r[1]))[:3]
        expected += [(d, i + 1, r[1], r[2]) for i, r in enumerate(best)]
    assert got == sorted(expected)


def test_bot_classifier_with_one_class_or_no_labels(spark, logs):
    # Made-up label histories: only humans, then none that match the logs.
    hosts_seen = [r.host for r in logs.select("host").distinct().limit(5).collect()]
    at = datetime(2026, 6, 1)
    humans = spark.createDataFrame(
        [(h, "human", at, "rules") for h in hosts_seen], "host STRING, label STRING, labeled_at TIMESTAMP_NTZ, labeler STRING"
    )
    scores = models.bot_host_classifier(logs, humans)
    assert scores.where(~F.col("bot_probability").between(0, 1)).count() == 0
    nobody = spark.createDataFrame(
        [("nobody.example", "bot", at, "rules")], "host STRING, label STRING, labeled_at TIMESTAMP_NTZ, labeler STRING"
    )
    assert {r.bot_probability for r in models.bot_host_classifier(logs, nobody).collect()} == {0.5}
