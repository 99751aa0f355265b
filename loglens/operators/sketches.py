"""Sketch-based estimates for very large logs, and exact quantiles that stay distributed.

Each estimate is a mergeable sketch (HyperLogLog, frequent items, GK
quantiles): partitions build their own and only the sketches are shuffled,
so the cost does not depend on how many distinct values there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.grammar import ACCESS_PARSED_SQL

from loglens.functions.keys import by_day

QUANTILES = (0.5, 0.9, 0.99)


def _distinct_estimate(col: str, lg_k: int):
    """HyperLogLog distinct-count estimate (DataSketches, 2^lg_k buckets).

    The sketch keeps exact coupon lists while a group is small and switches
    to the bucket array only as it grows, so small groups come out exact and
    large ones within about 1.04 / sqrt(2^lg_k) relative standard error
    (0.8 % for lg_k = 14). Sketches merge, so each task sends one per group.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_daily_unique_hosts(logs: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct hosts per day."""
    return by_day(logs, [], _distinct_estimate("host", lg_k).alias("unique_hosts_estimate"))


def approx_distinct_endpoints_per_host(logs: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated number of different endpoints per host."""
    return logs.groupBy("host").agg(_distinct_estimate("endpoint", lg_k).alias("distinct_endpoints_estimate"))


def approx_top_endpoints(
    logs: DataFrame, support: float = 0.01, max_items_tracked: int = 10000
) -> DataFrame:
    """Heavy-hitter endpoints drawing at least ``support`` of all requests, with estimated counts.

    A frequent-items sketch (``approx_top_k``) tracking ``max_items_tracked``
    items estimates every count within a small fraction of N (about
    3.5 / max_items_tracked). Items are reported when their estimate reaches
    0.95 x support x N, which lies between the bound that must be reported and
    the bound that must not be. At most 1 / (0.9 x support) endpoints can
    qualify, so asking the sketch for that many loses none.
    """
    report = int(1.0 / (0.9 * support)) + 1
    summary = logs.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(endpoint, {report}, {max_items_tracked})").alias("top"),
    )
    return (
        summary.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.lit(0.95 * support) * F.col("n"))
        .select(F.col("t.item").alias("endpoint"), F.col("t.count").cast("bigint").alias("requests_estimate"))
    )


def approx_content_size_quantiles(
    logs: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Estimated size quantiles: values from the data with rank error at most N / ``accuracy``."""
    qs = [float(q) for q in quantiles]
    est = logs.agg(F.percentile_approx("content_size", qs, accuracy).alias("v"))
    return est.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("v")))
    ).select(F.col("col.q").alias("quantile"), F.col("col.v").cast("bigint").alias("content_size")).where(
        F.col("content_size").isNotNull()
    )


def content_size_quantiles(
    logs: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Exact lower nearest-rank quantiles of size: the smallest v with ceil(qN) rows <= v.

    An exact answer needs the ranks around each quantile, not a global sort.
    A GK sketch with rank error e = 1/``accuracy`` brackets each answer
    between its estimates at q - 2e and q + 2e. One more scan then counts the
    rows below each bracket and builds a value histogram inside it; a running
    sum over that small histogram finds the exact value. The bracket table has
    one row per requested quantile, so broadcasting it is safe.
    """
    qs = [float(q) for q in quantiles]
    eps = 1.0 / accuracy
    lows = [max(0.0, q - 2 * eps) for q in qs]
    highs = [min(1.0, q + 2 * eps) for q in qs]
    sizes = logs.select("content_size")
    est = sizes.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("content_size", lows, accuracy).alias("lo"),
        F.percentile_approx("content_size", highs, accuracy).alias("hi"),
    )
    brackets = est.select(
        "n",
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("lo").alias("lo"), F.col("hi").alias("hi")
            )
        ).alias("b"),
    ).select(
        F.col("b.q").alias("quantile"),
        F.col("b.lo").cast("bigint").alias("lo"),
        F.col("b.hi").cast("bigint").alias("hi"),
        F.ceil(F.col("b.q").cast("decimal(20,10)") * F.col("n")).cast("bigint").alias("target"),
    )
    tagged = sizes.join(F.broadcast(brackets), F.col("content_size") <= F.col("hi"))
    histogram = tagged.groupBy(
        "quantile",
        "target",
        F.when(F.col("content_size") >= F.col("lo"), F.col("content_size")).alias("v"),
    ).agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy("quantile").orderBy(F.col("v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        histogram.withColumn("cum", F.sum("c").over(running))
        .where(F.col("v").isNotNull() & (F.col("cum") >= F.col("target")))
        .groupBy("quantile")
        .agg(F.min("v").alias("content_size"))
    )


# Reference SQL (DuckDB), over the tables registered under their own names.
CONTENT_SIZE_QUANTILES_SQL = f"""{ACCESS_PARSED_SQL},
n AS (SELECT count(*) AS n FROM parsed),
qs AS (SELECT unnest([0.5, 0.9, 0.99]) AS quantile),
ranked AS (SELECT content_size, row_number() OVER (ORDER BY content_size) AS r FROM parsed)
SELECT CAST(q.quantile AS DOUBLE) AS quantile, min(content_size) AS content_size
FROM qs q, n, ranked
WHERE n.n > 0 AND ranked.r >= ceil(q.quantile * n.n)
GROUP BY q.quantile"""
