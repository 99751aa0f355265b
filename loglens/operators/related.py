"""Pages that the same hosts visit, for links such as 'see also'."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.grammar import ACCESS_PARSED_SQL
from loglens.functions.keys import page_path
from loglens.plans.iterate import Checkpointer


def related_pages(logs: DataFrame, k: int = 5) -> DataFrame:
    """For each page the k others with the highest share of common visitors: hosts on both pages over hosts on either.

    Exact, without comparing all pages. A host that visited few pages adds one to each pair of these. A host that
    visited most pages, such as a crawler, would pair nearly all; it is counted by the pages that it missed
    instead: two pages share all such hosts, less those that missed the one or the other, plus those that missed
    both. Pairs that no host joins in either way share a number that follows from how many such hosts missed
    each page, so for each of these numbers only the k + 1 pages with the fewest visitors can be among the best.
    """
    cut = Checkpointer(logs.sparkSession).cut
    path = page_path()
    visits = cut(logs.where((F.col("response_code") == 200) & path.isNotNull()).select(path.alias("path"), "host").distinct())
    pages = cut(visits.groupBy("path").agg(F.count("*").alias("n")))
    total = pages.count()
    hosts = visits.groupBy("host").agg((F.count("*") * 2 > total).alias("busy"))
    visits = cut(visits.join(hosts, "host"))
    busy = cut(visits.where("busy").select("host").distinct())
    missed = pages.select("path").crossJoin(busy).join(visits, ["path", "host"], "left_anti")
    joined = cut(visits.where("not busy").select("path", "host").union(missed.select("path", "host")))

    misses = missed.groupBy("path").agg(F.count("*").alias("missed"))
    pages = cut(pages.join(misses, "path", "left").select("path", "n", F.coalesce("missed", F.lit(0)).alias("missed")))
    other = lambda df: df.select(*(F.col(c).alias(f"related_{c}" if c != "host" else c) for c in df.columns))
    pairs = joined.join(other(joined), "host").where("path != related_path").groupBy("path", "related_path").agg(F.count("*").alias("more"))
    pairs = pairs.join(pages, "path").join(other(pages), "related_path")
    fewest = F.row_number().over(Window.partitionBy("missed").orderBy("n", "path"))
    likely = pages.withColumn("place", fewest).where(F.col("place") <= k + 1).drop("place")
    rest = pages.crossJoin(other(likely)).where("path != related_path").withColumn("more", F.lit(0))

    shared = F.max("more") + busy.count() - F.first("missed") - F.first("related_missed")
    found = pairs.unionByName(rest).groupBy("path", "related_path").agg(
        shared.alias("shared_hosts"), (F.first("n") + F.first("related_n")).alias("both")
    )
    similarity = F.col("shared_hosts") / (F.col("both") - F.col("shared_hosts"))
    best = F.row_number().over(Window.partitionBy("path").orderBy(F.desc("similarity"), "related_path"))
    found = found.where("shared_hosts > 0").withColumn("similarity", similarity).withColumn("position", best)
    return found.where(F.col("position") <= k).select("path", "position", "related_path", "shared_hosts", "similarity")


# Reference SQL (DuckDB), over the tables registered under their own names.
RELATED_PAGES_SQL = f"""{ACCESS_PARSED_SQL},
visits AS (
  SELECT DISTINCT split_part(endpoint, '?', 1) AS path, host FROM parsed
  WHERE response_code = 200 AND regexp_matches(lower(split_part(endpoint, '?', 1)), '(/|[.]html|[.]htm)$')
),
sizes AS (SELECT path, count(*) AS n FROM visits GROUP BY path),
pairs AS (
  SELECT a.path, b.path AS related_path, count(*) AS shared_hosts
  FROM visits a JOIN visits b ON a.host = b.host AND a.path <> b.path GROUP BY 1, 2
),
scored AS (
  SELECT p.*, shared_hosts / (a.n + b.n - shared_hosts) AS similarity
  FROM pairs p JOIN sizes a USING (path) JOIN sizes b ON p.related_path = b.path
),
ranked AS (
  SELECT path, row_number() OVER (PARTITION BY path ORDER BY similarity DESC, related_path)::INTEGER AS position,
         related_path, shared_hosts, similarity
  FROM scored
)
SELECT * FROM ranked WHERE position <= 5"""
