"""Per-host analyses: endpoint spread, first and last visit, new hosts, sessions, user links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.grammar import ACCESS_PARSED_SQL

from loglens.functions.keys import by_day, instant, stamp_number, stamp_text, with_seconds
from loglens.plans.iterate import Checkpointer


def _count():
    return F.count(F.lit(1))


def distinct_endpoints_per_host(logs: DataFrame) -> DataFrame:
    """Per host: requests and the exact number of different endpoint strings."""
    return (
        logs.groupBy("host", "endpoint")
        .agg(_count().alias("n"))
        .groupBy("host")
        .agg(F.sum("n").cast("bigint").alias("requests"), _count().alias("distinct_endpoints"))
    )


def host_first_last_seen(logs: DataFrame) -> DataFrame:
    """Per host: requests and the smallest and largest stamp as 'YYYY-MM-DD hh:mm:ss'.

    Stamps are compared as numbers and written out once per host.
    """
    stamp = stamp_number()
    seen = logs.groupBy("host").agg(_count().alias("requests"), F.min(stamp).alias("first"), F.max(stamp).alias("last"))
    return seen.select(
        "host", "requests", stamp_text(F.col("first")).alias("first_seen"), stamp_text(F.col("last")).alias("last_seen")
    )


def daily_new_hosts(logs: DataFrame) -> DataFrame:
    """Per day: hosts whose first day it is (possibly 0) and the day's distinct hosts.

    The log is read once: each host's first day comes from a window over the
    table of its distinct days.
    """
    day_host = by_day(logs, ["host"], _count().alias("n"))
    first = F.min("log_date").over(Window.partitionBy("host"))
    return (
        day_host.select("log_date", (F.col("log_date") == first).alias("is_new"))
        .groupBy("log_date")
        .agg(F.count_if("is_new").alias("new_hosts"), _count().alias("unique_hosts"))
    )


def host_sessions(logs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each host's requests into sessions separated by more than ``gap_seconds`` of silence.

    Requests whose stamp is not a real date and time are left out. A busy host
    can hold a large share of all rows, so the work is kept bounded per task:

    1. Rows collapse to (host, second) counts, which combine map-side; a host
       then has at most one row per second of the logged span.
    2. Sessions are cut within (host, day) slices by the gap rule.
    3. Slice sessions are merged across day borders by the same rule. A day
       holds at most 86400 / gap + 1 sessions, so this step sees few rows.

    The result equals a single ordered pass over each host's requests.
    """
    per_second = with_seconds(logs, "host").groupBy("host", "secs").agg(_count().alias("requests"))
    runs = per_second.select("host", F.col("secs").alias("start_secs"), F.col("secs").alias("end_secs"), "requests")
    in_days = runs.withColumn("day", F.floor(F.col("start_secs") / 86400))
    return with_session_stamps(join_runs(join_runs(in_days, ["host", "day"], gap_seconds), ["host"], gap_seconds))


def join_runs(runs: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Join each key's runs of requests that are at most ``gap_seconds`` apart.

    Runs have ``start_secs``, ``end_secs`` and ``requests``, and don't overlap within a key.
    """
    in_order = Window.partitionBy(*keys).orderBy("start_secs")
    gap = F.col("start_secs") - F.lag("end_secs").over(in_order)
    return (
        runs.withColumn("opens", F.when(gap <= gap_seconds, 0).otherwise(1))
        .withColumn("session", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "session")
        .agg(
            F.min("start_secs").alias("start_secs"),
            F.max("end_secs").alias("end_secs"),
            F.sum("requests").cast("bigint").alias("requests"),
        )
        .drop("session")
    )


def with_session_stamps(runs: DataFrame) -> DataFrame:
    """Runs of requests as sessions: host, session_start, session_end and requests."""
    start, end = instant("SECOND", "start_secs"), instant("SECOND", "end_secs")
    return runs.select("host", start.alias("session_start"), end.alias("session_end"), "requests")


def host_user_components(logs: DataFrame) -> DataFrame:
    """Hosts linked through shared authenticated user names, closed transitively.

    Nodes are hosts with at least one request whose user_id is not '-'. The
    bipartite host-user graph is reduced by alternating minimum-label
    propagation: every user takes the smallest label among its hosts, every
    host the smallest label among its users, until no label changes. Each
    round is two joins and two aggregations over the deduplicated edges, so
    a user shared by many hosts is combined map-side. The edges are
    checkpointed once, so the log is read once, and left unpartitioned, so
    adaptive execution can split a name that very many hosts share.
    Labels only shrink, so the loop ends after at most (graph diameter + 1)
    rounds; each round's labels are a reliable checkpoint, which cuts the
    lineage.
    """
    spark = logs.sparkSession
    edges = logs.where(F.col("user_id") != "-").select("host", "user_id").distinct()
    ckpt = Checkpointer(spark)
    edges = ckpt.cut(edges)
    labels = ckpt.cut(edges.select("host").distinct().withColumn("component", F.col("host")))
    while True:
        user_label = edges.join(labels, "host").groupBy("user_id").agg(F.min("component").alias("ulabel"))
        new_labels = edges.join(user_label, "user_id").groupBy("host").agg(F.min("ulabel").alias("component"))
        new_labels = ckpt.cut(new_labels)
        changed = new_labels.join(labels.withColumnRenamed("component", "old"), "host").where(
            F.col("component") != F.col("old")
        )
        labels = new_labels
        if changed.isEmpty():
            break
    return labels.select("host", "component")


# Reference SQL (DuckDB), over the tables registered under their own names.
DISTINCT_ENDPOINTS_PER_HOST_SQL = f"""{ACCESS_PARSED_SQL}
SELECT host, count(*) AS requests, count(DISTINCT endpoint) AS distinct_endpoints FROM parsed GROUP BY host"""

HOST_FIRST_LAST_SEEN_SQL = f"""{ACCESS_PARSED_SQL},
stamped AS (
  SELECT host, printf('%04d-%02d-%02d %02d:%02d:%02d', year, month, day, hour, minute, second) AS stamp FROM parsed
)
SELECT host, count(*) AS requests, min(stamp) AS first_seen, max(stamp) AS last_seen FROM stamped GROUP BY host"""

DAILY_NEW_HOSTS_SQL = f"""{ACCESS_PARSED_SQL},
firsts AS (SELECT host, min(log_date) AS log_date FROM keyed GROUP BY host),
new AS (SELECT log_date, count(*) AS new_hosts FROM firsts GROUP BY log_date),
uniq AS (SELECT log_date, count(DISTINCT host) AS unique_hosts FROM keyed GROUP BY log_date)
SELECT u.log_date, coalesce(n.new_hosts, 0) AS new_hosts, u.unique_hosts
FROM uniq u LEFT JOIN new n USING (log_date)"""

HOST_SESSIONS_SQL = f"""{ACCESS_PARSED_SQL},
real AS (
  SELECT host, make_timestamp(year, month, day, hour, minute, second) AS ts FROM parsed
  WHERE month BETWEEN 1 AND 12 AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
    AND second BETWEEN 0 AND 59 AND year >= 1
    AND day BETWEEN 1 AND day(last_day(make_date(year, month, 1)))
),
per_second AS (SELECT host, ts, count(*) AS n FROM real GROUP BY host, ts),
gaps AS (
  SELECT host, ts, n,
         CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS brk
  FROM per_second WINDOW w AS (PARTITION BY host ORDER BY ts)
),
numbered AS (
  SELECT host, ts, n, sum(brk) OVER (PARTITION BY host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM gaps
)
SELECT host, min(ts)::TIMESTAMP AS session_start, max(ts)::TIMESTAMP AS session_end, sum(n)::BIGINT AS requests
FROM numbered GROUP BY host, sid"""

HOST_USER_COMPONENTS_SQL = f"""{ACCESS_PARSED_SQL},
edges AS (SELECT DISTINCT host, user_id FROM parsed WHERE user_id <> '-'),
links AS (
  SELECT DISTINCT a.host AS src, b.host AS dst FROM edges a JOIN edges b USING (user_id)
),
reach AS (
  WITH RECURSIVE r(src, dst) USING KEY (src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM r JOIN links l ON l.src = r.dst
  )
  SELECT * FROM r
)
SELECT src AS host, min(dst) AS component FROM reach GROUP BY src"""
