"""Traffic statistics over request records: sizes, status codes, daily and hourly series.

Means are exact and truncate toward zero: the size sum is a DECIMAL(38,0), so
it cannot overflow, and SQL ``div`` truncates as integer division does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.grammar import ACCESS_PARSED_SQL

from loglens.functions.keys import by_day, file_server, log_hour


def _count():
    return F.count(F.lit(1))


def _truncated_mean(total, count):
    """Exact ``total / count`` truncated toward zero, as BIGINT; NULL when count is 0."""
    return F.expr(f"({total}) div nullif({count}, 0)").cast("bigint")


def content_size_stats(logs: DataFrame) -> DataFrame:
    """One row: truncated mean, minimum and maximum size; all NULL when there are no records."""
    return logs.agg(
        _truncated_mean("sum(cast(content_size as decimal(38,0)))", "count(1)").alias("avg_size"),
        F.min("content_size").alias("min_size"),
        F.max("content_size").alias("max_size"),
    )


def content_size_stats_by_endpoint(logs: DataFrame) -> DataFrame:
    """Per endpoint: requests and truncated mean, minimum and maximum size."""
    return logs.groupBy("endpoint").agg(
        _count().alias("requests"),
        _truncated_mean("sum(cast(content_size as decimal(38,0)))", "count(1)").alias("avg_size"),
        F.min("content_size").alias("min_size"),
        F.max("content_size").alias("max_size"),
    )


def response_code_counts(logs: DataFrame) -> DataFrame:
    """Requests per status code, with no limit. At most 1,000 rows, since codes have three digits."""
    return logs.groupBy("response_code").agg(_count().alias("requests"))


def response_code_counts_labeled(logs: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Requests per status code with the code's reason phrase (NULL for unlisted codes)."""
    reasons = status_codes.select(F.col("code").alias("response_code"), "reason")
    return response_code_counts(logs).join(reasons, "response_code", "left").select(
        "response_code", "reason", "requests"
    )


def response_code_counts_by_day(logs: DataFrame) -> DataFrame:
    """Status-code histogram of each day."""
    return by_day(logs, ["response_code"], _count().alias("requests"))


def status_counts_by_server(logs: DataFrame) -> DataFrame:
    """Status-code histogram of each web server; needs the ``file`` provenance column.

    Counts are taken per file first, so the server is cut from each file name
    once rather than from every line.
    """
    per_file = logs.groupBy("file", "response_code").agg(_count().alias("n"))
    return per_file.groupBy(file_server().alias("server"), "response_code").agg(
        F.sum("n").cast("bigint").alias("requests")
    )


def bytes_by_server_day(logs: DataFrame) -> DataFrame:
    """Exact bytes served and requests per web server and day, for capacity planning.

    Needs the ``file`` provenance column; sizes logged as '-' count as 0.
    Sums are taken per file first, so each file name is parsed once.
    """
    size = F.col("content_size").cast("decimal(38,0)")
    per_file = by_day(logs, ["file"], F.sum(size).alias("bytes"), _count().alias("n"))
    return per_file.groupBy(file_server().alias("server"), "log_date").agg(
        F.sum("bytes").cast("decimal(38,0)").alias("bytes"), F.sum("n").cast("bigint").alias("requests")
    )


def method_counts(logs: DataFrame) -> DataFrame:
    """Requests per method token exactly as written."""
    return logs.groupBy("method").agg(_count().alias("requests"))


def protocol_counts(logs: DataFrame) -> DataFrame:
    """Requests per protocol token; '' for requests that name none."""
    return logs.groupBy("protocol").agg(_count().alias("requests"))


def hourly_requests(logs: DataFrame) -> DataFrame:
    """Requests per (day, hour of day) that occurs."""
    hourly = by_day(logs, ["hour"], _count().alias("requests"))
    return hourly.select("log_date", log_hour().alias("log_hour"), "requests")


def peak_hour_per_day(logs: DataFrame) -> DataFrame:
    """Each day's busiest hour (ties: the smallest hour) and its request count.

    Picked with ``max_by`` in an aggregate, so no window sorts a day's rows.
    """
    hourly = by_day(logs, ["hour"], _count().alias("requests"))
    best = F.max_by(F.struct("hour", "requests"), F.struct(F.col("requests"), -F.col("hour")))
    return (
        hourly.groupBy("log_date")
        .agg(best.alias("peak"))
        .select("log_date", log_hour("peak.hour").alias("log_hour"), F.col("peak.requests").alias("requests"))
    )


def daily_host_requests(logs: DataFrame) -> DataFrame:
    """Requests per (day, host); hosts compare exactly."""
    return by_day(logs, ["host"], _count().alias("requests"))


def daily_unique_hosts(logs: DataFrame) -> DataFrame:
    """Exact distinct hosts per day, from the (day, host) table."""
    return daily_host_requests(logs).groupBy("log_date").agg(_count().alias("unique_hosts"))


def daily_avg_requests_per_host(logs: DataFrame) -> DataFrame:
    """A day's requests divided by its distinct hosts, truncated."""
    return (
        daily_host_requests(logs)
        .groupBy("log_date")
        .agg(F.expr("sum(requests) div count(1)").cast("bigint").alias("avg_requests"))
    )


def daily_traffic_summary(logs: DataFrame) -> DataFrame:
    """Per day: requests, exact distinct hosts, 404s and the exact byte total."""
    per_host = by_day(
        logs,
        ["host"],
        _count().alias("requests"),
        F.count_if(F.col("response_code") == 404).alias("not_found"),
        F.sum(F.col("content_size").cast("decimal(38,0)")).alias("bytes"),
    )
    return per_host.groupBy("log_date").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        _count().alias("unique_hosts"),
        F.sum("not_found").cast("bigint").alias("not_found"),
        F.sum("bytes").cast("decimal(38,0)").alias("bytes"),
    )


# Reference SQL (DuckDB), over the tables registered under their own names.

CONTENT_SIZE_STATS_SQL = f"""{ACCESS_PARSED_SQL}
SELECT CAST(sum(CAST(content_size AS HUGEINT)) // nullif(count(*), 0) AS BIGINT) AS avg_size,
       min(content_size) AS min_size, max(content_size) AS max_size
FROM parsed"""

CONTENT_SIZE_STATS_BY_ENDPOINT_SQL = f"""{ACCESS_PARSED_SQL}
SELECT endpoint, count(*) AS requests,
       CAST(sum(CAST(content_size AS HUGEINT)) // count(*) AS BIGINT) AS avg_size,
       min(content_size) AS min_size, max(content_size) AS max_size
FROM parsed GROUP BY endpoint"""

RESPONSE_CODE_COUNTS_SQL = f"{ACCESS_PARSED_SQL} SELECT response_code, count(*) AS requests FROM parsed GROUP BY 1"

RESPONSE_CODE_COUNTS_LABELED_SQL = f"""{ACCESS_PARSED_SQL},
counts AS (SELECT response_code, count(*) AS requests FROM parsed GROUP BY 1)
SELECT c.response_code, s.reason, c.requests FROM counts c LEFT JOIN status_codes s ON s.code = c.response_code"""

RESPONSE_CODE_COUNTS_BY_DAY_SQL = f"""{ACCESS_PARSED_SQL}
SELECT log_date, response_code, count(*) AS requests FROM keyed GROUP BY 1, 2"""

STATUS_COUNTS_BY_SERVER_SQL = f"""{ACCESS_PARSED_SQL}
SELECT regexp_extract(file, '/logs/([^/]+)', 1) AS server, response_code, count(*) AS requests
FROM parsed GROUP BY 1, 2"""

METHOD_COUNTS_SQL = f"{ACCESS_PARSED_SQL} SELECT method, count(*) AS requests FROM parsed GROUP BY 1"

PROTOCOL_COUNTS_SQL = f"{ACCESS_PARSED_SQL} SELECT protocol, count(*) AS requests FROM parsed GROUP BY 1"

HOURLY_REQUESTS_SQL = f"{ACCESS_PARSED_SQL} SELECT log_date, log_hour, count(*) AS requests FROM keyed GROUP BY 1, 2"

PEAK_HOUR_PER_DAY_SQL = f"""{ACCESS_PARSED_SQL},
hourly AS (SELECT log_date, hour, count(*) AS requests FROM keyed GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY requests DESC, hour) AS rn FROM hourly
)
SELECT log_date, CAST(hour AS VARCHAR) AS log_hour, requests FROM ranked WHERE rn = 1"""

DAILY_HOST_REQUESTS_SQL = f"{ACCESS_PARSED_SQL} SELECT log_date, host, count(*) AS requests FROM keyed GROUP BY 1, 2"

DAILY_UNIQUE_HOSTS_SQL = f"{ACCESS_PARSED_SQL} SELECT log_date, count(DISTINCT host) AS unique_hosts FROM keyed GROUP BY 1"

DAILY_AVG_REQUESTS_PER_HOST_SQL = f"""{ACCESS_PARSED_SQL}
SELECT log_date, CAST(count(*) // count(DISTINCT host) AS BIGINT) AS avg_requests FROM keyed GROUP BY 1"""

DAILY_SUMMARY_SQL = f"""{ACCESS_PARSED_SQL},
first_copy AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file, line_no ORDER BY landed_at) AS rn FROM keyed)
  WHERE rn = 1
)
SELECT log_date, count(*) AS requests, count(DISTINCT host) AS unique_hosts,
       count(*) FILTER (WHERE response_code = 404) AS not_found,
       CAST(sum(CAST(content_size AS HUGEINT)) AS DECIMAL(38,0)) AS bytes
FROM first_copy GROUP BY log_date"""

BYTES_BY_SERVER_DAY_SQL = f"""{ACCESS_PARSED_SQL}
SELECT regexp_extract(file, '/logs/([^/]+)', 1) AS server, log_date,
       CAST(sum(CAST(content_size AS HUGEINT)) AS DECIMAL(38,0)) AS bytes, count(*) AS requests
FROM keyed GROUP BY 1, 2"""
