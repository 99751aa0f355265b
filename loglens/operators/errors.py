"""Error and 404 analyses of request records.

An "error" is any status other than 200, so 206, 302 and 304 count as
errors, as the original report defines them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.grammar import ACCESS_PARSED_SQL, RECORD_COLUMNS_SQL

from loglens.functions.keys import by_day, log_hour


def error_requests(logs: DataFrame) -> DataFrame:
    """Records whose status is anything but 200."""
    return logs.where(F.col("response_code") != 200)


def not_found_requests(logs: DataFrame) -> DataFrame:
    """Records whose status is 404."""
    return logs.where(F.col("response_code") == 404)


def not_found_count(logs: DataFrame) -> DataFrame:
    """One row: the number of 404 requests (not of distinct endpoints)."""
    return not_found_requests(logs).agg(F.count(F.lit(1)).alias("requests"))


def error_rate_by_endpoint(logs: DataFrame) -> DataFrame:
    """Per endpoint: requests, non-200 responses and their share."""
    return (
        logs.groupBy("endpoint")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("response_code") != 200).alias("errors"))
        .withColumn("error_rate", F.col("errors").cast("double") / F.col("requests").cast("double"))
    )


def daily_error_rate(logs: DataFrame) -> DataFrame:
    """Per day: requests, non-200 responses and their share."""
    errors = F.count_if(F.col("response_code") != 200).alias("errors")
    daily = by_day(logs, [], F.count(F.lit(1)).alias("requests"), errors)
    return daily.withColumn("error_rate", F.col("errors").cast("double") / F.col("requests").cast("double"))


def not_found_by_endpoint_day(logs: DataFrame) -> DataFrame:
    """404 counts per (endpoint, day)."""
    daily = by_day(not_found_requests(logs), ["endpoint"], F.count(F.lit(1)).alias("requests"))
    return daily.select("endpoint", "log_date", "requests")


def not_found_by_day_hour(logs: DataFrame) -> DataFrame:
    """404 counts per (day, hour of day): the heat map of broken links."""
    hourly = by_day(not_found_requests(logs), ["hour"], F.count(F.lit(1)).alias("requests"))
    return hourly.select("log_date", log_hour().alias("log_hour"), "requests")


def hourly_not_found_spikes(logs: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Day-hours whose 404 count exceeds the mean by more than ``sigmas`` population deviations.

    Cells are the (day, hour) pairs with any traffic, so hours without a 404
    pull the mean down as they should. The mean and deviation are scalar
    subqueries over the per-cell table, which has at most 24 rows per day.
    Both come from exact integer sums (count, sum, sum of squares) divided
    once, so they do not depend on how the cells are partitioned.
    """
    cells = by_day(logs, ["hour"], F.count_if(F.col("response_code") == 404).alias("not_found"))
    cells = cells.withColumn("log_hour", log_hour())
    x = F.col("not_found").cast("decimal(38,0)")
    sums = cells.agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("n"), F.sum(x).alias("s1"), F.sum(x * x).alias("s2")
    )
    level = sums.select(
        (F.col("s1").cast("double") / F.col("n").cast("double")).alias("mean"),
        F.sqrt(
            (F.col("n") * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")
            / (F.col("n") * F.col("n")).cast("double")
        ).alias("stddev"),
    )
    mean = level.select("mean").scalar()
    stddev = level.select("stddev").scalar()
    return cells.where(F.col("not_found") > mean + F.lit(sigmas) * stddev).select(
        "log_date", "log_hour", "not_found", mean.alias("mean"), stddev.alias("stddev")
    )


# Reference SQL (DuckDB), over the tables registered under their own names.

ERROR_REQUESTS_SQL = f"{ACCESS_PARSED_SQL} SELECT {RECORD_COLUMNS_SQL} FROM parsed WHERE response_code <> 200"

NOT_FOUND_REQUESTS_SQL = f"{ACCESS_PARSED_SQL} SELECT {RECORD_COLUMNS_SQL} FROM parsed WHERE response_code = 404"

NOT_FOUND_COUNT_SQL = f"{ACCESS_PARSED_SQL} SELECT count(*) AS requests FROM parsed WHERE response_code = 404"

ERROR_RATE_BY_ENDPOINT_SQL = f"""{ACCESS_PARSED_SQL}
SELECT endpoint, count(*) AS requests, count(*) FILTER (WHERE response_code <> 200) AS errors,
       CAST(count(*) FILTER (WHERE response_code <> 200) AS DOUBLE) / count(*) AS error_rate
FROM parsed GROUP BY endpoint"""

DAILY_ERROR_RATE_SQL = f"""{ACCESS_PARSED_SQL}
SELECT log_date, count(*) AS requests, count(*) FILTER (WHERE response_code <> 200) AS errors,
       CAST(count(*) FILTER (WHERE response_code <> 200) AS DOUBLE) / count(*) AS error_rate
FROM keyed GROUP BY log_date"""

NOT_FOUND_BY_ENDPOINT_DAY_SQL = f"""{ACCESS_PARSED_SQL}
SELECT endpoint, log_date, count(*) AS requests FROM keyed WHERE response_code = 404 GROUP BY endpoint, log_date"""

NOT_FOUND_BY_DAY_HOUR_SQL = f"""{ACCESS_PARSED_SQL}
SELECT log_date, log_hour, count(*) AS requests FROM keyed WHERE response_code = 404 GROUP BY log_date, log_hour"""

HOURLY_NOT_FOUND_SPIKES_SQL = f"""{ACCESS_PARSED_SQL},
cells AS (
  SELECT log_date, log_hour, count(*) FILTER (WHERE response_code = 404) AS not_found
  FROM keyed GROUP BY log_date, log_hour
),
sums AS (
  SELECT CAST(count(*) AS HUGEINT) AS n, CAST(sum(not_found) AS HUGEINT) AS s1,
         CAST(sum(CAST(not_found AS HUGEINT) * not_found) AS HUGEINT) AS s2
  FROM cells
),
level AS (
  SELECT CAST(s1 AS DOUBLE) / CAST(n AS DOUBLE) AS mean,
         sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / CAST(n * n AS DOUBLE)) AS stddev
  FROM sums
)
SELECT log_date, log_hour, not_found, mean, stddev FROM cells, level
WHERE not_found > mean + 3 * stddev"""

NOT_FOUND_ALERTS_SQL = f"""{ACCESS_PARSED_SQL}
SELECT endpoint, log_date, log_hour, count(*) AS requests FROM keyed WHERE response_code = 404
GROUP BY 1, 2, 3 HAVING count(*) >= 5"""
