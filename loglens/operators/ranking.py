"""Exact top-k rankings over request records.

Ties are broken by ascending key in binary string order, so every ranking is
deterministic. A global top-k is ``orderBy(...).limit(k)``, which Spark plans
as ``TakeOrderedAndProject``: each partition keeps its own k best groups and
only those reach the final merge, so no task ever sees more than
k x partitions rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.grammar import ACCESS_PARSED_SQL

from loglens.functions.keys import by_day
from loglens.operators.errors import error_requests, not_found_requests
from loglens.operators.ingest import with_time_keys


def _check_k(k: int) -> None:
    if k < 0:
        raise ValueError(f"k must be non-negative, got {k}")


def top_k_by_count(df: DataFrame, key: str | Column, k: int = 10, alias: str | None = None) -> DataFrame:
    """The k most frequent values of ``key`` with their row counts as ``requests``.

    ``key`` is a column name or expression; ``alias`` names the key column of
    the result (defaults to the column name). k = 0 gives no rows.
    """
    _check_k(k)
    if isinstance(key, str):
        name = alias or key
        key_col = F.col(key).alias(name)
    else:
        if alias is None:
            raise ValueError("an alias is required when the key is an expression")
        name = alias
        key_col = key.alias(name)
    counts = df.groupBy(key_col).agg(F.count(F.lit(1)).alias("requests"))
    return rank_counts(counts, name, k)


def rank_counts(counts: DataFrame, key: str, k: int, measure: str = "requests") -> DataFrame:
    """The k rows of an aggregated table with the largest ``measure``, ties by key."""
    _check_k(k)
    return counts.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)


def top_k_per_group(
    counts: DataFrame, group: str, key: str, k: int, measure: str = "requests", rank_name: str = "rank"
) -> DataFrame:
    """Ranks 1..k of ``key`` within each ``group`` of an aggregated table, ties by key.

    Spark plans ``row_number() <= k`` over a window as a group limit applied
    twice: each map partition keeps only its k best rows per group before the
    shuffle, and the final window sorts just those. So a group that holds
    most of the keys still reaches one task as at most k rows per partition.
    """
    _check_k(k)
    in_group = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(key).asc())
    return counts.withColumn(rank_name, F.row_number().over(in_group).cast("int")).where(F.col(rank_name) <= k)


def top_hosts(logs: DataFrame, k: int = 10) -> DataFrame:
    """Hosts with the most requests, of any status."""
    return top_k_by_count(logs, "host", k)


def top_endpoints(logs: DataFrame, k: int = 10) -> DataFrame:
    """Most requested endpoints, exactly as written, of any method and status."""
    return top_k_by_count(logs, "endpoint", k)


def top_error_endpoints(logs: DataFrame, k: int = 10) -> DataFrame:
    """Endpoints with the most non-200 responses."""
    return top_k_by_count(error_requests(logs), "endpoint", k)


def top_not_found_endpoints(logs: DataFrame, k: int = 10) -> DataFrame:
    """Endpoints with the most 404 responses."""
    return top_k_by_count(not_found_requests(logs), "endpoint", k)


def top_not_found_hosts(logs: DataFrame, k: int = 10) -> DataFrame:
    """Hosts that received the most 404 responses."""
    return top_k_by_count(not_found_requests(logs), "host", k)


def top_not_found_days(logs: DataFrame, k: int = 10) -> DataFrame:
    """Days with the most 404 responses, ranked by count."""
    return top_k_by_count(with_time_keys(not_found_requests(logs)), "log_date", k)


def top_not_found_hours(logs: DataFrame, k: int = 10) -> DataFrame:
    """Hours of the day, pooled over all dates, with the most 404s; keys compare as strings."""
    return top_k_by_count(with_time_keys(not_found_requests(logs)), "log_hour", k)


def top_paths(logs: DataFrame, k: int = 10) -> DataFrame:
    """Most requested paths: the endpoint up to its first '?'."""
    return top_k_by_count(logs, F.substring_index(F.col("endpoint"), "?", 1), k, alias="path")


def bytes_by_host(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k hosts sent the most bytes (exact DECIMAL sum, negative sizes subtract)."""
    per_host = logs.groupBy("host").agg(
        F.sum(F.col("content_size").cast("decimal(38,0)")).alias("bytes"),
        F.count(F.lit(1)).alias("requests"),
    )
    return rank_counts(per_host, "host", k, measure="bytes")


def top_hosts_per_day(logs: DataFrame, k: int = 3) -> DataFrame:
    """For each day, the k hosts with the most requests."""
    counts = by_day(logs, ["host"], F.count(F.lit(1)).alias("requests"))
    ranked = top_k_per_group(counts, "log_date", "host", k)
    return ranked.select("log_date", "rank", "host", "requests")


def top_endpoints_per_day(logs: DataFrame, k: int = 10) -> DataFrame:
    """For each day, the k most requested endpoints."""
    counts = by_day(logs, ["endpoint"], F.count(F.lit(1)).alias("requests"))
    ranked = top_k_per_group(counts, "log_date", "endpoint", k)
    return ranked.select("log_date", "rank", "endpoint", "requests")


# Reference SQL (DuckDB), over the tables registered under their own names.
def _top_sql(key_expr: str, key: str, where: str = "TRUE", source: str = "keyed", k: int = 10) -> str:
    return f"""{ACCESS_PARSED_SQL}
SELECT {key_expr} AS {key}, count(*) AS requests FROM {source} WHERE {where}
GROUP BY 1 ORDER BY requests DESC, {key} ASC LIMIT {k}"""


TOP_K_BY_COUNT_SQL = _top_sql("method", "method")
TOP_HOSTS_SQL = _top_sql("host", "host")
TOP_ENDPOINTS_SQL = _top_sql("endpoint", "endpoint")
TOP_ERROR_ENDPOINTS_SQL = _top_sql("endpoint", "endpoint", "response_code <> 200")
TOP_NOT_FOUND_ENDPOINTS_SQL = _top_sql("endpoint", "endpoint", "response_code = 404")
TOP_NOT_FOUND_HOSTS_SQL = _top_sql("host", "host", "response_code = 404")
TOP_NOT_FOUND_DAYS_SQL = _top_sql("log_date", "log_date", "response_code = 404")
TOP_NOT_FOUND_HOURS_SQL = _top_sql("log_hour", "log_hour", "response_code = 404")
TOP_PATHS_SQL = _top_sql("split_part(endpoint, '?', 1)", "path")

BYTES_BY_HOST_SQL = f"""{ACCESS_PARSED_SQL}
SELECT host, CAST(sum(CAST(content_size AS HUGEINT)) AS DECIMAL(38,0)) AS bytes, count(*) AS requests
FROM parsed GROUP BY host ORDER BY bytes DESC, host ASC LIMIT 10"""


def _per_day_sql(key: str, k: int) -> str:
    return f"""{ACCESS_PARSED_SQL},
counts AS (SELECT log_date, {key}, count(*) AS requests FROM keyed GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY log_date ORDER BY requests DESC, {key}) AS INTEGER) AS rank
  FROM counts
)
SELECT log_date, rank, {key}, requests FROM ranked WHERE rank <= {k}"""


TOP_HOSTS_PER_DAY_SQL = _per_day_sql("host", 3)
TOP_ENDPOINTS_PER_DAY_SQL = _per_day_sql("endpoint", 10)
