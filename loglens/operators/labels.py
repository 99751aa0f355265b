"""Bot and human labels of hosts: the current label of each host and traffic split by it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.grammar import ACCESS_PARSED_SQL

from loglens.functions.keys import by_day, log_hour, normalized_host


def current_host_labels(host_labels: DataFrame) -> DataFrame:
    """One current label per normalised host: the label of its latest labelled row.

    Rows with a NULL label are ignored. When rows share the latest
    ``labeled_at`` with different labels, 'bot' wins. ``max_by`` over
    (labeled_at, is bot) picks that label in one aggregation, so exact
    repeats change nothing and no window sorts a host's history.
    """
    labelled = host_labels.where(F.col("label").isNotNull()).select(
        normalized_host("host").alias("host"), "label", "labeled_at"
    )
    return labelled.groupBy("host").agg(
        F.max_by("label", F.struct(F.col("labeled_at"), F.col("label") == "bot")).alias("label"),
        F.max("labeled_at").alias("labeled_at"),
    )


def bot_traffic_share(logs: DataFrame, host_labels: DataFrame) -> DataFrame:
    """Requests per (day, label), label being the host's current 'bot' or 'human', else 'unknown'.

    Requests are first reduced to (day, host) counts, so hosts are normalised
    and joined with the label table once per host and day, not per request.
    """
    per_host_day = by_day(logs, ["host"], F.count(F.lit(1)).alias("requests"))
    per_host_day = per_host_day.withColumn("host", normalized_host("host"))
    current = current_host_labels(host_labels).select("host", "label")
    return (
        per_host_day.join(current, "host", "left")
        .groupBy("log_date", F.coalesce("label", F.lit("unknown")).alias("label"))
        .agg(F.sum("requests").cast("bigint").alias("requests"))
    )


def bot_share_by_hour(logs: DataFrame, host_labels: DataFrame) -> DataFrame:
    """Per (day, hour): requests, those from hosts currently labelled 'bot', and their share.

    Requests are first reduced to (day, hour, host) counts, so hosts are
    normalised and joined with the label table once per host and hour.
    """
    per_host_hour = by_day(logs, ["hour", "host"], F.count(F.lit(1)).alias("requests"))
    per_host_hour = per_host_hour.withColumns({"log_hour": log_hour(), "host": normalized_host("host")})
    bots = current_host_labels(host_labels).where(F.col("label") == "bot").select("host", F.lit(True).alias("bot"))
    return (
        per_host_hour.join(bots, "host", "left")
        .groupBy("log_date", "log_hour")
        .agg(
            F.sum("requests").cast("bigint").alias("requests"),
            F.coalesce(F.sum(F.when(F.col("bot"), F.col("requests"))), F.lit(0)).cast("bigint").alias("bot_requests"),
        )
        .withColumn("bot_share", F.col("bot_requests").cast("double") / F.col("requests").cast("double"))
    )


# Reference SQL (DuckDB), over the tables registered under their own names.
_NORMALIZED_SQL = (
    "translate(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
    "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_CURRENT_LABELS_CTE = f"""current_labels AS (
  SELECT host, label, labeled_at FROM (
    SELECT {_NORMALIZED_SQL.format(c="host")} AS host, label, labeled_at,
           row_number() OVER (PARTITION BY {_NORMALIZED_SQL.format(c="host")}
                              ORDER BY labeled_at DESC, (label = 'bot') DESC) AS rn
    FROM host_labels WHERE label IS NOT NULL
  ) WHERE rn = 1
)"""

CURRENT_HOST_LABELS_SQL = f"WITH {_CURRENT_LABELS_CTE} SELECT host, label, labeled_at FROM current_labels"

BOT_TRAFFIC_SHARE_SQL = f"""{ACCESS_PARSED_SQL},
{_CURRENT_LABELS_CTE}
SELECT k.log_date, coalesce(c.label, 'unknown') AS label, count(*) AS requests
FROM keyed k LEFT JOIN current_labels c ON c.host = {_NORMALIZED_SQL.format(c="k.host")}
GROUP BY 1, 2"""

BOT_SHARE_BY_HOUR_SQL = f"""{ACCESS_PARSED_SQL},
{_CURRENT_LABELS_CTE},
joined AS (
  SELECT k.log_date, k.log_hour, coalesce(c.label = 'bot', false) AS bot
  FROM keyed k LEFT JOIN current_labels c ON c.host = {_NORMALIZED_SQL.format(c="k.host")}
)
SELECT log_date, log_hour, count(*) AS requests, count(*) FILTER (WHERE bot) AS bot_requests,
       CAST(count(*) FILTER (WHERE bot) AS DOUBLE) / count(*) AS bot_share
FROM joined GROUP BY 1, 2"""
