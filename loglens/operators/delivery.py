"""How log files are delivered: landing delays and lines that arrive in a later day's file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.grammar import ACCESS_PARSED_SQL

from loglens.functions.keys import by_day, file_day, since_epoch


def landing_delay_by_file(landed: DataFrame) -> DataFrame:
    """Per delivery (file, landed_at): seconds after the end of the file's day, and its rows.

    The delay is floored to whole seconds, so a delivery half a second before
    midnight gives -1. It is NULL where the file's name holds no real date.
    """
    day_end = F.date_add(file_day().try_cast("date"), 1).cast("timestamp_ntz")
    return (
        landed.groupBy("file", "landed_at")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "file",
            "landed_at",
            (since_epoch("landed_at") - since_epoch(day_end)).alias("delay_seconds"),
            "lines",
        )
    )


def repeat_delivery_files(landed: DataFrame) -> DataFrame:
    """Files delivered more than once: how many deliveries, the first and last, and rows per copy.

    A delivery is a distinct (file, landed_at). Rows are first counted per
    delivery, so the per-file step sees one row per delivery.
    """
    per_delivery = landed.groupBy("file", "landed_at").agg(F.count(F.lit(1)).alias("lines"))
    return (
        per_delivery.groupBy("file")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.max("lines").alias("max_lines"),
        )
        .where(F.col("deliveries") > 1)
    )


def late_line_counts(records: DataFrame) -> DataFrame:
    """Per file with parsed rows: all of them, and those stamped before the file's own day.

    Needs parsed records that keep the ``file`` column. Lines are counted
    per (file, day) first, so the file's day is cut from each name once.
    """
    per_day = by_day(records, ["file"], F.count(F.lit(1)).alias("n"))
    late = F.col("log_date") < file_day()
    return per_day.groupBy("file").agg(
        F.sum("n").cast("bigint").alias("parsed_lines"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("bigint").alias("late_lines"),
    )


# Reference SQL (DuckDB), over the tables registered under their own names.
_FILE_DAY_SQL = (
    "CASE WHEN regexp_extract(file, 'access_log-(\\d{8})', 1) <> '' THEN "
    "strftime(strptime(regexp_extract(file, 'access_log-(\\d{8})', 1), '%Y%m%d'), '%Y-%m-%d') END"
)

LANDING_DELAY_BY_FILE_SQL = f"""
SELECT file, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(CAST({_FILE_DAY_SQL} AS DATE) + INTERVAL 1 DAY)) / 1000000.0)
            AS BIGINT) AS delay_seconds,
       count(*) AS lines
FROM access_lines GROUP BY file, landed_at"""

LATE_LINE_COUNTS_SQL = f"""{ACCESS_PARSED_SQL}
SELECT file, count(*) AS parsed_lines, count(*) FILTER (WHERE log_date < {_FILE_DAY_SQL}) AS late_lines
FROM keyed GROUP BY file"""

REPEAT_DELIVERY_FILES_SQL = """
WITH per_delivery AS (SELECT file, landed_at, count(*) AS lines FROM access_lines GROUP BY 1, 2)
SELECT file, count(*) AS deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       max(lines) AS max_lines
FROM per_delivery GROUP BY file HAVING count(*) > 1"""
