"""What changed in the traffic from one week to the next."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.grammar import ACCESS_PARSED_SQL

#: Sections: the key whose requests are counted, and which of them.
SECTIONS = {
    "response_code_counts": ("response_code", "true"),
    "top_hosts": ("host", "true"),
    "top_endpoints": ("endpoint", "true"),
    "top_error_endpoints": ("endpoint", "response_code != 200"),
    "top_not_found_endpoints": ("endpoint", "response_code = 404"),
    "top_not_found_hosts": ("host", "response_code = 404"),
}


def weekly_change_report(logs: DataFrame, start: date, k: int = 10) -> DataFrame:
    """Per section the items whose requests rose or fell most in the week from ``start``, against the week before.

    ``logs`` hold each file line once. Days are those written in the log. All status codes are listed, and the
    first k items of the other sections. All sections are counted in one pass, by the three keys.
    """
    number = lambda day: day.year * 10_000 + day.month * 100 + day.day
    weeks = {name: [number(start + timedelta(first + i)) for i in range(7)] for name, first in (("this_week", 0), ("week_before", -7))}
    day = F.col("year") * 10_000 + F.col("month") * 100 + F.col("day")
    now = F.when(day.isin(weeks["this_week"]), True).when(day.isin(weeks["week_before"]), False)
    rows = logs.select(F.col("response_code").alias("code"), "response_code", "host", "endpoint", now.alias("now")).where("now is not null")
    keys = ["response_code", "host", "endpoint"]
    kinds = {"true": "all", "response_code != 200": "errors", "response_code = 404": "missing"}
    counts = {
        f"{kind}_{week}": F.count_if(F.expr(rule.replace("response_code", "code")) & (F.col("now") == current))
        for rule, kind in kinds.items()
        for week, current in (("now", True), ("before", False))
    }
    groups = rows.groupingSets([[key] for key in keys], *keys).agg(F.grouping_id().alias("gid"), *(c.alias(name) for name, c in counts.items()))
    level = {key: sum(4 >> i for i, other in enumerate(keys) if other != key) for key in keys}
    entries = [
        F.when(
            F.col("gid") == level[key],
            F.struct(
                F.lit(section).alias("section"), F.col(key).cast("string").alias("item"),
                F.col(f"{kinds[rule]}_before").alias("week_before"), F.col(f"{kinds[rule]}_now").alias("this_week"),
            ),
        )
        for section, (key, rule) in SECTIONS.items()
    ]  # one entry for each section that a group belongs to
    items = groups.select(F.inline(F.filter(F.array(*entries), lambda entry: entry.isNotNull()))).where("week_before + this_week > 0")
    items = items.withColumn("change", F.col("this_week") - F.col("week_before"))
    order = Window.partitionBy("section").orderBy(F.desc(F.abs("change")), "item")
    ranked = items.withColumn("position", F.row_number().over(order))
    kept = ranked.where((F.col("position") <= k) | (F.col("section") == "response_code_counts"))
    return kept.select("section", "position", "item", "week_before", "this_week", "change")


# Reference SQL (DuckDB), over the tables registered under their own names; the week begins on 15 June 2026.
_SECTIONS_SQL = " UNION ALL ".join(
    f"SELECT '{section}' AS section, {key}::VARCHAR AS item, now FROM recent WHERE {rule}" for section, (key, rule) in SECTIONS.items()
)

WEEKLY_CHANGE_REPORT_SQL = f"""{ACCESS_PARSED_SQL},
once AS (SELECT DISTINCT ON (file, line_no) * FROM parsed ORDER BY file, line_no, landed_at),
recent AS (SELECT *, day >= 15 AS now FROM once WHERE year = 2026 AND month = 6 AND day BETWEEN 8 AND 21),
items AS ({_SECTIONS_SQL}),
counts AS (
  SELECT section, item, count(*) FILTER (WHERE NOT now) AS week_before, count(*) FILTER (WHERE now) AS this_week
  FROM items GROUP BY 1, 2
),
ranked AS (
  SELECT section, row_number() OVER (PARTITION BY section ORDER BY abs(this_week - week_before) DESC, item)::INTEGER AS position,
         item, week_before, this_week, this_week - week_before AS change
  FROM counts
)
SELECT * FROM ranked WHERE position <= 10 OR section = 'response_code_counts'"""
