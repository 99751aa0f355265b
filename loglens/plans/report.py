"""The traffic report: every section of the analysis as one long table.

One ``GROUPING SETS`` aggregation computes every count the thirteen sections
need - per status (which also gives the totals and sizes), per endpoint, per
(day, host) and per (day, hour) - in one scan and one shuffle, parsing each
line once.
That aggregate is written once as a reliable checkpoint in the shared folder
and every section is cut from it. (Without it, column pruning would give each
section its own slightly different aggregate, and each would scan the lines
again.) The aggregate holds one row per group, far fewer than the lines.

Layout: ``section STRING, position INT, item STRING, value BIGINT``. A
grouped section has one row per group, its key as a string in ``item``; a
one-row section has one row per column, the column name in ``item``.
``position`` counts from 1 in the section's own order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.grammar import ACCESS_PARSED_SQL, PROXY_PARSED_SQL, matches_grammar, record_field_map
from loglens.functions.keys import log_date, log_hour
from loglens.operators.ingest import LineParser
from loglens.plans.iterate import Checkpointer

REPORT_DDL = "section STRING, position INT, item STRING, value BIGINT"

LOG_REPORT_SECTIONS = [
    "parse_counts",
    "content_size_stats",
    "response_code_counts",
    "top_hosts",
    "top_endpoints",
    "top_error_endpoints",
    "daily_unique_hosts",
    "daily_avg_requests_per_host",
    "not_found_count",
    "top_not_found_endpoints",
    "top_not_found_hosts",
    "top_not_found_days",
    "top_not_found_hours",
]

NOT_FOUND_SECTIONS = LOG_REPORT_SECTIONS[8:]

# Grouping sets and the grouping_id() each one gets (bit set = column rolled up).
# Four sets carry everything: totals are sums over the status-code set (whose
# NULL group holds the lines that do not parse), per-host counts are sums over
# (day, host), and per-day and per-hour counts are sums over (day, hour).
_KEYS = ["response_code", "host", "endpoint", "log_date", "log_hour"]
_SETS = {
    "code": ["response_code"],
    "endpoint": ["endpoint"],
    "day_host": ["log_date", "host"],
    "day_hour": ["log_date", "log_hour"],
}


def _gid(cols: list[str]) -> int:
    return sum(1 << (len(_KEYS) - 1 - i) for i, k in enumerate(_KEYS) if k not in cols)


def _analysed_fields(lines: DataFrame, parser: LineParser | None) -> DataFrame:
    """Validity flag plus the six analysed fields, NULL on lines that do not parse."""
    if parser is None:
        value = F.col("value")
        flagged = lines.select(F.coalesce(matches_grammar(value), F.lit(False)).alias("ok"), "value")
        fields = record_field_map(value)

        def field(name: str) -> Column:
            return fields[name]
    else:
        flagged = lines.select(parser(F.col("value")).alias("r")).select(
            F.col("r").isNotNull().alias("ok"), "r"
        )

        def field(name: str) -> Column:
            return F.col("r")[name]

    def when_ok(c: Column) -> Column:
        return F.when(F.col("ok"), c)

    year, month, day, hour = field("year"), field("month"), field("day"), field("hour")
    return flagged.select(
        "ok",
        when_ok(field("host")).alias("host"),
        when_ok(field("endpoint")).alias("endpoint"),
        when_ok(field("response_code")).alias("response_code"),
        when_ok(field("content_size")).alias("content_size"),
        when_ok(year * 10_000 + month * 100 + day).alias("log_date"),
        when_ok(hour).alias("log_hour"),
    )


def _section_aggregates(fields: DataFrame, sets: list[str]) -> DataFrame:
    """The counts of every group. Days and hours are grouped as numbers and written out once a group."""
    ok = F.col("ok")
    groups = fields.groupingSets([list(_SETS[s]) for s in sets], *_KEYS).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("parsed"),
        F.count_if(ok & (F.col("response_code") != 200)).alias("errors"),
        F.count_if(ok & (F.col("response_code") == 404)).alias("not_found"),
        F.sum(F.col("content_size").cast("decimal(38,0)")).alias("size_sum"),
        F.min("content_size").alias("size_min"),
        F.max("content_size").alias("size_max"),
    )
    day = F.col("log_date")
    written = log_date(F.floor(day / 10_000).cast("int"), F.floor(day / 100).cast("int") % 100, day % 100)
    return groups.withColumns({"log_date": F.when(day.isNotNull(), written), "log_hour": log_hour("log_hour")})


def _rows(section: str, df: DataFrame, item: Column, value: Column, order: list[Column]) -> DataFrame:
    """Section rows numbered in ``order``; ``df`` is already small (k rows or one per day/code)."""
    w = Window.orderBy(*order)
    return df.select(
        F.lit(section).alias("section"),
        F.row_number().over(w).cast("int").alias("position"),
        item.cast("string").alias("item"),
        value.cast("bigint").alias("value"),
    )


def _ranked(section: str, groups: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """The k groups with the largest ``measure``, ties by key, from a table keyed by ``key``."""
    order = [F.col(measure).desc(), F.col(key).asc()]
    top = groups.where(F.col(measure) > 0).orderBy(*order).limit(k)
    return _rows(section, top, F.col(key), F.col(measure), order)


def _rolled_up(agg: DataFrame, set_name: str, key: str) -> DataFrame:
    """Counts per ``key`` summed over one grouping set (a few rows per key)."""
    return (
        agg.where((F.col("gid") == _gid(_SETS[set_name])) & (F.col("lines") > 0) & F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[F.sum(c).alias(c) for c in ("parsed", "errors", "not_found")])
    )


def _one_row(section: str, row: DataFrame, columns: list[tuple[str, Column]]) -> DataFrame:
    stacked = row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("item"), c.cast("bigint").alias("value"))
                    for i, (name, c) in enumerate(columns)
                ]
            )
        ).alias("s")
    )
    return stacked.select(
        F.lit(section).alias("section"),
        F.col("s.position").cast("int").alias("position"),
        F.col("s.item").alias("item"),
        F.col("s.value").alias("value"),
    )


def _sections(agg: DataFrame, k: int, names: list[str]) -> DataFrame:
    codes_all = agg.where(F.col("gid") == _gid(_SETS["code"]))
    totals = codes_all.agg(
        F.sum("lines").alias("lines"),
        F.sum("parsed").alias("parsed"),
        F.sum("not_found").alias("not_found"),
        F.sum("size_sum").alias("size_sum"),
        F.min("size_min").alias("size_min"),
        F.max("size_max").alias("size_max"),
    )
    codes = codes_all.where(F.col("parsed") > 0)
    day_host = agg.where((F.col("gid") == _gid(_SETS["day_host"])) & (F.col("parsed") > 0))
    daily = day_host.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("unique_hosts"), F.expr("sum(parsed) div count(1)").alias("avg_requests")
    )
    per_host = _rolled_up(agg, "day_host", "host")
    per_endpoint = agg.where((F.col("gid") == _gid(_SETS["endpoint"])) & (F.col("parsed") > 0))
    per_day = _rolled_up(agg, "day_hour", "log_date")
    per_hour = _rolled_up(agg, "day_hour", "log_hour")
    build = {
        "parse_counts": lambda: _one_row(
            "parse_counts",
            totals,
            [("parsed_lines", F.coalesce("parsed", F.lit(0))), ("unparsed_lines", F.coalesce(F.col("lines") - F.col("parsed"), F.lit(0)))],
        ),
        "content_size_stats": lambda: _one_row(
            "content_size_stats",
            totals,
            [
                ("avg_size", F.expr("size_sum div nullif(parsed, 0)")),
                ("min_size", F.col("size_min")),
                ("max_size", F.col("size_max")),
            ],
        ),
        "response_code_counts": lambda: _rows(
            "response_code_counts", codes, F.col("response_code"), F.col("parsed"), [F.col("response_code")]
        ),
        "top_hosts": lambda: _ranked("top_hosts", per_host, "host", "parsed", k),
        "top_endpoints": lambda: _ranked("top_endpoints", per_endpoint, "endpoint", "parsed", k),
        "top_error_endpoints": lambda: _ranked("top_error_endpoints", per_endpoint, "endpoint", "errors", k),
        "daily_unique_hosts": lambda: _rows(
            "daily_unique_hosts", daily, F.col("log_date"), F.col("unique_hosts"), [F.col("log_date")]
        ),
        "daily_avg_requests_per_host": lambda: _rows(
            "daily_avg_requests_per_host", daily, F.col("log_date"), F.col("avg_requests"), [F.col("log_date")]
        ),
        "not_found_count": lambda: _one_row(
            "not_found_count", totals, [("requests", F.coalesce("not_found", F.lit(0)))]
        ),
        "top_not_found_endpoints": lambda: _ranked("top_not_found_endpoints", per_endpoint, "endpoint", "not_found", k),
        "top_not_found_hosts": lambda: _ranked("top_not_found_hosts", per_host, "host", "not_found", k),
        "top_not_found_days": lambda: _ranked("top_not_found_days", per_day, "log_date", "not_found", k),
        "top_not_found_hours": lambda: _ranked("top_not_found_hours", per_hour, "log_hour", "not_found", k),
    }
    parts = [build[name]() for name in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _check_k(k: int) -> None:
    if k < 0:
        raise ValueError(f"k must be non-negative, got {k}")


def log_report(lines: DataFrame, k: int = 10, parser: LineParser | None = None) -> DataFrame:
    """The thirteen-section traffic report over raw lines, parsed once with ``parser`` (CLF by default)."""
    _check_k(k)
    agg = _section_aggregates(_analysed_fields(lines, parser), list(_SETS))
    agg = Checkpointer(lines.sparkSession).cut(agg, force=True)
    return _sections(agg, k, LOG_REPORT_SECTIONS)


def not_found_report(lines: DataFrame, k: int = 10, parser: LineParser | None = None) -> DataFrame:
    """The 404 total and the top 404 endpoints, hosts, days and hours, over one shared aggregate."""
    _check_k(k)
    fields = _analysed_fields(lines, parser).where(F.col("ok") & (F.col("response_code") == 404))
    agg = _section_aggregates(fields, ["code", "endpoint", "day_host", "day_hour"])
    agg = Checkpointer(lines.sparkSession).cut(agg, force=True)
    return _sections(agg, k, NOT_FOUND_SECTIONS)


# Reference SQL (DuckDB), over the tables registered under their own names.
def _top_section_sql(section: str, key: str, where: str, k: int = 10) -> str:
    return f"""SELECT '{section}' AS section,
       CAST(row_number() OVER (ORDER BY requests DESC, {key}) AS INTEGER) AS position,
       CAST({key} AS VARCHAR) AS item, requests AS value
FROM (SELECT {key}, count(*) AS requests FROM keyed WHERE {where} GROUP BY 1
      ORDER BY requests DESC, {key} LIMIT {k})"""


_SECTION_SQL = {
    "parse_counts": """SELECT 'parse_counts' AS section, 1 AS position, 'parsed_lines' AS item,
       count(*) FILTER (WHERE ok) AS value FROM lines_checked
UNION ALL SELECT 'parse_counts', 2, 'unparsed_lines', count(*) FILTER (WHERE NOT ok) FROM lines_checked""",
    "content_size_stats": """SELECT 'content_size_stats' AS section, 1 AS position, 'avg_size' AS item,
       CAST(sum(CAST(content_size AS HUGEINT)) // nullif(count(*), 0) AS BIGINT) AS value FROM keyed
UNION ALL SELECT 'content_size_stats', 2, 'min_size', min(content_size) FROM keyed
UNION ALL SELECT 'content_size_stats', 3, 'max_size', max(content_size) FROM keyed""",
    "response_code_counts": """SELECT 'response_code_counts' AS section,
       CAST(row_number() OVER (ORDER BY response_code) AS INTEGER) AS position,
       CAST(response_code AS VARCHAR) AS item, requests AS value
FROM (SELECT response_code, count(*) AS requests FROM keyed GROUP BY 1)""",
    "top_hosts": _top_section_sql("top_hosts", "host", "TRUE"),
    "top_endpoints": _top_section_sql("top_endpoints", "endpoint", "TRUE"),
    "top_error_endpoints": _top_section_sql("top_error_endpoints", "endpoint", "response_code <> 200"),
    "daily_unique_hosts": """SELECT 'daily_unique_hosts' AS section,
       CAST(row_number() OVER (ORDER BY log_date) AS INTEGER) AS position, log_date AS item, n AS value
FROM (SELECT log_date, count(DISTINCT host) AS n FROM keyed GROUP BY 1)""",
    "daily_avg_requests_per_host": """SELECT 'daily_avg_requests_per_host' AS section,
       CAST(row_number() OVER (ORDER BY log_date) AS INTEGER) AS position, log_date AS item, n AS value
FROM (SELECT log_date, CAST(count(*) // count(DISTINCT host) AS BIGINT) AS n FROM keyed GROUP BY 1)""",
    "not_found_count": """SELECT 'not_found_count' AS section, 1 AS position, 'requests' AS item,
       count(*) FILTER (WHERE response_code = 404) AS value FROM keyed""",
    "top_not_found_endpoints": _top_section_sql("top_not_found_endpoints", "endpoint", "response_code = 404"),
    "top_not_found_hosts": _top_section_sql("top_not_found_hosts", "host", "response_code = 404"),
    "top_not_found_days": _top_section_sql("top_not_found_days", "log_date", "response_code = 404"),
    "top_not_found_hours": _top_section_sql("top_not_found_hours", "log_hour", "response_code = 404"),
}


def _report_sql(parsed_sql: str, sections: list[str]) -> str:
    body = "\nUNION ALL\n".join(f"SELECT * FROM ({_SECTION_SQL[s]})" for s in sections)
    return f"{parsed_sql}\nSELECT section, CAST(position AS INTEGER) AS position, item, CAST(value AS BIGINT) AS value FROM (\n{body}\n)"


LOG_REPORT_SQL = _report_sql(ACCESS_PARSED_SQL, LOG_REPORT_SECTIONS)
NOT_FOUND_REPORT_SQL = _report_sql(ACCESS_PARSED_SQL, NOT_FOUND_SECTIONS)
LOG_REPORT_COMBINED_SQL = _report_sql(PROXY_PARSED_SQL, LOG_REPORT_SECTIONS)
