"""Ingest: raw lines to typed request records, and the line-level bookkeeping around it.

Every function takes and returns DataFrames. The default parser is the Common
Log Format grammar of ``loglens.functions.grammar``; ``parse_with`` runs any
caller-supplied parser, given as a function from the line ``Column`` to a
nullable struct ``Column`` holding the record columns (NULL rejects the line).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import keys
from loglens.functions.grammar import (
    ACCESS_PARSED_SQL,
    PROXY_PARSED_SQL,
    RECORD_COLUMNS,
    RECORD_COLUMNS_SQL,
    matches_grammar,
    record_fields,
)

LineParser = Callable[[Column], Column]

PROVENANCE = ["file", "line_no", "landed_at"]


def parse_access_log(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed CLF records of the lines that match the grammar; other lines are dropped.

    Duplicates stay. ``keep`` names input columns (such as the file and line
    number a line came from) carried through in front of the record columns.
    """
    value = F.col("value")
    return lines.where(matches_grammar(value)).select(*keep, *record_fields(value))


def parse_with(lines: DataFrame, parser: LineParser | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Records produced by a caller's parser; lines it rejects (NULL) are dropped.

    ``parser`` maps the ``value`` column to a struct column with the record
    fields, or NULL. Built-in expressions keep the parse in the JVM; a
    struct-returning ``udf`` works as well, at Python speed. Each line is
    parsed once: ``inline`` keeps Spark from testing for NULL in a pass of its own.
    """
    if parser is None:
        return parse_access_log(lines, keep)
    found = F.filter(F.array(parser(F.col("value"))), lambda record: record.isNotNull())
    return lines.select(*keep, F.inline(found))


def accepted(parser: LineParser | None = None) -> Column:
    """Whether a line parses: the grammar test itself for CLF, else a non-NULL parse."""
    if parser is None:
        return F.coalesce(matches_grammar(F.col("value")), F.lit(False))
    return parser(F.col("value")).isNotNull()


def with_time_keys(logs: DataFrame) -> DataFrame:
    """Records plus ``log_date`` ('1995-07-01') and ``log_hour`` ('9'), as written in the log."""
    return logs.withColumns({"log_date": keys.log_date(), "log_hour": keys.log_hour()})


def parse_counts(lines: DataFrame, parser: LineParser | None = None) -> DataFrame:
    """One row: lines that parse and lines that do not (empty and NULL lines included)."""
    ok = accepted(parser)
    return lines.agg(
        F.count_if(ok).alias("parsed_lines"),
        (F.count(F.lit(1)) - F.count_if(ok)).alias("unparsed_lines"),
    )


def parse_counts_by_file(landed: DataFrame, parser: LineParser | None = None) -> DataFrame:
    """Per delivered file: all its rows, the ones that parse and the rest."""
    ok = accepted(parser)
    return landed.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("parsed_lines"),
        (F.count(F.lit(1)) - F.count_if(ok)).alias("unparsed_lines"),
    )


def unparsable_lines(landed: DataFrame, parser: LineParser | None = None) -> DataFrame:
    """Rows whose value does not parse, with provenance and the value exactly as stored."""
    return landed.where(~accepted(parser)).select(*PROVENANCE, "value")


def parsed_requests(landed: DataFrame, parser: LineParser | None = None) -> DataFrame:
    """Parsed records with provenance and time keys: the ingest table's rows."""
    records = parse_with(landed, parser, keep=PROVENANCE) if parser else parse_access_log(landed, PROVENANCE)
    return with_time_keys(records)


def dedup_lines(landed: DataFrame) -> DataFrame:
    """One row per (file, line_no): its first delivery's landed_at and its (unchanging) value.

    The aggregation combines copies map-side before the shuffle, so a file
    delivered many times costs little more than once. The value is part of the
    key, because aggregating a string would sort all rows.
    """
    first = landed.groupBy("file", "line_no", "value").agg(F.min("landed_at").alias("landed_at"))
    return first.select("file", "line_no", "landed_at", "value")


__all__ = [
    "RECORD_COLUMNS",
    "PROVENANCE",
    "LineParser",
    "accepted",
    "dedup_lines",
    "parse_access_log",
    "parse_counts",
    "parse_counts_by_file",
    "parse_with",
    "parsed_requests",
    "unparsable_lines",
    "with_time_keys",
]


# Reference SQL (DuckDB), over the tables registered under their own names.

READ_LOG_LINES_SQL = "SELECT value FROM access_lines"

PARSE_ACCESS_LOG_SQL = f"{ACCESS_PARSED_SQL} SELECT {RECORD_COLUMNS_SQL} FROM parsed"

WITH_TIME_KEYS_SQL = f"{ACCESS_PARSED_SQL} SELECT {RECORD_COLUMNS_SQL}, log_date, log_hour FROM keyed"

PARSE_COUNTS_SQL = f"""{ACCESS_PARSED_SQL}
SELECT count(*) FILTER (WHERE ok) AS parsed_lines, count(*) FILTER (WHERE NOT ok) AS unparsed_lines
FROM lines_checked"""

PARSE_COUNTS_BY_FILE_SQL = f"""{ACCESS_PARSED_SQL}
SELECT file, count(*) AS lines, count(*) FILTER (WHERE ok) AS parsed_lines,
       count(*) FILTER (WHERE NOT ok) AS unparsed_lines
FROM lines_checked GROUP BY file"""

QUARANTINE_UNPARSABLE_LINES_SQL = f"""{ACCESS_PARSED_SQL}
SELECT file, line_no, landed_at, value FROM lines_checked WHERE NOT ok"""

INGEST_ACCESS_LOG_SQL = f"""{ACCESS_PARSED_SQL}
SELECT file, line_no, landed_at, {RECORD_COLUMNS_SQL}, log_date, log_hour FROM keyed"""

DEDUP_ACCESS_LINES_SQL = """
SELECT file, line_no, min(landed_at) AS landed_at, min(value) AS value
FROM access_lines GROUP BY file, line_no"""

# One row per file line that parses, from its first delivery.
FIRST_DELIVERY_SQL = f"""{ACCESS_PARSED_SQL},
first_copy AS (
  SELECT *, row_number() OVER (PARTITION BY file, line_no ORDER BY landed_at) AS rn FROM keyed
)
SELECT file, line_no, landed_at, {RECORD_COLUMNS_SQL}, log_date, log_hour FROM first_copy WHERE rn = 1"""

UPSERT_PARSED_REQUESTS_SQL = f"""{ACCESS_PARSED_SQL},
per_line AS (
  SELECT file, line_no, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
         count(DISTINCT landed_at) AS deliveries
  FROM keyed GROUP BY file, line_no
),
one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file, line_no ORDER BY landed_at) AS rn FROM keyed
  ) WHERE rn = 1
)
SELECT p.file, p.line_no, p.first_landed_at, p.last_landed_at, p.deliveries,
       {", ".join("o." + c for c in RECORD_COLUMNS)}
FROM per_line p JOIN one o USING (file, line_no)"""

PARSE_WITH_SQL = f"{PROXY_PARSED_SQL} SELECT {RECORD_COLUMNS_SQL} FROM parsed"
