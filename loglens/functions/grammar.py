"""Common Log Format grammar as Spark column expressions.

A line is a request record when it matches ``CLF_PATTERN`` as a whole and its
size fits a signed 64-bit integer. Everything here is a built-in Spark
expression, so parsing stays inside whole-stage codegen and Catalyst prunes
the fields a query does not read.

Field extraction is split by cost. Host, client id, user id, the stamp, the
status and the size sit at fixed space-separated token positions of a matching
line (none of them can hold a space), so they are cut with ``substring_index``
and ``substring``, which cost far less than another regular-expression pass.
Method, endpoint and protocol depend on how the pattern backtracks inside the
quoted request, so they come from the pattern's own groups, all three in one
pass.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole-line grammar. Groups: 1 host, 2 client id, 3 user id, 4 stamp
# (dd/MMM/yyyy:HH:mm:ss with any of \w : / as separators), 5 method,
# 6 endpoint, 7 protocol (optional), 8 status, 9 size. The UTC offset must be
# present and is not captured.
CLF_PATTERN = (
    r"\A(\S+) (\S+) (\S+) \[(\d\d[\w:/](?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
    r"[\w:/]\d{4}(?:[\w:/]\d\d){3})[\w:/]*\s[-+]\d{4}\] "
    r'"(\S+) (\S+)(?:\s+(\S+))?\s*" (\d{3}) (-|[-+]?\d+)\z'
)

# Combined Log Format: a whole CLF line (group 1, without its end anchor)
# optionally followed by ' "referer" "user agent"'. The referer holds no
# double quote; in the agent a double quote is written as \" (backslash
# escapes, also before a line end). The possessive repeats keep Java from recursing once per character
# of a long agent. Groups: 1 the CLF core, 2-10 the CLF groups inside it,
# 11 referer, 12 user agent.
COMBINED_PATTERN = (
    r"\A(" + CLF_PATTERN[2:-2] + r')(?: "([^"]*)" "((?:[^"\\]++|\\(?s:.))*+)")?\z'
)

# English month abbreviations, case-sensitive, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Parsed record columns, in output order.
RECORD_COLUMNS = [
    "host",
    "client_id",
    "user_id",
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "second",
    "method",
    "endpoint",
    "protocol",
    "response_code",
    "content_size",
]

RECORD_DDL = (
    "host STRING, client_id STRING, user_id STRING, year INT, month INT, day INT, "
    "hour INT, minute INT, second INT, method STRING, endpoint STRING, protocol STRING, "
    "response_code INT, content_size BIGINT"
)


def _token(line: Column, n: int) -> Column:
    """The n-th (1-based) space-separated token, for tokens before the request."""
    if n == 1:
        return F.substring_index(line, " ", 1)
    return F.substring_index(F.substring_index(line, " ", n), " ", -1)


def size_token(line: Column) -> Column:
    """Last token of a line: the size field of a matching line."""
    return F.substring_index(line, " ", -1)


def status_token(line: Column) -> Column:
    """Second-to-last token of a line: the status field of a matching line."""
    return F.substring_index(F.substring_index(line, " ", -2), " ", 1)


def size_value(token: Column) -> Column:
    """Size as BIGINT: '-' is 0, otherwise the signed integer, NULL when it overflows."""
    return F.when(token == "-", F.lit(0).cast("bigint")).otherwise(token.try_cast("bigint"))


def matches_grammar(line: Column, pattern: str = CLF_PATTERN) -> Column:
    """True when the whole line matches the grammar and its size fits BIGINT; NULL for NULL lines."""
    return line.rlike(pattern) & size_value(size_token(line)).isNotNull()


def request_tokens(line: Column, pattern: str = CLF_PATTERN) -> Column:
    """Method, endpoint and protocol of a matching line with one space between them; none of them holds a space."""
    return F.regexp_replace(line, pattern, "$5 $6 $7")


def record_field_map(line: Column, pattern: str = CLF_PATTERN, request: Column | None = None) -> dict[str, Column]:
    """The typed record columns of a line that satisfies ``matches_grammar``, by name.

    ``pattern`` may be any grammar with the same nine groups in the same order
    whose host, client id, user id and stamp open the line as the first four
    space-separated tokens, and whose status and size are the last two tokens.
    ``request`` gives the line's ``request_tokens`` where they are at hand.
    Every cast is a ``try_cast`` so that a plan in which Catalyst evaluates a
    field before the validity filter can never fail under ANSI mode.
    """
    stamp = F.substring(_token(line, 4), 2, 20)
    request = request_tokens(line, pattern) if request is None else request

    def stamp_int(pos: int, length: int) -> Column:
        return F.substring(stamp, pos, length).try_cast("int")

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(stamp, 4, 3))
    return {
        "host": _token(line, 1),
        "client_id": _token(line, 2),
        "user_id": _token(line, 3),
        "year": stamp_int(8, 4),
        "month": month.cast("int"),
        "day": stamp_int(1, 2),
        "hour": stamp_int(13, 2),
        "minute": stamp_int(16, 2),
        "second": stamp_int(19, 2),
        "method": _token(request, 1),
        "endpoint": _token(request, 2),
        "protocol": F.substring_index(request, " ", -1),
        "response_code": status_token(line).try_cast("int"),
        "content_size": size_value(size_token(line)),
    }


def record_fields(line: Column, pattern: str = CLF_PATTERN) -> list[Column]:
    """``record_field_map`` as a list of named columns in record order."""
    return [c.alias(name) for name, c in record_field_map(line, pattern).items()]


def record_fields_by_groups(line: Column, pattern: str = CLF_PATTERN) -> list[Column]:
    """Every record column from the pattern's groups alone.

    Slower than ``record_fields`` (one regular-expression pass per field) but
    valid for any grammar with the nine groups in order; used for parsers
    whose lines do not keep the fixed token layout.
    """
    stamp = F.regexp_extract(line, pattern, 4)

    def stamp_int(pos: int, length: int) -> Column:
        return F.substring(stamp, pos, length).try_cast("int")

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(stamp, 4, 3))
    return [
        F.regexp_extract(line, pattern, 1).alias("host"),
        F.regexp_extract(line, pattern, 2).alias("client_id"),
        F.regexp_extract(line, pattern, 3).alias("user_id"),
        stamp_int(8, 4).alias("year"),
        month.cast("int").alias("month"),
        stamp_int(1, 2).alias("day"),
        stamp_int(13, 2).alias("hour"),
        stamp_int(16, 2).alias("minute"),
        stamp_int(19, 2).alias("second"),
        F.regexp_extract(line, pattern, 5).alias("method"),
        F.regexp_extract(line, pattern, 6).alias("endpoint"),
        F.regexp_extract(line, pattern, 7).alias("protocol"),
        F.regexp_extract(line, pattern, 8).try_cast("int").alias("response_code"),
        size_value(F.regexp_extract(line, pattern, 9)).alias("content_size"),
    ]


def clf_record(line: Column) -> Column:
    """A nullable struct parser for ``parse_with``: the record, or NULL when the line is rejected."""
    return F.when(matches_grammar(line), F.struct(*record_fields(line)))


def combined_cores(line: Column) -> Column:
    """The CLF part of a Combined Log Format line as an array of one, or an empty array if the line isn't one."""
    cores = F.regexp_extract_all(line, F.lit(COMBINED_PATTERN), F.lit(1))
    return F.filter(cores, lambda core: size_value(size_token(core)).isNotNull())


def referer_and_agent(line: Column, core: Column) -> tuple[Column, Column]:
    """What follows the CLF part of a matching line: a referer without quotes, and an agent; both NULL without a tail."""
    tail = F.substring(line, F.length(core) + 3, F.length(line))
    referer = F.substring_index(tail, '"', 1)
    agent = F.substring(tail, F.length(referer) + 4, F.length(tail) - F.length(referer) - 4)
    has_tail = F.length(line) > F.length(core)
    return F.when(has_tail, referer), F.when(has_tail, agent)


def combined_record(line: Column, with_tail: bool = False) -> Column:
    """A nullable struct parser accepting CLF lines with or without a referer/agent tail.

    With ``with_tail`` the struct also carries ``referer`` and ``user_agent``, both
    NULL when the line has no tail. Array functions hand the CLF part, and then
    its request, to the fields as values, so that each is cut out once however
    many fields use it.
    """
    parts = F.transform(combined_cores(line), lambda core: F.struct(core.alias("core"), request_tokens(core).alias("request")))

    def record(part: Column) -> Column:
        fields = record_field_map(part["core"], request=part["request"])
        if with_tail:
            fields["referer"], fields["user_agent"] = referer_and_agent(line, part["core"])
        return F.struct(*(c.alias(name) for name, c in fields.items()))

    return F.get(F.transform(parts, record), F.lit(0))


# Reference SQL (DuckDB) -------------------------------------------------------------
# The same grammar as SQL common table expressions, used to check the Spark
# jobs against an independent engine. Every field here comes from the
# pattern's own groups, not from token positions.

_MONTH_LIST_SQL = "[" + ", ".join(f"'{m}'" for m in MONTHS) + "]"


def parsed_cte_sql(table: str, accept: str, line: str, extra: str = "") -> str:
    """CTEs over ``table``: rows flagged by ``accept``; fields cut by CLF groups from ``line``."""

    def grp(i: int) -> str:
        return f"regexp_extract({line}, '{CLF_PATTERN}', {i})"

    stamp = grp(4)
    size = grp(9)
    return f"""
lines_checked AS (
  SELECT file, line_no, landed_at, value,
         coalesce(regexp_matches(value, '{accept}')
                  AND ({size} = '-' OR TRY_CAST({size} AS BIGINT) IS NOT NULL), false) AS ok
  FROM {table}
),
parsed AS (
  SELECT file, line_no, landed_at,
         {grp(1)} AS host, {grp(2)} AS client_id, {grp(3)} AS user_id,
         CAST(substr({stamp}, 8, 4) AS INTEGER) AS year,
         CAST(list_position({_MONTH_LIST_SQL}, substr({stamp}, 4, 3)) AS INTEGER) AS month,
         CAST(substr({stamp}, 1, 2) AS INTEGER) AS day,
         CAST(substr({stamp}, 13, 2) AS INTEGER) AS hour,
         CAST(substr({stamp}, 16, 2) AS INTEGER) AS minute,
         CAST(substr({stamp}, 19, 2) AS INTEGER) AS second,
         {grp(5)} AS method, {grp(6)} AS endpoint, {grp(7)} AS protocol,
         CAST({grp(8)} AS INTEGER) AS response_code,
         CASE WHEN {size} = '-' THEN CAST(0 AS BIGINT) ELSE CAST({size} AS BIGINT) END AS content_size{extra}
  FROM lines_checked WHERE ok
),
keyed AS (
  SELECT *, printf('%d-%02d-%02d', year, month, day) AS log_date, CAST(hour AS VARCHAR) AS log_hour
  FROM parsed
)"""


# CTEs lines_checked (every row with an ok flag), parsed and keyed (with
# log_date and log_hour) over the access lines.
ACCESS_PARSED_SQL = "WITH " + parsed_cte_sql("access_lines", CLF_PATTERN, "value")

# The combined grammar with only the referer (1) and agent (2) captured, for
# engines that number at most nine groups.
_COMBINED_TAIL_ONLY = re.sub(r"\((?!\?)", "(?:", CLF_PATTERN[2:-2])
COMBINED_TAIL_PATTERN = r"\A" + _COMBINED_TAIL_ONLY + r'(?: "([^"]*)" "((?:[^"\\]|\\(?s:.))*)")?\z'

# DuckDB's expressions never backtrack and have no possessive repeats.
_COMBINED_SQL = COMBINED_PATTERN.replace("++", "+").replace("*+", "*")
_CORE_SQL = f"regexp_extract(value, '{_COMBINED_SQL}', 1)"

# The same over the proxy lines, accepting the optional referer/agent tail.
PROXY_PARSED_SQL = "WITH " + parsed_cte_sql(
    "proxy_lines",
    _COMBINED_SQL,
    _CORE_SQL,
    extra=(
        f",\n         CASE WHEN length(value) > length({_CORE_SQL})"
        f" THEN regexp_extract(value, '{COMBINED_TAIL_PATTERN}', 1) END AS referer"
        f",\n         CASE WHEN length(value) > length({_CORE_SQL})"
        f" THEN regexp_extract(value, '{COMBINED_TAIL_PATTERN}', 2) END AS user_agent"
    ),
)

# The same over the application servers' lines, which end in a duration.
TIMED_PARSED_SQL = "WITH " + parsed_cte_sql(
    "timed_lines",
    CLF_PATTERN[:-2] + r" (?:-|[0-9]{1,11})\z",
    r"regexp_extract(value, '\A((?s:.*)) [^ ]*\z', 1)",
    extra=",\n         TRY_CAST(regexp_extract(value, '[^ ]*\\z') AS BIGINT) AS duration_us",
)

RECORD_COLUMNS_SQL = ", ".join(RECORD_COLUMNS)
