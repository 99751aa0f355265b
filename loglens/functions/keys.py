"""Derived keys of request records and delivered files, as Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def log_date(year: Column | str = "year", month: Column | str = "month", day: Column | str = "day") -> Column:
    """Day key as written in the log: year unpadded, month and day padded to two digits."""
    return F.format_string("%d-%02d-%02d", _c(year), _c(month), _c(day))


def by_day(logs: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregates per day and ``keys``; days are grouped as integers and written out once per group."""
    groups = logs.groupBy("year", "month", "day", *keys).agg(*aggregates)
    return groups.select(log_date().alias("log_date"), *groups.columns[3:])


def log_hour(hour: Column | str = "hour") -> Column:
    """Hour-of-day key as an unpadded string ('9', not '09')."""
    return _c(hour).cast("string")


_STAMP_FIELDS = ("year", "month", "day", "hour", "minute", "second")


def stamp_number() -> Column:
    """The stamp as one BIGINT, two digits a field after the year; its order is stamp order."""
    number = F.col("year").cast("bigint")
    for name in _STAMP_FIELDS[1:]:
        number = number * 100 + F.col(name)
    return number


def stamp_text(number: Column) -> Column:
    """A ``stamp_number`` as 'YYYY-MM-DD hh:mm:ss' with every field zero-padded."""
    digits = F.lpad(number.cast("string"), 14, "0")
    return F.regexp_replace(digits, r"(\d+)(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3 $4:$5:$6")


def calendar_stamp() -> Column:
    """The stamp as a wall-clock TIMESTAMP_NTZ, or NULL when it is not a real date and time.

    ``make_timestamp_ntz`` rolls second 60 over into the next minute, so
    seconds are range-checked here; the other fields are checked by
    ``try_make_timestamp_ntz`` itself.
    """
    ts = F.try_make_timestamp_ntz(
        F.col("year"), F.col("month"), F.col("day"), F.col("hour"), F.col("minute"), F.col("second")
    )
    return F.when(F.col("second").between(0, 59), ts)


def since_epoch(stamp: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a wall-clock stamp.

    ``timestampdiff`` would read both in the session's time zone and be an hour off across a clock change.
    """
    passed = _c(stamp) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return passed.cast("interval second").cast("bigint")


def once(value: Column) -> Column:
    """A value that is computed once for each row, however many later steps use it; for ``select``.

    Spark writes a plain column's expression out again wherever the column is used. It doesn't for generated ones.
    """
    return F.explode(F.array(value))


def with_seconds(logs: DataFrame, *columns: Column | str) -> DataFrame:
    """The given columns and ``secs``, the stamp in seconds, of requests with a real date and time.

    The stamp is tested before its seconds are computed: a test of the seconds would build the stamp anew
    for each of their parts.
    """
    return logs.where(calendar_stamp().isNotNull()).select(*columns, since_epoch(calendar_stamp()).alias("secs"))


def instant(unit: str, number: Column | str) -> Column:
    """The wall-clock stamp so many units (SECOND or MICROSECOND) after 1970-01-01 00:00."""
    return F.timestamp_add(unit, _c(number), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def page_path(endpoint: Column | str = "endpoint") -> Column:
    """The path of an endpoint if it is a page, one that ends in '/', '.html' or '.htm'; else NULL."""
    path = F.substring_index(_c(endpoint), "?", 1)
    return F.when(path.rlike(r"(?i)(?:/|\.html?)\z"), path)


def file_day(file: Column | str = "file") -> Column:
    """A delivered file's day, 'YYYY-MM-DD', from the eight digits after 'access_log-' in its name."""
    digits = F.regexp_extract(_c(file), r"access_log-(\d{8})", 1)
    return F.when(
        digits != "",
        F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2)),
    )


def file_server(file: Column | str = "file") -> Column:
    """The server that wrote a file: the path segment after '/logs/'."""
    return F.regexp_extract(_c(file), r"/logs/([^/]+)", 1)


def normalized_host(host: Column | str = "host") -> Column:
    """Host with surrounding white space trimmed and ASCII letters lower-cased."""
    return F.translate(
        F.regexp_replace(_c(host), r"^\s+|\s+$", ""),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Reference SQL (DuckDB): whether a parsed record's stamp is a real date and time.
REAL_STAMP_SQL = """month BETWEEN 1 AND 12 AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
    AND second BETWEEN 0 AND 59 AND year >= 1 AND day BETWEEN 1 AND day(last_day(make_date(year, month, 1)))"""
