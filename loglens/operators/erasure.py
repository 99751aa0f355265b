"""Removes every trace of one host from stored logs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def names_host(value: Column, host: str) -> Column:
    """Whether a line names the host anywhere, in any ASCII letter case, or is a cut-off beginning of its name.

    Longer names that contain the host are other hosts: letters, digits, '-' and '_' go on with a name, directly
    or after a dot.
    """
    named = value.rlike(rf"(?i)(?<![\w-])(?<![\w-]\.){re.escape(host)}(?!\.?[\w-])")
    lower = F.translate(value, _CAPITALS, _CAPITALS.lower())
    begun = (value != "") & F.startswith(F.lit(host.translate(str.maketrans(_CAPITALS, _CAPITALS.lower()))), lower)
    return F.coalesce(named | begun, F.lit(False))


def without_host(landed: DataFrame, host: str) -> DataFrame:
    """The landed lines that don't name the host, unchanged and not renumbered; repeated copies stay."""
    return landed.where(~names_host(F.col("value"), host))


def erased_lines(landed: DataFrame, host: str) -> DataFrame:
    """How many rows of each file name the host."""
    return landed.where(names_host(F.col("value"), host)).groupBy("file").agg(F.count("*").alias("erased_lines"))


# Reference SQL (DuckDB), over the tables registered under their own names. Its expressions can't look back.
_HOST_SQL = r"gw\.campus\.example\.edu"
_NAMED_SQL = rf"(?i)(^|[^\w.-]|(^|[^\w-])\.){_HOST_SQL}($|[^\w.-]|\.($|[^\w-]))"

ERASE_HOST_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, file, line_no, landed_at, value FROM {table}
WHERE NOT regexp_matches(value, '{_NAMED_SQL}')
  AND NOT (value <> '' AND starts_with('gw.campus.example.edu', lower(value)))"""
    for table in ("access_lines", "proxy_lines", "timed_lines")
)
