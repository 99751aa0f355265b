"""Lines with very long fields, and results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.functions.grammar import combined_record
from loglens.operators.delivery import landing_delay_by_file
from loglens.operators.hosts import daily_new_hosts, host_first_last_seen
from loglens.operators.ingest import dedup_lines, parse_access_log
from tests.conftest import lines_df, rows

CORE = 'h - - [01/Jun/2026:00:00:00 -0400] "GET / HTTP/1.0" 200 5'


@pytest.mark.parametrize("agent", ["a" * 200_000, 'a\\"' * 70_000, "\\\\" * 100_000])
def test_long_user_agent(spark, agent):
    parsed = lines_df(spark, [f'{CORE} "-" "{agent}"', f'{CORE} "-" "{agent}']).select(combined_record(F.col("value"), True).alias("r"))
    assert [None if r.r is None else r.r.user_agent for r in parsed.collect()] == [agent, None]


def _log(spark):
    stamps = [("a", "30/May/2026:23:59:59"), ("a", "01/Jun/2026:00:00:00"), ("b", "01/Jun/2026:09:08:07"), ("a", "02/Jun/2026:00:00:00")]
    return parse_access_log(lines_df(spark, [f'{h} - - [{s} +0000] "GET / HTTP/1.0" 200 -' for h, s in stamps]))


def test_new_hosts_by_hand(spark):
    got = sorted(rows(daily_new_hosts(_log(spark)), "log_date", "new_hosts", "unique_hosts"))
    assert got == [("2026-05-30", 1, 1), ("2026-06-01", 1, 2), ("2026-06-02", 0, 1)]


def test_first_and_last_visit_by_hand(spark):
    got = sorted(rows(host_first_last_seen(_log(spark)), "host", "requests", "first_seen", "last_seen"))
    assert got == [
        ("a", 3, "2026-05-30 23:59:59", "2026-06-02 00:00:00"),
        ("b", 1, "2026-06-01 09:08:07", "2026-06-01 09:08:07"),
    ]


def test_aggregates_do_not_sort(spark, small_tables):
    landed = spark.read.parquet(f"{small_tables}/access_lines.parquet")
    for df in (dedup_lines(landed), host_first_last_seen(parse_access_log(landed))):
        assert "SortAggregate" not in df._jdf.queryExecution().executedPlan().toString()


def test_landing_delay_of_early_late_and_misnamed_files(spark):
    landed = spark.sql(
        """SELECT * FROM VALUES ('/logs/w/access_log-20260603-1', TIMESTAMP_NTZ'2026-06-03 23:59:59.5'),
        ('/logs/w/access_log-20260603-2', TIMESTAMP_NTZ'2026-06-04 00:01:00'),
        ('/logs/w/access_log-20260631-1', TIMESTAMP_NTZ'2026-07-01 00:00:00') AS t(file, landed_at)"""
    )
    assert sorted(rows(landing_delay_by_file(landed), "file", "delay_seconds")) == [
        ("/logs/w/access_log-20260603-1", -1), ("/logs/w/access_log-20260603-2", 60), ("/logs/w/access_log-20260631-1", None),
    ]
