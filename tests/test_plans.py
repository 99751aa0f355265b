"""Physical plans: what must hold for the jobs to scale."""

from __future__ import annotations

from loglens import jobs
from loglens.operators import ranking, traffic
from loglens.plans import report


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_stays_in_the_jvm(spark, small_tables):
    text = plan(jobs.run_parse_access_log(spark, small_tables))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_is_take_ordered(spark, small_tables):
    assert "TakeOrderedAndProject" in plan(jobs.run_top_hosts(spark, small_tables))


def test_scan_reads_only_the_line_column(spark, small_tables):
    text = plan(jobs.run_top_endpoints(spark, small_tables))
    assert "ReadSchema: struct<value:string>" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, small_tables):
    logs = jobs.access_records(spark, small_tables)
    text = plan(ranking.top_endpoints_per_day(logs, 10))
    assert "WindowGroupLimit" in text


def test_aggregations_combine_map_side(spark, small_tables):
    text = plan(traffic.daily_host_requests(jobs.access_records(spark, small_tables)))
    assert "partial_count" in text


def test_report_scans_lines_once(spark, small_tables):
    rep = report.log_report(jobs.lines_of(jobs.access_landed(spark, small_tables)))
    assert "FileScan" not in plan(rep)
