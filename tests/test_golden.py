"""Every operator on a twelve-line log with hand-worked results, row order included."""

from __future__ import annotations

import pytest

from conftest import lines_df
from fixtures import GOLDEN_LOG
from loglens.operators import errors, ingest, ranking, traffic
from loglens.plans import report


@pytest.fixture(scope="module")
def lines(spark):
    return lines_df(spark, GOLDEN_LOG)


@pytest.fixture(scope="module")
def logs(lines):
    return ingest.parse_access_log(lines)


def values(df):
    return [tuple(r) for r in df.collect()]


def test_parse_counts(lines):
    assert values(ingest.parse_counts(lines)) == [(10, 2)]


def test_size_stats(logs):
    assert values(traffic.content_size_stats(logs)) == [(310, 0, 1000)]


def test_status_counts(logs):
    got = sorted(values(traffic.response_code_counts(logs)))
    assert got == [(200, 3), (302, 1), (304, 1), (404, 4), (500, 1)]


def test_rankings(logs):
    assert values(ranking.top_hosts(logs)) == [("a.example", 4), ("b.example", 3), ("c.example", 3)]
    assert values(ranking.top_hosts(logs, k=2)) == [("a.example", 4), ("b.example", 3)]
    assert values(ranking.top_endpoints(logs)) == [
        ("/gone", 3), ("/index.html", 3), ("/logo.gif", 2), ("/form", 1), ("/old", 1)
    ]
    assert values(ranking.top_error_endpoints(logs)) == [("/gone", 3), ("/logo.gif", 2), ("/form", 1), ("/old", 1)]
    assert values(ranking.top_not_found_endpoints(logs)) == [("/gone", 3), ("/old", 1)]
    assert values(ranking.top_not_found_hosts(logs)) == [("a.example", 2), ("b.example", 1), ("c.example", 1)]
    assert values(ranking.top_not_found_days(logs)) == [("1995-07-01", 2), ("1995-07-02", 2)]
    assert values(ranking.top_not_found_hours(logs)) == [("9", 2), ("10", 1), ("2", 1)]
    assert values(ranking.top_k_by_count(logs, "host", 0)) == []
    with pytest.raises(ValueError):
        ranking.top_k_by_count(logs, "host", -1)


def test_daily_series(logs):
    assert sorted(values(traffic.daily_host_requests(logs))) == [
        ("1995-07-01", "a.example", 3), ("1995-07-01", "b.example", 2), ("1995-07-02", "a.example", 1),
        ("1995-07-02", "b.example", 1), ("1995-07-02", "c.example", 2), ("1995-07-04", "c.example", 1),
    ]
    assert sorted(values(traffic.daily_unique_hosts(logs))) == [("1995-07-01", 2), ("1995-07-02", 3), ("1995-07-04", 1)]
    assert sorted(values(traffic.daily_avg_requests_per_host(logs))) == [
        ("1995-07-01", 2), ("1995-07-02", 1), ("1995-07-04", 1)
    ]
    assert values(errors.not_found_count(logs)) == [(4,)]


def test_row_counts(lines, logs):
    assert lines.count() == 12
    assert logs.count() == 10
    assert ingest.with_time_keys(logs).count() == 10
    assert errors.error_requests(logs).count() == 7
    assert errors.not_found_requests(logs).count() == 4


def test_reports(lines):
    full = report.log_report(lines)
    assert full.count() == 39
    got = {(r.section, r.position): (r.item, r.value) for r in full.collect()}
    assert got[("parse_counts", 1)] == ("parsed_lines", 10)
    assert got[("parse_counts", 2)] == ("unparsed_lines", 2)
    assert got[("content_size_stats", 1)] == ("avg_size", 310)
    assert [got[("response_code_counts", i)] for i in range(1, 6)] == [
        ("200", 3), ("302", 1), ("304", 1), ("404", 4), ("500", 1)
    ]
    assert [got[("top_not_found_hours", i)] for i in range(1, 4)] == [("9", 2), ("10", 1), ("2", 1)]
    assert [got[("daily_avg_requests_per_host", i)] for i in range(1, 4)] == [
        ("1995-07-01", 2), ("1995-07-02", 1), ("1995-07-04", 1)
    ]
    sections = [r.section for r in full.select("section").distinct().collect()]
    assert sorted(sections) == sorted(report.LOG_REPORT_SECTIONS)
    assert report.not_found_report(lines).count() == 11


def test_caller_supplied_parser(spark):
    """A caller's parser for lines that start with a virtual-host field (made up for the test)."""
    from pyspark.sql import functions as F

    from loglens.functions.grammar import clf_record

    def vhost_parser(line):
        rest = F.substring(line, F.instr(line, " ") + 1, 1 << 30)
        return F.when(F.instr(line, " ") > 0, clf_record(rest))

    lines = lines_df(spark, ["www.example.org " + g for g in GOLDEN_LOG] + ["no-space-at-all"])
    parsed = ingest.parse_with(lines, vhost_parser)
    assert parsed.count() == 10
    assert parsed.columns == ingest.RECORD_COLUMNS
    assert values(ingest.parse_counts(lines, vhost_parser)) == [(10, 3)]
    rep = {(r.section, r.position): (r.item, r.value) for r in report.log_report(lines, parser=vhost_parser).collect()}
    assert rep[("top_hosts", 1)] == ("a.example", 4)
    assert rep[("parse_counts", 2)] == ("unparsed_lines", 3)
