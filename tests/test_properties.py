"""Laws every parse and ranking must keep, on generated lines."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import lines_df
from loglens.operators import ingest, ranking, traffic

HOSTS = st.sampled_from(["a.example", "B.example", "10.0.0.1", "a.example "])
PATHS = st.sampled_from(["/", "/a", "/A", "/a?x=1", '/q"x"'])
CODES = st.sampled_from(["200", "404", "304", "500", "007"])
SIZES = st.sampled_from(["-", "0", "12", "-3", "+4", "abc", "99999999999999999999"])
GOOD = st.builds(
    lambda h, p, c, s, d: f'{h.strip()} - - [{d:02d}/Jun/2026:10:00:00 -0400] "GET {p} HTTP/1.0" {c} {s}',
    HOSTS, PATHS, CODES, SIZES, st.integers(min_value=1, max_value=31),
)
LINES = st.lists(st.one_of(GOOD, st.text(max_size=20)), min_size=0, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(LINES)
def test_parsed_plus_unparsed_is_all(spark, lines):
    df = lines_df(spark, lines)
    row = ingest.parse_counts(df).first()
    assert row.parsed_lines + row.unparsed_lines == len(lines)
    assert row.parsed_lines == ingest.parse_access_log(df).count()


@SETTINGS
@given(LINES)
def test_status_counts_sum_to_parsed(spark, lines):
    logs = ingest.parse_access_log(lines_df(spark, lines))
    total = sum(r.requests for r in traffic.response_code_counts(logs).collect())
    assert total == logs.count()


@SETTINGS
@given(LINES, st.integers(min_value=0, max_value=5))
def test_top_k_is_prefix_of_top_k_plus_one(spark, lines, k):
    logs = ingest.parse_access_log(lines_df(spark, lines))
    small = [tuple(r) for r in ranking.top_endpoints(logs, k).collect()]
    large = [tuple(r) for r in ranking.top_endpoints(logs, k + 1).collect()]
    assert large[: len(small)] == small


@SETTINGS
@given(LINES)
def test_repartitioning_changes_nothing(spark, lines):
    df = lines_df(spark, lines)
    a = sorted(tuple(r) for r in traffic.daily_host_requests(ingest.parse_access_log(df)).collect())
    b = sorted(tuple(r) for r in traffic.daily_host_requests(ingest.parse_access_log(df.repartition(7))).collect())
    assert a == b
