"""The line grammar: which lines parse, and the fields they give."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import lines_df
from fixtures import EDGE_LINES
from loglens.functions.grammar import CLF_PATTERN, matches_grammar, record_fields_by_groups
from loglens.operators.ingest import parse_access_log, parse_counts, parse_with, with_time_keys
from loglens.sources.lines import read_landed_lines, table_path


def test_edge_lines_keep_or_drop(spark):
    df = lines_df(spark, [line for line, _, _ in EDGE_LINES])
    kept = {r["value"] for r in df.where(matches_grammar(F.col("value"))).collect()}
    for line, keep, _ in EDGE_LINES:
        assert (line in kept) == keep, line


def test_edge_line_fields(spark):
    for line, keep, expected in EDGE_LINES:
        if not keep:
            continue
        got = parse_access_log(lines_df(spark, [line])).collect()
        assert len(got) == 1, line
        for name, value in expected.items():
            assert got[0][name] == value, (line, name)


def test_time_keys_as_written(spark):
    lines = [
        'h - - [31/Feb/1995:25:61:61 -0400] "GET /a" 200 1',
        'h - - [01/Dec/0095:00:00:01 +0000] "GET /a" 200 1',
        'h - - [01/Jul/1995:09:00:00 -0400] "GET /a" 200 1',
        'h - - [31/Jun/2026:09:00:00 -0400] "GET /a" 200 1',
    ]
    got = [(r.log_date, r.log_hour) for r in with_time_keys(parse_access_log(lines_df(spark, lines))).collect()]
    assert got == [("1995-02-31", "25"), ("95-12-01", "0"), ("1995-07-01", "9"), ("2026-06-31", "9")]


def test_null_and_empty_lines_are_unparsed(spark):
    df = lines_df(spark, [None, "", 'h - - [01/Jul/1995:00:00:01 -0400] "GET /a" 200 1'])
    row = parse_counts(df).first()
    assert (row.parsed_lines, row.unparsed_lines) == (1, 2)


def test_token_cut_fields_equal_pattern_groups(spark, odd_tables):
    """The fast field cutting gives exactly the pattern's own groups on every line of a dirty table."""
    landed = read_landed_lines(spark, table_path(odd_tables, "access_lines"))
    valid = landed.where(matches_grammar(F.col("value")))
    fast = parse_access_log(valid)
    slow = valid.select(*record_fields_by_groups(F.col("value"), CLF_PATTERN))
    assert fast.exceptAll(slow).count() == 0
    assert slow.exceptAll(fast).count() == 0
    assert fast.count() == valid.count()
