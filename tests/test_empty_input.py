"""Every job over empty tables: no errors, NULL statistics, zero counts, empty rankings."""

from __future__ import annotations

import inspect
import tempfile

import pytest

from loglens import jobs
from loglens.sources.lines import HOST_LABELS_SCHEMA, LANDED_LINES_SCHEMA, STATUS_CODES_SCHEMA, table_path

RUNS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction) if name.startswith("run_"))


@pytest.fixture(scope="module")
def empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in (
        ("access_lines", LANDED_LINES_SCHEMA),
        ("proxy_lines", LANDED_LINES_SCHEMA),
        ("timed_lines", LANDED_LINES_SCHEMA),
        ("host_labels", HOST_LABELS_SCHEMA),
        ("status_codes", STATUS_CODES_SCHEMA),
    ):
        spark.createDataFrame([], schema).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("name", RUNS)
def test_job_runs_on_empty_tables(spark, empty_tables, name):
    rows = getattr(jobs, name)(spark, empty_tables).collect()
    if name == "run_parse_counts":
        assert [tuple(r) for r in rows] == [(0, 0)]
    elif name == "run_content_size_stats":
        assert [tuple(r) for r in rows] == [(None, None, None)]
    elif name == "run_not_found_count":
        assert [tuple(r) for r in rows] == [(0,)]
    elif name in ("run_log_report", "run_log_report_combined"):
        got = {(r.section, r.item): r.value for r in rows}
        assert got[("parse_counts", "parsed_lines")] == 0
        assert got[("content_size_stats", "avg_size")] is None
        assert len(rows) == 6
    elif name == "run_not_found_report":
        assert [(r.section, r.value) for r in rows] == [("not_found_count", 0)]
    else:
        assert rows == []
