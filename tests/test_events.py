"""Closed visits and matched requests on made-up lines that land in rounds, with restarts in between."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from loglens.plans.iterate import scratch_path
from loglens.streaming import events

LANDED = "file string, line_no bigint, landed_at timestamp_ntz, value string"


def land(spark, folder, number, lines):
    rows = [(f"/logs/app1/log-{n}", i, datetime(2026, 6, 3), value) for n, i, value in lines]
    spark.createDataFrame(rows, LANDED).write.parquet(f"{folder}/round={number}")


def test_visits_are_sent_once_when_closed(spark):
    landing, sink, state = (scratch_path(spark, p) for p in ("landing", "sink", "state"))
    line = lambda host, stamp: f'{host} - - [{stamp} -0400] "GET / HTTP/1.0" 200 1'
    rounds = [
        [(0, 1, line("a", "02/Jun/2026:10:00:00")), (0, 2, line("a", "02/Jun/2026:11:00:00")), (0, 3, "junk"), (0, 4, line("a", "31/Jun/2026:11:00:00"))],
        [(0, 1, line("a", "02/Jun/2026:10:00:00")), (1, 1, line("a", "02/Jun/2026:10:30:00")), (1, 2, line("b", "03/Jun/2026:00:00:00"))],
        [(2, 1, line("a", "02/Jun/2026:11:30:01"))],
        [(3, 1, line("c", "20/Jun/2026:00:00:00"))],
        [(4, 1, line("c", "29/Jun/2026:00:00:00"))],
    ]
    sent = []
    for number, lines in enumerate(rounds):
        land(spark, landing, number, lines)
        events.stream_closed_visits(spark, landing, sink, state).awaitTermination()
        sent.append(events.read_closed_visits(spark, sink).count())
    day = lambda *at: datetime(2026, 6, *at)
    want = {("a", day(2, 10), day(2, 11), 3), ("a", day(2, 11, 30, 1), day(2, 11, 30, 1), 1), ("b", day(3), day(3), 1), ("c", day(20), day(20), 1)}
    assert {tuple(r) for r in events.read_closed_visits(spark, sink).collect()} == want and sent == [0, 0, 0, 3, 4]


def test_visit_goes_on_where_requests_stop_waiting(spark):
    """Made-up lines: the log is past a visit's first request, but not past the silence that ends the visit."""
    landing, sink, state = (scratch_path(spark, p) for p in ("landing", "sink", "state"))
    line = lambda host, stamp: f'{host} - - [{stamp} +0000] "GET / HTTP/1.0" 200 1'
    first = (0, 1, line("a", "01/Jun/2026:01:00:00"))
    rounds = [
        [first, (0, 2, line("b", "06/Jun/2026:01:10:00"))],
        [first, (1, 1, line("a", "01/Jun/2026:01:20:00")), (1, 2, line("a", "01/Jun/2026:01:05:00"))],
        [(2, 1, line("b", "20/Jun/2026:00:00:00"))],
    ]
    for number, lines in enumerate(rounds):
        land(spark, landing, number, lines)
        query = events.stream_closed_visits(spark, landing, sink, state)
        query.awaitTermination()
        # Requests wait on disk: in memory, those of a busy site's last days would not fit.
        assert not any(held.memoryUsedBytes for batch in query.recentProgress for held in batch.stateOperators)
    day = lambda *at: datetime(2026, 6, *at)
    got = {tuple(r) for r in events.read_closed_visits(spark, sink).collect()}
    assert got == {("a", day(1, 1), day(1, 1, 20), 2), ("b", day(6, 1, 10), day(6, 1, 10), 1)}


def test_requests_match_whichever_log_lands_first(spark):
    proxy, server, sink, state = (scratch_path(spark, p) for p in ("proxy", "server", "sink", "state"))
    asked = lambda stamp, path="/a": f'h - - [02/Jun/2026:{stamp} +0000] "GET {path} HTTP/1.0" 200 1 "-" "agent"'
    served = lambda stamp, path="/a": f'h - - [02/Jun/2026:{stamp} -0400] "GET {path} HTTP/1.0" 200 1 250'
    land(spark, proxy, 0, [(0, 1, asked("14:00:00")), (0, 2, asked("15:00:00")), (0, 3, asked("16:00:00", "/b"))])
    land(spark, server, 0, [(9, 1, served("10:00:05")), (9, 2, served("11:00:06")), (9, 3, served("13:00:00"))])
    for number in (1, 2):
        events.stream_proxy_delays(spark, proxy, server, sink, state).awaitTermination()
        land(spark, proxy, number, [(0, 1, asked("14:00:00")), (number, 4, asked("17:00:00"))])
        land(spark, server, number, [(9, 1, served("10:00:05")), (8, 4, served("12:00:00", "/b"))])
    events.stream_proxy_delays(spark, proxy, server, sink, state).awaitTermination()
    found = events.read_proxy_delays(spark, sink)
    got = sorted((r.proxy_file[-1], r.proxy_line_no, r.file[-1], r.line_no, r.delay_seconds, r.duration_us, r.server) for r in found.collect())
    assert got == [("0", 1, "9", 1, 5, 250, "app1"), ("0", 3, "8", 4, 0, 250, "app1"), ("1", 4, "9", 3, 0, 250, "app1"), ("2", 4, "9", 3, 0, 250, "app1")]


def test_page_in_constant_demand_matches_in_little_time(spark):
    """One host asks for one page every seven seconds, and each request reaches the server three seconds later."""
    proxy, server, sink, state = (scratch_path(spark, p) for p in ("proxy", "server", "sink", "state"))
    for folder, later, tail in ((proxy, 0, ' "-" "agent"'), (server, 3, " 250")):
        stamp = F.date_format(F.timestamp_seconds(F.col("id") * 7 + 1780358400 + later), "dd/MMM/yyyy:HH:mm:ss")
        value = F.concat(F.lit("h - - ["), stamp, F.lit(f' +0000] "GET /a HTTP/1.0" 200 1{tail}'))
        landed = F.lit(datetime(2026, 6, 3)).cast("timestamp_ntz").alias("landed_at")
        rows = spark.range(40_000).select(F.lit("/logs/app1/log").alias("file"), F.col("id").alias("line_no"), landed, value.alias("value"))
        rows.write.parquet(folder)
    query = events.stream_proxy_delays(spark, proxy, server, sink, state)
    done = query.awaitTermination(90)
    query.stop()
    assert done and events.read_proxy_delays(spark, sink).where("delay_seconds = 3 and line_no = proxy_line_no").count() == 40_000
