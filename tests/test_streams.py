"""Streaming jobs on made-up lines that land in several rounds, with restarts in between."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from loglens.plans.iterate import scratch_path
from loglens.streaming import jobs as streams

LANDED = "file string, line_no bigint, landed_at timestamp_ntz, value string"


def land(spark, folder, number, *stamps):
    rows = [("access_log-20260602-00", number * 10 + i, datetime(2026, 6, 3), f'a - - [{s} -0400] "GET / HTTP/1.0" 404 1')
            for i, s in enumerate(stamps)]
    spark.createDataFrame(rows, LANDED).write.parquet(f"{folder}/round={number}")


def test_late_request_joins_sessions_across_midnight(spark):
    landing, sink, state = (scratch_path(spark, p) for p in ("landing", "sink", "state"))
    land(spark, landing, 0, "02/Jun/2026:23:40:00", "03/Jun/2026:00:20:00")
    streams.stream_host_sessions(spark, landing, sink, state).awaitTermination()
    assert streams.read_session_sink(spark, sink).count() == 2
    land(spark, landing, 1, "02/Jun/2026:23:55:00")
    streams.stream_host_sessions(spark, landing, sink, state).awaitTermination()
    got = [tuple(r) for r in streams.read_session_sink(spark, sink).collect()]
    assert got == [("a", datetime(2026, 6, 2, 23, 40), datetime(2026, 6, 3, 0, 20), 3)]


def test_many_hosts_take_little_time(spark):
    landing, sink, state = (scratch_path(spark, p) for p in ("landing", "sink", "state"))
    line = F.format_string('h%d - - [02/Jun/2026:09:%02d:00 -0400] "GET / HTTP/1.0" 200 1', F.col("id") % 40_000, F.col("id") % 7)
    lines = spark.range(80_000).select(F.lit("f").alias("file"), F.col("id").alias("line_no"), F.lit(datetime(2026, 6, 3)).cast("timestamp_ntz").alias("landed_at"), line.alias("value"))
    lines.write.parquet(landing)
    query = streams.stream_host_sessions(spark, landing, sink, state)
    done = query.awaitTermination(90)
    query.stop()
    assert done and streams.read_session_sink(spark, sink).where("requests = 2").count() == 40_000


def test_alerts_grow_with_what_lands(spark):
    landing, sink, state = (scratch_path(spark, p) for p in ("landing", "sink", "state"))
    for number, alerts in enumerate([[], [("/", "2026-06-02", "9", 6)], [("/", "2026-06-02", "9", 9)]]):
        land(spark, landing, number, *["02/Jun/2026:09:40:00"] * 3)
        streams.stream_not_found_alerts(spark, landing, sink, state, threshold=5).awaitTermination()
        assert [tuple(r) for r in streams.read_counts(spark, sink, streams.ALERTS_SCHEMA).collect()] == alerts
