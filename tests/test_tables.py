"""Table-writing jobs: incremental ingest and upserts must not depend on batch sizes or stops."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens import jobs
from loglens.operators import ingest
from loglens.plans import tables
from loglens.plans.iterate import scratch_path
from loglens.streaming import jobs as streams


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_quarantine_and_ingest_account_for_every_row(spark, small_tables):
    landed = jobs.access_landed(spark, small_tables)
    out, bad = scratch_path(spark, "t-ingest"), scratch_path(spark, "t-quarantine")
    counts = tables.ingest_access_log(landed, out)
    tables.quarantine_unparsable_lines(landed, bad)
    total = landed.count()
    assert counts.parsed_lines + counts.unparsed_lines == total
    assert tables.read_ingested(spark, out).count() + spark.read.parquet(bad).count() == total


def test_incremental_ingest_ignores_where_it_stopped(spark, small_tables):
    landed = jobs.access_landed(spark, small_tables)
    results = []
    for per_batch, stop_every in ((7, 1), (40, 3)):
        target, progress = scratch_path(spark, "t-inc"), scratch_path(spark, "t-progress")
        while tables.ingest_next_batches(landed, target, progress, per_batch, max_batches=stop_every):
            pass
        results.append(_bag(tables.read_ingested(spark, target)))
    assert results[0] == results[1]
    keys = [(r[0], r[1]) for r in results[0]]
    assert len(keys) == len(set(keys))


def test_rerun_after_a_lost_progress_record_adds_nothing(spark, small_tables):
    landed = jobs.access_landed(spark, small_tables)
    target, progress = scratch_path(spark, "t-inc"), scratch_path(spark, "t-progress")
    tables.ingest_next_batches(landed, target, progress, 30, max_batches=1)
    before = tables.read_ingested(spark, target).count()
    # A second run that does not see the progress record redoes the first batch.
    tables.ingest_next_batches(landed, target, scratch_path(spark, "t-progress-lost"), 30, max_batches=1)
    assert tables.read_ingested(spark, target).count() == before


def _upsert_folders(spark):
    return scratch_path(spark, "t-up-store"), scratch_path(spark, "t-up-progress")


def test_upsert_ignores_batch_size(spark, small_tables):
    landed = jobs.access_landed(spark, small_tables)
    results = []
    for per_batch in (5, 50):
        target = scratch_path(spark, "t-upsert")
        tables.upsert_parsed_requests(landed, target, *_upsert_folders(spark), deliveries_per_batch=per_batch)
        results.append(_bag(tables.read_upserted(spark, target)))
    assert results[0] == results[1]


def test_upsert_redone_after_a_lost_progress_record_changes_nothing(spark, small_tables):
    landed = jobs.access_landed(spark, small_tables)
    target, (store, progress) = scratch_path(spark, "t-upsert"), _upsert_folders(spark)
    tables.upsert_parsed_requests(landed, target, store, progress, deliveries_per_batch=30)
    once = _bag(tables.read_upserted(spark, target))
    # A rerun that does not see the progress record merges every batch a second time.
    tables.upsert_parsed_requests(landed, target, store, scratch_path(spark, "t-up-progress"), deliveries_per_batch=30)
    assert _bag(tables.read_upserted(spark, target)) == once


def test_upsert_stopped_while_it_replaces_days_loses_none(spark, small_tables, monkeypatch):
    landed = jobs.access_landed(spark, small_tables)
    whole, target, (store, progress) = scratch_path(spark, "t-whole"), scratch_path(spark, "t-upsert"), _upsert_folders(spark)
    tables.upsert_parsed_requests(landed, whole, *_upsert_folders(spark), deliveries_per_batch=30)
    replace, calls = tables.replace_days, []

    def stop_at_second(days, path):
        calls.append(path)
        if len(calls) == 2:
            replace(days.where(F.col("host") < "h"), path)
            raise InterruptedError("stopped with the days half replaced")
        replace(days, path)

    monkeypatch.setattr(tables, "replace_days", stop_at_second)
    with pytest.raises(InterruptedError):
        tables.upsert_parsed_requests(landed, target, store, progress, deliveries_per_batch=30)
    tables.upsert_parsed_requests(landed, target, store, progress, deliveries_per_batch=30)
    assert _bag(tables.read_upserted(spark, target)) == _bag(tables.read_upserted(spark, whole))


def test_files_that_show_up_late_are_taken_in(spark):
    # Made-up deliveries: file b becomes visible after file a, but with an earlier landed_at.
    line = 'h - - [01/Jun/2026:10:00:00 -0400] "GET / HTTP/1.0" 200 1'
    early, late = dt.datetime(2026, 6, 2, 0, 5), dt.datetime(2026, 6, 3, 0, 5)
    schema = "file STRING, line_no BIGINT, landed_at TIMESTAMP_NTZ, value STRING"
    rows = [("a", 1, late, line), ("b", 1, early, line), ("b", 2, late, line), ("a", 1, early, line)]
    ingested, summary, upserted = (scratch_path(spark, f"t-{name}") for name in ("late", "late-sum", "late-up"))
    progress, summed, merged = (scratch_path(spark, f"t-{name}-progress") for name in ("late", "late-sum", "late-up"))
    store = scratch_path(spark, "t-late-store")
    for seen in (rows[:1], rows):
        landed = spark.createDataFrame(seen, schema)
        tables.daily_summary_upsert(landed, summary, ingested, progress, summed, deliveries_per_batch=1)
        tables.upsert_parsed_requests(landed, upserted, store, merged, deliveries_per_batch=1)
    assert [r[:3] for r in _bag(tables.read_ingested(spark, ingested))] == [("a", 1, late), ("b", 1, early), ("b", 2, late)]
    assert _bag(tables.read_daily_summary(spark, summary)) == [("2026-06-01", 3, 1, 0, 3)]
    assert [r[:5] for r in _bag(tables.read_upserted(spark, upserted))] == [
        ("a", 1, early, late, 2),
        ("b", 1, early, early, 1),
        ("b", 2, late, late, 1),
    ]


def test_daily_summary_catches_up_after_a_stop(spark, small_tables):
    landed = jobs.access_landed(spark, small_tables)
    summary, store = scratch_path(spark, "t-sum"), scratch_path(spark, "t-sum-lines")
    progress, merged = scratch_path(spark, "t-sum-progress"), scratch_path(spark, "t-sum-merged")
    # A stop right after the first ingest batch, before the summary saw it.
    tables.ingest_next_batches(landed, store, progress, 20, max_batches=1)
    tables.daily_summary_upsert(landed, summary, store, progress, merged, deliveries_per_batch=20)
    full = scratch_path(spark, "t-sum-full")
    tables.daily_summary_upsert(
        landed, full, scratch_path(spark, "t-l"), scratch_path(spark, "t-p"), scratch_path(spark, "t-m"), 20
    )
    assert _bag(tables.read_daily_summary(spark, summary)) == _bag(tables.read_daily_summary(spark, full))


def test_stream_dedup_and_ingest_across_restarts(spark):
    # Made-up deliveries: one file delivered twice, with one line doubled inside a delivery.
    line = 'h{n} - - [01/Jun/2026:10:00:0{n} -0400] "GET /{n} HTTP/1.0" 200 1'
    first = dt.datetime(2026, 6, 2, 0, 5)
    again = dt.datetime(2026, 6, 3, 0, 5)
    rows1 = [("/logs/www1/access_log-20260601-00", n, first, line.format(n=n)) for n in range(1, 4)]
    rows1.append(rows1[0])
    rows2 = [("/logs/www1/access_log-20260601-00", n, again, line.format(n=n)) for n in range(1, 4)]
    rows2.append(("/logs/www1/access_log-20260601-00", 4, again, "junk"))
    landing = scratch_path(spark, "t-landing")
    sink, checkpoint = scratch_path(spark, "t-sink"), scratch_path(spark, "t-ckpt")
    isink, icheckpoint = scratch_path(spark, "t-isink"), scratch_path(spark, "t-ickpt")
    schema = "file STRING, line_no BIGINT, landed_at TIMESTAMP_NTZ, value STRING"
    for i, batch in enumerate((rows1, rows2)):
        spark.createDataFrame(batch, schema).write.parquet(f"{landing}/d{i}")
        streams.stream_dedup_lines(spark, landing, sink, checkpoint).awaitTermination()
        streams.stream_ingest_access_log(spark, landing, isink, icheckpoint).awaitTermination()
    got = _bag(streams.read_dedup_sink(spark, sink))
    assert [(r[1], r[2]) for r in got] == [(1, first), (2, first), (3, first), (4, again)]
    ingested = streams.read_stream_ingest(spark, isink)
    assert ingested.count() == 7
    assert ingested.where(F.col("log_date") != "2026-06-01").count() == 0


def test_stream_counts_survive_restarts(spark):
    stamp = "[0{d}/Jun/2026:1{h}:00:00 -0400]"
    rows = [
        ("/logs/www1/access_log-2026060{d}-00".format(d=d), i, dt.datetime(2026, 6, 9, 0, r), f'h{i % 3} - - {stamp.format(d=d, h=h)} "GET / HTTP/1.0" 404 1')
        for r, (d, h) in enumerate([(1, 0), (1, 1), (2, 0)])
        for i in range(6)
    ]
    landing = scratch_path(spark, "t-landing")
    sink, checkpoint = scratch_path(spark, "t-sink"), scratch_path(spark, "t-ckpt")
    schema = "file STRING, line_no BIGINT, landed_at TIMESTAMP_NTZ, value STRING"
    for i in range(3):
        spark.createDataFrame(rows[i * 6:(i + 1) * 6], schema).write.parquet(f"{landing}/d{i}")
        streams.stream_hourly_requests(spark, landing, sink, checkpoint).awaitTermination()
    got = _bag(streams.read_counts(spark, sink, streams.HOURLY_SCHEMA))
    expected = _bag(ingest.with_time_keys(ingest.parse_access_log(spark.createDataFrame(rows, schema)))
                    .groupBy("log_date", "log_hour").count())
    assert got == expected


def test_stream_sinks_read_empty_before_any_input(spark):
    landing = scratch_path(spark, "t-empty-landing")
    spark.createDataFrame([], "file STRING, line_no BIGINT, landed_at TIMESTAMP_NTZ, value STRING").write.parquet(landing)
    sink, checkpoint = scratch_path(spark, "t-sink"), scratch_path(spark, "t-ckpt")
    streams.stream_hourly_requests(spark, landing, sink, checkpoint).awaitTermination()
    assert streams.read_counts(spark, sink, streams.HOURLY_SCHEMA).count() == 0
    assert streams.read_session_sink(spark, scratch_path(spark, "t-none")).count() == 0
    assert streams.read_dedup_sink(spark, scratch_path(spark, "t-none")).count() == 0


def test_many_landings_share_batches(spark):
    """A thousand files of one line each are taken in by few batches, in order, none left out."""
    at = F.timestamp_add("HOUR", F.col("id"), F.lit("2026-06-02 00:00:00").cast("timestamp_ntz"))
    path = scratch_path(spark, "t-landed")
    files = F.format_string("f%04d", "id").alias("file")
    spark.range(1000).select(files, F.lit(1).cast("bigint").alias("line_no"), at.alias("landed_at"), F.lit("x").alias("value")).write.parquet(path)
    batches = tables._pending_batches(spark.read.parquet(path), scratch_path(spark, "t-progress"), 2)
    taken = [sorted(r.file for r in lines.collect()) for lines, _ in batches]
    assert len(taken) <= tables.MOST_BATCHES and sum(taken, []) == [f"f{i:04d}" for i in range(1000)]


def test_a_delivery_rewrites_its_own_file_only(spark):
    """Files a and b hold lines of one day; when b is delivered again, a's part of the table stays as it was written."""
    line = 'h - - [01/Jun/2026:10:00:00 -0400] "GET / HTTP/1.0" 200 1'
    early, late = dt.datetime(2026, 6, 2, 0, 5), dt.datetime(2026, 6, 3, 0, 5)
    rows = [("a", 1, early, line), ("b", 1, early, line), ("b", 1, late, line), ("b", 2, late, line)]
    target, folders, written = scratch_path(spark, "t-upsert"), _upsert_folders(spark), []
    for seen in (rows[:2], rows):
        landed = spark.createDataFrame(seen, "file STRING, line_no BIGINT, landed_at TIMESTAMP_NTZ, value STRING")
        tables.upsert_parsed_requests(landed, target, *folders)
        places = tables.read_upserted(spark, target).select("file", "line_no", "deliveries", F.input_file_name())
        written.append({r[:3]: r[3] for r in map(tuple, places.collect())})
    assert set(written[1]) == {("a", 1, 1), ("b", 1, 2), ("b", 2, 1)}
    assert written[0]["a", 1, 1] == written[1]["a", 1, 1]


def test_batches_read_the_landed_table_once(spark):
    """Six lines in three landings are taken in by three batches, and each line is read once for all of them."""
    reads = spark.sparkContext.accumulator(0)

    def counted(value):
        reads.add(1)
        return value

    rows = [(f"f{n}", i, dt.datetime(2026, 6, n, 0, 5), "x") for n in (1, 2, 3) for i in (1, 2)]
    landed = spark.createDataFrame(rows, "file STRING, line_no BIGINT, landed_at TIMESTAMP_NTZ, value STRING")
    landed = landed.withColumn("value", F.udf(counted, "string").asNondeterministic()("value"))
    taken = [_bag(lines) for lines, _ in tables._pending_batches(landed, scratch_path(spark, "t-progress"), 1)]
    assert taken == [rows[:2], rows[2:4], rows[4:]] and reads.value == len(rows)
