"""Queries on a few made-up lines whose results were worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from loglens.operators import delivery, errors, hosts, ingest, labels, ranking, traffic

LANDED = "file string, line_no bigint, landed_at timestamp_ntz, value string"
FILE = "/logs/www1/access_log-20260602-00"


def line(host, stamp, endpoint="/a", status=200, size=10, offset="-0400", user="-"):
    return f'{host} - {user} [{stamp} {offset}] "GET {endpoint} HTTP/1.0" {status} {size}'


def landed(spark, values, file=FILE):
    return spark.createDataFrame([(file, i, datetime(2026, 6, 3), v) for i, v in enumerate(values, 1)], LANDED)


def records(spark, *values):
    return ingest.parse_access_log(landed(spark, values), ["file", "line_no"])


def bag(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_label_ties_and_traffic(spark):
    rows = [("A.x ", "human", datetime(2026, 6, 1)), ("a.x", "bot", datetime(2026, 6, 1)), ("b.x", "bot", datetime(2026, 6, 1)),
            ("b.x", "human", datetime(2026, 6, 2)), ("b.x", None, datetime(2026, 6, 3))]
    history = spark.createDataFrame(rows, "host string, label string, labeled_at timestamp_ntz")
    assert bag(labels.current_host_labels(history), "host", "label") == [("a.x", "bot"), ("b.x", "human")]
    logs = records(spark, *(line(h, "02/Jun/2026:09:00:00") for h in ("A.X", "a.x", "b.x", "c.x")))
    assert bag(labels.bot_traffic_share(logs, history)) == [
        ("2026-06-02", "bot", 2), ("2026-06-02", "human", 1), ("2026-06-02", "unknown", 1)
    ]
    assert bag(labels.bot_share_by_hour(logs, history)) == [("2026-06-02", "9", 4, 2, 0.5)]


def test_deliveries(spark):
    at = [datetime(2026, 6, 3, 0, 0, 5), datetime(2026, 6, 2, 23, 59, 59, 500_000)]
    rows = [(FILE, 1, at[0], "x"), (FILE, 2, at[0], "y"), (FILE, 1, at[1], "x"), ("/logs/www1/access_log-20260631-00", 1, at[0], "z")]
    table = spark.createDataFrame(rows, LANDED)
    got = {(r.file[-5:-3], r.landed_at): (r.delay_seconds, r.lines) for r in delivery.landing_delay_by_file(table).collect()}
    assert got == {("02", at[0]): (5, 2), ("02", at[1]): (-1, 1), ("31", at[0]): (None, 1)}
    assert bag(delivery.repeat_delivery_files(table)) == [(FILE, 2, at[1], at[0], 2)]
    logs = records(spark, line("a", "01/Jun/2026:23:59:59"), line("a", "02/Jun/2026:00:00:00"), line("a", "03/Jun/2026:00:00:00"))
    assert bag(delivery.late_line_counts(logs)) == [(FILE, 3, 1)]


def test_hours_hosts_and_bytes(spark):
    logs = records(
        spark,
        line("a", "02/Jun/2026:10:00:00", size=5), line("b", "02/Jun/2026:09:00:00", size=7), line("a", "03/Jun/2026:10:00:00"),
        line("c", "04/Jun/2026:23:00:00", size=12), line("c", "04/Jun/2026:08:00:00", size="-"), line("b", "04/Jun/2026:23:30:00"),
    )
    assert bag(traffic.peak_hour_per_day(logs)) == [("2026-06-02", "9", 1), ("2026-06-03", "10", 1), ("2026-06-04", "23", 2)]
    assert bag(hosts.daily_new_hosts(logs)) == [("2026-06-02", 2, 2), ("2026-06-03", 0, 1), ("2026-06-04", 1, 2)]
    assert bag(hosts.host_first_last_seen(logs))[2] == ("c", 2, "2026-06-04 08:00:00", "2026-06-04 23:00:00")
    assert [(r[0], r[1]) for r in ranking.bytes_by_host(logs).collect()] == [("b", 17), ("a", 15), ("c", 12)]
    assert bag(traffic.bytes_by_server_day(logs))[0][:2] == ("www1", "2026-06-02")


def test_spikes(spark):
    """One hour with 50 misses among 19 hours with one: mean 3.45, deviation 10.7, so only it is above 3 deviations."""
    quiet = [line("a", f"02/Jun/2026:{h:02}:00:00", status=404) for h in range(19)]
    logs = records(spark, *quiet, *(line("a", "02/Jun/2026:20:00:00", status=404) for _ in range(50)))
    assert [tuple(r)[:3] for r in errors.hourly_not_found_spikes(logs).collect()] == [("2026-06-02", "20", 50)]


def test_clock_changes_do_not_matter(spark):
    """Stamps are wall-clock times: 8 March 2026 has no 02:30 in New York, and June is an hour off January there."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        logs = records(spark, *(line("a", s) for s in ("08/Mar/2026:01:59:00", "08/Mar/2026:02:20:00", "08/Mar/2026:03:10:00")))
        assert bag(hosts.host_sessions(logs).selectExpr("host", "string(session_start)", "string(session_end)", "requests")) == [
            ("a", "2026-03-08 01:59:00", "2026-03-08 02:20:00", 2), ("a", "2026-03-08 03:10:00", "2026-03-08 03:10:00", 1)
        ]
        file = "/logs/www1/access_log-20260307-00"
        table = landed(spark, ["x"], file).selectExpr("file", "line_no", "timestamp_ntz'2026-03-08 04:00:00' AS landed_at", "value")
        assert bag(delivery.landing_delay_by_file(table), "delay_seconds") == [(4 * 3600,)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
