"""Structured Streaming jobs over a landing folder of delivered log lines.

Log shippers drop delivered files (rows of file, line_no, landed_at, value)
into a landing folder; each job reads it as a stream, keeps its state in the
checkpoint folder it is given and writes to a sink folder, so a stopped job
restarts where it left off. Rows may arrive days late; no job drops them.

Sinks:

* Append sinks are Spark's file sink, which is exactly-once with its own log.
* Counts per key are Spark's own state. Every micro-batch writes the whole
  current table in the place of the last one, so a retried batch doubles nothing.
* Sessions are kept and written in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.keys import calendar_stamp, file_day, instant, once, since_epoch
from loglens.operators.ingest import accepted, parse_access_log, parsed_requests, with_time_keys
from loglens.plans.tables import INGEST_COLUMNS, INGEST_DDL, read_or_empty
from loglens.sources.lines import LANDED_LINES_SCHEMA


def landed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of landed lines, with the fixed landed-lines schema."""
    reader = spark.readStream.schema(LANDED_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("recursiveFileLookup", "true").parquet(landing)


def start_query(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that stops after what has landed, or runs on and looks every half minute."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _keyed_counts(stream: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Keep ``sink`` equal to the stream's aggregate over everything that has landed."""

    def write(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(sink)

    return start_query(stream.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def read_counts(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The current table of a keyed count; empty before the first batch."""
    return read_or_empty(spark, sink, schema)


# Jobs ------------------------------------------------------------------------------


def stream_ingest_access_log(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse lines as files land and append typed records, exactly once, by ``log_date``."""
    records = parsed_requests(landed_stream(spark, landing)).select(*INGEST_COLUMNS)
    writer = records.writeStream.format("parquet").option("path", sink).partitionBy("log_date").outputMode("append")
    return start_query(writer, checkpoint, available_now)


def read_stream_ingest(spark: SparkSession, sink: str) -> DataFrame:
    """The streaming ingest sink (only files its commit log lists), with the fixed schema."""
    return read_or_empty(spark, sink, INGEST_DDL).select(*INGEST_COLUMNS)


def stream_dedup_lines(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Pass each (file, line_no) on once, as its first delivered copy, across restarts.

    Each micro-batch keeps its earliest copy of every line, then drops lines
    the sink already holds; the sink itself is the durable memory of what was
    emitted. The sink is partitioned by the file's day and the batch id: a
    line's file always has the same day, so the check reads only the days
    the batch touches, and a retried batch replaces exactly its own
    partitions (the check skips them), so nothing is written twice.
    """
    root = sink.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("file", "line_no").agg(
            F.min("landed_at").alias("landed_at"), F.min_by("value", "landed_at").alias("value")
        ).withColumn("file_day", F.coalesce(file_day("file"), F.lit("none")))
        days = [r[0] for r in firsts.select("file_day").distinct().collect()]
        emitted = (
            read_or_empty(spark, root, DEDUP_SINK_SCHEMA)
            .where(F.col("file_day").isin(days) & (F.col("batch_id") != batch_id))
            .select("file", "line_no")
        )
        fresh = firsts.join(emitted, ["file", "line_no"], "left_anti")
        (
            fresh.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_day", "batch_id")
            .parquet(root)
        )

    writer = landed_stream(spark, landing).writeStream.foreachBatch(write)
    return start_query(writer, checkpoint, available_now)


DEDUP_SINK_SCHEMA = "file STRING, line_no BIGINT, landed_at TIMESTAMP_NTZ, value STRING, file_day STRING, batch_id BIGINT"


def read_dedup_sink(spark: SparkSession, sink: str) -> DataFrame:
    return read_or_empty(spark, sink, DEDUP_SINK_SCHEMA).select("file", "line_no", "landed_at", "value")


def stream_hourly_requests(spark, landing, sink, checkpoint, available_now=True) -> StreamingQuery:
    """Requests per (day, hour), kept up to date."""
    counts = (
        with_time_keys(parse_access_log(landed_stream(spark, landing)))
        .groupBy("log_date", "log_hour")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return _keyed_counts(counts, sink, checkpoint, available_now)


HOURLY_SCHEMA = "log_date STRING, log_hour STRING, requests BIGINT"


def stream_not_found_alerts(spark, landing, sink, checkpoint, threshold: int = 5, available_now=True):
    """Alerts for (endpoint, day, hour) cells whose 404 count reaches ``threshold``.

    The sink holds all current alerts. Counts only grow, so an alert is never
    withdrawn.
    """
    counts = (
        with_time_keys(parse_access_log(landed_stream(spark, landing)))
        .where(F.col("response_code") == 404)
        .groupBy("endpoint", "log_date", "log_hour")
        .agg(F.count(F.lit(1)).alias("requests"))
        .where(F.col("requests") >= threshold)
    )
    return _keyed_counts(counts, sink, checkpoint, available_now)


ALERTS_SCHEMA = "endpoint STRING, log_date STRING, log_hour STRING, requests BIGINT"


def stream_host_counts(spark, landing, sink, checkpoint, available_now=True) -> StreamingQuery:
    """Full per-host request counts as streaming state, for a continuously maintained ranking."""
    counts = parse_access_log(landed_stream(spark, landing)).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    return _keyed_counts(counts, sink, checkpoint, available_now)


HOST_COUNTS_SCHEMA = "host STRING, requests BIGINT"


def top_hosts_from_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """The current top-k hosts of a per-host count table, ties by host."""
    return counts.orderBy(F.col("requests").desc(), F.col("host").asc()).limit(k)


def stream_daily_host_pairs(spark, landing, sink, checkpoint, available_now=True) -> StreamingQuery:
    """Exact distinct hosts per day: per (day, host) counts kept as state.

    Spark does not run distinct aggregates on streams, so the state is the
    set of (day, host) pairs with their counts; the number of distinct hosts
    of a day is then the number of its pairs (``daily_unique_hosts_from_pairs``).
    """
    pairs = (
        with_time_keys(parse_access_log(landed_stream(spark, landing)))
        .groupBy("log_date", "host")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return _keyed_counts(pairs, sink, checkpoint, available_now)


DAY_HOST_SCHEMA = "log_date STRING, host STRING, requests BIGINT"


def daily_unique_hosts_from_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("log_date").agg(F.count(F.lit(1)).alias("unique_hosts"))


def stream_parse_counts_by_file(spark, landing, sink, checkpoint, available_now=True) -> StreamingQuery:
    """Lines, parsed and unparsed lines per delivered file, for ingest monitoring."""
    ok = accepted()
    counts = landed_stream(spark, landing).groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("parsed_lines"),
        (F.count(F.lit(1)) - F.count_if(ok)).alias("unparsed_lines"),
    )
    return _keyed_counts(counts, sink, checkpoint, available_now)


FILE_COUNTS_SCHEMA = "file STRING, lines BIGINT, parsed_lines BIGINT, unparsed_lines BIGINT"


# Sessions ----------------------------------------------------------------------------

SESSION_SCHEMA = "host STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, requests BIGINT"


def with_event_time(records: DataFrame, stamp: Column) -> DataFrame:
    """Records with a real time, as event time ``at`` on a clock without zones."""
    timed = records.select("*", once(stamp).alias("at")).where("at IS NOT NULL")
    return timed.withColumn("at", F.timestamp_seconds(since_epoch("at")))


def sessions(requests: DataFrame, gap_seconds: int) -> DataFrame:
    """Each host's requests (host, at) in sessions whose requests are at most ``gap_seconds`` apart."""
    # A session window ends so long after its last request; one at that very second still belongs to it.
    window = F.session_window("at", f"{gap_seconds} seconds")
    found = requests.groupBy("host", window.alias("session")).agg(F.count("*").alias("requests"))
    start, end = (instant("SECOND", F.unix_seconds(f"session.{edge}")) for edge in ("start", "end"))
    end = F.timestamp_add("SECOND", F.lit(-gap_seconds), end)
    return found.select("host", start.alias("session_start"), end.alias("session_end"), "requests")


def stream_host_sessions(spark, landing, sink, checkpoint, gap_seconds: int = 1800, available_now=True):
    """Sessions per host with a ``gap_seconds`` inactivity gap, kept as state.

    A late request that falls between or next to stored sessions joins or
    extends them, however late it is.
    """
    requests = with_event_time(parse_access_log(landed_stream(spark, landing)), calendar_stamp())
    return _keyed_counts(sessions(requests.select("host", "at"), gap_seconds), sink, checkpoint, available_now)


def read_session_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Current sessions of all hosts; empty before the first batch."""
    return read_counts(spark, sink, SESSION_SCHEMA)
