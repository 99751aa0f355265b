"""Streaming jobs whose results are final when they are sent: closed visits, and requests matched between two logs.

Both wait for late lines for as long as ``lateness`` says, in the time of the log, and then forget; lines that
come later still are left out. Each file line counts once, however often its file is delivered within that time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.keys import calendar_stamp, instant, once, since_epoch
from loglens.operators.combined import parse_combined_log
from loglens.operators.hosts import join_runs, with_session_stamps
from loglens.operators.ingest import parse_access_log
from loglens.operators.rewrites import utc_time
from loglens.operators.timed import timed_records
from loglens.plans.tables import read_or_empty
from loglens.streaming.jobs import landed_stream, start_query, with_event_time

#: Files land up to three days after their day, and hold lines of the day before.
LATENESS = "5 days"
DAY = 86400
WAITING_SCHEMA = "host STRING, file STRING, line_no BIGINT, secs BIGINT, day BIGINT, batch_id BIGINT"
RUN_SCHEMA = "host STRING, start_secs BIGINT, end_secs BIGINT, requests BIGINT"
VISIT_SCHEMA = "host STRING, visit_start TIMESTAMP_NTZ, visit_end TIMESTAMP_NTZ, requests BIGINT"
DELAY_SCHEMA = (
    "host STRING, method STRING, endpoint STRING, proxy_file STRING, proxy_line_no BIGINT, "
    "server STRING, file STRING, line_no BIGINT, delay_seconds BIGINT, duration_us BIGINT"
)


def _once(records: DataFrame, stamp: Column, lateness: str) -> DataFrame:
    """Records with a real time, as event time ``at``; each file line once."""
    return with_event_time(records, stamp).withWatermark("at", lateness).dropDuplicatesWithinWatermark(["file", "line_no"])


def _append(rows: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    return start_query(rows.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, available_now)


def stream_closed_visits(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, gap_seconds: int = 1800, lateness: str = LATENESS, available_now: bool = True
) -> StreamingQuery:
    """Send each visit once, when no late line can add to it: a host's requests at most ``gap_seconds`` apart.

    Requests wait in a table by day beside the checkpoint, not in memory. Each is read once, when the newest
    request is ``lateness`` past it; visits that may still go on are handed to the next batch. A batch writes
    only its own partitions, so a retried one replaces them. Days that are past may be deleted.
    """
    waiting, visits, marks = (f"{checkpoint.rstrip('/')}/{table}" for table in ("requests", "visits", "marks"))

    def write(batch: DataFrame, batch_id: int) -> None:
        own, last = f"batch_id={batch_id}", f"batch_id={batch_id - 1}"
        requests = parse_access_log(batch, ["file", "line_no"]).select("host", "file", "line_no", once(calendar_stamp()).alias("at"))
        requests = requests.where("at IS NOT NULL").withColumns(
            {"secs": since_epoch("at"), "day": F.unix_date(F.to_date("at")), "batch_id": F.lit(batch_id)}
        ).drop("at")
        days = requests.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id")
        days.parquet(waiting)

        requests = read_or_empty(spark, waiting, WAITING_SCHEMA)
        past = since_epoch(instant("SECOND", F.max("secs")) - F.expr(f"INTERVAL {lateness}"))
        start = spark.read.schema("past BIGINT").parquet(f"{marks}/{last}").first().past if batch_id else 0
        end = max(start, requests.where(F.col("batch_id") == batch_id).agg(past).first()[0] or 0)

        due = requests.where(F.col("day").between(start // DAY, end // DAY) & (F.col("secs") > start) & (F.col("secs") <= end))
        # A line's copies are equal, so they meet where its host's day is put together.
        lines = due.drop("batch_id").repartition("host", "day").distinct()
        runs = lines.select(
            "host", "day", F.col("secs").alias("start_secs"), F.col("secs").alias("end_secs"), F.lit(1).alias("requests")
        )
        runs, closed = join_runs(runs, ["host", "day"], gap_seconds).drop("day"), F.col("end_secs") + gap_seconds <= end
        if batch_id:
            going_on = spark.read.schema(RUN_SCHEMA).parquet(f"{visits}/{last}").where(F.col("end_secs") + gap_seconds > start)
            runs = runs.union(going_on)
        join_runs(runs, ["host"], gap_seconds).write.mode("overwrite").parquet(f"{visits}/{own}")
        sent = with_session_stamps(spark.read.schema(RUN_SCHEMA).parquet(f"{visits}/{own}").where(closed))
        sent = sent.withColumnsRenamed({"session_start": "visit_start", "session_end": "visit_end"})
        sent.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/{own}")
        spark.range(1).select(F.lit(end).cast("bigint").alias("past")).write.mode("overwrite").parquet(f"{marks}/{own}")

    return start_query(landed_stream(spark, landing).writeStream.foreachBatch(write), checkpoint, available_now)


def read_closed_visits(spark: SparkSession, sink: str) -> DataFrame:
    """The visits sent so far."""
    return read_or_empty(spark, sink, VISIT_SCHEMA).drop("batch_id")


def stream_proxy_delays(
    spark: SparkSession,
    proxy_landing: str,
    server_landing: str,
    sink: str,
    checkpoint: str,
    within_seconds: int = 5,
    lateness: str = LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    """Match the proxy's requests with those that the application servers got from it, as both logs land.

    They match if host, method and endpoint are equal and the server's stamp is the proxy's or up to
    ``within_seconds`` later, in UTC. A request may match several.

    Stored requests are looked up by their minute as well, so a page that is always in demand is compared
    with its requests of that minute, and not with those of all days that are kept.
    """
    stamp, request = utc_time(F.col("value")), ["host", "method", "endpoint"]
    asked = _once(parse_combined_log(landed_stream(spark, proxy_landing), ["file", "line_no", "value"]), stamp, lateness)
    asked = asked.select(*request, F.col("at").alias("asked_at"), F.col("file").alias("proxy_file"), F.col("line_no").alias("proxy_line_no"))
    minute = lambda at, later=0: F.floor((F.unix_seconds(at) + later) / 60)
    asked = asked.withColumn("minute", F.explode(F.sequence(minute("asked_at"), minute("asked_at", within_seconds))))
    served = _once(timed_records(landed_stream(spark, server_landing), ["value"]), stamp, lateness)
    served = served.select(*(F.col(c).alias(f"served_{c}") for c in request), "at", "server", "file", "line_no", "duration_us")
    served = served.withColumn("served_minute", minute("at"))
    same = [F.col(c) == F.col(f"served_{c}") for c in [*request, "minute"]]
    near = F.col("at").between(F.col("asked_at"), F.col("asked_at") + F.expr(f"INTERVAL {within_seconds} SECONDS"))
    delay = F.unix_seconds("at") - F.unix_seconds("asked_at")
    both = asked.join(served, [*same, near]).select(
        *request, "proxy_file", "proxy_line_no", "server", "file", "line_no", delay.alias("delay_seconds"), "duration_us"
    )
    return _append(both, sink, checkpoint, available_now)


def read_proxy_delays(spark: SparkSession, sink: str) -> DataFrame:
    """The matches found so far."""
    return read_or_empty(spark, sink, DELAY_SCHEMA)
