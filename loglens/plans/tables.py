"""Jobs that write tables: batch ingest, quarantine, resumable incremental ingest and upserts.

Tables are Parquet folders. Parsed requests are partitioned by ``log_date``:
a line's day follows from its own text, so every copy of a line lands in the
same partition, and duplicate checks read only the days a batch touches
(partition pruning). Upserted requests are partitioned by file, because a
delivery changes no lines but those of its own file.

What arrives is only ever appended, to a store. Tables that are kept up to date
are computed from it: a batch recomputes the days or files that it touches and
replaces exactly those partitions with a dynamic partition overwrite. Deliveries
are recorded last, so a run that was cut short is simply done again.

Jobs that run again and again keep a progress folder: the deliveries - pairs
of file and landed_at - that they have taken in. A file that shows up late, with
a landed_at already passed, is therefore not missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.grammar import RECORD_COLUMNS
from loglens.operators.ingest import PROVENANCE, dedup_lines, parse_access_log, parsed_requests, unparsable_lines, with_time_keys
from loglens.operators.traffic import daily_traffic_summary
from loglens.plans.iterate import scratch_path
from loglens.sources.lines import LANDED_LINES_SCHEMA

INGEST_COLUMNS = PROVENANCE + RECORD_COLUMNS + ["log_date", "log_hour"]


@dataclass
class IngestCounts:
    parsed_lines: int
    unparsed_lines: int


def _balanced(df: DataFrame, *cols: str) -> DataFrame:
    """Ask adaptive execution for evenly sized output files per partition value.

    The rebalance hint hash-distributes by ``cols`` and splits partitions that
    grew too large, so one busy day neither becomes one huge task nor a
    scatter of tiny files.
    """
    return df.hint("rebalance", *cols)


def touched_days(records: DataFrame) -> list[str]:
    """The distinct ``log_date`` values of a batch of records.

    A batch covers a handful of days, so the list is short; filtering a
    table on it with ``isin`` lets Spark prune to those partitions before
    reading, which a join alone would not do.
    """
    return [r[0] for r in records.select("log_date").distinct().collect()]


def write_partitioned(df: DataFrame, path: str, partition_by: str, mode: str = "append") -> None:
    """Write ``df`` as Parquet partitioned by one column, with balanced files."""
    _balanced(df, partition_by).write.mode(mode).partitionBy(partition_by).parquet(path)


def ingest_access_log(landed: DataFrame, output: str) -> IngestCounts:
    """Parse every landed line once and write typed records with provenance by ``log_date``, to a new folder.

    Lines are validated against the grammar inside the write job itself;
    the counts come from the written table and from the input's row count,
    both answered from Parquet metadata, so the lines are parsed only once.
    """
    records = parsed_requests(landed).select(*INGEST_COLUMNS)
    write_partitioned(records, output, "log_date", mode="errorifexists")
    spark = landed.sparkSession
    parsed = read_ingested(spark, output).count()
    total = landed.count()
    return IngestCounts(parsed, total - parsed)


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """An ingest table with its columns in record order.

    Read with the fixed schema: inferring the partition column would turn
    '2026-06-01' into a DATE and fail on well-formed but impossible days. A
    table not written yet (nothing was ingested) reads as empty.
    """
    return read_or_empty(spark, path, INGEST_DDL).select(*INGEST_COLUMNS)


def quarantine_unparsable_lines(landed: DataFrame, output: str) -> None:
    """Write every line that fails the grammar, with provenance, to a new quarantine table."""
    unparsable_lines(landed).write.parquet(output)


# Progress ---------------------------------------------------------------------------

DELIVERY_DDL = "file STRING, landed_at TIMESTAMP_NTZ"
LINES_STORE_SCHEMA = T.StructType([*LANDED_LINES_SCHEMA.fields, T.StructField("landed_on", T.DateType())])
#: All that landed is taken in by about so many batches at most, as each batch has a fixed cost beside that of its lines.
MOST_BATCHES = 24


def _deliveries(spark: SparkSession, progress: str) -> DataFrame:
    """The deliveries that a job has taken in."""
    return read_or_empty(spark, f"{progress}/deliveries", DELIVERY_DDL)


def _record_deliveries(deliveries: DataFrame, progress: str) -> None:
    deliveries.coalesce(1).write.mode("append").parquet(f"{progress}/deliveries")


def read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The table at ``path`` read with ``schema``, or an empty one before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], schema)
        raise


def _pending_batches(
    landed: DataFrame, progress: str, deliveries_per_batch: int, store: str | None = None, max_batches: int | None = None
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """The lines and the deliveries of each batch that the progress folder lacks.

    A batch is the next ``deliveries_per_batch`` distinct landed_at values, or a
    ``MOST_BATCHES``-th of all that ever landed, if that is more. The lines of all
    batches are first appended to ``store`` (a scratch table if none is given) by the day
    on which they landed, so the landed table is read once and each batch reads its own days.
    """
    spark = landed.sparkSession
    listed, store = scratch_path(spark, "pending"), store or scratch_path(spark, "pending-lines")
    known = _deliveries(spark, progress)
    landed.select("file", "landed_at").distinct().join(known, ["file", "landed_at"], "left_anti").write.parquet(listed)
    pending = spark.read.schema(DELIVERY_DDL).parquet(listed)
    landings = pending.union(known).select("landed_at").distinct().count()
    size = max(deliveries_per_batch, -(-landings // MOST_BATCHES))
    spans, times = [], pending.select("landed_at").distinct()
    while max_batches is None or len(spans) < max_batches:
        first, last = times.orderBy("landed_at").limit(size).agg(F.min("landed_at"), F.max("landed_at")).first()
        if last is None:
            break
        spans.append((first, last))
        times = times.where(F.col("landed_at") > F.lit(last))
    if not spans:
        return
    wanted = pending.where(F.col("landed_at") <= F.lit(spans[-1][1]))
    lines = landed.join(wanted, ["file", "landed_at"], "left_semi").withColumn("landed_on", F.to_date("landed_at"))
    lines.select(*LANDED_LINES_SCHEMA.names, "landed_on").write.mode("append").partitionBy("landed_on").parquet(store)
    for first, last in spans:
        batch = pending.where(F.col("landed_at").between(F.lit(first), F.lit(last)))
        yield _stored_lines(batch, store, F.col("landed_on").between(F.lit(first.date()), F.lit(last.date()))), batch


def _stored_lines(deliveries: DataFrame, store: str, days: Column) -> DataFrame:
    """The lines of some deliveries, which landed on the given days, from a store of landed lines."""
    lines = read_or_empty(deliveries.sparkSession, store, LINES_STORE_SCHEMA).where(days)
    return lines.join(deliveries, ["file", "landed_at"], "left_semi").select(*LANDED_LINES_SCHEMA.names)


# Incremental ingest -----------------------------------------------------------------

INGEST_DDL = (
    "file STRING, line_no BIGINT, landed_at TIMESTAMP_NTZ, host STRING, client_id STRING, user_id STRING, "
    "year INT, month INT, day INT, hour INT, minute INT, second INT, method STRING, endpoint STRING, "
    "protocol STRING, response_code INT, content_size BIGINT, log_hour STRING, log_date STRING"
)


def _ingest_batches(
    landed: DataFrame, target: str, progress: str, deliveries_per_batch: int, max_batches: int | None = None
) -> Iterator[list[str]]:
    """Ingest one pending batch for each step of the iterator, which gives the days that the batch has lines of."""
    spark = landed.sparkSession
    parsed = scratch_path(spark, "batch")
    for lines, deliveries in _pending_batches(landed, progress, deliveries_per_batch, max_batches=max_batches):
        with_time_keys(parse_access_log(dedup_lines(lines), keep=PROVENANCE)).write.mode("overwrite").parquet(parsed)
        records = spark.read.schema(INGEST_DDL).parquet(parsed)
        days = touched_days(records)
        seen = (
            read_or_empty(spark, target, INGEST_DDL)
            .where(F.col("log_date").isin(days))
            .select("log_date", "file", "line_no")
            .join(deliveries, "file", "left_semi")
        )
        fresh = records.join(seen, ["log_date", "file", "line_no"], "left_anti").select(*INGEST_COLUMNS)
        write_partitioned(fresh, target, "log_date", mode="append")
        _record_deliveries(deliveries, progress)
        yield days


def ingest_next_batches(
    landed: DataFrame, target: str, progress: str, deliveries_per_batch: int, max_batches: int | None = None
) -> int:
    """Ingest the next batches of landed deliveries, in landed_at order; return how many ran.

    A batch is the next ``deliveries_per_batch`` distinct landed_at values among
    the deliveries not yet recorded, or more if very many landed. Its lines are reduced to one row per
    (file, line_no) with the earliest landed_at, parsed once into a scratch
    table, and anti-joined against the target on (log_date, file, line_no), so
    redelivered files and doubled lines add nothing; the target is read only in
    the batch's days (partition pruning). Rows are appended; the deliveries are
    recorded durably afterwards. A run stopped between the append and the record
    redoes the batch on restart, and the anti-join makes that a no-op, so lines
    are neither lost nor repeated. A line keeps the landed_at it was ingested
    with, also if an older delivery of its file shows up later.
    """
    return sum(1 for _ in _ingest_batches(landed, target, progress, deliveries_per_batch, max_batches))


# Upserts ------------------------------------------------------------------------

UPSERT_COLUMNS = ["file", "line_no", "first_landed_at", "last_landed_at", "deliveries"] + RECORD_COLUMNS
UPSERT_DDL = (
    "file STRING, line_no BIGINT, first_landed_at TIMESTAMP_NTZ, last_landed_at TIMESTAMP_NTZ, deliveries BIGINT, "
    "host STRING, client_id STRING, user_id STRING, year INT, month INT, day INT, hour INT, minute INT, second INT, "
    "method STRING, endpoint STRING, protocol STRING, response_code INT, content_size BIGINT, file_key STRING"
)
#: So many lines of a file are merged by one task.
LINES_PER_TASK = 500_000
SUMMARY_DDL = "requests BIGINT, unique_hosts BIGINT, not_found BIGINT, bytes DECIMAL(38,0), log_date STRING"


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """The upserted request table, read with its fixed schema."""
    return read_or_empty(spark, path, UPSERT_DDL).select(*UPSERT_COLUMNS)


def read_daily_summary(spark: SparkSession, path: str) -> DataFrame:
    """The per-day summary table, read with its fixed schema."""
    return read_or_empty(spark, path, SUMMARY_DDL).select("log_date", "requests", "unique_hosts", "not_found", "bytes")


def replace_days(days: DataFrame, target: str) -> None:
    """Put ``days`` in the place of the same days of a table; other days stay.

    The last column names the partition. It is the day in most tables, and may be any other key, such as the file.
    """
    writer = days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(days.columns[-1]).parquet(target)


def merged_deliveries(lines: DataFrame) -> DataFrame:
    """One row per file line that parses: its record, its first and last landing, how many it had, and its file's key.

    Lines are dealt out by file and stretch of lines, which serves the merge and the files written after it alike.
    """
    stretch = F.floor(F.col("line_no") / LINES_PER_TASK)
    merged = lines.withColumn("stretch", stretch).repartition("file", "stretch").groupBy("file", "stretch", "line_no", "value").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.size(F.collect_set("landed_at")).cast("bigint").alias("deliveries"),
    )
    return parse_access_log(merged, UPSERT_COLUMNS[:5]).withColumn("file_key", F.sha2("file", 256))


def upsert_parsed_requests(
    landed: DataFrame, target: str, store: str, progress: str, deliveries_per_batch: int = 8
) -> None:
    """Merge deliveries, in landed_at order, into a table keyed by (file, line_no).

    The lines are appended to ``store`` as they landed. The files that a batch delivers are then merged anew from
    all their deliveries so far, and replace those files in ``target``; no other file is read or written.

    A batch that is redone after a stop only repeats rows in the store, which changes no merged line; a file that
    the stop left out of the target comes back with it. The order of deliveries doesn't matter either.
    """
    spark = landed.sparkSession
    for _, deliveries in _pending_batches(landed, progress, deliveries_per_batch, store):
        whole = _deliveries(spark, progress).join(deliveries, "file", "left_semi").union(deliveries)
        days = [r[0] for r in whole.select(F.to_date("landed_at")).distinct().collect()]
        replace_days(merged_deliveries(_stored_lines(whole, store, F.col("landed_on").isin(days))), target)
        _record_deliveries(deliveries, progress)


def daily_summary_upsert(
    landed: DataFrame,
    summary: str,
    lines_store: str,
    progress: str,
    summary_progress: str,
    deliveries_per_batch: int = 8,
) -> None:
    """Keep a per-day summary (requests, unique hosts, 404s, bytes) up to date as deliveries land.

    Each batch of deliveries is first ingested into ``lines_store`` (one row
    per file line, so each line counts once however often it is delivered).
    The days that the batch has lines of are then recomputed from the store -
    late lines update their own day - and merged into the summary by replacing
    just those ``log_date`` partitions. The summary keeps its own progress
    record, so after a stop between the two steps the next run first brings
    the summary up to the ingested lines.
    """
    spark = landed.sparkSession

    def catch_up(days: list[str] | None = None) -> None:
        pair = ["file", "landed_at"]
        unsummed = _deliveries(spark, progress).join(_deliveries(spark, summary_progress), pair, "left_anti")
        if unsummed.isEmpty():
            return
        store = read_or_empty(spark, lines_store, INGEST_DDL)
        if days is None:
            days = touched_days(store.join(unsummed, pair, "left_semi"))
        sums = daily_traffic_summary(store.where(F.col("log_date").isin(days)))
        replace_days(sums.select("requests", "unique_hosts", "not_found", "bytes", "log_date"), summary)
        _record_deliveries(unsummed, summary_progress)

    catch_up()
    for days in _ingest_batches(landed, lines_store, progress, deliveries_per_batch):
        catch_up(days)
