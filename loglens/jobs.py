"""Runnable jobs over a tables folder.

Each ``run_<name>(spark, tables_dir)`` reads the landed tables by name from
``tables_dir`` (``access_lines``, ``proxy_lines``, ``timed_lines``, ``host_labels``,
``status_codes``, each a Parquet table), runs one analysis over all of it
and returns the result DataFrame. Jobs that write tables put them under a
fresh folder inside the session's shared checkpoint folder and return the
written table.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.grammar import combined_record
from loglens.operators import (
    cache,
    changes,
    combined,
    delivery,
    errors,
    graph,
    hosts,
    ingest,
    labels,
    models,
    proxy,
    ranking,
    related,
    routes,
    shifts,
    sketches,
    structure,
    timed,
    traffic,
    visits,
)
from loglens.plans import exports, report, tables
from loglens.plans.iterate import scratch_path
from loglens.sources.lines import (
    HOST_LABELS_SCHEMA,
    STATUS_CODES_SCHEMA,
    lines_of,
    read_landed_lines,
    read_table,
    table_path,
)


# Inputs ---------------------------------------------------------------------------


def access_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed access-log lines with provenance."""
    return read_landed_lines(spark, table_path(tables_dir, "access_lines"))


def proxy_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed proxy (Combined Log Format) lines with provenance."""
    return read_landed_lines(spark, table_path(tables_dir, "proxy_lines"))


def timed_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed application-server lines, which end in the time taken."""
    return read_landed_lines(spark, table_path(tables_dir, "timed_lines"))


def access_records(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Parsed access-log requests, every stored row counted (repeats included)."""
    return ingest.parse_access_log(access_landed(spark, tables_dir), keep=keep)


def proxy_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed proxy requests with referer and user agent."""
    return combined.parse_combined_log(proxy_landed(spark, tables_dir))


def access_requests_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed access-log requests with file and line number, each file line counted once."""
    return ingest.parse_access_log(ingest.dedup_lines(access_landed(spark, tables_dir)), ["file", "line_no"])


def host_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "host_labels"), HOST_LABELS_SCHEMA)


def status_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "status_codes"), STATUS_CODES_SCHEMA)


# Ingest ---------------------------------------------------------------------------


def run_read_log_lines(spark, tables_dir):
    return lines_of(access_landed(spark, tables_dir))


def run_parse_access_log(spark, tables_dir):
    return access_records(spark, tables_dir)


def run_with_time_keys(spark, tables_dir):
    return ingest.with_time_keys(access_records(spark, tables_dir))


def run_parse_counts(spark, tables_dir):
    return ingest.parse_counts(access_landed(spark, tables_dir))


def run_parse_counts_by_file(spark, tables_dir):
    return ingest.parse_counts_by_file(access_landed(spark, tables_dir))


def run_parse_with(spark, tables_dir):
    return ingest.parse_with(proxy_landed(spark, tables_dir), combined_record)


def run_parse_combined_log(spark, tables_dir):
    return proxy_records(spark, tables_dir)


def run_dedup_access_lines(spark, tables_dir):
    return ingest.dedup_lines(access_landed(spark, tables_dir))


def run_ingest_access_log(spark, tables_dir):
    out = scratch_path(spark, "ingest")
    tables.ingest_access_log(access_landed(spark, tables_dir), out)
    return tables.read_ingested(spark, out)


def run_quarantine_unparsable_lines(spark, tables_dir):
    out = scratch_path(spark, "quarantine")
    tables.quarantine_unparsable_lines(access_landed(spark, tables_dir), out)
    return spark.read.parquet(out).select(*ingest.PROVENANCE, "value")


def run_incremental_ingest_restart(spark, tables_dir):
    """Ingest in delivery order, stopping after every two batches and resuming from the progress record."""
    target, progress = scratch_path(spark, "incremental"), scratch_path(spark, "progress")
    landed = access_landed(spark, tables_dir)
    while tables.ingest_next_batches(landed, target, progress, deliveries_per_batch=16, max_batches=2):
        landed = access_landed(spark, tables_dir)
    return tables.read_ingested(spark, target)


def run_upsert_parsed_requests(spark, tables_dir):
    target, store, progress = (scratch_path(spark, name) for name in ("upsert", "upsert-store", "upsert-progress"))
    tables.upsert_parsed_requests(access_landed(spark, tables_dir), target, store, progress, deliveries_per_batch=16)
    return tables.read_upserted(spark, target)


def run_daily_summary_upsert(spark, tables_dir):
    summary = scratch_path(spark, "summary")
    tables.daily_summary_upsert(
        access_landed(spark, tables_dir),
        summary,
        scratch_path(spark, "summary-lines"),
        scratch_path(spark, "summary-progress"),
        scratch_path(spark, "summary-merged"),
        deliveries_per_batch=16,
    )
    return tables.read_daily_summary(spark, summary)


# Errors and 404s ----------------------------------------------------------------


def run_error_requests(spark, tables_dir):
    return errors.error_requests(access_records(spark, tables_dir))


def run_not_found_requests(spark, tables_dir):
    return errors.not_found_requests(access_records(spark, tables_dir))


def run_not_found_count(spark, tables_dir):
    return errors.not_found_count(access_records(spark, tables_dir))


def run_error_rate_by_endpoint(spark, tables_dir):
    return errors.error_rate_by_endpoint(access_records(spark, tables_dir))


def run_daily_error_rate(spark, tables_dir):
    return errors.daily_error_rate(access_records(spark, tables_dir))


def run_not_found_by_endpoint_day(spark, tables_dir):
    return errors.not_found_by_endpoint_day(access_records(spark, tables_dir))


def run_not_found_by_day_hour(spark, tables_dir):
    return errors.not_found_by_day_hour(access_records(spark, tables_dir))


def run_hourly_not_found_spikes(spark, tables_dir):
    return errors.hourly_not_found_spikes(access_records(spark, tables_dir))


# Traffic ----------------------------------------------------------------------


def run_content_size_stats(spark, tables_dir):
    return traffic.content_size_stats(access_records(spark, tables_dir))


def run_content_size_stats_by_endpoint(spark, tables_dir):
    return traffic.content_size_stats_by_endpoint(access_records(spark, tables_dir))


def run_response_code_counts(spark, tables_dir):
    return traffic.response_code_counts(access_records(spark, tables_dir))


def run_response_code_counts_labeled(spark, tables_dir):
    return traffic.response_code_counts_labeled(access_records(spark, tables_dir), status_codes(spark, tables_dir))


def run_response_code_counts_by_day(spark, tables_dir):
    return traffic.response_code_counts_by_day(access_records(spark, tables_dir))


def run_status_counts_by_server(spark, tables_dir):
    return traffic.status_counts_by_server(access_records(spark, tables_dir, keep=["file"]))


def run_bytes_by_server_day(spark, tables_dir):
    return traffic.bytes_by_server_day(access_records(spark, tables_dir, keep=["file"]))


def run_method_counts(spark, tables_dir):
    return traffic.method_counts(access_records(spark, tables_dir))


def run_protocol_counts(spark, tables_dir):
    return traffic.protocol_counts(access_records(spark, tables_dir))


def run_hourly_requests(spark, tables_dir):
    return traffic.hourly_requests(access_records(spark, tables_dir))


def run_peak_hour_per_day(spark, tables_dir):
    return traffic.peak_hour_per_day(access_records(spark, tables_dir))


def run_daily_host_requests(spark, tables_dir):
    return traffic.daily_host_requests(access_records(spark, tables_dir))


def run_daily_unique_hosts(spark, tables_dir):
    return traffic.daily_unique_hosts(access_records(spark, tables_dir))


def run_daily_avg_requests_per_host(spark, tables_dir):
    return traffic.daily_avg_requests_per_host(access_records(spark, tables_dir))


# Rankings ---------------------------------------------------------------------


def run_top_k_by_count(spark, tables_dir):
    return ranking.top_k_by_count(access_records(spark, tables_dir), "method", 10)


def run_top_hosts(spark, tables_dir):
    return ranking.top_hosts(access_records(spark, tables_dir))


def run_top_endpoints(spark, tables_dir):
    return ranking.top_endpoints(access_records(spark, tables_dir))


def run_top_error_endpoints(spark, tables_dir):
    return ranking.top_error_endpoints(access_records(spark, tables_dir))


def run_top_not_found_endpoints(spark, tables_dir):
    return ranking.top_not_found_endpoints(access_records(spark, tables_dir))


def run_top_not_found_hosts(spark, tables_dir):
    return ranking.top_not_found_hosts(access_records(spark, tables_dir))


def run_top_not_found_days(spark, tables_dir):
    return ranking.top_not_found_days(access_records(spark, tables_dir))


def run_top_not_found_hours(spark, tables_dir):
    return ranking.top_not_found_hours(access_records(spark, tables_dir))


def run_top_paths(spark, tables_dir):
    return ranking.top_paths(access_records(spark, tables_dir))


def run_bytes_by_host(spark, tables_dir):
    return ranking.bytes_by_host(access_records(spark, tables_dir))


def run_top_hosts_per_day(spark, tables_dir):
    return ranking.top_hosts_per_day(access_records(spark, tables_dir), k=3)


def run_top_endpoints_per_day(spark, tables_dir):
    return ranking.top_endpoints_per_day(access_records(spark, tables_dir), k=10)


# Hosts ------------------------------------------------------------------------


def run_distinct_endpoints_per_host(spark, tables_dir):
    return hosts.distinct_endpoints_per_host(access_records(spark, tables_dir))


def run_host_first_last_seen(spark, tables_dir):
    return hosts.host_first_last_seen(access_records(spark, tables_dir))


def run_daily_new_hosts(spark, tables_dir):
    return hosts.daily_new_hosts(access_records(spark, tables_dir))


def run_host_sessions(spark, tables_dir):
    return hosts.host_sessions(access_records(spark, tables_dir))


def run_host_user_components(spark, tables_dir):
    return hosts.host_user_components(access_records(spark, tables_dir))


def run_current_host_labels(spark, tables_dir):
    return labels.current_host_labels(host_labels(spark, tables_dir))


def run_bot_traffic_share(spark, tables_dir):
    return labels.bot_traffic_share(access_records(spark, tables_dir), host_labels(spark, tables_dir))


def run_bot_share_by_hour(spark, tables_dir):
    return labels.bot_share_by_hour(access_records(spark, tables_dir), host_labels(spark, tables_dir))


def run_bot_host_classifier(spark, tables_dir):
    return models.bot_host_classifier(access_records(spark, tables_dir), host_labels(spark, tables_dir))


def run_host_behavior_clusters(spark, tables_dir):
    return models.host_behavior_clusters(access_records(spark, tables_dir))


def run_daily_request_forecast(spark, tables_dir):
    return models.daily_request_forecast(access_records(spark, tables_dir))


# Deliveries -------------------------------------------------------------------


def run_landing_delay_by_file(spark, tables_dir):
    return delivery.landing_delay_by_file(access_landed(spark, tables_dir))


def run_repeat_delivery_files(spark, tables_dir):
    return delivery.repeat_delivery_files(access_landed(spark, tables_dir))


def run_late_line_counts(spark, tables_dir):
    return delivery.late_line_counts(access_records(spark, tables_dir, keep=["file"]))


# Estimates and quantiles ------------------------------------------------------


def run_approx_daily_unique_hosts(spark, tables_dir):
    return sketches.approx_daily_unique_hosts(access_records(spark, tables_dir))


def run_approx_distinct_endpoints_per_host(spark, tables_dir):
    return sketches.approx_distinct_endpoints_per_host(access_records(spark, tables_dir))


def run_approx_top_endpoints(spark, tables_dir):
    return sketches.approx_top_endpoints(access_records(spark, tables_dir))


def run_approx_content_size_quantiles(spark, tables_dir):
    return sketches.approx_content_size_quantiles(access_records(spark, tables_dir))


def run_content_size_quantiles(spark, tables_dir):
    return sketches.content_size_quantiles(access_records(spark, tables_dir))


# Proxy ------------------------------------------------------------------------


def run_top_referers(spark, tables_dir):
    return combined.top_referers(proxy_records(spark, tables_dir))


def run_top_user_agents(spark, tables_dir):
    return combined.top_user_agents(proxy_records(spark, tables_dir))


def run_referer_endpoint_edges(spark, tables_dir):
    return combined.referer_endpoint_edges(proxy_records(spark, tables_dir))


def run_not_found_referers(spark, tables_dir):
    return combined.not_found_referers(proxy_records(spark, tables_dir))


def run_endpoint_link_rank(spark, tables_dir):
    return graph.link_rank(combined.referer_endpoint_edges(proxy_records(spark, tables_dir)))


# Response times and visits ----------------------------------------------------


def run_parse_timed_log(spark, tables_dir):
    return timed.parse_timed_log(timed_landed(spark, tables_dir))


def run_peak_concurrent_requests(spark, tables_dir):
    return timed.peak_concurrent_requests(timed.parse_timed_log(timed_landed(spark, tables_dir)))


def run_entry_exit_pages(spark, tables_dir):
    return visits.entry_exit_pages(access_requests_once(spark, tables_dir))


def run_host_return_rate(spark, tables_dir):
    return visits.host_return_rate(access_records(spark, tables_dir))


def run_top_probing_hosts(spark, tables_dir):
    return visits.top_probing_hosts(access_records(spark, tables_dir))


def run_frequent_visit_paths(spark, tables_dir):
    return routes.frequent_routes(access_requests_once(spark, tables_dir))


def run_related_pages(spark, tables_dir):
    return related.related_pages(access_records(spark, tables_dir))


# What the traffic is made of ----------------------------------------------------


def run_endpoint_templates(spark, tables_dir):
    return structure.endpoint_templates(access_requests_once(spark, tables_dir))


def run_heavy_subnets(spark, tables_dir):
    return structure.heavy_subnets(access_requests_once(spark, tables_dir))


def run_proxy_cache_share(spark, tables_dir):
    return proxy.proxy_cache_share(proxy_landed(spark, tables_dir), access_landed(spark, tables_dir))


def run_cache_hit_curve(spark, tables_dir):
    lines = ingest.dedup_lines(proxy_landed(spark, tables_dir))
    return cache.cache_hit_curve(combined.parse_combined_log(lines, ["file", "line_no"]))


def run_search_terms(spark, tables_dir):
    return proxy.search_terms(proxy_landed(spark, tables_dir))


def run_traffic_change_points(spark, tables_dir):
    lines = ingest.dedup_lines(access_landed(spark, tables_dir))
    return shifts.traffic_change_points(ingest.parse_access_log(lines, ["file"]))


def run_weekly_change_report(spark, tables_dir):
    """The week from 15 June 2026 against the one before."""
    out = scratch_path(spark, "weekly-changes")
    changes.weekly_change_report(access_requests_once(spark, tables_dir), date(2026, 6, 15)).write.parquet(out)
    return spark.read.parquet(out)


# Rewritten logs ---------------------------------------------------------------


def run_merge_server_logs(spark, tables_dir):
    table = scratch_path(spark, "merged")
    exports.write_merged_log(access_landed(spark, tables_dir), table, f"{table}-text", f"{table}-unplaced")
    return spark.read.parquet(table)


def run_publish_anonymized_log(spark, tables_dir):
    """Publish the log with an example secret; returns the published lines with their places."""
    table = scratch_path(spark, "published")
    exports.publish_anonymized_log(access_landed(spark, tables_dir), "example-secret", table, f"{table}-text")
    return spark.read.parquet(table)


def run_recover_rejected_lines(spark, tables_dir):
    table = scratch_path(spark, "recovered")
    exports.recover_into(access_landed(spark, tables_dir), table, f"{table}-quarantine")
    return tables.read_ingested(spark, table).select(*exports.RECOVERED_COLUMNS)


def run_erase_host(spark, tables_dir):
    """Erase one host from all three logs; returns the remaining rows of the new copies."""
    logs = {"access_lines": access_landed, "proxy_lines": proxy_landed, "timed_lines": timed_landed}
    out = scratch_path(spark, "erased")
    exports.erase_host({name: read(spark, tables_dir) for name, read in logs.items()}, "gw.campus.example.edu", out)
    kept = [read_landed_lines(spark, table_path(out, name)).select(F.lit(name).alias("source_table"), "*") for name in logs]
    return reduce(DataFrame.union, kept)


# Reports ----------------------------------------------------------------------


def _written_report(spark: SparkSession, rep: DataFrame, purpose: str) -> DataFrame:
    out = scratch_path(spark, purpose)
    rep.write.parquet(out)
    return spark.read.parquet(out).select("section", "position", "item", "value")


def run_log_report(spark, tables_dir):
    return _written_report(spark, report.log_report(lines_of(access_landed(spark, tables_dir))), "report")


def run_log_report_combined(spark, tables_dir):
    rep = report.log_report(lines_of(proxy_landed(spark, tables_dir)), parser=combined_record)
    return _written_report(spark, rep, "report-combined")


def run_latency_report(spark, tables_dir):
    out = scratch_path(spark, "latency")
    exports.write_latency_report(timed_landed(spark, tables_dir), out)
    return spark.read.parquet(out)


def run_not_found_report(spark, tables_dir):
    return report.not_found_report(lines_of(access_landed(spark, tables_dir)))


