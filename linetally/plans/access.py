"""Queries over the web access logs (``access_log_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally import jobs
from linetally.functions.layouts import host_mean_lines
from linetally.operators import logs, visits
from linetally.plans.common import input_path, stored_partials, visible


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines: file_path, byte_offset, host, bytes."""
    return logs.parse_access_log(visible(spark, data_dir, "access"))


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines with their failing last field: file_path, byte_offset, line, token."""
    return logs.rejected_log_lines(visible(spark, data_dir, "access"))


def host_mean_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean accepted response size per host: host, avg_bytes."""
    return logs.average_by_key(parse_access_log(spark, data_dir))


def host_bytes_state_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable (sum, count) per file and host: file_path, host, total, n."""
    return logs.average_state(parse_access_log(spark, data_dir), ["file_path", "host"])


def host_bytes_state_by_request_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable (sum, count) per UTC day of the request and host: request_day, host, total, n.

    The day is that of the line's timestamp, its zone applied; null without a valid one.
    """
    lines = visible(spark, data_dir, "access").withColumn("request_day", logs.request_day("line"))
    return logs.average_state(logs.parse_access_log(lines, keep=["request_day"]), ["request_day", "host"])


def merge_host_means(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-host totals, counts and means merged from stored per-file states: host, total, n, avg_bytes.

    With a ``state_dir``, later calls read only files that have no state there.
    """
    states = stored_partials(
        spark, "host_bytes_state_by_file", visible(spark, data_dir, "access"),
        lambda lines: logs.average_state(logs.parse_access_log(lines), ["file_path", "host"]),
        "file_path string, host string, total bigint, n bigint", state_dir=state_dir,
    )
    return logs.merge_averages(states.select("host", "total", "n"))


def text_host_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log job's text lines: host TAB mean."""
    return host_mean_lines(host_mean_bytes(spark, data_dir)).select("line")


def host_mean_bytes_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, num_files: int = 1,
    rejects_dir: str | None = None,
) -> DataFrame:
    """Mean bytes per host written as ``host<TAB>mean`` text; rejected lines reported apart."""
    inputs = [input_path(data_dir, "access")]
    return jobs.average_host_bytes(visible(spark, data_dir, "access"), output_dir, num_files, inputs, rejects_dir=rejects_dir)


def in_mapper_host_mean_bytes_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, num_files: int = 1,
    rejects_dir: str | None = None,
) -> DataFrame:
    """Host means through (sum, count) states per file merged by addition; same output."""
    inputs = [input_path(data_dir, "access")]
    return jobs.average_host_bytes(visible(spark, data_dir, "access"), output_dir, num_files, inputs, True, rejects_dir)


def host_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's requests grouped by pauses of more than 30 minutes: host, started_at, ended_at, requests, bytes."""
    return visits.host_visits(visits.timed_requests(visible(spark, data_dir, "access")))


def host_busiest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's hour with most requests, wherever it begins: host, started_at, requests, bytes."""
    return visits.busiest_hour(visits.timed_requests(visible(spark, data_dir, "access")))
