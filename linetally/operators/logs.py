"""Access logs: parse host and response size, quarantine bad lines, mean per host.

The host is a line's first field and the size its last field, fields being
separated by runs of U+0020 (see :func:`linetally.functions.text.fields`).  A
size is accepted only as an optional sign and ASCII digits within the 32-bit
range, so '-', '1.5', a trailing tab or the quoted user agent of the combined
format reject the line.  Sums are 64-bit and means are one division of the
exact sum by the count, never a mean of means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import strict_int

KEEP = ("file_path", "byte_offset")


def split_log_line(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``host`` (first field), ``token`` (last field, '' for blank lines) and ``bytes``.

    Only the first and last fields are needed, so the trimmed line is cut at
    its first and last space instead of being split into every field: the
    text before the first space is the first field ('' after a leading space),
    the text after the last space is the last field, and a line without a
    space is both.
    """
    trimmed = F.rtrim(F.col(line))
    return (
        df.withColumn("host", F.when(trimmed != "", F.substring_index(trimmed, " ", 1)))
        .withColumn("token", F.substring_index(trimmed, " ", -1))
        .withColumn("bytes", strict_int("token"))
    )


def request_second(line: str) -> Column:
    """Seconds since 1970 (UTC) of a line's first [dd/Mon/yyyy:HH:MM:SS +hhmm]; null without a valid one."""
    stamp = F.regexp_extract(line, r"\[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]", 1)
    return F.unix_seconds(F.try_to_timestamp(stamp, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))


def request_day(line: str) -> Column:
    """UTC calendar day of a line's first time stamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(request_second(line) / 86400).cast("int"))


def parse_access_log(df: DataFrame, line: str = "line", keep: Sequence[str] = KEEP) -> DataFrame:
    """Accepted lines: ``keep`` columns, ``host`` and ``bytes`` (int)."""
    parsed = split_log_line(df, line)
    return parsed.where(F.col("bytes").isNotNull()).select(*keep, "host", "bytes")


def rejected_log_lines(df: DataFrame, line: str = "line", keep: Sequence[str] = KEEP) -> DataFrame:
    """Rejected lines: ``keep`` columns, the ``line`` unchanged and the failing ``token``."""
    parsed = split_log_line(df, line)
    return parsed.where(F.col("bytes").isNull()).select(*keep, F.col(line).alias("line"), "token")


def average_state(parsed: DataFrame, keys: Sequence[str] = ("host",), value: str = "bytes") -> DataFrame:
    """Mergeable state per group: ``keys``, ``total`` (64-bit sum) and ``n`` (count)."""
    return parsed.groupBy(*keys).agg(
        F.sum(F.col(value).cast("bigint")).alias("total"), F.count(value).alias("n")
    )


def merge_averages(states: DataFrame, keys: Sequence[str] = ("host",)) -> DataFrame:
    """Merge states by adding totals and counts: ``keys``, ``total``, ``n``, ``avg_bytes``."""
    merged = states.groupBy(*keys).agg(
        F.sum("total").cast("bigint").alias("total"), F.sum("n").cast("bigint").alias("n")
    )
    return merged.withColumn("avg_bytes", F.col("total") / F.col("n"))


def average_by_key(parsed: DataFrame, key: str = "host", value: str = "bytes") -> DataFrame:
    """Mean of ``value`` per ``key``: ``key``, ``avg_bytes`` (exact sum / count)."""
    return parsed.groupBy(key).agg(
        (F.sum(F.col(value).cast("bigint")) / F.count(value)).alias("avg_bytes")
    )
