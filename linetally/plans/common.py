"""Shared pieces of the query plans: inputs, batching by day, stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.session import new_run_dir
from linetally.sources.lines import LINE_TABLES, read_spread_lines, read_table, read_visible_lines, table_path
from linetally.sources.state import UpdateLog


def visible(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Visible, decodable lines of one input folder."""
    return read_visible_lines(spark, data_dir, dataset)


def visible_spread(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Visible lines spread over all cores, for inputs whose per-line work is heavy."""
    return read_spread_lines(spark, data_dir, dataset)


def input_path(data_dir: str, dataset: str) -> str:
    return table_path(data_dir, LINE_TABLES[dataset])


def utc_day(ts: str) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def with_file_day(spark: SparkSession, data_dir: str, lines: DataFrame) -> DataFrame:
    """Add ``batch_day``: the UTC day its file was written (``input_files.modified_at``), null for unlisted files."""
    files = read_table(spark, data_dir, "input_files").select(
        F.col("path").alias("file_path"), utc_day("modified_at").alias("batch_day")
    )
    return lines.join(files, "file_path", "left")


def materialise(spark: SparkSession, df: DataFrame, name: str = "result") -> DataFrame:
    """Compute ``df`` once into a Parquet table of the run folder and read it back.

    The written table cuts the lineage: later writes and reads of the result
    never recompute it, and it survives the loss of any executor.
    """
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def stored_partials(
    spark: SparkSession,
    name: str,
    lines: DataFrame,
    partials: Callable[[DataFrame], DataFrame],
    schema: str,
    partition_by: Sequence[str] = (),
    state_dir: str | None = None,
) -> DataFrame:
    """Partial summaries of all ``lines``, stored under ``state_dir`` (a new run folder by default).

    Only the lines of files not summarised there before are read; what is stored is taken as it is.
    """
    log = UpdateLog(spark, state_dir or new_run_dir(spark, name), schema, [], partition_by)
    new = lines.join(log.committed_files(), "file_path", "left_anti")
    files = new.select("file_path").distinct()
    if not files.isEmpty():
        log.append(uuid.uuid4().hex, partials(new), files)
    return log.all_rows().drop("_seq")
