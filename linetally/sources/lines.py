"""Line tables: the lines of the files of an input folder, one row per line.

A line table has columns ``file_path`` (``<dataset>/<file name>``),
``byte_offset`` (start of the line in its file) and ``line`` (null where the
line could not be decoded).  A folder reader skips files whose name starts
with '.' or '_' (editor swap files, temporary files, markers), and undecodable
lines carry no text, so every job starts from :func:`visible_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import is_visible_file

# Input folders and the tables that hold their lines.
LINE_TABLES = {
    "access": "access_log_lines",
    "corpus": "corpus_lines",
    "purchases": "purchase_lines",
    "friends": "friend_lines",
}

LINE_SCHEMA = "file_path string, byte_offset bigint, line string"


def table_path(data_dir: str, table: str) -> str:
    """Path of the Parquet table ``table`` in the folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one Parquet table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def _table_for(dataset: str) -> str:
    try:
        return LINE_TABLES[dataset]
    except KeyError:
        known = ", ".join(sorted(LINE_TABLES))
        raise ValueError(f"unknown dataset {dataset!r}; expected one of: {known}") from None


def read_line_table(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """All rows of the line table of ``dataset``, hidden files and null lines included."""
    return read_table(spark, data_dir, _table_for(dataset)).select("file_path", "byte_offset", "line")


def visible_lines(lines: DataFrame) -> DataFrame:
    """Rows a folder reader sees: files not named '.*' or '_*', and decodable lines.

    Repeated rows and copied files stay; text is passed through unchanged.
    """
    return lines.where(F.col("line").isNotNull() & is_visible_file("file_path"))


def read_visible_lines(spark: SparkSession, data_dir: str, dataset: str = "access") -> DataFrame:
    """Read one input folder's lines as a folder reader sees them.

    ``dataset`` is ``access``, ``corpus``, ``purchases`` or ``friends``; any
    other name raises ``ValueError``.
    """
    return visible_lines(read_line_table(spark, data_dir, dataset))


def spread_lines(lines: DataFrame) -> DataFrame:
    """Deal ``lines`` out by line, for work that grows faster than a line's length.

    The number of parts is given, or else Spark would join them again while they are small.
    """
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(parts, "file_path", "byte_offset")


def read_spread_lines(spark: SparkSession, data_dir: str, dataset: str = "access") -> DataFrame:
    """:func:`read_visible_lines`, dealt out by :func:`spread_lines`."""
    return spread_lines(read_visible_lines(spark, data_dir, dataset))


def stream_table(spark: SparkSession, data_dir: str, dataset: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The line table of ``dataset`` as a streaming source of new files.

    The table may be one Parquet file or a folder that receives new files; the
    glob matches both.  Only visible, decodable lines come through.
    """
    path = f"{data_dir.rstrip('/')}/{{{_table_for(dataset)}.parquet}}"
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return visible_lines(reader.parquet(path))
