"""Reading an input folder as a folder reader sees it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.sources.lines import read_visible_lines as _read


def read_visible_lines(spark: SparkSession, data_dir: str, dataset: str = "access") -> DataFrame:
    """Visible, decodable lines of ``dataset`` (access, corpus, purchases or friends)."""
    return _read(spark, data_dir, dataset)
