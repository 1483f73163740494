"""Exact places of rows in an order, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.plans.common import materialise


def with_places(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``place``, a row's place (from 0) within its group, and ``count``, the size of the group.

    The rows are sorted over all tasks, and their places counted on from part to part. Rows that tie in
    ``order`` get places in any order. The result is stored, so places never change afterwards.
    """
    spark, keys = rows.sparkSession, [group, *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = ordered.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()})
    ordered = materialise(spark, ordered, "ordered")
    spans = ordered.groupBy(group, "part").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select(group, "part", (F.coalesce(before, F.lit(0)) - F.col("start")).alias("shift"), F.sum("n").over(whole).alias("count"))
    placed = ordered.join(spans, [group, "part"]).withColumn("place", F.col("at") + F.col("shift"))
    return materialise(spark, placed.drop("part", "at", "shift"), "placed")
