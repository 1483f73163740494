"""Sequences of items that many purchase histories share."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_patterns(histories: DataFrame, percent: int = 1) -> DataFrame:
    """Every sequence of items held by at least ``percent`` % of all histories: ``pattern``, ``length``, ``histories``, ``confidence``.

    histories: ``items``; those without items don't count. A history holds a pattern if it has the items
    in this order, adjacent or not. ``pattern`` is the array of items. ``confidence`` tells how many of the
    histories that hold all items but the last one hold the whole pattern.

    Spark's PrefixSpan extends patterns item by item over all tasks. Its own threshold is a fraction,
    which rounding could lift over the wanted number, so it gets half a history less and the exact test follows.
    """
    held = histories.where(F.size("items") > 0)
    total = held.count()
    if not total:
        return held.select(
            F.col("items").alias("pattern"), F.lit(0).alias("length"), F.lit(0).cast("long").alias("histories"), F.lit(0.0).alias("confidence")
        )
    least = -(-total * percent // 100)
    longest = held.agg(F.max(F.size("items"))).first()[0]
    steps = held.select(F.transform("items", lambda item: F.array(item)).alias("sequence"))
    search = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=longest)
    found = search.findFrequentSequentialPatterns(steps).where(F.col("freq") >= least)
    found = found.select(F.flatten("sequence").alias("pattern"), F.col("freq").alias("histories"))
    begun = F.slice("pattern", 1, F.size("pattern") - 1)
    found = found.select("pattern", F.size("pattern").alias("length"), "histories", begun.alias("begun"))
    shorter = found.select(F.col("pattern").alias("begun"), F.col("histories").alias("of"))
    confidence = F.col("histories") / F.coalesce("of", F.lit(total))
    return found.join(shorter, "begun", "left").select("pattern", "length", "histories", confidence.alias("confidence"))
