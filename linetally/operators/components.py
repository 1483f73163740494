"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.plans.common import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, as columns ``id`` and ``component``.

    links: pairs of ids in columns ``a`` and ``b``, in any order, repeats allowed. Ids are numbers or strings.
    Each round ties every id's larger neighbours, then its smaller ones, to the smallest
    id around it. Links turn into stars in a number of rounds that grows with the logarithm
    of the longest path. No id gathers its neighbours anywhere: only minima are joined back.
    """
    spark = links.sparkSession
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialise(spark, links, "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Ids without larger neighbours keep their link to the smallest one.
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smaller.where("a <> b").union(least).distinct()
        links = materialise(spark, links, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
