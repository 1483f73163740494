"""What a purchase history may continue with, from the shares of following items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.sequences import relative_freq_pairs


def suggest_next(histories: DataFrame, counts: DataFrame, k: int = 10) -> DataFrame:
    """Add ``suggested`` to each history: the k items that most often follow its last one and that it doesn't hold.

    histories: ``items`` and more. counts: ``u``, ``v``, ``n``, how often v follows u. The entries of
    ``suggested`` hold ``item`` and ``share``, best first, ties by item; with no candidate it is empty. Histories
    without items are left out.

    Followers of each item are ranked once. A history that holds m different items needs
    only the first k + m of them, so it meets a list of that length, rounded up to a power of two.
    """
    asked = histories.where(F.size("items") > 0).withColumns({
        "u": F.element_at("items", -1),
        "level": F.ceil(F.log2(F.size(F.array_distinct("items")) + F.lit(k))).cast("int"),
    })
    order = Window.partitionBy("u").orderBy(F.desc("n"), "v")
    ranked = relative_freq_pairs(counts).withColumn("rank", F.row_number().over(order))
    wanted = asked.select("u", "level").distinct()
    lists = ranked.join(wanted, "u").where(F.col("rank") <= F.pow(F.lit(2), "level"))
    entry = F.struct("rank", F.col("v").alias("item"), F.col("freq").alias("share"))
    lists = lists.groupBy("u", "level").agg(F.array_sort(F.collect_list(entry)).alias("followers"))
    new = F.slice(F.filter("followers", lambda f: ~F.array_contains("items", f["item"])), 1, k)
    suggested = F.transform(F.coalesce(new, F.array()), lambda f: F.struct(f["item"].alias("item"), f["share"].alias("share")))
    return asked.join(lists, ["u", "level"], "left").select(*histories.columns, suggested.alias("suggested"))


def next_item_hits(histories: DataFrame, counts: DataFrame, k: int = 10) -> DataFrame:
    """How often the item after u was among the k suggested: ``u``, ``tests``, ``hits``, ``hit_rate``.

    histories: ``items`` without the held-out last one, and ``next``, that item. Items that the history
    holds already are no test.
    """
    tests = suggest_next(histories.where(~F.array_contains("items", F.col("next"))), counts, k)
    hit = F.exists("suggested", lambda s: s["item"] == F.col("next"))
    rated = tests.groupBy(F.element_at("items", -1).alias("u")).agg(F.count("*").alias("tests"), F.count_if(hit).alias("hits"))
    return rated.withColumn("hit_rate", F.col("hits") / F.col("tests"))
