"""Relative frequencies of following items in ordered histories (pairs and stripes).

The window of position i in a history x holds every later position j until
x[i] occurs again: j > i and x[i] is absent from x[i+1..j].  n(u, v) counts the
(i, j) with x[i] = u, x[j] = v over all histories, and total(u) sums n(u, v)
over v; the share of v after u is n(u, v) / total(u).

The windows of u's successive occurrences tile everything after u's *first*
occurrence, less the u's themselves.  So, within one history, the window
members of u are exactly the non-u items after its first occurrence.  This
identity turns the stop-at-repeat scan into plain array and join expressions:

* array form (one row per history, as in a line of a purchase file): for each
  distinct u, the items after its first position with u removed;
* long form (one row per event, ordered by a sort key within a history): the
  first key of each (history, item), joined back to the history's events with
  a later key and another item.  No history is ever gathered into one row.

Counts are pre-aggregated before the shuffle on (u, v); maps ("stripes") are
built last from the aggregated (u, v, n) rows, so no map is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import fields

KEEP = ("file_path", "byte_offset")


# ---------------------------------------------------------------- parsing


def item_arrays(lines: DataFrame, line: str = "line", keep: Sequence[str] = KEEP) -> DataFrame:
    """One row per line: ``keep`` columns and ``items``, the line's fields in order."""
    return lines.select(*keep, fields(line).alias("items"))


def parse_sequences(lines: DataFrame, line: str = "line", keep: Sequence[str] = KEEP) -> DataFrame:
    """One row per item of each line: ``keep`` columns, ``pos`` (0-based) and ``item``."""
    return lines.select(*keep, F.posexplode(fields(line)).alias("pos", "item"))


# ---------------------------------------------------------------- array form


def _after_first(items: str, u: str):
    # Items after the first occurrence of u (slice is 1-based; array_position too).
    start = (F.array_position(F.col(items), F.col(u)) + 1).cast("int")
    return F.slice(F.col(items), start, F.size(F.col(items)))


def neighbour_pairs(seqs: DataFrame, items: str = "items", keep: Sequence[str] = KEEP) -> DataFrame:
    """Every window occurrence of each array history: ``keep`` columns, ``u``, ``v``.

    The multiset of rows is the result: a neighbour repeated in a window gives
    a row each time.
    """
    anchored = seqs.select(*keep, items, F.explode(F.array_distinct(items)).alias("u"))
    members = F.array_remove(_after_first(items, "u"), F.col("u"))
    return anchored.select(*keep, "u", F.explode(members).alias("v"))


def anchors(seqs: DataFrame, items: str = "items", keep: Sequence[str] = ()) -> DataFrame:
    """Distinct items found at a non-final position of some array history: ``keep`` columns, ``u``."""
    head = F.slice(F.col(items), 1, F.greatest(F.size(items) - 1, F.lit(0)))
    return seqs.select(*keep, F.explode(F.array_distinct(head)).alias("u")).distinct()


# ---------------------------------------------------------------- long form


def ordered_events(events: DataFrame, sid: str, order: Sequence[str], item: str) -> DataFrame:
    """Normalise an event table to ``sid``, sort key ``k`` (a struct) and ``item``.

    Rows with a null history id, sort column or item are dropped.  The sort key
    must order the events of one history; rows that tie on it must hold the
    same item.
    """
    cols = [sid, item, *order]
    kept = events.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    return kept.select(F.col(sid).alias("sid"), F.struct(*order).alias("k"), F.col(item).alias("item"))


def _first_keys(ev: DataFrame) -> DataFrame:
    return ev.groupBy("sid", "item").agg(F.min("k").alias("fk"))


def ordered_neighbour_pairs(ev: DataFrame) -> DataFrame:
    """Every window occurrence in histories given as ordered events: ``sid``, ``u``, ``v``.

    ``ev`` comes from :func:`ordered_events`.  Joining on the history id alone
    spreads a long history over many tasks (adaptive skew-join splitting), and
    nothing is collected per history.
    """
    first = _first_keys(ev).alias("f")
    occ = ev.alias("o")
    cond = (F.col("f.sid") == F.col("o.sid")) & (F.col("o.k") > F.col("f.fk")) & (F.col("o.item") != F.col("f.item"))
    return first.join(occ, cond).select(F.col("f.sid").alias("sid"), F.col("f.item").alias("u"), F.col("o.item").alias("v"))


def ordered_anchors(ev: DataFrame, per_history: bool = False) -> DataFrame:
    """Distinct items at a non-final position of some ordered history: ``u``.

    An item's first occurrence is non-final when a later key exists in its
    history, or when repeated rows tie on that first key.  With
    ``per_history`` the result is (``sid``, ``u``), one row per history and item.
    """
    at_key = ev.groupBy("sid", "item", "k").agg(F.count(F.lit(1)).alias("c"))
    first = at_key.groupBy("sid", "item").agg(F.min(F.struct("k", "c")).alias("f"))
    last = ev.groupBy("sid").agg(F.max("k").alias("lk"))
    non_final = (F.col("f.k") < F.col("lk")) | (F.col("f.c") >= 2)
    anchored = first.join(last, "sid").where(non_final)
    if per_history:
        return anchored.select("sid", F.col("item").alias("u"))
    return anchored.select(F.col("item").alias("u")).distinct()


# ---------------------------------------------------------------- aggregates


def pair_counts(pairs: DataFrame) -> DataFrame:
    """n(u, v) over all window occurrences: ``u``, ``v``, ``n``."""
    return pairs.groupBy("u", "v").agg(F.count(F.lit(1)).alias("n"))


def anchor_totals(counts: DataFrame) -> DataFrame:
    """total(u), the number of window members after u: ``u``, ``total``.

    This is the denominator of u's shares, not the number of times u occurs.
    """
    return counts.groupBy("u").agg(F.sum("n").cast("bigint").alias("total"))


def relative_freq_pairs(counts: DataFrame) -> DataFrame:
    """Shares n(u, v) / total(u): ``u``, ``v``, ``n``, ``freq`` (unrounded).

    The totals are pre-aggregated per u and joined back on u.  Spark sizes the
    totals at run time: when they are small it broadcasts them and the counts
    never shuffle again; when they are large the join splits a hot u (an item
    in a tenth of all baskets) over several tasks instead of one window.
    """
    totals = anchor_totals(counts)
    return counts.join(totals, "u").select("u", "v", "n", (F.col("n") / F.col("total")).alias("freq"))


def _stripes(
    values: DataFrame, value: str, anchor_items: DataFrame | None, shares: bool = False, keys: Sequence[str] = ("u",)
) -> DataFrame:
    keys = list(keys)
    entries = values.select(*keys, "v", F.col(value).alias("x"))
    if anchor_items is not None:
        markers = anchor_items.select(*keys, F.lit(None).cast("string").alias("v"), F.lit(None).cast(entries.schema["x"].dataType).alias("x"))
        entries = entries.unionByName(markers)
    entry = F.when(F.col("v").isNotNull(), F.struct(F.col("v").alias("key"), F.col("x").alias("value")))
    built = entries.groupBy(*keys).agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("stripe"), F.sum("x").alias("_total")
    )
    if not shares:
        return built.select(*keys, "stripe")
    # Each share is one division of two exact integers, n(u, v) / total(u).
    divided = F.transform_values("stripe", lambda _k, x: x.cast("double") / F.col("_total").cast("double"))
    return built.select(*keys, divided.alias("stripe"))


def stripe_counts(counts: DataFrame, anchor_items: DataFrame, keys: Sequence[str] = ("u",)) -> DataFrame:
    """One count map per anchor item: ``u``, ``stripe`` (v -> n), empty when u only repeats.

    With more ``keys`` (a group column, then ``u``) the stripes are partial
    stripes, one per group and item, ready for :func:`merge_stripes`.
    """
    return _stripes(counts, "n", anchor_items, keys=keys)


def relative_freq_stripes(counts: DataFrame, anchor_items: DataFrame) -> DataFrame:
    """One share map per anchor item: ``u``, ``stripe`` (v -> n(u, v) / total(u)), empty maps kept.

    The shares are the same doubles as :func:`relative_freq_pairs` gives.
    """
    return _stripes(counts, "n", anchor_items, shares=True)


def pairs_to_stripes(counts: DataFrame) -> DataFrame:
    """Fold pair counts into one share map per u with followers: ``u``, ``stripe`` (v -> share)."""
    return _stripes(counts, "n", None, shares=True)


def share_entries(counts: DataFrame, anchor_items: DataFrame | None = None) -> DataFrame:
    """The entries of share maps as rows: ``u``, ``v``, ``freq``; each anchor item adds a row with null ``v``."""
    shares = relative_freq_pairs(counts).select("u", "v", "freq")
    if anchor_items is None:
        return shares
    return shares.unionByName(anchor_items.select("u"), allowMissingColumns=True)


def fold_shares(entries: DataFrame) -> DataFrame:
    """Fold :func:`share_entries` into one share map per u: ``u``, ``stripe``."""
    return _stripes(entries, "freq", None)


def explode_stripes(stripes: DataFrame, keys: Sequence[str] = ("u",)) -> DataFrame:
    """Flatten stripes to ``keys``, ``v``, ``x``; an empty map gives one row with null v."""
    return stripes.select(*keys, F.explode_outer("stripe").alias("v", "x"))


def merge_stripes(partial_stripes: DataFrame) -> DataFrame:
    """Element-wise sum of count stripes sharing ``u``: ``u``, ``stripe``.

    Every u of every partial keeps a row, so empty maps survive the merge.
    """
    flat = explode_stripes(partial_stripes)
    summed = flat.groupBy("u", "v").agg(F.sum("x").cast("bigint").alias("n"))
    entry = F.when(F.col("v").isNotNull(), F.struct(F.col("v").alias("key"), F.col("n").alias("value")))
    return summed.groupBy("u").agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("stripe"))
