"""Pairs and stripes over purchase histories (``purchase_lines``): one history per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally import jobs
from linetally.functions.layouts import pair_share_lines, stripe_lines, with_share_text
from linetally.operators import sequences as seq
from linetally.operators.layout import rank_within_files
from linetally.operators.patterns import frequent_patterns
from linetally.operators.suggestions import next_item_hits, suggest_next
from linetally.plans.common import input_path, stored_partials, visible, visible_spread
from linetally.session import new_run_dir


def _histories(spark: SparkSession, data_dir: str) -> DataFrame:
    # Window pairs grow with the square of a history's length: spread the lines first.
    return seq.item_arrays(visible_spread(spark, data_dir, "purchases"))


def parse_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item position: file_path, byte_offset, pos, item."""
    return seq.parse_sequences(visible(spark, data_dir, "purchases"))


def neighbour_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window occurrence: file_path, byte_offset, u, v."""
    return seq.neighbour_pairs(_histories(spark, data_dir))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """n(u, v) over all histories: u, v, n."""
    return seq.pair_counts(seq.neighbour_pairs(_histories(spark, data_dir), keep=()))


def anchor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """total(u), the denominator of u's shares: u, total."""
    return seq.anchor_totals(pair_counts(spark, data_dir))


def relative_freq_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of following items: u, v, n, freq."""
    return seq.relative_freq_pairs(pair_counts(spark, data_dir))


def stripe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One count map per item at a non-final position: u, stripe (empty maps kept)."""
    h = _histories(spark, data_dir)
    return seq.stripe_counts(seq.pair_counts(seq.neighbour_pairs(h, keep=())), seq.anchors(h))


def _stripes_by_file(lines: DataFrame) -> DataFrame:
    h = seq.item_arrays(lines, keep=("file_path",))
    pairs = seq.neighbour_pairs(h, keep=("file_path",))
    counts = pairs.groupBy("file_path", "u", "v").agg(F.count(F.lit(1)).alias("n"))
    return seq.stripe_counts(counts, seq.anchors(h, keep=("file_path",)), keys=("file_path", "u"))


def merge_stripes(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stripes merged from a stored table of per-file stripes: u, stripe.

    With a ``state_dir``, later calls read only files that have no stripes there.
    """
    stored = stored_partials(
        spark, "stripes_by_file", visible_spread(spark, data_dir, "purchases"), _stripes_by_file,
        "file_path string, u string, stripe map<string, bigint>", state_dir=state_dir,
    )
    return seq.merge_stripes(stored.select("u", "stripe"))


def relative_freq_stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One share map per item at a non-final position: u, stripe (empty maps kept)."""
    h = _histories(spark, data_dir)
    return seq.relative_freq_stripes(seq.pair_counts(seq.neighbour_pairs(h, keep=())), seq.anchors(h))


def pairs_to_stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair shares folded into one map per item with followers: u, stripe."""
    return seq.pairs_to_stripes(pair_counts(spark, data_dir))


def text_pair_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair job's text lines: (u:v) TAB share."""
    return pair_share_lines(relative_freq_pairs(spark, data_dir)).select("line")


def text_stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stripes job's text lines: u TAB { v=share, ... }, empty maps as u TAB ' }'."""
    h = _histories(spark, data_dir)
    counts = seq.pair_counts(seq.neighbour_pairs(h, keep=()))
    return stripe_lines(with_share_text(seq.share_entries(counts, seq.anchors(h)))).select("line")


def clustered_sorted_pairs(
    spark: SparkSession, data_dir: str, num_files: int = 1, output_dir: str | None = None
) -> DataFrame:
    """Pair shares laid out in ``num_files`` files, each u wholly in one, each sorted by (u, v).

    Returns u, v, freq, file_no and pos (place within its file), read back
    from the written files.
    """
    if not isinstance(num_files, int) or num_files < 1:
        raise ValueError(f"num_files must be an integer of at least 1, got {num_files!r}")
    shares = relative_freq_pairs(spark, data_dir).select("u", "v", "freq")
    ranked = rank_within_files(shares, ["u"], ["u", "v"], num_files)
    out = output_dir or new_run_dir(spark, "clustered_sorted_pairs")
    ranked.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("u", "v", "freq", "file_no", "pos")


def relative_freq_pairs_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, num_files: int = 1
) -> DataFrame:
    """Shares written as ``(u:v)<TAB>share`` lines, each u in one file, sorted by (u, v)."""
    lines = visible_spread(spark, data_dir, "purchases")
    return jobs.share_pairs(lines, output_dir, num_files, [input_path(data_dir, "purchases")])


def relative_freq_stripes_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, num_files: int = 1
) -> DataFrame:
    """One share map per item, empty maps kept, written as ``u<TAB>{ v=share, ... }`` lines."""
    lines = visible_spread(spark, data_dir, "purchases")
    return jobs.share_stripes(lines, output_dir, num_files, [input_path(data_dir, "purchases")])


def relative_freq_hybrid_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, num_files: int = 1
) -> DataFrame:
    """Counts gathered as pairs, emitted as one share map per item with followers."""
    lines = visible_spread(spark, data_dir, "purchases")
    return jobs.share_stripes(lines, output_dir, num_files, [input_path(data_dir, "purchases")], empty=False)


def next_item_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Items most likely to come next in each history: file_path, byte_offset, rank, item, share."""
    suggested = suggest_next(_histories(spark, data_dir), pair_counts(spark, data_dir), k)
    ranked = suggested.select("file_path", "byte_offset", F.posexplode("suggested").alias("place", "next"))
    return ranked.select("file_path", "byte_offset", (F.col("place") + 1).alias("rank"), "next.item", "next.share")


def next_item_hit_rate(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How often the suggestions after u hold the next purchase, each history's last item held out: u, tests, hits, hit_rate."""
    h = _histories(spark, data_dir).where(F.size("items") > 1)
    shortened = h.select(F.slice("items", 1, F.size("items") - 1).alias("items"), F.element_at("items", -1).alias("next"))
    return next_item_hits(shortened, seq.pair_counts(seq.neighbour_pairs(shortened, keep=())), k)


def purchase_patterns(spark: SparkSession, data_dir: str, percent: int = 1) -> DataFrame:
    """Sequences of items held by at least ``percent`` % of all histories: pattern, length, histories, confidence."""
    found = frequent_patterns(_histories(spark, data_dir), percent)
    return found.withColumn("pattern", F.array_join("pattern", " "))
