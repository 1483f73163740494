"""Whole jobs: from the lines of a text folder to key-sorted text files.

Each job takes a DataFrame with a column ``line``, as :func:`linetally.sources.text.read_text_lines`
returns it, writes its text layout and returns the result's rows:

    lines = read_text_lines(spark, "/data/corpus")
    count_words(lines, "/data/out/words", num_files=16, inputs=["/data/corpus"])

``output_dir`` defaults to a new folder under ``spark.checkpoint.dir``. It must be new or
written earlier by the same process, and must not hold any of ``inputs``. Rows with the same
key share one of the ``num_files`` files, and each file is sorted by key.
``by_file`` merges partial results of each input file (column ``file_path``); the output is the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linetally.functions import layouts
from linetally.operators import graph, logs, words
from linetally.operators import sequences as seq
from linetally.plans.common import materialise
from linetally.session import new_run_dir
from linetally.sources.text import write_text_lines


def _write(
    lines: DataFrame, name: str, cluster_by: Sequence[str], sort_by: Sequence[str],
    output_dir: str | None, num_files: int, inputs: Sequence[str],
) -> None:
    out = output_dir or new_run_dir(lines.sparkSession, name)
    write_text_lines(lines, out, num_files=num_files, cluster_by=cluster_by, sort_by=sort_by, inputs=inputs, replace=True)


def count_words(
    lines: DataFrame, output_dir: str | None = None, num_files: int = 1, inputs: Sequence[str] = (), by_file: bool = False
) -> DataFrame:
    """Write ``word<TAB>n`` lines; returns word, n."""
    counts = words.merge_counts(words.word_counts_by(lines, ["file_path"])) if by_file else words.word_count(lines)
    result = materialise(lines.sparkSession, counts)
    _write(layouts.word_count_lines(result), "word_counts", ["word"], ["word"], output_dir, num_files, inputs)
    return result


def average_host_bytes(
    lines: DataFrame, output_dir: str | None = None, num_files: int = 1, inputs: Sequence[str] = (),
    by_file: bool = False, rejects_dir: str | None = None,
) -> DataFrame:
    """Write ``host<TAB>mean`` lines; returns host, avg_bytes.

    Rejected lines go to a Parquet table in ``rejects_dir``, with the place of the line
    as far as ``lines`` tells it.
    """
    spark = lines.sparkSession
    place = [c for c in logs.KEEP if c in lines.columns]
    logs.rejected_log_lines(lines, keep=place).write.parquet(rejects_dir or new_run_dir(spark, "host_means_rejects"))
    if by_file:
        states = logs.average_state(logs.parse_access_log(lines, keep=["file_path"]), ["file_path", "host"])
        means = logs.merge_averages(states.select("host", "total", "n")).select("host", "avg_bytes")
    else:
        means = logs.average_by_key(logs.parse_access_log(lines, keep=()))
    result = materialise(spark, means)
    _write(layouts.host_mean_lines(result), "host_means", ["host"], ["host"], output_dir, num_files, inputs)
    return result


def share_pairs(lines: DataFrame, output_dir: str | None = None, num_files: int = 1, inputs: Sequence[str] = ()) -> DataFrame:
    """Write ``(u:v)<TAB>share`` lines, each u in one file; returns u, v, freq."""
    counts = seq.pair_counts(seq.neighbour_pairs(seq.item_arrays(lines, keep=()), keep=()))
    # The text is stored too: shares are formatted where they are computed, in many tasks.
    stored = materialise(lines.sparkSession, layouts.pair_share_lines(seq.relative_freq_pairs(counts)))
    _write(stored, "pair_shares", ["u"], ["u", "v"], output_dir, num_files, inputs)
    return stored.select("u", "v", "freq")


def share_stripes(
    lines: DataFrame, output_dir: str | None = None, num_files: int = 1, inputs: Sequence[str] = (), empty: bool = True
) -> DataFrame:
    """Write ``u<TAB>{ v=share, ... }`` lines; returns u, stripe (v -> share).

    empty: whether items that only follow themselves keep an empty map.
    """
    histories = seq.item_arrays(lines, keep=())
    counts = seq.pair_counts(seq.neighbour_pairs(histories, keep=()))
    shares = seq.share_entries(counts, seq.anchors(histories) if empty else None)
    shares = materialise(lines.sparkSession, layouts.with_share_text(shares))
    _write(layouts.stripe_lines(shares), "stripes", ["u"], ["u"], output_dir, num_files, inputs)
    return seq.fold_shares(shares)


def find_mutual_friends(
    lines: DataFrame, output_dir: str | None = None, num_files: int = 1, inputs: Sequence[str] = ()
) -> DataFrame:
    """Write ``(u, v)<TAB>[ a, b ]`` lines; returns u, v, common."""
    result = materialise(lines.sparkSession, graph.mutual_friends(graph.parse_adjacency(lines.select("line"), keep=())))
    _write(layouts.mutual_friend_lines(result), "mutual_friends", ["u", "v"], ["u", "v"], output_dir, num_files, inputs)
    return result
