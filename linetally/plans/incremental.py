"""Tables kept current batch by batch: each day's new files are merged into stored state.

A batch is the set of visible files written on one UTC day (``modified_at`` in
``input_files``).  Batches are applied oldest first to a
:class:`~linetally.sources.state.VersionedTable`: every batch rewrites the parts of the
state table that it touches and then commits them in the table's log.  Pair counts and mutual friends, which
touch every part each day, go to an :class:`~linetally.sources.state.UpdateLog` that adds them up or intersects them.  A rerun
skips committed files, files that land late on a committed day are merged as a new batch, and a run stopped after any number of batches resumes
after the last committed one when called again with the same ``state_dir``.

Merges are exact: counts and (sum, count) states add, and mutual-friend lists
intersect, so the final table equals the one computed over all files at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import is_visible_file
from linetally.operators import graph, logs, words
from linetally.operators import sequences as seq
from linetally.plans.common import materialise, utc_day, visible
from linetally.session import new_run_dir
from linetally.sources.lines import LINE_SCHEMA, read_table, spread_lines
from linetally.sources.state import UpdateLog, VersionedTable


def _new_files(spark: SparkSession, data_dir: str, dataset: str, table: VersionedTable | UpdateLog) -> DataFrame:
    """Visible files of ``dataset`` in no committed batch: file_path, day, batch.

    The batch is named after its day and its files, so files that land late on a
    committed day make a batch of their own.
    """
    files = read_table(spark, data_dir, "input_files").where((F.col("dataset") == dataset) & is_visible_file("path"))
    files = files.select(F.col("path").alias("file_path"), utc_day("modified_at").alias("day"))
    new = files.join(table.committed_files(), "file_path", "left_anti")
    # The sum of the files' hashes doesn't depend on their order.
    names = new.groupBy("day").agg(F.sum(F.xxhash64("file_path").cast("decimal(38,0)")).alias("files"))
    return new.join(names, "day").select("file_path", "day", F.concat_ws("/", "day", F.col("files").cast("string")).alias("batch"))


def _run_batches(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    table: VersionedTable | UpdateLog,
    apply: Callable[[str, DataFrame, DataFrame], bool],
    stop_after: int | None,
) -> None:
    """apply: stores what the lines of a batch give; takes its name, its lines and its files."""
    new = materialise(spark, _new_files(spark, data_dir, dataset, table), "new-files")
    batches = [r.batch for r in new.select("day", "batch").distinct().orderBy("day").collect()][:stop_after]  # a row a day
    # The line table is read once: each batch finds its own lines in a folder of their own.
    folder = new_run_dir(spark, "new-lines")
    lines = visible(spark, data_dir, dataset).join(new.where(F.col("batch").isin(batches)).drop("day"), "file_path")
    lines.write.partitionBy("batch").parquet(folder)
    stored = spark.read.schema(f"{LINE_SCHEMA}, batch string").parquet(folder)
    for batch in batches:
        own = stored.where(F.col("batch") == batch).drop("batch")
        files = new.where(F.col("batch") == batch).select("file_path")
        apply(batch, own, files)


def incremental_word_count_upsert(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Corpus word totals upserted day by day: word, n."""
    root = state_dir or new_run_dir(spark, "incremental_word_count")
    table = VersionedTable(spark, root, "word string, n bigint", ["word"])
    _run_batches(
        spark, data_dir, "corpus", table,
        lambda batch, lines, files: table.apply(
            batch, words.word_count(lines), lambda cur, part: words.merge_counts(cur.unionByName(part)), files
        ),
        stop_after,
    )
    return table.current()


def rejected_lines_log(spark: SparkSession, state_dir: str) -> UpdateLog:
    """The quarantine beside a host state table: ``all_rows()`` gives the rejected lines."""
    schema = "file_path string, byte_offset bigint, line string, token string"
    return UpdateLog(spark, state_dir, schema, [], table="quarantine")


def incremental_host_state_upsert(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Per-host (sum, count) of response sizes upserted day by day: host, total, n, avg_bytes.

    Each batch's rejected lines go to :func:`rejected_lines_log`, in the same commit as its sums.
    """
    root = state_dir or new_run_dir(spark, "incremental_host_state")
    table = VersionedTable(spark, root, "host string, total bigint, n bigint", ["host"])
    _run_batches(
        spark, data_dir, "access", table,
        lambda batch, lines, files: table.apply(
            batch, logs.average_state(logs.parse_access_log(lines)),
            lambda cur, part: logs.merge_averages(cur.unionByName(part)).select("host", "total", "n"),
            files, {"quarantine": logs.rejected_log_lines(lines)},
        ),
        stop_after,
    )
    return table.current().withColumn("avg_bytes", F.col("total") / F.col("n"))


def incremental_pair_counts_upsert(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Purchase pair counts upserted day by day, with shares: u, v, n, freq."""
    root = state_dir or new_run_dir(spark, "incremental_pair_counts")
    # A folder of its own: the tables kept in the root before are of another kind.
    table = UpdateLog(
        spark, f"{root.rstrip('/')}/counts", "u string, v string, n bigint", ["u", "v"],
        merge=lambda rows: words.merge_counts(rows, ["u", "v"]),
    )
    _run_batches(
        spark, data_dir, "purchases", table,
        lambda batch, lines, files: table.append(
            batch, seq.pair_counts(seq.neighbour_pairs(seq.item_arrays(spread_lines(lines)), keep=())), files
        ),
        stop_after,
    )
    return seq.relative_freq_pairs(table.latest())


def incremental_mutual_friends_merge(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Mutual friends merged day by day by intersecting stored and new lists: u, v, common."""
    root = state_dir or new_run_dir(spark, "incremental_mutual_friends")
    # A folder of its own: the tables kept in the root before are of another kind.
    table = UpdateLog(
        spark, f"{root.rstrip('/')}/common", "u string, v string, common array<string>", ["u", "v"], merge=graph.intersect_lists
    )
    _run_batches(
        spark, data_dir, "friends", table,
        lambda batch, lines, files: table.append(batch, graph.mutual_friends(graph.parse_adjacency(lines)), files),
        stop_after,
    )
    return table.latest()
