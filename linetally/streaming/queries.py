"""Streaming queries over line tables that receive new files.

Word counts and host (sum, count) states are Spark streaming aggregations: the
running totals live in Spark's state store, and each micro-batch emits the keys
it changed (update mode).  A ``foreachBatch`` sink appends those rows to an
:class:`~linetally.sources.state.UpdateLog` under the micro-batch id, which it
commits only after the rows are written; a replayed micro-batch is skipped.
Pairs are too many for the memory of a state store. Each micro-batch appends the
pair counts or mutual friends of its own lines to the update log, which adds or
intersects those of one pair.

The stream's checkpoint (source offsets and state) and the result tables live
under ``state_dir``.  Calling a query again with the same ``state_dir``
processes only the files that arrived since, neither losing nor repeating
rows.  Every call runs with ``availableNow``: it processes what is there and
returns the result table as of the last committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import logs, words
from linetally.operators import sequences as seq
from linetally.session import new_run_dir
from linetally.sources.lines import spread_lines, stream_table
from linetally.sources.state import UpdateLog


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], root: str, mode: str) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _root(spark: SparkSession, name: str, state_dir: str | None) -> str:
    return (state_dir or new_run_dir(spark, name)).rstrip("/")


def _aggregate_into_log(
    spark: SparkSession, counts: DataFrame, root: str, schema: str, keys: list[str]
) -> UpdateLog:
    log = UpdateLog(spark, f"{root}/result", schema, keys)
    _run(counts, lambda df, batch_id: log.append(str(batch_id), df), root, "update")
    return log


def streaming_word_count(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Word counts over streamed corpus lines: word, n."""
    root = _root(spark, "streaming_word_count", state_dir)
    src = stream_table(spark, data_dir, "corpus", max_files_per_trigger)
    log = _aggregate_into_log(spark, words.word_count(src), root, "word string, n bigint", ["word"])
    return log.latest()


def streaming_host_mean_bytes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-host totals, counts and means over streamed log lines: host, total, n, avg_bytes."""
    root = _root(spark, "streaming_host_mean_bytes", state_dir)
    src = stream_table(spark, data_dir, "access", max_files_per_trigger)
    states = logs.average_state(logs.parse_access_log(src, keep=()))
    log = _aggregate_into_log(spark, states, root, "host string, total bigint, n bigint", ["host"])
    return log.latest().withColumn("avg_bytes", F.col("total") / F.col("n"))


def streaming_log_quarantine(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parse streamed log lines into a parsed table and a quarantine table; returns the quarantine.

    Accepted rows (file_path, byte_offset, host, bytes) go to ``<state_dir>/parsed``,
    rejected rows (file_path, byte_offset, line, token) to ``<state_dir>/quarantine``.
    """
    root = _root(spark, "streaming_log_quarantine", state_dir)
    src = stream_table(spark, data_dir, "access", max_files_per_trigger)
    parsed = UpdateLog(spark, f"{root}/parsed", "file_path string, byte_offset bigint, host string, bytes int", [])
    quarantine = UpdateLog(spark, f"{root}/quarantine", "file_path string, byte_offset bigint, line string, token string", [])

    def sink(df: DataFrame, batch_id: int) -> None:
        split = logs.split_log_line(df)
        split.persist()
        parsed.append(str(batch_id), split.where(F.col("bytes").isNotNull()).select("file_path", "byte_offset", "host", "bytes"))
        quarantine.append(
            str(batch_id), split.where(F.col("bytes").isNull()).select("file_path", "byte_offset", "line", "token")
        )
        split.unpersist()

    _run(src, sink, root, "append")
    return quarantine.all_rows().drop("_seq")


def _merge_into_log(
    spark: SparkSession, src: DataFrame, root: str, schema: str,
    result: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    log = UpdateLog(spark, f"{root}/result", schema, ["u", "v"], merge=merge)
    _run(src, lambda df, batch_id: log.append(str(batch_id), result(df)), root, "append")
    return log.latest()


def _streamed_pair_counts(spark: SparkSession, src: DataFrame, root: str, with_anchors: bool) -> DataFrame:
    def counts(lines: DataFrame) -> DataFrame:
        h = seq.item_arrays(spread_lines(lines))
        found = seq.pair_counts(seq.neighbour_pairs(h, keep=()))
        if not with_anchors:
            return found
        return found.unionByName(seq.anchors(h).select("u", F.lit(None).cast("string").alias("v"), F.lit(0).cast("bigint").alias("n")))

    # A folder of its own: a state store's totals, as kept here before, can't be added up.
    return _merge_into_log(
        spark, src, f"{root}/counts", "u string, v string, n bigint", counts, lambda rows: words.merge_counts(rows, ["u", "v"])
    )


def streaming_pair_shares(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Pair counts and shares over streamed purchase histories: u, v, n, freq."""
    root = _root(spark, "streaming_pair_shares", state_dir)
    src = stream_table(spark, data_dir, "purchases", max_files_per_trigger)
    return seq.relative_freq_pairs(_streamed_pair_counts(spark, src, root, False))


def streaming_stripe_counts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Following-item count maps over streamed purchase histories: u, stripe (empty maps kept)."""
    root = _root(spark, "streaming_stripe_counts", state_dir)
    src = stream_table(spark, data_dir, "purchases", max_files_per_trigger)
    table = _streamed_pair_counts(spark, src, root, True)
    counts = table.where(F.col("v").isNotNull())
    anchor_items = table.where(F.col("v").isNull()).select("u")
    return seq.stripe_counts(counts, anchor_items)
