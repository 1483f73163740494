"""Batch-by-batch and streaming queries: resume, rerun and restart semantics."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linetally.operators import logs, words
from linetally.operators import sequences as seq
from linetally.plans import access, corpus, incremental, purchases
from linetally.sources.state import UpdateLog, VersionedTable, _CommitLog
from linetally.streaming import queries as streaming

LINE_SCHEMA = "file_path string, byte_offset bigint, line string"

# Made-up input folders: three files per dataset, written on three days, plus a hidden file.
FILES = {
    "corpus": ["the cat the", "The dog,\tthe  end", "", "cat\u000bdog cat"],
    "access": ["h1 - - x 200 10", "h1 - - x 304 -", " h2 5", "h2 +7", "h1 1.5", "   ", "h3 007"],
    "purchases": ["A B B C", "A B A C", "X X", " A B", "B11 C31 B11 D76"],
    "friends": ["A B C D", "B A C", "C A B D", "A B", "D A", "E"],
}
TABLES = {"corpus": "corpus_lines", "access": "access_log_lines", "purchases": "purchase_lines", "friends": "friend_lines"}


def write_inputs(spark, root, split_into=3, hidden=True):
    """Write each dataset as a folder table of ``split_into`` files on successive days."""
    listing = []
    for dataset, lines in FILES.items():
        table_dir = os.path.join(root, f"{TABLES[dataset]}.parquet")
        for i in range(split_into):
            path = f"{dataset}/file-{i}.txt"
            chunk = lines[i::split_into]
            rows, off = [], 0
            for line in chunk:
                rows.append((path, off, line))
                off += len(line.encode()) + 1
            spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(table_dir)
            listing.append((path, dataset, off, dt.datetime(2026, 3, 1 + i, 12, 0, 0), "test"))
        if hidden:
            spark.createDataFrame([(f"{dataset}/.swap", 0, "hidden hidden")], LINE_SCHEMA).coalesce(1).write.mode(
                "append"
            ).parquet(table_dir)
            listing.append((f"{dataset}/.swap", dataset, 14, dt.datetime(2026, 3, 1), "editor"))
    spark.createDataFrame(
        listing, "path string, dataset string, size_bytes bigint, modified_at timestamp, written_by string"
    ).write.mode("overwrite").parquet(os.path.join(root, "input_files.parquet"))


def all_lines(spark, root, dataset):
    df = spark.read.parquet(os.path.join(root, f"{TABLES[dataset]}.parquet"))
    return df.where(~F.substring_index("file_path", "/", -1).startswith("."))


def as_dict(df, keys, values):
    return {tuple(r[k] for k in keys): tuple(r[v] for v in values) for r in df.collect()}


@pytest.fixture()
def inputs(spark, tmp_dir):
    root = os.path.join(tmp_dir, "data")
    write_inputs(spark, root)
    return root


def add_counts(current, new):
    return words.merge_counts(current.unionByName(new), ["k"])


def test_versioned_table_skips_committed_and_ignores_failed(spark, tmp_dir):
    t = VersionedTable(spark, os.path.join(tmp_dir, "t"), "k string, n bigint", ["k"])
    part = spark.createDataFrame([("a", 1)], "k string, n bigint")
    files = spark.createDataFrame([("f",)], "file_path string")
    assert t.apply("d1", part, add_counts, files)
    assert not t.apply("d1", part, add_counts, files)

    def broken(current, new):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        t.apply("d2", part, broken, files)
    assert t.committed_batches() == ["d1"]
    assert t.apply("d2", part, add_counts, files)
    assert as_dict(t.current(), ["k"], ["n"]) == {("a",): (2,)}


def test_a_batch_rewrites_only_the_parts_it_touches(spark, tmp_dir):
    t = VersionedTable(spark, os.path.join(tmp_dir, "t"), "k string, n bigint", ["k"], parts=4)
    files = spark.createDataFrame([("f",)], "file_path string")
    t.apply("many", spark.createDataFrame([(str(i), 1) for i in range(50)], "k string, n bigint"), add_counts, files)
    before = {f.path for f in t.log.folders("versions")}
    t.apply("none", spark.createDataFrame([], "k string, n bigint"), add_counts, files)
    assert {f.path for f in t.log.folders("versions")} == before and len(before) == 4
    t.apply("one", spark.createDataFrame([("7", 5)], "k string, n bigint"), add_counts, files)
    assert len({f.path for f in t.log.folders("versions")} - before) == 1
    assert as_dict(t.current(), ["k"], ["n"]) == {(str(i),): (6 if i == 7 else 1,) for i in range(50)}
    assert t.committed_batches() == ["many", "none", "one"]


@pytest.mark.parametrize("keys", [["k"], []])
def test_updates_are_merged_as_they_grow_old(spark, tmp_dir, keys):
    log = UpdateLog(spark, os.path.join(tmp_dir, "u"), "k string, n bigint", keys)
    for i in range(20):
        log.append(str(i), spark.createDataFrame([("all", i), (str(i), i)], "k string, n bigint").coalesce(1))
    assert [f.seq - f.since + 1 for f in log.log.folders("updates")] == [8, 8, 1, 1, 1, 1]
    assert len(log.committed_batches()) == 20
    if keys:
        assert as_dict(log.latest(), ["k"], ["n"]) == {("all",): (19,), **{(str(i),): (i,) for i in range(20)}}
    else:
        assert sorted(r.n for r in log.all_rows().collect()) == sorted([*range(20)] * 2)


def test_update_log_latest_wins(spark, tmp_dir):
    log = UpdateLog(spark, os.path.join(tmp_dir, "u"), "k string, n bigint", ["k"])
    log.append("0", spark.createDataFrame([("a", 1), ("b", 1)], "k string, n bigint"))
    log.append("1", spark.createDataFrame([("a", 3)], "k string, n bigint"))
    assert not log.append("1", spark.createDataFrame([("a", 99)], "k string, n bigint"))
    assert as_dict(log.latest(), ["k"], ["n"]) == {("a",): (3,), ("b",): (1,)}


def test_updates_of_a_key_are_added_up(spark, tmp_dir):
    log = UpdateLog(spark, os.path.join(tmp_dir, "u"), "k string, n bigint", ["k"], merge=lambda rows: words.merge_counts(rows, ["k"]))
    for i in range(10):
        log.append(str(i), spark.createDataFrame([("all", 1), (str(i), i)], "k string, n bigint").coalesce(1))
        assert as_dict(log.latest(), ["k"], ["n"])["all",] == (i + 1,)
    assert as_dict(log.latest(), ["k"], ["n"]) == {("all",): (10,), **{(str(i),): (i,) for i in range(10)}}


def test_streamed_pairs_need_no_state_store(spark, inputs, tmp_dir):
    for name in ("pair_shares", "stripe_counts"):
        getattr(streaming, f"streaming_{name}")(spark, inputs, os.path.join(tmp_dir, name))
        assert not [path for path, folders, _ in os.walk(os.path.join(tmp_dir, name)) if "state" in folders]


def test_incremental_word_count_resumes(spark, inputs, tmp_dir):
    state = os.path.join(tmp_dir, "wc")
    partial = incremental.incremental_word_count_upsert(spark, inputs, state_dir=state, stop_after=1)
    assert partial.count() > 0
    final = incremental.incremental_word_count_upsert(spark, inputs, state_dir=state)
    expected = words.word_count(all_lines(spark, inputs, "corpus"))
    assert as_dict(final, ["word"], ["n"]) == as_dict(expected, ["word"], ["n"])
    assert len(VersionedTable(spark, state, "word string, n bigint", ["word"]).committed_batches()) == 3
    again = incremental.incremental_word_count_upsert(spark, inputs, state_dir=state)
    assert as_dict(again, ["word"], ["n"]) == as_dict(expected, ["word"], ["n"])
    assert len(VersionedTable(spark, state, "word string, n bigint", ["word"]).committed_batches()) == 3


def test_incremental_host_state_and_quarantine(spark, inputs, tmp_dir):
    state = os.path.join(tmp_dir, "hs")
    incremental.incremental_host_state_upsert(spark, inputs, state_dir=state, stop_after=2)
    final = incremental.incremental_host_state_upsert(spark, inputs, state_dir=state)
    parsed = logs.parse_access_log(all_lines(spark, inputs, "access"))
    expected = logs.merge_averages(logs.average_state(parsed))
    assert as_dict(final, ["host"], ["total", "n", "avg_bytes"]) == as_dict(expected, ["host"], ["total", "n", "avg_bytes"])
    rejected = incremental.rejected_lines_log(spark, state).all_rows()
    assert rejected.count() == logs.rejected_log_lines(all_lines(spark, inputs, "access")).count()


def test_late_file_of_a_committed_day_is_merged(spark, tmp_dir):
    day = dt.datetime(2026, 3, 1, 12)
    lines = [("corpus/a", 0, "x x"), ("corpus/b", 0, "x y")]
    state = os.path.join(tmp_dir, "state")
    for n in (1, 2):
        folder = os.path.join(tmp_dir, f"data{n}")
        files = [(path, "corpus", 1, day) for path, _, _ in lines[:n]]
        spark.createDataFrame(files, "path string, dataset string, size_bytes bigint, modified_at timestamp").write.parquet(f"{folder}/input_files.parquet")
        spark.createDataFrame(lines[:n], "file_path string, byte_offset bigint, line string").write.parquet(f"{folder}/corpus_lines.parquet")
        found = incremental.incremental_word_count_upsert(spark, folder, state_dir=state)
    assert as_dict(found, ["word"], ["n"]) == {("x",): (3,), ("y",): (1,)}


def test_stored_partials_are_reused(spark, inputs, tmp_dir):
    merges = {corpus.merge_word_counts: "word", access.merge_host_means: "host", purchases.merge_stripes: "u"}
    for merge in merges:
        merge(spark, inputs, state_dir=f"{tmp_dir}/{merge.__name__}").collect()
    # What is stored already must not be read again: its lines are gone from the second folder.
    later = os.path.join(tmp_dir, "later")
    for dataset, table in TABLES.items():
        rows = [(f"{dataset}/file-0.txt", 0, "never read 9"), (f"{dataset}/late.txt", 0, "h1 new 5")]
        spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{later}/{table}.parquet")
    files = [("corpus/late.txt", "corpus", 1, dt.datetime(2026, 3, 1))]
    spark.createDataFrame(files, "path string, dataset string, size_bytes bigint, modified_at timestamp").write.parquet(f"{later}/input_files.parquet")
    both = os.path.join(tmp_dir, "both")
    for dataset, table in TABLES.items():
        late = spark.read.parquet(f"{later}/{table}.parquet").where("file_path like '%late.txt'")
        all_lines(spark, inputs, dataset).unionByName(late).write.parquet(f"{both}/{table}.parquet")
    spark.read.parquet(f"{inputs}/input_files.parquet").write.parquet(f"{both}/input_files.parquet")
    for merge, key in merges.items():
        got = merge(spark, later, state_dir=f"{tmp_dir}/{merge.__name__}")
        values = [c for c in got.columns if c != key]
        assert as_dict(got, [key], values) == as_dict(merge(spark, both), [key], values)


def test_a_stop_before_the_commit_and_a_late_file_quarantine_lines_once(spark, inputs, tmp_dir, monkeypatch):
    state = os.path.join(tmp_dir, "stopped")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        # All data of the first batch is written by then.
        patched.setattr(_CommitLog, "commit", stop)
        with pytest.raises(InterruptedError):
            incremental.incremental_host_state_upsert(spark, inputs, state_dir=state)
    late = spark.createDataFrame([("access/late.txt", 0, "h1 late x"), ("access/late.txt", 10, "h1 5")], LINE_SCHEMA)
    late.coalesce(1).write.mode("append").parquet(os.path.join(inputs, "access_log_lines.parquet"))
    listing = "path string, dataset string, size_bytes bigint, modified_at timestamp, written_by string"
    spark.createDataFrame([("access/late.txt", "access", 15, dt.datetime(2026, 3, 1, 13), "test")], listing).write.mode("append").parquet(
        os.path.join(inputs, "input_files.parquet")
    )
    final = incremental.incremental_host_state_upsert(spark, inputs, state_dir=state)
    lines = all_lines(spark, inputs, "access")
    rejected = incremental.rejected_lines_log(spark, state).all_rows().drop("_seq")
    assert sorted(rejected.collect()) == sorted(logs.rejected_log_lines(lines).collect())
    expected = logs.average_state(logs.parse_access_log(lines))
    assert as_dict(final, ["host"], ["total", "n"]) == as_dict(expected, ["host"], ["total", "n"])
