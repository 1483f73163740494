"""Taking delivered files in: a clean table of lines per input folder, and a quarantine for the rest."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.intake import file_contents, judge_files
from linetally.plans.common import materialise
from linetally.session import new_run_dir
from linetally.sources.lines import LINE_SCHEMA, LINE_TABLES, read_line_table, read_table
from linetally.sources.state import UpdateLog, VersionedTable

_FILES = "path string, lines bigint, repeats bigint, undecoded bigint, verdict string, copy_of string, content string"


def clean_lines(spark: SparkSession, state_dir: str, dataset: str) -> DataFrame:
    """The decoded lines of all accepted files of an input folder, each once: file_path, byte_offset, line."""
    return UpdateLog(spark, state_dir, LINE_SCHEMA, [], table=f"clean_{dataset}").all_rows().drop("_seq")


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """The lines of files that were held back, with the verdict at the time: file_path, byte_offset, line, verdict."""
    return UpdateLog(spark, state_dir, f"{LINE_SCHEMA}, verdict string", [], table="quarantine").all_rows().drop("_seq")


def input_intake(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Take each delivered file in once and report on every file: path, lines, repeats, undecoded, verdict, copy_of.

    Lines of accepted files go to the clean tables (:func:`clean_lines`), those of others to the quarantine
    (:func:`quarantined_lines`), all in one commit with the report. With a ``state_dir``, a later call reads only
    files not accepted before, and stores lines only of those whose verdict or content changed.
    """
    root = state_dir or new_run_dir(spark, "input_intake")
    state = VersionedTable(spark, root, _FILES, ["path"])
    taken = state.current().where("verdict = 'accepted'")
    paths = taken.select(F.col("path").alias("file_path"))
    lines = {d: read_line_table(spark, data_dir, d).join(paths, "file_path", "left_anti").select("file_path", "byte_offset", "line") for d in LINE_TABLES}
    listed = read_table(spark, data_dir, "input_files").select("path", "size_bytes", "modified_at").join(taken, "path", "left_anti")
    judged = judge_files(listed, file_contents(reduce(DataFrame.union, lines.values())), taken.select("path", "content"))
    changed = materialise(spark, judged.subtract(state.current()), "files")
    if not changed.isEmpty():
        verdicts = changed.select(F.col("path").alias("file_path"), "verdict")

        def stored(some: DataFrame, accepted: bool) -> DataFrame:
            of = verdicts.where((F.col("verdict") == "accepted") == accepted)
            return some.join(of, "file_path").dropDuplicates(["file_path", "byte_offset"])

        tables = {f"clean_{d}": stored(some.where("line is not null"), True).drop("verdict") for d, some in lines.items()}
        tables["quarantine"] = reduce(DataFrame.union, [stored(some, False) for some in lines.values()])
        state.apply(
            uuid.uuid4().hex, changed, lambda old, new: old.join(new, "path", "left_anti").unionByName(new), verdicts.select("file_path"), tables
        )
    return state.current().drop("content")
