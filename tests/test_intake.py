from datetime import datetime

import pytest

from linetally.operators.intake import file_contents
from linetally.plans.intake import clean_lines, input_intake, quarantined_lines
from linetally.sources.lines import LINE_SCHEMA, LINE_TABLES

DAY = datetime(2026, 3, 1)


def rows_of(path, lines):
    found, offset = [], 0
    for line in lines:
        found.append((path, offset, line))
        offset += len(("??" if line is None else line).encode()) + 1
    return found, offset


def deliver(spark, folder, files, missing=()):
    """Write line tables and the list of files, as they would lie in a data folder."""
    rows, listed = [], []
    for path, (lines, modified) in files.items():
        own, size = rows_of(path, lines)
        rows += own
        if modified:
            listed.append((path, size, modified))
    rows = [r for r in rows if r[:2] not in missing]
    for dataset, table in LINE_TABLES.items():
        own = [r for r in rows if r[0].startswith(f"{dataset}/")]
        spark.createDataFrame(own + own[:1], LINE_SCHEMA).write.parquet(f"{folder}/{table}.parquet")
    spark.createDataFrame(listed, "path string, size_bytes bigint, modified_at timestamp").write.parquet(f"{folder}/input_files.parquet")
    return folder


def test_each_file_is_taken_in_once(spark, tmp_dir):
    text = ["one", None, "twö", ""]
    files = {
        "corpus/a": (text, DAY.replace(hour=5)),
        "corpus/b": (text, DAY.replace(hour=4)),
        "corpus/c": ([*text, "more"], DAY),
        "corpus/_d": (text, DAY),
        "corpus/e": (["gap", "here", "it is"], DAY),
        "corpus/empty": ([], DAY),
        "friends/f": (["1 2"], None),
    }
    state = f"{tmp_dir}/state"
    first = deliver(spark, f"{tmp_dir}/first", files, missing={("corpus/e", 4)})
    found = {r.path: tuple(r)[1:] for r in input_intake(spark, first, state).collect()}
    assert found == {
        "corpus/a": (4, 1, 1, "copy", "corpus/b"),
        "corpus/b": (4, 0, 1, "accepted", None),
        "corpus/c": (5, 0, 1, "accepted", None),
        "corpus/_d": (4, 0, 1, "hidden", None),
        "corpus/e": (2, 0, 0, "incomplete", None),
        "corpus/empty": (0, 0, 0, "accepted", None),
        "friends/f": (1, 1, 0, "unlisted", None),
    }
    clean = sorted((r.file_path, r.line) for r in clean_lines(spark, state, "corpus").collect())
    assert clean == sorted((p, line) for p in ("corpus/b", "corpus/c") for line in files[p][0] if line is not None)
    held = quarantined_lines(spark, state).groupBy("file_path", "verdict").count().collect()
    assert sorted(map(tuple, held)) == [
        ("corpus/_d", "hidden", 4), ("corpus/a", "copy", 4), ("corpus/e", "incomplete", 2), ("friends/f", "unlisted", 1),
    ]

    # The same files again change nothing.
    assert {r.path: tuple(r)[1:] for r in input_intake(spark, first, state).collect()} == found
    assert clean_lines(spark, state, "corpus").count() == len(clean) and quarantined_lines(spark, state).count() == 11

    # The rest of a file arrives, and an older copy of a file that was taken in before.
    files["corpus/0"] = (text, DAY)
    second = deliver(spark, f"{tmp_dir}/second", files)
    found |= {"corpus/0": (4, 0, 1, "copy", "corpus/b"), "corpus/e": (3, 0, 0, "accepted", None)}
    assert {r.path: tuple(r)[1:] for r in input_intake(spark, second, state).collect()} == found
    assert clean_lines(spark, state, "corpus").count() == len(clean) + 3


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
def test_lines_in_blocks_add_up_to_their_file(spark, block):
    whole, size = rows_of("x/whole", ["a", "bb", None, "cccc cccc", "", "d"])
    gap = [("x/gap", *r[1:]) for r in whole if r[1] != 2]
    overlap = [("x/overlap", *r[1:]) for r in whole] + [("x/overlap", 9, "c")]
    found = file_contents(spark.createDataFrame(whole + whole[2:4] + gap + overlap, LINE_SCHEMA), block).collect()
    assert {r.path: (r.lines, r.repeats, r.undecoded, r.start, r.last.stop, r.breaks > 0) for r in found} == {
        "x/whole": (6, 2, 1, 0, size, False), "x/gap": (5, 0, 1, 0, size, True), "x/overlap": (7, 0, 1, 0, size, True),
    }
