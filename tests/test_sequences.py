import random
import re
from collections import Counter

from pyspark.sql import functions as F

from linetally.operators import sequences as seq
from tests.conftest import lines_df

# Two purchase histories used throughout (note the double space in the second).
SAMPLE = [
    "B11 C31 D76 A12 B11 C31 D76 C31 A10 B12 D76 C31",
    "D76 D76 B12 B11 C31 D76 B12  C31 B11 A12 C31 B12",
]


def literal_pairs(items):
    """The window by its definition: j > i until x[i] occurs again."""
    out = []
    for i, u in enumerate(items):
        for j in range(i + 1, len(items)):
            if items[j] == u:
                break
            out.append((u, items[j]))
    return out


def split_fields(line):
    t = line.rstrip(" ")
    return [] if t == "" else re.split(" +", t)


def counts(spark, rows):
    h = seq.item_arrays(lines_df(spark, rows))
    return {(r.u, r.v): r.n for r in seq.pair_counts(seq.neighbour_pairs(h, keep=())).collect()}


def test_sample_pair_counts(spark):
    got = counts(spark, SAMPLE)
    assert len(got) == 27 and sum(got.values()) == 67
    assert got[("B11", "C31")] == 7 and got[("D76", "C31")] == 6 and got[("A10", "B12")] == 1
    freq = {(r.u, r.v): r.freq for r in seq.relative_freq_pairs(
        seq.pair_counts(seq.neighbour_pairs(seq.item_arrays(lines_df(spark, SAMPLE)), keep=()))).collect()}
    assert freq[("A12", "C31")] == 0.4


def test_window_edge_cases(spark):
    assert counts(spark, ["A B B C"]) == {("A", "B"): 2, ("A", "C"): 1, ("B", "C"): 1}
    assert counts(spark, ["A B A C"]) == {("A", "B"): 1, ("A", "C"): 1, ("B", "A"): 1, ("B", "C"): 1}
    assert counts(spark, ["Z", "", "X X"]) == {}
    assert counts(spark, [" A B"]) == {("", "A"): 1, ("", "B"): 1, ("A", "B"): 1}


def test_odd_items_are_ordinary(spark):
    freq = {(r.u, r.v): r.freq for r in seq.relative_freq_pairs(
        seq.pair_counts(seq.neighbour_pairs(seq.item_arrays(lines_df(spark, ["A * B", "A #"])), keep=()))).collect()}
    assert freq == {("A", "*"): 1 / 3, ("A", "B"): 1 / 3, ("A", "#"): 1 / 3, ("*", "B"): 1.0}


def test_random_histories_match_literal_definition(spark):
    rng = random.Random(5)
    rows = [" ".join(rng.choice("ABCDEFG") for _ in range(rng.randint(0, 25))) for _ in range(300)]
    expected = Counter(p for r in rows for p in literal_pairs(split_fields(r)))
    assert counts(spark, rows) == dict(expected)


def test_long_form_equals_array_form(spark):
    rng = random.Random(9)
    events = []
    for sid in range(40):
        for pos in range(rng.randint(0, 30)):
            events.append((sid, pos, rng.choice("ABCDE")))
    # Repeated rows tie on the sort key and hold the same item.
    events += [events[3], events[10]]
    ev_df = spark.createDataFrame(events, "sid long, pos long, item string")
    ev = seq.ordered_events(ev_df, "sid", ["pos"], "item")
    long_counts = {(r.u, r.v): r.n for r in seq.pair_counts(seq.ordered_neighbour_pairs(ev)).collect()}
    by_sid = {}
    for sid, pos, item in sorted(events):
        by_sid.setdefault(sid, []).append(item)
    expected = Counter(p for items in by_sid.values() for p in literal_pairs(items))
    assert long_counts == dict(expected)
    anchors = {r.u for r in seq.ordered_anchors(ev).collect()}
    assert anchors == {x for items in by_sid.values() for x in items[:-1]}


def test_stripes_laws(spark):
    rows = SAMPLE + ["X X", "Y", "Q R"]
    h = seq.item_arrays(lines_df(spark, rows))
    c = seq.pair_counts(seq.neighbour_pairs(h, keep=()))
    stripes = {r.u: r.stripe for r in seq.stripe_counts(c, seq.anchors(h)).collect()}
    assert stripes["X"] == {} and "Y" not in stripes and stripes["Q"] == {"R": 1}
    assert stripes["A12"] == {"A10": 1, "B11": 1, "B12": 2, "C31": 4, "D76": 2}
    freq = seq.relative_freq_pairs(c)
    rel = {r.u: r.stripe for r in seq.relative_freq_stripes(c, seq.anchors(h)).collect()}
    hybrid = {r.u: r.stripe for r in seq.pairs_to_stripes(c).collect()}
    assert hybrid == {u: s for u, s in rel.items() if s}
    for s in hybrid.values():
        assert abs(sum(s.values()) - 1.0) < 1e-12
    exploded = {(u, v): x for u, s in hybrid.items() for v, x in s.items()}
    assert exploded == {(r.u, r.v): r.freq for r in freq.collect()}


def test_merge_stripes_equals_one_pass(spark):
    rows = SAMPLE + ["X X", "Q R"]
    df = lines_df(spark, rows[:2], "p/a.txt").unionByName(lines_df(spark, rows[2:], "p/b.txt"))
    parts = []
    for path in ["p/a.txt", "p/b.txt"]:
        h = seq.item_arrays(df.where(F.col("file_path") == path))
        parts.append(seq.stripe_counts(seq.pair_counts(seq.neighbour_pairs(h, keep=())), seq.anchors(h)))
    merged = {r.u: r.stripe for r in seq.merge_stripes(parts[0].unionByName(parts[1])).collect()}
    h = seq.item_arrays(df)
    whole = {r.u: r.stripe for r in seq.stripe_counts(seq.pair_counts(seq.neighbour_pairs(h, keep=())), seq.anchors(h)).collect()}
    assert merged == whole
