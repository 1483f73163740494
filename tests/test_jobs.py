"""Whole jobs from text files to text files, on samples worked out by hand."""

import glob
import os

import pytest

from linetally import jobs

WORDS = ["one six three", "two three five", "two six four six five", "three six four", "four five five six", "four five six"]
# A made-up access log.
LOG = [
    '10.0.0.1 - - [01/Jan/2024:00:00:01 +0000] "GET /a HTTP/1.1" 200 100',
    '10.0.0.1 - - [01/Jan/2024:00:00:02 +0000] "GET /b HTTP/1.1" 200 251',
    '10.0.0.1 - - [01/Jan/2024:00:00:03 +0000] "GET /b HTTP/1.1" 304 -',
    '10.0.0.2 - - [01/Jan/2024:00:00:04 +0000] "GET /a HTTP/1.1" 200 0',
]
HISTORIES = ["A B B C", "A B  D", "A B D", "X X"]
FRIENDS = ["A B C D", "B A C D E", "C A B D E", "D A B C E", "E B C D"]

WORD_LINES = ["five\t5", "four\t4", "one\t1", "six\t6", "three\t3", "two\t2"]
HOST_LINES = ["10.0.0.1\t175.5", "10.0.0.2\t0.0"]
STRIPE_LINES = ["A\t{ B=0.5714285714285714, C=0.14285714285714285, D=0.2857142857142857 }", "B\t{ C=0.3333333333333333, D=0.6666666666666666 }"]
FRIEND_LINES = [
    "(A, B)\t[ C, D ]", "(A, C)\t[ B, D ]", "(A, D)\t[ B, C ]", "(B, C)\t[ A, D, E ]", "(B, D)\t[ A, C, E ]",
    "(B, E)\t[ C, D ]", "(C, D)\t[ A, B, E ]", "(C, E)\t[ B, D ]", "(D, E)\t[ B, C ]",
]
SHARE_LINES = [
    "(A:B)\t0.5714285714285714", "(A:C)\t0.14285714285714285", "(A:D)\t0.2857142857142857",
    "(B:C)\t0.3333333333333333", "(B:D)\t0.6666666666666666",
]

JOBS = {
    "words": (jobs.count_words, {}, WORDS, WORD_LINES),
    "words by file": (jobs.count_words, {"by_file": True}, WORDS, WORD_LINES),
    "hosts": (jobs.average_host_bytes, {}, LOG, HOST_LINES),
    "hosts by file": (jobs.average_host_bytes, {"by_file": True}, LOG, HOST_LINES),
    "pairs": (jobs.share_pairs, {}, HISTORIES, SHARE_LINES),
    "stripes": (jobs.share_stripes, {}, HISTORIES, [*STRIPE_LINES, "X\t }"]),
    "stripes without empty maps": (jobs.share_stripes, {"empty": False}, HISTORIES, STRIPE_LINES),
    "friends": (jobs.find_mutual_friends, {}, FRIENDS, FRIEND_LINES),
}


def written(folder):
    """The lines of each file of a job's output, in order."""
    found = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as file:
            found.append(file.read().splitlines())
    return found


def test_rejected_lines_are_reported(spark, tmp_dir):
    lines = spark.createDataFrame([(x,) for x in LOG], "line string")
    jobs.average_host_bytes(lines, rejects_dir=f"{tmp_dir}/rejects")
    assert [(r.line, r.token) for r in spark.read.parquet(f"{tmp_dir}/rejects").collect()] == [(LOG[2], "-")]
