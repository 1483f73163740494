from linetally.operators import logs
from tests.conftest import lines_df

# An invented access log in the common format; the last line uses the combined format.
SAMPLE = [
    '10.0.0.1 - - [01/Jan/2024:00:00:01 +0000] "GET /a HTTP/1.1" 200 100',
    '10.0.0.1 - - [01/Jan/2024:00:00:02 +0000] "GET /b HTTP/1.1" 200 251',
    '10.0.0.1 - - [01/Jan/2024:00:00:03 +0000] "GET /b HTTP/1.1" 304 -',
    '10.0.0.2 - - [01/Jan/2024:00:00:04 +0000] "GET /a HTTP/1.1" 200 0',
    '10.0.0.3 - - [01/Jan/2024:00:00:05 +0000] "GET /a HTTP/1.1" 304 -',
    '10.0.0.4 - - [01/Jan/2024:00:00:06 +0000] "GET /a HTTP/1.1" 200 7 "-" "curl/8.0"',
]


def means(spark, rows):
    return {r.host: r.avg_bytes for r in logs.average_by_key(logs.parse_access_log(lines_df(spark, rows))).collect()}


def test_sample_means(spark):
    assert means(spark, SAMPLE) == {"10.0.0.1": 175.5, "10.0.0.2": 0.0}


def test_rejected_with_token(spark):
    rej = logs.rejected_log_lines(lines_df(spark, SAMPLE)).collect()
    assert sorted(r.token for r in rej) == ['"curl/8.0"', "-", "-"]


def test_edge_cases(spark):
    assert means(spark, ["42"]) == {"42": 42.0}
    assert means(spark, ["h +5", "h -7  "]) == {"h": -1.0}
    assert means(spark, [" h 9"]) == {"": 9.0}
    assert means(spark, ["h 1.5", "h 2147483648", "", "h ١٢", "   ", "h 12\t"]) == {}
    assert means(spark, ["big 2147483647", "big 2147483647"]) == {"big": 2147483647.0}


def test_accepted_and_rejected_partition_the_input(spark):
    rows = SAMPLE + ["", "   ", "x 1", "y 1.5"]
    df = lines_df(spark, rows)
    acc = logs.parse_access_log(df).count()
    rej = logs.rejected_log_lines(df)
    assert acc + rej.count() == len(rows)
    assert {r.token for r in rej.collect() if r.line.strip() == ""} == {""}


def test_merged_states_equal_one_pass(spark):
    df = lines_df(spark, SAMPLE[:3], "a/x.log").unionByName(lines_df(spark, SAMPLE[3:], "a/y.log"))
    parsed = logs.parse_access_log(df)
    merged = logs.merge_averages(logs.average_state(parsed, ["file_path", "host"]).select("host", "total", "n"))
    got = {r.host: (r.total, r.n, r.avg_bytes) for r in merged.collect()}
    assert got == {"10.0.0.1": (351, 2, 175.5), "10.0.0.2": (0, 1, 0.0)}


def test_request_day_applies_the_zone(spark):
    lines = ["x [30/Mar/2026:22:00:00 -0500] 1", "x [30/Mar/2026:22:00:00 +0000] [01/Jan/2020:00:00:00 +0000]", "x [99/Mar/2026:22:00:00 +0000]", "x"]
    days = lines_df(spark, lines).orderBy("byte_offset").select(logs.request_day("line")).collect()
    assert [str(d[0]) for d in days] == ["2026-03-31", "2026-03-30", "None", "None"]
