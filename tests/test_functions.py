"""Column functions on hand-built values, including malformed ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logstats.functions import (
    day_key,
    hour_of_time,
    ipv4_to_number,
    log_time_to_epoch_millis,
    normalize_log_time,
    parse_int,
    parse_long,
    split_dropping_trailing_empty,
    strip_double_quotes,
    url_content_id,
)

P = "http://www.course.example/"


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


TIME_CASES = [
    ("[07/Feb/2023:14:05:09 +0800]", "2023-02-07 14:05:09"),
    ("[10/Nov/2016:20:00:00 +0000]", "2016-11-11 04:00:00"),
    ("[10/Mar/2024:20:00:00 +0000]", "2024-03-11 04:00:00"),
    ("[1/Nov/2016:00:01:02 +0800]", "2016-11-01 00:01:02"),
    ("07/Feb/2023:14:05:09 +0800]", "2023-02-07 14:05:09"),
    ("[07/Feb/2023:14:05:09 +0800", "1970-01-01 08:00:00"),
    ("[015/Mar/2024:10:00:00 +0800]", "1970-01-01 08:00:00"),
    ("[bad +0800]", "1970-01-01 08:00:00"),
    ("[31/Apr/2024:10:00:00 +0800]", "1970-01-01 08:00:00"),
    ("[31/Nov/2016:00:01:02 +0800]", "1970-01-01 08:00:00"),
    ("[06/Nov/2016:14:30:00 +0800]", "2016-11-06 14:30:00"),
    ("[13/Mar/2016:02:30:00 +0800]", "2016-03-13 02:30:00"),
    ("[05/Mar/2024:23:59:59 -0500]", "2024-03-06 12:59:59"),
    ("", "1970-01-01 08:00:00"),
]


def test_normalize_log_time(spark):
    got = _one_col(spark, [t for t, _ in TIME_CASES], normalize_log_time)
    assert got == [want for _, want in TIME_CASES]


def test_normalize_log_time_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Pacific/Chatham", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = _one_col(spark, [t for t, _ in TIME_CASES], normalize_log_time)
            assert got == [want for _, want in TIME_CASES], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_log_time_to_epoch(spark):
    got = _one_col(
        spark,
        ["[01/Jan/1970:08:00:01 +0800]", "[10/Mar/2024:20:00:00 +0000]", "[bad", "no bracket"],
        log_time_to_epoch_millis,
    )
    assert got == [1000, 1710100800000, 0, 0]


def test_day_and_hour(spark):
    rows = spark.createDataFrame(
        [("2024-03-15 07:08:09",), ("1970-01-01 08:00:00",), ("2024-03-15",), ("2024-03-15 x7:00",)], "t string"
    ).select(day_key("t"), hour_of_time("t")).collect()
    assert [tuple(r) for r in rows] == [
        ("20240315", 7), ("19700101", 8), ("20240315", None), ("20240315", None)
    ]


@pytest.mark.parametrize(
    "text,want",
    [
        ("5", 5), ("+5", 5), ("-5", -5), ("007", 7), ("-", None), ("1.5", None), (" 30", None),
        ("30 ", None), ("30\r", None), ("", None), ("abc", None), ("9223372036854775807", 9223372036854775807),
        ("9223372036854775808", None), ("99999999999999999999", None), ("٣", None),
    ],
)
def test_parse_long(spark, text, want):
    assert _one_col(spark, [text], parse_long) == [want]


def test_parse_int_range(spark):
    assert _one_col(spark, ["2147483647", "2147483648", "-1", "200"], parse_int) == [
        2147483647, None, -1, 200
    ]


def test_split_drops_trailing_empty_fields_only(spark):
    got = _one_col(spark, ["a\tb\t\t", "a\t\tc", "", "\t\t", "a\tb\t\r"],
                   lambda c: split_dropping_trailing_empty(c, "\t"))
    assert got == [["a", "b"], ["a", "", "c"], [""], [""], ["a", "b", "\r"]]


def test_strip_double_quotes(spark):
    assert _one_col(spark, ['"http://x/"', 'a"b"c', '"-"'], strip_double_quotes) == [
        "http://x/", "abc", "-"
    ]


URL_CASES = [
    (P + "video/4500", ("video", 4500)),
    (P + "video/4500/0", ("video", 4500)),
    (P + "article/17", ("article", 17)),
    (P + "code/9", ("code", 9)),
    (P, ("", 0)),
    (P + "video/", ("", 0)),
    (P + "video//", ("", 0)),
    (P + "/5", ("", 5)),
    (P + "Video/7", ("Video", 7)),
    ("http://r.test/?u=" + P + "video/7", ("video", 7)),
    (P + "course/list", (None, None)),
    (P + "video/4500?from=x", (None, None)),
    (P + "video//3", (None, None)),
    (P + "video/123456789012345678901", (None, None)),
    (P + "video/+12", ("video", 12)),
    (P + "video/007", ("video", 7)),
    ("-", (None, None)),
    ("https://www.course.example/video/1", (None, None)),
]


def test_url_content_id(spark):
    got = _one_col(spark, [u for u, _ in URL_CASES], url_content_id)
    assert [(r["cms_type"], r["cms_id"]) for r in got] == [w for _, w in URL_CASES]


def test_ipv4_to_number(spark):
    values = ["0.0.0.0", "255.255.255.255", "10.0.0.1", "256.1.1.1", "1.2.3", "1.2.3.4.5",
              "2001:db8::1", " 1.2.3.4", "1.2.3.4\r", "unknown", "", None, "01.2.3.4"]
    got = _one_col(spark, values, ipv4_to_number)
    assert got == [0, 4294967295, 167772161, None, None, None, None, None, None, None, None, None, 16909060]
