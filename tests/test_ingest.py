"""Format, clean and ingest on hand-built lines, and against the DuckDB statements."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logstats import jobs
from logstats.plans import expected_sql as E
from logstats.plans import ingest, quality
from logstats.operators.iprange import OverlappingRangesError
from tests.helpers import assert_same_rows, duckdb_rows, rows_of

P = "http://www.course.example/"

# Made-up ranges for the tests: 10.0.0.0-10.0.0.255 is "North", 10.0.1.0 alone
# is "South"; 10.0.2.x falls in a gap.
RANGES = [(167772160, 167772415, "North"), (167772416, 167772416, "South")]


def _ranges(spark):
    return spark.createDataFrame(RANGES, "ip_start long, ip_end long, city string")


# Made-up formatted lines: one per outcome, in the order the checks run.
FORMATTED = [
    ("2024-03-15 10:00:00\t" + P + "video/7\t100\t10.0.0.5", None),
    ("2024-03-15 10:00:00\t" + P + "video/7/0\t+5\t10.0.1.0", None),
    ("2024-03-15 10:00:00\t" + P + "\t-5\t10.0.2.1", None),
    ("2024-03-15 10:00:00\t" + P + "video/8\t100\t10.0.0.5\textra", None),
    ("1970-01-01 08:00:00\t" + P + "article/3\t7\t2001:db8::1", None),
    ("2024-03-15 10:00:00\t" + P + "video/7\t100", "short_line"),
    ("2024-03-15 10:00:00\t" + P + "video/7\t100\t", "short_line"),
    ("", "short_line"),
    ("2024-03-15 10:00:00\t" + P + "video/7\t-\t10.0.0.5", "bad_traffic"),
    ("2024-03-15 10:00:00\t" + P + "video/7\t1.5\t10.0.0.5", "bad_traffic"),
    ("2024-03-15 10:00:00\t-\t12\t10.0.0.5", "off_site_url"),
    ("2024-03-15 10:00:00\t" + P + "course/list\t12\t10.0.0.5", "bad_cms_id"),
    ("2024-03\t" + P + "video/7\t12\t10.0.0.5", "bad_time"),
    ("bad\t" + P + "course/list\t-\t10.0.0.5", "bad_traffic"),
]


def test_classify_reasons_first_match_wins(spark):
    lines = spark.createDataFrame([(t,) for t, _ in FORMATTED], "line string")
    got = [r["reason"] for r in ingest.classify_formatted_lines(lines).collect()]
    assert got == [want for _, want in FORMATTED]


def test_clean_keeps_fields_and_finds_city(spark):
    lines = spark.createDataFrame([(t,) for t, _ in FORMATTED], "line string")
    facts = ingest.clean_access_log(lines, _ranges(spark))
    got = sorted(
        (r["cms_type"], r["cms_id"], r["traffic"], r["ip"], r["city"], r["day"]) for r in facts.collect()
    )
    assert got == sorted(
        [
            ("video", 7, 100, "10.0.0.5", "North", "20240315"),
            ("video", 7, 5, "10.0.1.0", "South", "20240315"),
            ("", 0, -5, "10.0.2.1", "unknown", "20240315"),
            ("video", 8, 100, "10.0.0.5", "North", "20240315"),
            ("article", 3, 7, "2001:db8::1", "unknown", "19700101"),
        ]
    )


def test_kept_plus_rejected_equals_input(spark, odd):
    lines = spark.read.parquet(f"{odd}/formatted_lines.parquet")
    ranges = spark.read.parquet(f"{odd}/ip_ranges.parquet")
    kept = ingest.clean_access_log(lines, ranges).count()
    rejected = ingest.rejected_log_lines(lines).count()
    assert kept + rejected == lines.count()


def test_overlapping_ranges_fail_the_clean_job(spark):
    lines = spark.createDataFrame([(FORMATTED[0][0],)], "line string")
    ranges = spark.createDataFrame(
        [(10, 20, "a"), (15, 30, "b")], "ip_start long, ip_end long, city string"
    )
    with pytest.raises(OverlappingRangesError):
        ingest.clean_access_log(lines, ranges)


# Made-up raw lines: a good one, a late '+0000' one, a doubled space, a short one.
RAW = [
    '1.2.3.4 - - [15/Mar/2024:10:00:00 +0800] "GET /video/7 HTTP/1.1" 200 100 "h" "' + P + 'video/7" "a b"',
    '1.2.3.4 - - [14/Mar/2024:20:00:00 +0000] "GET / HTTP/1.1" 200 5 "h" "' + P + '" "-"',
    '1.2.3.4  - - [15/Mar/2024:10:00:00 +0800] "GET /video/7 HTTP/1.1" 200 100 "h" "' + P + 'video/7" "a"',
    '1.2.3.4 - - [15/Mar/2024:10:00:00 +0800] "GET',
    "",
]


def test_format_raw_lines(spark):
    lines = spark.createDataFrame([(t,) for t in RAW], "line string")
    got = [tuple(r) for r in ingest.format_raw_lines(lines).select("time", "url", "traffic", "ip", "reason").collect()]
    assert got[0] == ("2024-03-15 10:00:00", P + "video/7", "100", "1.2.3.4", None)
    assert got[1] == ("2024-03-15 04:00:00", P, "5", "1.2.3.4", None)
    assert got[2][0] == "1970-01-01 08:00:00" and got[2][4] is None
    assert got[3][4] == "short_line" and got[4][4] == "short_line"


def test_ingest_equals_format_then_clean(spark, odd):
    raw = spark.read.parquet(f"{odd}/access_lines.parquet")
    ranges = spark.read.parquet(f"{odd}/ip_ranges.parquet")
    direct = ingest.ingest_raw_access_log(raw, ranges)
    formatted = ingest.formatted_line(ingest.format_access_log(raw)).select("line")
    two_step = ingest.clean_access_log(formatted, ranges)
    assert_same_rows(rows_of(direct), rows_of(two_step))
    rejected = ingest.rejected_raw_lines(raw).count()
    assert direct.count() + rejected == raw.count()


INGEST_QUERIES = [
    ("format_access_log", E.FORMAT_ACCESS_LOG_SQL),
    ("clean_access_log", E.ACCESS_FACTS_SQL),
    ("rejected_log_lines", E.REJECTED_LOG_LINES_SQL),
    ("ingest_raw_access_log", E.INGEST_RAW_ACCESS_LOG_SQL),
    ("dedupe_access_lines", E.DEDUPE_ACCESS_LINES_SQL),
    ("late_lines_by_day", E.LATE_LINES_BY_DAY_SQL),
    ("reject_reasons_by_file", E.REJECT_REASONS_BY_FILE_SQL),
    ("ip_city_lookup", E.IP_CITY_LOOKUP_SQL),
    ("log_time_to_epoch", E.LOG_TIME_TO_EPOCH_SQL),
    ("normalize_log_time", E.NORMALIZE_LOG_TIME_SQL),
    ("url_content_id", E.URL_CONTENT_ID_SQL),
    ("split_fields", E.SPLIT_FIELDS_SQL),
    ("concat_fields", E.CONCAT_FIELDS_SQL),
    ("strip_quotes", E.STRIP_QUOTES_SQL),
    ("parse_integers", E.PARSE_INTEGERS_SQL),
    ("day_key", E.DAY_KEY_SQL),
    ("status_mix", E.STATUS_MIX_SQL),
    ("edge_node_lag", E.EDGE_NODE_LAG_SQL),
]


@pytest.mark.parametrize("name,sql", INGEST_QUERIES, ids=[n for n, _ in INGEST_QUERIES])
@pytest.mark.parametrize("tables", ["sf_small", "odd"])
def test_ingest_queries_match_duckdb(spark, request, tables, name, sql):
    root = request.getfixturevalue(tables)
    assert_same_rows(rows_of(getattr(jobs, name)(spark, root)), duckdb_rows(root, sql))


def test_dedupe_keeps_one_row_per_position(spark, odd):
    raw = spark.read.parquet(f"{odd}/access_lines.parquet")
    deduped = jobs.dedupe_access_lines(spark, odd)
    assert deduped.count() == raw.select("file_name", "line_no").distinct().count()
    assert deduped.groupBy("file_name", "line_no").count().where(F.col("count") > 1).count() == 0


def test_edge_node_lag_median_and_first_shipping(spark):
    # made-up shipped lines on one node: delays 10 s and 30 s, a copy of the
    # first line shipped an hour later, and one line late by a day
    def line(ts):
        return f'1.2.3.4 - - [{ts} +0800] "GET /v HTTP/1.1" 200 7 "h" "http://www.course.example/video/7" "a"'

    def t(*parts):
        return datetime.datetime(*parts, tzinfo=datetime.timezone.utc)

    rows = [
        ("edge-01/access-20240315.log.0", 1, line("15/Mar/2024:10:00:00"), t(2024, 3, 15, 2, 0, 10)),
        ("edge-01/access-20240315.log.0", 1, line("15/Mar/2024:10:00:00"), t(2024, 3, 15, 3, 0, 10)),
        ("edge-01/access-20240315.log.0", 2, line("15/Mar/2024:10:00:00"), t(2024, 3, 15, 2, 0, 30)),
        ("edge-01/access-20240316.log.0", 1, line("15/Mar/2024:23:00:00"), t(2024, 3, 16, 15, 0, 0)),
        ("edge-02/access-20240315.log.0", 1, line("15/Mar/2024:10:00:00"), t(2024, 3, 15, 2, 0, 5)),
        ("edge-02/access-20240315.log.0", 2, "short line", t(2024, 3, 15, 2, 0, 5)),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string, shipped_at timestamp")
    got = rows_of(quality.edge_node_lag(lines))
    assert got == {
        ("edge-01", "20240315", 2, 0, 10): 1,
        ("edge-01", "20240316", 1, 1, 24 * 3600): 1,
        ("edge-02", "20240315", 1, 0, 5): 1,
    }


def test_edge_node_lag_late_lines_reconcile(spark, odd):
    per_node = jobs.edge_node_lag(spark, odd).groupBy("ship_day").agg(F.sum("late_lines").alias("n"))
    late = jobs.late_lines_by_day(spark, odd).groupBy(F.col("file_day").alias("ship_day")).agg(
        F.sum("lines").alias("n")
    )
    assert rows_of(per_node.where("n > 0")) == rows_of(late)


@settings(max_examples=8, deadline=None)
@given(
    delays=st.lists(st.integers(min_value=-120, max_value=3 * 86400), min_size=1, max_size=40),
    copies=st.integers(min_value=0, max_value=3),
)
def test_edge_node_lag_median_matches_sorting(spark, delays, copies):
    # made-up lines of one node and file, each shipped `delay` seconds after
    # its event; the first `copies` lines are shipped again an hour later
    event = datetime.datetime(2024, 3, 15, 2, 0, 0, tzinfo=datetime.timezone.utc)
    text = '1.2.3.4 - - [15/Mar/2024:10:00:00 +0800] "GET /v HTTP/1.1" 200 7 "h" "http://www.course.example/video/7" "a"'
    name = "edge-05/access-20240315.log.0"
    rows = [(name, i + 1, text, event + datetime.timedelta(seconds=d)) for i, d in enumerate(delays)]
    rows += [(n, no, line, at + datetime.timedelta(hours=1)) for n, no, line, at in rows[:copies]]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string, shipped_at timestamp")
    (got,) = quality.edge_node_lag(lines).collect()
    ordered = sorted(delays)
    assert got["lines"] == len(delays)
    assert got["median_delay_sec"] == ordered[(len(ordered) + 1) // 2 - 1]
