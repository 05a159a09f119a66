"""Sessions, return days, paths, trends and shared audiences against SQL and hand-made rows."""

from __future__ import annotations

import pytest

from logstats import jobs
from logstats.plans import expected_sql as E
from logstats.plans import visitors
from tests.helpers import assert_same_rows, duckdb_rows, rows_of

SCHEMA = "ip string, time string, day string, cms_type string, cms_id long, traffic long"


@pytest.mark.parametrize("name,sql", [
    ("visitor_sessions", E.VISITOR_SESSIONS_SQL), ("visitor_retention", E.VISITOR_RETENTION_SQL),
    ("video_paths", E.VIDEO_PATHS_SQL), ("trending_videos", E.TRENDING_VIDEOS_SQL)])
def test_reports_match_duckdb(spark, odd, name, sql):
    assert_same_rows(rows_of(getattr(jobs, name)(spark, odd)), duckdb_rows(odd, sql))


@pytest.mark.parametrize("busy", [0, 3, 200])
def test_related_videos_match_duckdb_wherever_busy_visitors_begin(spark, odd, busy):
    found = visitors.related_videos(jobs.shipped_facts(spark, odd), busy=busy)
    assert_same_rows(rows_of(found), duckdb_rows(odd, E.RELATED_VIDEOS_SQL))


def _visit(ip, time, cms_id=1, cms_type="video"):
    return ip, time, time[:10].replace("-", ""), cms_type, cms_id, 10


def test_sessions_across_midnight_and_at_exactly_half_an_hour(spark):
    facts = spark.createDataFrame([
        _visit("a", "2024-03-15 23:50:00"), _visit("a", "2024-03-16 00:20:00", 2), _visit("a", "2024-03-16 00:50:01", 2),
        _visit("b", "2024-03-15 10:00:00", 9, "article"), _visit("c", "1970-01-01 08:00:00")], SCHEMA)
    assert rows_of(visitors.visitor_sessions(facts)) == {
        ("a", "2024-03-15 23:50:00", "2024-03-16 00:20:00", 1800, 2, 2, 20): 1,
        ("a", "2024-03-16 00:50:01", "2024-03-16 00:50:01", 0, 1, 1, 10): 1,
        ("b", "2024-03-15 10:00:00", "2024-03-15 10:00:00", 0, 1, 0, 10): 1}


def test_requests_without_address_or_time_belong_to_no_session(spark):
    facts = spark.createDataFrame([
        _visit("a", "2024-03-15 10:00:00", None), (None, "2024-03-15 10:00:00", "20240315", "video", 1, 10), ("a", None, "20240315", "video", 1, 10)], SCHEMA)
    assert rows_of(visitors.visitor_sessions(facts)) == {("a", "2024-03-15 10:00:00", "2024-03-15 10:00:00", 0, 1, 0, 10): 1}


def test_sessions_read_the_shipped_log_once(spark, odd):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else shared steps only show once the query has run
    try:
        plan = jobs.visitor_sessions(spark, odd)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("ReusedExchange") == 1


def test_visitor_of_every_video_links_them_all(spark):
    # made up: a crawler opens 60 videos, two people open the first two
    facts = spark.createDataFrame(
        [_visit("crawler", "2024-03-15 10:00:00", i) for i in range(60)]
        + [_visit(ip, "2024-03-15 10:00:00", i) for ip in ("x", "y") for i in (0, 1)], SCHEMA)
    found = {(r["cms_id"], r["rank"]): (r["related_id"], r["shared"], r["similarity"]) for r in visitors.related_videos(facts, busy=10).collect()}
    assert len(found) == 600
    assert found[0, 1] == (1, 3, 1.0) and found[0, 2] == (2, 1, 1 / 3)
    assert [found[5, rank][0] for rank in range(1, 11)] == [2, 3, 4, 6, 7, 8, 9, 10, 11, 12]


def test_crawlers_counted_in_parts(spark, monkeypatch):
    # made up: 40 crawlers open 30 of 60 videos each, and 20 people open two or three
    monkeypatch.setattr(visitors, "_CELL", 7)
    monkeypatch.setattr(visitors, "_CRAWLERS", 9)
    seen = {f"crawler {i}": {(i * 7 + j * (1 + i % 3)) % 60 for j in range(30)} for i in range(40)} | {f"person {i}": {i, i + 1, 3 * i} for i in range(20)}
    facts = spark.createDataFrame([_visit(ip, "2024-03-15 10:00:00", video) for ip, videos in seen.items() for video in videos], SCHEMA)
    report = visitors.related_videos(facts, busy=10)
    assert "array_intersect" not in report._jdf.queryExecution().analyzed().toString()  # pairs of videos do not carry who opened them
    audience = {video: {ip for ip, videos in seen.items() if video in videos} for video in range(60)}
    expected = {}
    for one in audience:
        alike = [(-len(audience[one] & audience[x]) / len(audience[one] | audience[x]), x) for x in audience if x != one and audience[one] & audience[x]]
        expected |= {(one, rank): (x, len(audience[one] & audience[x]), -likeness) for rank, (likeness, x) in enumerate(sorted(alike)[:10], 1)}
    assert {(r["cms_id"], r["rank"]): (r["related_id"], r["shared"], r["similarity"]) for r in report.collect()} == expected


def test_no_facts(spark):
    none = spark.createDataFrame([], SCHEMA)
    for report in (visitors.visitor_sessions, visitors.visitor_retention, visitors.video_paths, visitors.trending_videos, visitors.related_videos):
        assert report(none).collect() == []
