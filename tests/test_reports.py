"""Reports over the fact table: DuckDB statements, a golden ranking, invariants."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logstats import jobs
from logstats.plans import expected_sql as E
from logstats.plans import reports
from tests.helpers import assert_same_rows, duckdb_rows, rows_of

REPORT_QUERIES = [
    ("city_top_videos", E.CITY_TOP_VIDEOS_SQL),
    ("video_visits", E.VIDEO_VISITS_SQL),
    ("city_video_visits", E.CITY_VIDEO_VISITS_SQL),
    ("video_traffic", E.VIDEO_TRAFFIC_SQL),
    ("total_traffic", E.TOTAL_TRAFFIC_SQL),
    ("video_visits_sql", E.VIDEO_VISITS_FOR_DAY_SQL),
    ("top_videos_overall", E.TOP_VIDEOS_OVERALL_SQL),
    ("daily_traffic_summary", E.DAILY_TRAFFIC_SUMMARY_SQL),
    ("content_type_mix", E.CONTENT_TYPE_MIX_SQL),
    ("city_traffic", E.CITY_TRAFFIC_SQL),
    ("hourly_visits", E.HOURLY_VISITS_SQL),
    ("unknown_city_share", E.UNKNOWN_CITY_SHARE_SQL),
    ("video_unique_visitors", E.VIDEO_UNIQUE_VISITORS_SQL),
    ("top_visitors_by_traffic", E.TOP_VISITORS_BY_TRAFFIC_SQL),
    ("ip_range_conflicts", E.IP_RANGE_CONFLICTS_SQL),
    ("filter_day_type", E.FILTER_DAY_TYPE_SQL),
    ("rank_by_measure", E.RANK_BY_MEASURE_SQL),
    ("first_seen_visitors", E.FIRST_SEEN_VISITORS_SQL),
    ("video_city_reach", E.VIDEO_CITY_REACH_SQL),
    ("crawler_share", E.CRAWLER_SHARE_SQL),
]


@pytest.mark.parametrize("name,sql", REPORT_QUERIES, ids=[n for n, _ in REPORT_QUERIES])
@pytest.mark.parametrize("tables", ["sf_small", "odd"])
def test_reports_match_duckdb(spark, request, tables, name, sql):
    root = request.getfixturevalue(tables)
    assert_same_rows(rows_of(getattr(jobs, name)(spark, root)), duckdb_rows(root, sql))


def test_sorted_reports_are_in_order(spark, sf_small):
    rows = jobs.video_visits(spark, sf_small).collect()
    keys = [(-r["times"], r["day"], r["cms_id"]) for r in rows]
    assert keys == sorted(keys)
    rows = jobs.video_traffic(spark, sf_small).collect()
    keys = [(-r["traffics"], r["day"], r["cms_id"]) for r in rows]
    assert keys == sorted(keys)
    assert [r["rank"] for r in jobs.top_videos_overall(spark, sf_small).collect()] == list(range(1, 21))


def test_reports_reconcile(spark, sf_medium):
    facts = jobs.access_facts(spark, sf_medium).cache()
    try:
        per_city = reports.city_video_visits(facts).groupBy("day", "cms_id").agg(F.sum("times").alias("t"))
        visits = reports.video_visits(facts, ordered=False)
        assert per_city.join(visits, ["day", "cms_id"]).where("t != times").count() == 0
        assert per_city.count() == visits.count()
        day = jobs.REPORT_DAY
        total = reports.total_traffic(facts, day).first()["traffics"]
        summed = reports.video_traffic(facts, ordered=False).where(F.col("day") == day).agg(F.sum("traffics")).first()[0]
        assert total == summed
        day_sql = {(r["cms_id"], r["times"]) for r in reports.video_visits_sql(spark, facts, day).collect()}
        day_df = {(r["cms_id"], r["times"]) for r in visits.where(F.col("day") == day).collect()}
        assert day_sql == day_df
    finally:
        facts.unpersist()


def test_total_traffic_is_null_without_rows(spark, sf_small):
    facts = jobs.access_facts(spark, sf_small)
    assert reports.total_traffic(facts, "19000101").first()["traffics"] is None


# The golden ranking: made-up visit counts whose expected top three per city
# are fixed below, with a fourth video per city, article rows and another day.
GOLDEN = {
    ("Aberfels", 901): 640, ("Aberfels", 77): 512, ("Aberfels", 305): 511, ("Aberfels", 12): 90,
    ("Südhafen", 305): 700, ("Südhafen", 901): 44, ("Südhafen", 8): 43, ("Südhafen", 77): 2,
}
GOLDEN_TOP = [
    ("20240207", "Aberfels", 901, 640, 1), ("20240207", "Aberfels", 77, 512, 2),
    ("20240207", "Aberfels", 305, 511, 3), ("20240207", "Südhafen", 305, 700, 1),
    ("20240207", "Südhafen", 901, 44, 2), ("20240207", "Südhafen", 8, 43, 3),
]


def test_golden_city_ranking(spark):
    base = spark.createDataFrame(
        [(city, cms_id, n) for (city, cms_id), n in GOLDEN.items()], "city string, cms_id long, n int"
    )
    facts = base.select(
        F.lit("http://www.course.example/video/1").alias("url"), F.lit("video").alias("cms_type"),
        "cms_id", F.lit(1).cast("long").alias("traffic"), F.lit("1.1.1.1").alias("ip"), "city",
        F.lit("2017-05-11 10:00:00").alias("time"), F.lit("20240207").alias("day"),
        F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_k"),
    ).drop("_k")
    extra = spark.createDataFrame(
        [("u", "article", 14540, 1, "ip", "Aberfels", "t", "20240207")] * 30000
        + [("u", "video", 99, 1, "ip", "Aberfels", "t", "20170512")] * 3,
        facts.schema,
    )
    got = reports.city_top_videos(facts.unionByName(extra)).where(F.col("day") == "20240207")
    assert sorted(tuple(r) for r in got.collect()) == sorted(GOLDEN_TOP)


def test_ties_rank_by_lower_id(spark):
    facts = spark.createDataFrame(
        [("u", "video", i, 1, "ip", "C", "t", "20240301") for i in (5, 3, 9, 1)],
        "url string, cms_type string, cms_id long, traffic long, ip string, city string, time string, day string",
    )
    got = [(r["cms_id"], r["times_rank"]) for r in reports.city_top_videos(facts).orderBy("times_rank").collect()]
    assert got == [(1, 1), (3, 2), (5, 3)]


def test_approx_visitors_within_bounds(spark, sf_medium):
    exact = {(r["day"], r["cms_id"]): r["visitors"] for r in jobs.video_unique_visitors(spark, sf_medium).collect()}
    est = {(r["day"], r["cms_id"]): r["visitors_est"] for r in jobs.approx_video_unique_visitors(spark, sf_medium).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_within_rank_error(spark, sf_medium):
    facts = jobs.access_facts(spark, sf_medium)
    values = {}
    for r in reports.video_rows(facts).select("cms_id", "traffic").collect():
        values.setdefault(r["cms_id"], []).append(r["traffic"])
    got = {r["cms_id"]: (r["p50"], r["p95"]) for r in jobs.approx_traffic_quantiles(spark, sf_medium).collect()}
    assert set(got) == set(values)
    for cms_id, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in zip((0.5, 0.95), got[cms_id]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (cms_id, q, n)


def test_results_ignore_partitioning_and_session_zone(spark, sf_small):
    conf = spark.conf
    before = {k: conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")}
    results = []
    try:
        for partitions, zone in (("3", "UTC"), ("17", "America/New_York"), ("8", "Asia/Kolkata")):
            conf.set("spark.sql.shuffle.partitions", partitions)
            conf.set("spark.sql.session.timeZone", zone)
            results.append((rows_of(jobs.city_top_videos(spark, sf_small)),
                            rows_of(jobs.ingest_raw_access_log(spark, sf_small))))
    finally:
        for k, v in before.items():
            conf.set(k, v)
    assert all(r == results[0] for r in results[1:])


def test_crawler_share_ties_and_zero_traffic(spark):
    # made-up fact rows: on day 1, eleven addresses with one visit each plus a
    # busy one (the tie for tenth place goes to the lower address text); on
    # day 2, traffic is zero
    rows = [("20240101", "9.9.9.9", 5)] * 3
    rows += [("20240101", f"10.0.0.{i:02d}", 1) for i in range(11)]
    rows += [("20240102", "1.1.1.1", 0), ("20240102", "1.1.1.1", 0), ("20240102", "2.2.2.2", 0)]
    facts = spark.createDataFrame(rows, "day string, ip string, traffic long")
    got = {r["day"]: r for r in reports.crawler_share(facts).collect()}
    day1 = got["20240101"]
    # the busy address and the nine lowest of the eleven single-visit ones
    assert (day1["visits"], day1["top_visits"]) == (14, 12)
    assert (day1["traffic"], day1["top_traffic"]) == (26, 24)
    assert math.isclose(day1["visit_share"], 12 / 14) and math.isclose(day1["traffic_share"], 24 / 26)
    day2 = got["20240102"]
    assert (day2["visits"], day2["top_visits"], day2["traffic"]) == (3, 3, 0)
    assert day2["traffic_share"] is None and day2["visit_share"] == 1.0


@settings(max_examples=8, deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["20240101", "20240102"]), st.sampled_from([f"10.0.0.{i}" for i in range(15)]),
                  st.integers(min_value=0, max_value=50)),
        min_size=1, max_size=80,
    )
)
def test_crawler_share_matches_brute_force(spark, rows):
    # made-up fact rows over fifteen addresses, with repeats and ties
    facts = spark.createDataFrame(rows, "day string, ip string, traffic long")
    got = {r["day"]: (r["visits"], r["top_visits"], r["traffic"], r["top_traffic"])
           for r in reports.crawler_share(facts).collect()}
    want = {}
    for day in {d for d, _, _ in rows}:
        per_ip = {}
        for d, ip, t in rows:
            if d == day:
                v, s = per_ip.get(ip, (0, 0))
                per_ip[ip] = (v + 1, s + t)
        top = sorted(per_ip.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
        want[day] = (sum(v for v, _ in per_ip.values()), sum(v for _, (v, _) in top),
                     sum(s for _, s in per_ip.values()), sum(s for _, (_, s) in top))
    assert got == want


def test_first_visits_ignore_unparsed_times(spark):
    # made-up rows: the first address also has a row whose time did not parse
    rows = [("a", "19700101"), ("a", "20240302"), ("a", "20240305"), ("b", "20240302"), ("c", "20240305"), ("d", "19700101")]
    found = reports.first_seen_visitors(spark.createDataFrame(rows, "ip string, day string"))
    assert {tuple(r) for r in found.collect()} == {("20240302", 2), ("20240305", 1)}
