"""Streaming ingest and running counts: restart, redelivery, replayed batches."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logstats.plans import ingest, livefacts, publish, reports
from logstats.sinks import files as sinks
from logstats.sources.parquet import read_fact_table
from logstats.streaming import ingest as stream_ingest
from logstats.streaming import reports as stream_reports
from tests.helpers import assert_same_rows, rows_of


def _chunks(spark, root, n):
    """The shipped lines cut into ``n`` consecutive ship-time ranges (by rank)."""
    lines = spark.read.parquet(f"{root}/access_lines.parquet")
    ranked = lines.withColumn("_r", F.ntile(n).over(Window.orderBy("shipped_at")))
    return [ranked.where(F.col("_r") == i + 1).drop("_r") for i in range(n)]


def _land(chunks, landing):
    for chunk in chunks:
        chunk.coalesce(1).write.mode("append").parquet(landing)


def _await(queries):
    for q in queries if isinstance(queries, tuple) else (queries,):
        q.awaitTermination()
        assert q.exception() is None


def _expected_facts(spark, root):
    lines = spark.read.parquet(f"{root}/access_lines.parquet").dropDuplicates(["file_name", "line_no"])
    ranges = spark.read.parquet(f"{root}/ip_ranges.parquet")
    return ingest.ingest_raw_access_log(lines, ranges)


@pytest.fixture(scope="module")
def chunks(spark, odd):
    return _chunks(spark, odd, 4)


def test_stream_ingest_resumes_and_writes_once(spark, odd, chunks, workdir):
    ranges = spark.read.parquet(f"{odd}/ip_ranges.parquet")
    landing = f"{workdir}/landing"

    def start():
        return stream_ingest.start_ingest(
            spark, landing, ranges, f"{workdir}/facts", f"{workdir}/ckpt",
            max_files_per_trigger=1,
        )

    _land(chunks[:2], landing)
    _await(start())
    # made-up redelivery: a copy of already ingested lines lands again later
    _land([chunks[0].limit(25)], landing)
    _land(chunks[2:], landing)
    _await(start())
    _await(start())
    got = read_fact_table(spark, f"{workdir}/facts")
    assert_same_rows(rows_of(got), rows_of(_expected_facts(spark, odd)))
    rejects = livefacts.read_rejects(spark, f"{workdir}/facts")
    deduped = spark.read.parquet(f"{odd}/access_lines.parquet").dropDuplicates(["file_name", "line_no"])
    assert rejects.count() + got.count() == deduped.count()


def test_stream_city_ranking_and_hourly(spark, odd, chunks, workdir):
    ranges = spark.read.parquet(f"{odd}/ip_ranges.parquet")
    landing = f"{workdir}/landing"
    _land(chunks[:3], landing)
    for rnd in range(2):
        _await(stream_reports.start_city_top_videos(
            spark, landing, ranges, f"{workdir}/counts", f"{workdir}/ckpt",
            max_files_per_trigger=1))
        _await(stream_reports.start_hourly_visits(
            spark, landing, f"{workdir}/hourly", f"{workdir}/ckpt_h", max_files_per_trigger=2))
        if rnd == 0:
            _land(chunks[3:], landing)
    facts = _expected_facts(spark, odd)
    assert_same_rows(rows_of(stream_reports.read_city_ranking(spark, f"{workdir}/counts")),
                     rows_of(reports.city_top_videos(facts)))
    hourly = (reports.video_rows(facts)
              .groupBy(F.concat(F.substring("time", 1, 13), F.lit(":00:00")).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("visits")))
    assert_same_rows(rows_of(stream_reports.read_hourly_visits(spark, f"{workdir}/hourly")), rows_of(hourly))


def test_replayed_batch_leaves_counts_unchanged(spark, odd, workdir):
    lines = spark.read.parquet(f"{odd}/access_lines.parquet")
    keys, path = (("day", T.StringType()), ("cms_id", T.LongType())), f"{workdir}/counts"
    for part in (lines.where("line_no % 2 = 0"), lines, lines):
        stream_reports.add_counts(spark, path, part, ingest.facts_without_city, keys)
    facts = reports.video_rows(_expected_facts(spark, odd))
    assert rows_of(stream_reports.read_counts(spark, path, keys)) == rows_of(facts.groupBy("day", "cms_id").count())


def test_lines_landing_out_of_order_from_two_streams_are_all_kept(spark, odd, chunks, workdir):
    ranges = spark.read.parquet(f"{odd}/ip_ranges.parquet")
    for landing, landed in (("a", [chunks[3], chunks[0]]), ("b", [chunks[2], chunks[1], chunks[3]])):
        for chunk in landed:
            _land([chunk], f"{workdir}/{landing}")
            _await(stream_ingest.start_ingest(
                spark, f"{workdir}/{landing}", ranges, f"{workdir}/facts", f"{workdir}/ckpt_{landing}"))
    assert_same_rows(rows_of(read_fact_table(spark, f"{workdir}/facts")), rows_of(_expected_facts(spark, odd)))


def test_replayed_ingest_batch_is_written_once(spark, odd, workdir):
    lines = spark.read.parquet(f"{odd}/access_lines.parquet")
    ranges = spark.read.parquet(f"{odd}/ip_ranges.parquet")
    even, table = F.col("line_no") % 2 == 0, f"{workdir}/facts"
    for part in (lines.where(even), lines.where(~even), lines.where(~even)):
        livefacts.add_lines(spark, table, part, ranges)
    assert_same_rows(rows_of(read_fact_table(spark, table)), rows_of(_expected_facts(spark, odd)))
    classified = ingest.classify_raw_lines(lines.dropDuplicates(["file_name", "line_no"]), carry=["file_name", "line_no"])
    expected_rejects = classified.where("reason is not null").select("file_name", "line_no", "line", "reason")
    assert_same_rows(rows_of(livefacts.read_rejects(spark, table)), rows_of(expected_rejects))


def test_copy_shipped_again_later_is_dropped(spark, workdir):
    # made-up shipped lines: the second file re-ships line 1 five minutes later
    t0 = datetime.datetime(2024, 3, 15, 2, 0, 0)
    line = '1.2.3.4 - - [15/Mar/2024:10:00:00 +0800] "GET /v HTTP/1.1" 200 7 "h" "http://www.course.example/video/7" "a"'
    first = [("edge-01/access-20240315.log.0", 1, line, t0), ("edge-01/access-20240315.log.0", 2, line, t0)]
    second = [
        ("edge-01/access-20240315.log.0", 1, line, t0 + datetime.timedelta(minutes=5)),
        ("edge-01/access-20240315.log.0", 3, line, t0 + datetime.timedelta(minutes=6)),
    ]
    schema = "file_name string, line_no long, line string, shipped_at timestamp"
    ranges = spark.createDataFrame([(0, 1, "X")], "ip_start long, ip_end long, city string")
    landing = f"{workdir}/landing"
    for batch_rows in (first, second):
        spark.createDataFrame(batch_rows, schema).coalesce(1).write.mode("append").parquet(landing)
        _await(stream_ingest.start_ingest(
            spark, landing, ranges, f"{workdir}/facts", f"{workdir}/ckpt"))
    assert read_fact_table(spark, f"{workdir}/facts").count() == 3


def test_published_reports_from_the_streamed_table(spark, odd, chunks, workdir):
    ranges = spark.read.parquet(f"{odd}/ip_ranges.parquet")
    landing = f"{workdir}/landing"
    _land(chunks, landing)
    _await(stream_ingest.start_ingest(
        spark, landing, ranges, f"{workdir}/facts", f"{workdir}/ckpt"))
    sinks.write_partitioned_parquet(_expected_facts(spark, odd), f"{workdir}/batch_facts")
    for facts_path, root in ((f"{workdir}/facts", f"{workdir}/r1"), (f"{workdir}/batch_facts", f"{workdir}/r2")):
        publish.publish_daily_reports(spark, facts_path, "20240315", root)
    assert rows_of(publish.published_day(spark, f"{workdir}/r1", "20240315")) == rows_of(
        publish.published_day(spark, f"{workdir}/r2", "20240315")
    )
