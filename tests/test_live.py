"""The live fact table: overlapping loads, stops at every step, merging files, corrected files and ranges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logstats.plans import ingest, livefacts, publish, upkeep
from logstats.sources.parquet import read_fact_table
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def log(spark, odd):
    return spark.read.parquet(f"{odd}/access_lines.parquet").where("line_no <= 40"), spark.read.parquet(f"{odd}/ip_ranges.parquet")


@pytest.fixture(scope="module")
def expected(log):
    lines, ranges = log
    return rows_of(ingest.ingest_raw_access_log(lines.dropDuplicates(livefacts.LINE_KEY), ranges))


def _facts(spark, table):
    return rows_of(read_fact_table(spark, table))


def test_touching_runs_are_merged(spark):
    runs = spark.createDataFrame(
        [("a", 4, 4), ("a", 1, 3), ("a", 6, 9), ("b", 5, 5), ("a", 999_999, 999_999), ("a", 1_000_000, 1_000_001)],
        "file_name string, first long, last long")
    assert rows_of(livefacts.merge_runs(runs)) == {
        ("a", 1, 4): 1, ("a", 6, 9): 1, ("b", 5, 5): 1, ("a", 999_999, 999_999): 1, ("a", 1_000_000, 1_000_001): 1}


def test_nightly_update_republishes_touched_days_even_after_a_failure(spark, log, workdir, monkeypatch):
    lines, ranges = log
    table, reports = f"{workdir}/facts", f"{workdir}/reports"
    new = F.col("file_name").contains("access-20240320")
    upkeep.nightly_update(spark, table, lines.where(~new), ranges, reports)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(publish, "create_file", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        upkeep.nightly_update(spark, table, lines.where(new), ranges, reports)
    refreshed = upkeep.nightly_update(spark, table, lines.where(new), ranges, reports)
    gained = ingest.facts_without_city(ingest.classify_raw_lines(lines.where(new))).select("day").distinct()
    assert refreshed == sorted(r[0] for r in gained.collect())
    assert upkeep.nightly_update(spark, table, lines.where(new), ranges, reports) == []
    fresh = f"{workdir}/fresh"
    upkeep.nightly_update(spark, table=f"{fresh}/facts", lines=lines, ranges=ranges, reports_root=f"{fresh}/reports")
    assert_same_rows(rows_of(publish.published_reports(spark, reports)), rows_of(publish.published_reports(spark, f"{fresh}/reports")))


def test_corrected_files_and_ranges_equal_a_fresh_load(spark, log, expected, workdir):
    lines, ranges = log
    table = f"{workdir}/facts"
    late = F.col("file_name").startswith("edge-05/")
    wrong = lines.where(~late | (F.col("line_no") % 2 == 0)).withColumn("line", F.when(late, F.replace("line", F.lit("/2024:"), F.lit("/2023:"))).otherwise(F.col("line")))
    livefacts.add_lines(spark, table, wrong, ranges.withColumn("city", F.lit("Old Town")))
    for _ in range(2):
        upkeep.replace_files(spark, table, lines.where(late), ranges)
        upkeep.refresh_cities(spark, table, ranges)
        assert_same_rows(_facts(spark, table), expected)
    assert livefacts.add_lines(spark, table, lines, ranges) == []
    before, after = upkeep.refresh_cities(spark, table, ranges)
    assert before == after


def test_audit_counts_copies(spark):
    fact = ("u", "video", 1, 5, "1.1.1.1", "X", "2024-03-15 10:00:00", "20240315")
    other = ("u", "video", 2, 5, "1.1.1.1", None, "2024-03-16 10:00:00", "20240316")
    schema = "url string, cms_type string, cms_id long, traffic long, ip string, city string, time string, day string"
    table = lambda rows: spark.createDataFrame(rows, schema)
    assert rows_of(upkeep.audit_facts(table([fact, fact, other]), table([fact, other, other]))) == {
        ("20240315", 2, 1, 1, 0): 1, ("20240316", 1, 2, 0, 1): 1}
    assert upkeep.audit_facts(table([fact, other]), table([other, fact])).isEmpty()
