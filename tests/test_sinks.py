"""Writers and the daily republishing: round trips, layout, codecs, reruns, failures."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from logstats import jobs
from logstats.plans import batch, ingest, publish
from logstats.sinks import files as sinks
from logstats.sources import files as sources
from logstats.sources.parquet import read_fact_table
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def facts(spark, sf_small):
    df = jobs.access_facts(spark, sf_small).cache()
    yield df
    df.unpersist()


def _data_files(folder):
    return [f for f in os.listdir(folder) if not f.startswith(("_", "."))]


def test_text_sink_round_trip(spark, workdir):
    df = spark.createDataFrame([("a", None, "c"), ("x y", "", "z\r")], "p string, q string, r string")
    sinks.write_text_lines(df, ["p", "q", "r"], f"{workdir}/t")
    back = sorted(r["value"] for r in spark.read.option("lineSep", "\n").text(f"{workdir}/t").collect())
    assert back == ["a\t\tc", "x y\t\tz\r"]


def test_text_scan_drops_only_the_line_ending_return(spark, workdir):
    path = f"{workdir}/lines.txt"
    with open(path, "wb") as fh:
        fh.write("a b\r\n\n  tab\there \r\nmid\rdle\nnon-ASCII é\n".encode())
    got = [r["value"] for r in sources.read_text_lines(spark, path).collect()]
    assert got == ["a b", "", "  tab\there ", "mid\rdle", "non-ASCII é"]


def test_partitioned_round_trip_keeps_day_as_text(spark, facts, workdir):
    sinks.write_partitioned_parquet(facts, f"{workdir}/f")
    assert all(d.startswith("day=") for d in _data_files(f"{workdir}/f"))
    back = read_fact_table(spark, f"{workdir}/f")
    assert dict(back.dtypes)["day"] == "string"
    assert_same_rows(rows_of(back), rows_of(facts))
    one = read_fact_table(spark, f"{workdir}/f", "20240315")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "20240315" in plan
    assert_same_rows(rows_of(one), rows_of(facts.where(F.col("day") == "20240315")))
    with pytest.raises(Exception):
        sinks.write_partitioned_parquet(facts, f"{workdir}/f")


def test_gzip_sink(spark, facts, workdir):
    sinks.write_gzip_parquet(facts, f"{workdir}/g")
    parts = glob.glob(f"{workdir}/g/day=*/*.parquet")
    assert parts and all(p.endswith(".gz.parquet") for p in parts)
    assert_same_rows(rows_of(read_fact_table(spark, f"{workdir}/g")), rows_of(facts))


def test_one_file_per_day(spark, facts, workdir):
    sinks.write_one_file_per_day(facts.repartition(5), f"{workdir}/c")
    days = [d for d in _data_files(f"{workdir}/c")]
    assert days and all(len(_data_files(f"{workdir}/c/{d}")) == 1 for d in days)
    assert_same_rows(rows_of(read_fact_table(spark, f"{workdir}/c")), rows_of(facts))


def test_overwrite_replaces_everything(spark, facts, workdir):
    old = facts.withColumn("day", F.lit("20230101"))
    sinks.write_partitioned_parquet(old, f"{workdir}/o")
    sinks.overwrite_partitioned_parquet(facts, f"{workdir}/o")
    sinks.overwrite_partitioned_parquet(facts, f"{workdir}/o")
    assert_same_rows(rows_of(read_fact_table(spark, f"{workdir}/o")), rows_of(facts))


def test_replace_partitions_touches_only_batch_days(spark, facts, workdir):
    sinks.write_partitioned_parquet(facts, f"{workdir}/u")
    batch_rows = facts.where(F.col("day") == "20240315").limit(3)
    batch_rows = spark.createDataFrame(batch_rows.collect(), facts.schema)
    sinks.replace_partitions(batch_rows, f"{workdir}/u")
    sinks.replace_partitions(batch_rows, f"{workdir}/u")
    expected = facts.where(F.col("day") != "20240315").unionByName(batch_rows)
    assert_same_rows(rows_of(read_fact_table(spark, f"{workdir}/u")), rows_of(expected))
    sinks.replace_partitions(batch_rows.limit(0), f"{workdir}/u")
    assert_same_rows(rows_of(read_fact_table(spark, f"{workdir}/u")), rows_of(expected))


def test_json_sink_omits_null_fields(spark, workdir):
    df = spark.createDataFrame([("A", None), ("B", ""), ("é", "Blue")], "name string, favorite_color string")
    sinks.write_json_lines(df, f"{workdir}/j")
    text = sorted(r["value"] for r in spark.read.text(f"{workdir}/j").collect())
    assert text == ['{"name":"A"}', '{"name":"B","favorite_color":""}', '{"name":"é","favorite_color":"Blue"}']
    back = spark.read.schema("name string, favorite_color string").json(f"{workdir}/j")
    assert_same_rows(rows_of(back), rows_of(df))


def test_batch_jobs_write_facts_and_rejects(spark, sf_small, workdir):
    batch.run_clean_job(spark, f"{sf_small}/formatted_lines.parquet", f"{sf_small}/ip_ranges.parquet",
                        f"{workdir}/facts", f"{workdir}/rejects")
    assert_same_rows(rows_of(read_fact_table(spark, f"{workdir}/facts")), rows_of(jobs.access_facts(spark, sf_small)))
    assert_same_rows(rows_of(spark.read.parquet(f"{workdir}/rejects")), rows_of(jobs.rejected_log_lines(spark, sf_small)))
    batch.run_ingest_job(spark, f"{sf_small}/access_lines.parquet", f"{sf_small}/ip_ranges.parquet",
                         f"{workdir}/raw_facts", f"{workdir}/raw_rejects", compression="gzip")
    assert_same_rows(rows_of(read_fact_table(spark, f"{workdir}/raw_facts")),
                     rows_of(jobs.ingest_raw_access_log(spark, sf_small)))
    batch.run_format_job(spark, f"{sf_small}/access_lines.parquet", f"{workdir}/fmt", f"{workdir}/fmt_rejects")
    again = batch.read_lines(spark, f"{workdir}/fmt", "text")
    assert again.count() == jobs.format_access_log(spark, sf_small).count()
    formatted = ingest.format_raw_lines(spark.read.parquet(f"{sf_small}/access_lines.parquet"))
    assert_same_rows(rows_of(spark.read.parquet(f"{workdir}/fmt_rejects")),
                     rows_of(formatted.where("reason is not null").select("line", "reason")))


def test_short_raw_lines_are_the_format_rejects(spark, odd):
    raw = spark.read.parquet(f"{odd}/access_lines.parquet")
    formatted = ingest.format_raw_lines(raw)
    assert_same_rows(rows_of(ingest.short_raw_lines(raw)),
                     rows_of(formatted.where("reason is not null").select("line", "reason")))


def test_one_pass_jobs_match_the_two_pass_jobs(spark, odd, workdir):
    batch.run_clean_job_one_pass(spark, f"{odd}/formatted_lines.parquet", f"{odd}/ip_ranges.parquet",
                                 f"{workdir}/clean")
    assert_same_rows(rows_of(read_fact_table(spark, batch.kept_path(f"{workdir}/clean"))),
                     rows_of(jobs.access_facts(spark, odd)))
    assert_same_rows(rows_of(batch.read_rejects(spark, f"{workdir}/clean")),
                     rows_of(jobs.rejected_log_lines(spark, odd)))
    batch.run_ingest_job_one_pass(spark, f"{odd}/access_lines.parquet", f"{odd}/ip_ranges.parquet",
                                  f"{workdir}/ingest", cluster_by_day=True)
    raw = spark.read.parquet(f"{odd}/access_lines.parquet").select("line")
    assert_same_rows(rows_of(read_fact_table(spark, batch.kept_path(f"{workdir}/ingest"))),
                     rows_of(jobs.ingest_raw_access_log(spark, odd)))
    expected_rejects = ingest.classify_raw_lines(raw).where("reason is not null").select("line", "reason")
    assert_same_rows(rows_of(batch.read_rejects(spark, f"{workdir}/ingest")), rows_of(expected_rejects))


def test_one_pass_fact_files_hold_no_line_text(spark, sf_small, workdir):
    batch.run_clean_job_one_pass(spark, f"{sf_small}/formatted_lines.parquet", f"{sf_small}/ip_ranges.parquet",
                                 f"{workdir}/out")
    kept = spark.read.parquet(batch.kept_path(f"{workdir}/out"))
    assert kept.count() > 0
    assert kept.where("line is not null or reason is not null").count() == 0
    rejected = spark.read.parquet(batch.rejected_path(f"{workdir}/out"))
    assert rejected.where("url is not null or city is not null or reason is null").count() == 0


def test_one_pass_output_scans_the_input_once(spark, sf_small):
    ranges = spark.read.parquet(f"{sf_small}/ip_ranges.parquet")
    classified = ingest.classify_formatted_lines(spark.read.parquet(f"{sf_small}/formatted_lines.parquet"))
    plan = ingest.outcomes_with_city(classified, ranges)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("formatted_lines.parquet") == 1


# ---------------------------------------------------------------- publishing

DAY = "20240315"


@pytest.fixture()
def fact_table(spark, facts, workdir):
    path = f"{workdir}/facts"
    sinks.write_partitioned_parquet(facts, path)
    return path


def _published(spark, root, day=DAY):
    return rows_of(publish.published_day(spark, root, day))


def test_publish_matches_reports_and_reruns_identically(spark, facts, fact_table, workdir):
    root = f"{workdir}/reports"
    publish.publish_daily_reports(spark, fact_table, DAY, root)
    first = _published(spark, root)
    visits = {(r["cms_id"], r["times"]) for r in jobs.reports.video_visits(facts, ordered=False)
              .where(F.col("day") == DAY).collect()}
    assert {(k[2], k[4]) for k in first if k[0] == "visits"} == visits
    publish.publish_daily_reports(spark, fact_table, DAY, root)
    assert _published(spark, root) == first
    assert rows_of(publish.read_report(spark, root, publish.VISITS_TABLE)) == rows_of(
        publish.read_report(spark, root, publish.VISITS_TABLE, DAY)
    )


def test_publish_leaves_other_days_and_clears_an_empty_day(spark, facts, fact_table, workdir):
    root = f"{workdir}/reports"
    publish.publish_daily_reports(spark, fact_table, DAY, root)
    publish.publish_daily_reports(spark, fact_table, "20240316", root)
    other = _published(spark, root, "20240316")
    empty_facts = f"{workdir}/empty"
    sinks.write_partitioned_parquet(facts.where(F.col("day") == "20240316"), empty_facts)
    publish.publish_daily_reports(spark, empty_facts, DAY, root)
    assert sum(_published(spark, root).values()) == 0
    assert _published(spark, root, "20240316") == other


@pytest.mark.parametrize("step", ["day_reports", "list_data_files", "create_file"])
def test_interrupted_publish_shows_all_previous_reports(spark, fact_table, workdir, monkeypatch, step):
    root = f"{workdir}/reports"
    publish.publish_daily_reports(spark, fact_table, DAY, root)
    before = _published(spark, root)

    def interrupted(*_):
        raise KeyboardInterrupt

    # A top-1 run would change the city report, so a leftover would show.
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(publish, step, interrupted)
        publish.publish_daily_reports(spark, fact_table, DAY, root, n=1)
    assert _published(spark, root) == before
    publish.publish_daily_reports(spark, fact_table, DAY, root, n=1)
    assert _published(spark, root) != before


def test_unpublished_day_reads_as_empty(spark, workdir):
    assert publish.published_day(spark, f"{workdir}/none", DAY).count() == 0


@pytest.mark.parametrize("day", ["2024031", "2024-03-15", "abcdefgh", "202403150"])
def test_publish_rejects_bad_days(spark, fact_table, workdir, day):
    with pytest.raises(publish.InvalidDayError):
        publish.publish_daily_reports(spark, fact_table, day, f"{workdir}/reports")


def test_clustered_write_keeps_rows_and_layout(spark, facts, workdir):
    sinks.write_partitioned_parquet(facts.repartition(6), f"{workdir}/k", cluster=True, compression="zstd")
    parts = glob.glob(f"{workdir}/k/day=*/*.parquet")
    assert parts and all(".zstd." in p for p in parts)
    assert_same_rows(rows_of(read_fact_table(spark, f"{workdir}/k")), rows_of(facts))


def test_catalog_day_is_replaced_cleared_and_kept_on_failure(spark, facts, workdir):
    tables = {report: f"{report}_by_day" for report in publish.REPORT_TABLES}
    for report, df in publish.day_reports(publish.city_video_aggregate(facts)).as_tables().items():
        df.write.partitionBy("day").option("path", f"{workdir}/{report}").saveAsTable(tables[report])

    def stored(day_filter):
        return rows_of(publish.tag_reports({r: spark.table(t) for r, t in tables.items()}).where(day_filter))

    day, others = f"day = '{DAY}'", f"day != '{DAY}'"
    before, kept = stored(day), stored(others)
    known = facts.where("city != 'unknown'")
    with pytest.raises(Exception):
        publish.replace_catalog_day(spark, known, DAY, {**tables, publish.TRAFFIC_TABLE: "no_such_table"}, f"{workdir}/days")
    assert stored(day) == before
    for _ in range(2):
        publish.replace_catalog_day(spark, known, DAY, tables, f"{workdir}/days")
        assert stored(day) == rows_of(publish.tag_reports(publish.day_reports(publish.city_video_aggregate(known.where(day))).as_tables()))
    publish.replace_catalog_day(spark, facts.where(others), DAY, tables, f"{workdir}/days")
    assert not stored(day) and stored(others) == kept
