"""The command line drives the same jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logstats import jobs
from logstats.__main__ import main
from logstats.plans import batch, ingest, publish
from logstats.sources.parquet import read_fact_table
from tests.helpers import assert_same_rows, rows_of


def test_clean_then_publish(spark, sf_small, workdir):
    assert main(["clean", "--input", f"{sf_small}/formatted_lines.parquet",
                 "--ranges", f"{sf_small}/ip_ranges.parquet",
                 "--facts", f"{workdir}/facts", "--rejects", f"{workdir}/rejects", "--gzip"], spark) == 0
    assert_same_rows(rows_of(read_fact_table(spark, f"{workdir}/facts")), rows_of(jobs.access_facts(spark, sf_small)))
    assert main(["publish", "--facts", f"{workdir}/facts", "--day", "20240315",
                 "--reports", f"{workdir}/reports"], spark) == 0
    assert publish.published_day(spark, f"{workdir}/reports", "20240315").count() > 0


def test_bad_day_is_refused(spark, workdir):
    with pytest.raises(publish.InvalidDayError):
        main(["publish", "--facts", f"{workdir}/f", "--day", "2024-03-15", "--reports", f"{workdir}/r"], spark)


def test_usage_errors_exit(spark):
    with pytest.raises(SystemExit):
        main(["clean", "--input", "x"], spark)


def test_one_pass_ingest(spark, sf_small, workdir):
    assert main(["ingest", "--input", f"{sf_small}/access_lines.parquet",
                 "--ranges", f"{sf_small}/ip_ranges.parquet", "--outcomes", f"{workdir}/out"], spark) == 0
    assert_same_rows(rows_of(read_fact_table(spark, batch.kept_path(f"{workdir}/out"))),
                     rows_of(jobs.ingest_raw_access_log(spark, sf_small)))


def test_facts_without_rejects_is_refused(spark, workdir):
    with pytest.raises(SystemExit):
        main(["ingest", "--input", "x", "--ranges", "y", "--facts", f"{workdir}/f"], spark)


def test_stream_ingest_once(spark, odd, workdir):
    landing = f"{workdir}/landing"
    lines = spark.read.parquet(f"{odd}/access_lines.parquet")
    # land three files in ship-time order, as collectors do
    ranked = lines.withColumn("_part", F.ntile(3).over(Window.orderBy("shipped_at")))
    for part in (1, 2, 3):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(landing)
    assert main(["stream-ingest", "--landing", landing, "--ranges", f"{odd}/ip_ranges.parquet",
                 "--facts", f"{workdir}/facts", "--checkpoint", f"{workdir}/ckpt", "--once", "--max-files-per-trigger", "1"], spark) == 0
    expected = ingest.ingest_raw_access_log(lines.dropDuplicates(["file_name", "line_no"]),
                                            spark.read.parquet(f"{odd}/ip_ranges.parquet"))
    assert_same_rows(rows_of(read_fact_table(spark, f"{workdir}/facts")), rows_of(expected))
    # adding the same lines again and merging the days' files change no row
    assert main(["add", "--input", f"{odd}/access_lines.parquet", "--ranges", f"{odd}/ip_ranges.parquet",
                 "--facts", f"{workdir}/facts", "--reports", f"{workdir}/reports"], spark) == 0
    assert publish.published_day(spark, f"{workdir}/reports", "20240315").count() > 0
    assert main(["compact", "--facts", f"{workdir}/facts", "--first-open-day", "20240401"], spark) == 0
    assert_same_rows(rows_of(read_fact_table(spark, f"{workdir}/facts")), rows_of(expected))
