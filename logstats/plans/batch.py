"""The ingest jobs as file-to-file batch runs.

Each run takes its input and output locations as arguments:

* :func:`run_format_job`: raw lines to tab-separated text lines;
* :func:`run_clean_job`: formatted lines to the day-partitioned fact table;
* :func:`run_ingest_job`: raw lines straight to the fact table.

Rejected lines go to their own Parquet output as ``line, reason``. Each run
makes two writes (kept rows, then rejects); both re-read the input, which
costs a second scan but keeps no copy of the parsed input in memory or on
local disk, so a lost executor only redoes its own tasks. The format job's
second pass only counts tokens; the clean and ingest jobs' second pass parses
again, which their one-pass variants avoid.

The one-pass variants (:func:`run_clean_job_one_pass`,
:func:`run_ingest_job_one_pass`) scan and parse the input once: one write,
partitioned by ``outcome`` and ``day``, puts the fact table under
``<output>/outcome=kept`` and the rejected lines under
``<output>/outcome=rejected``. Kept rows carry a null ``line`` and rejected
rows null fact columns, so each side's files hold the other's columns only
as all-null columns, which readers never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.functions.logtime import DEFAULT_ZONE
from logstats.functions.urls import DEFAULT_SITE_PREFIX
from logstats.operators.iprange import range_table_stats
from logstats.plans import ingest
from logstats.schemas import ACCESS_FACT_COLUMNS
from logstats.sinks.files import write_partitioned_parquet, write_text_lines
from logstats.sources.files import read_text_lines


def read_lines(spark: SparkSession, path: str, input_format: str = "parquet", line_col: str = "line") -> DataFrame:
    """Log lines as column ``line``: from Parquet (column ``line_col``) or text files."""
    if input_format == "text":
        return read_text_lines(spark, path).select(F.col("value").alias("line"))
    if input_format == "parquet":
        return spark.read.parquet(path).select(F.col(line_col).alias("line"))
    raise ValueError(f"unknown input format {input_format!r}")


def run_format_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rejects_path: str,
    input_format: str = "parquet",
    zone: str = DEFAULT_ZONE,
) -> None:
    """Write kept raw lines as ``time<TAB>url<TAB>traffic<TAB>ip`` text and
    set short lines aside with reason ``short_line``."""
    lines = read_lines(spark, input_path, input_format)
    kept = ingest.format_raw_lines(lines, zone=zone).where(F.col("reason").isNull())
    write_text_lines(kept, ["time", "url", "traffic", "ip"], output_path)
    # the second pass only counts tokens; no time is parsed again
    ingest.short_raw_lines(lines).write.parquet(rejects_path)


def run_clean_job(
    spark: SparkSession,
    input_path: str,
    ranges_path: str,
    fact_path: str,
    rejects_path: str,
    input_format: str = "parquet",
    site_prefix: str = DEFAULT_SITE_PREFIX,
    compression: str | None = None,
    cluster_by_day: bool = False,
) -> None:
    """Write formatted lines as the day-partitioned fact table plus rejects.

    Fails before writing anything if the address ranges overlap.
    """
    ranges = spark.read.parquet(ranges_path)
    stats = range_table_stats(ranges)
    classified = ingest.classify_formatted_lines(
        read_lines(spark, input_path, input_format), site_prefix=site_prefix
    )
    facts = ingest.facts_with_city(classified, ranges, range_stats=stats)
    write_partitioned_parquet(facts, fact_path, compression=compression, cluster=cluster_by_day)
    classified.where(F.col("reason").isNotNull()).select("line", "reason").write.parquet(rejects_path)


def run_ingest_job(
    spark: SparkSession,
    input_path: str,
    ranges_path: str,
    fact_path: str,
    rejects_path: str,
    input_format: str = "parquet",
    zone: str = DEFAULT_ZONE,
    site_prefix: str = DEFAULT_SITE_PREFIX,
    compression: str | None = None,
    cluster_by_day: bool = False,
) -> None:
    """Raw lines straight to the fact table and rejects (format and clean in one pass)."""
    ranges = spark.read.parquet(ranges_path)
    stats = range_table_stats(ranges)
    classified = ingest.classify_raw_lines(
        read_lines(spark, input_path, input_format), zone=zone, site_prefix=site_prefix
    )
    facts = ingest.facts_with_city(classified, ranges, range_stats=stats)
    write_partitioned_parquet(
        facts.select(*ACCESS_FACT_COLUMNS), fact_path, compression=compression, cluster=cluster_by_day
    )
    classified.where(F.col("reason").isNotNull()).select("line", "reason").write.parquet(rejects_path)


def kept_path(output_path: str) -> str:
    """The fact table written by a one-pass run into ``output_path``."""
    return f"{output_path.rstrip('/')}/{ingest.OUTCOME}={ingest.KEPT}"


def rejected_path(output_path: str) -> str:
    """The rejected lines written by a one-pass run into ``output_path``."""
    return f"{output_path.rstrip('/')}/{ingest.OUTCOME}={ingest.REJECTED}"


def read_rejects(spark: SparkSession, output_path: str) -> DataFrame:
    """``line, reason`` of the rejected lines of a one-pass run."""
    folder = rejected_path(output_path)
    return spark.read.schema("line string, reason string").parquet(folder).select("line", "reason")


def write_outcomes(
    outcomes: DataFrame,
    output_path: str,
    compression: str | None = None,
    cluster_by_day: bool = False,
) -> None:
    """Write :func:`logstats.plans.ingest.outcomes_with_city` rows in one job,
    one folder per outcome and day; fails if ``output_path`` exists."""
    parts = [ingest.OUTCOME, "day"]
    if cluster_by_day:
        outcomes = outcomes.hint("rebalance", *parts)
    writer = outcomes.write.mode("errorifexists").partitionBy(*parts)
    if compression is not None:
        writer = writer.option("compression", compression)
    writer.parquet(output_path)


def run_clean_job_one_pass(
    spark: SparkSession,
    input_path: str,
    ranges_path: str,
    output_path: str,
    input_format: str = "parquet",
    site_prefix: str = DEFAULT_SITE_PREFIX,
    compression: str | None = None,
    cluster_by_day: bool = False,
) -> None:
    """:func:`run_clean_job` with one scan of the input; outputs under
    :func:`kept_path` and :func:`rejected_path` of ``output_path``."""
    ranges = spark.read.parquet(ranges_path)
    stats = range_table_stats(ranges)
    classified = ingest.classify_formatted_lines(
        read_lines(spark, input_path, input_format), site_prefix=site_prefix
    )
    write_outcomes(
        ingest.outcomes_with_city(classified, ranges, range_stats=stats),
        output_path, compression=compression, cluster_by_day=cluster_by_day,
    )


def run_ingest_job_one_pass(
    spark: SparkSession,
    input_path: str,
    ranges_path: str,
    output_path: str,
    input_format: str = "parquet",
    zone: str = DEFAULT_ZONE,
    site_prefix: str = DEFAULT_SITE_PREFIX,
    compression: str | None = None,
    cluster_by_day: bool = False,
) -> None:
    """:func:`run_ingest_job` with one scan of the input; outputs under
    :func:`kept_path` and :func:`rejected_path` of ``output_path``."""
    ranges = spark.read.parquet(ranges_path)
    stats = range_table_stats(ranges)
    classified = ingest.classify_raw_lines(
        read_lines(spark, input_path, input_format), zone=zone, site_prefix=site_prefix
    )
    write_outcomes(
        ingest.outcomes_with_city(classified, ranges, range_stats=stats),
        output_path, compression=compression, cluster_by_day=cluster_by_day,
    )
