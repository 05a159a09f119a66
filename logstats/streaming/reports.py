"""Reports kept up to date while shipped lines stream in.

Each micro-batch counts the lines that no earlier batch has taken and adds the counts
to a live table (see :func:`logstats.plans.livefacts.take_lines`), so a batch that is repeated after
a stop counts nothing twice. Readers add the counts up: a line counts under its own
event day or hour whenever it arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logstats.functions.logtime import DEFAULT_ZONE
from logstats.functions.urls import DEFAULT_SITE_PREFIX
from logstats.operators.iprange import RangeTableStats, measured_range_table
from logstats.operators.topk import top_n_per_group
from logstats.plans.ingest import KEPT, classify_raw_lines, facts_with_city, facts_without_city
from logstats.plans.livefacts import take_lines
from logstats.plans.publish import CITY_TOP_N
from logstats.plans.reports import video_rows
from logstats.sinks import live
from logstats.streaming.ingest import start_batches

Keys = Sequence[tuple[str, T.DataType]]
CITY_VIDEO_KEYS: Keys = (("day", T.StringType()), ("city", T.StringType()), ("cms_id", T.LongType()))
HOUR_KEYS: Keys = (("day", T.StringType()), ("hour_start", T.StringType()))


def read_counts(spark: SparkSession, counts_path: str, keys: Keys) -> DataFrame:
    """The counts of all micro-batches added up: keys and ``count``."""
    fields = [*keys, ("count", T.LongType()), (live.BATCH, T.StringType())]
    schema = T.StructType([T.StructField(name, kind) for name, kind in fields])
    counts = live.read_rows(spark, counts_path, schema, live.read_version(spark, counts_path).of(KEPT))
    return counts.groupBy(*(k for k, _ in keys)).agg(F.sum("count").alias("count"))


def add_counts(
    spark: SparkSession,
    counts_path: str,
    lines: DataFrame,
    facts: Callable[[DataFrame], DataFrame],
    keys: Keys,
    zone: str = DEFAULT_ZONE,
    site_prefix: str = DEFAULT_SITE_PREFIX,
) -> None:
    """Count by ``keys`` the video visits in those lines that ``counts_path`` has not counted yet."""

    def counts(new: DataFrame) -> DataFrame:
        found = video_rows(facts(classify_raw_lines(new, zone=zone, site_prefix=site_prefix)))
        counted = found.groupBy(*(k for k, _ in keys)).agg(F.count(F.lit(1)).alias("count"))
        return counted.withColumn(live.OUTCOME, F.lit(KEPT))

    take_lines(spark, counts_path, lines, counts)


def start_city_top_videos(
    spark: SparkSession,
    source_path: str,
    ranges: DataFrame,
    counts_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    zone: str = DEFAULT_ZONE,
    site_prefix: str = DEFAULT_SITE_PREFIX,
    range_stats: RangeTableStats | None = None,
) -> StreamingQuery:
    """Keep the video visits of each day and city current in ``counts_path``."""
    stats = range_stats if range_stats is not None else measured_range_table(ranges)

    def take(batch: DataFrame) -> None:
        add_counts(spark, counts_path, batch, lambda x: facts_with_city(x, ranges, range_stats=stats), CITY_VIDEO_KEYS, zone, site_prefix)

    return start_batches(spark, source_path, take, checkpoint_path, available_now, processing_time, max_files_per_trigger)


def read_city_ranking(spark: SparkSession, counts_path: str, n: int = CITY_TOP_N) -> DataFrame:
    """The current top ``n`` videos: ``day, city, cms_id, times, times_rank``."""
    times = read_counts(spark, counts_path, CITY_VIDEO_KEYS).withColumnRenamed("count", "times")
    ranked = top_n_per_group(times, ["day", "city"], [F.desc("times"), F.asc("cms_id")], n, rank_col="times_rank")
    return ranked.select("day", "city", "cms_id", "times", F.col("times_rank").cast("int").alias("times_rank"))


def start_hourly_visits(
    spark: SparkSession,
    source_path: str,
    counts_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    zone: str = DEFAULT_ZONE,
    site_prefix: str = DEFAULT_SITE_PREFIX,
) -> StreamingQuery:
    """Keep video visits per local event hour current in ``counts_path``."""

    def hourly(classified: DataFrame) -> DataFrame:
        return facts_without_city(classified).withColumn("hour_start", F.concat(F.substring("time", 1, 13), F.lit(":00:00")))

    def take(batch: DataFrame) -> None:
        add_counts(spark, counts_path, batch, hourly, HOUR_KEYS, zone, site_prefix)

    return start_batches(spark, source_path, take, checkpoint_path, available_now, processing_time, max_files_per_trigger)


def read_hourly_visits(spark: SparkSession, counts_path: str) -> DataFrame:
    """Current video visits per hour: ``hour_start, visits``."""
    return read_counts(spark, counts_path, HOUR_KEYS).select("hour_start", F.col("count").alias("visits"))
