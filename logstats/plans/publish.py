"""Computing and republishing one day's three video reports.

The three reports are

* ``video_visits``: visits per video (``day, cms_id, times``);
* ``city_top_videos``: each city's three most visited videos
  (``day, cms_id, city, times, times_rank``);
* ``video_traffic``: traffic per video (``day, cms_id, traffics``);

each read with :func:`read_report` from one reports folder.

**One aggregation feeds all three**, for one day or several. The days' video rows are
aggregated once to ``(day, city, cms_id) -> visits, traffic``; visits and traffic per video are
sums over cities and the city ranking is a top-3 over the same rows. The raw
slice is read once and only the aggregate, whose size is bounded by cities
times videos rather than by visits, is kept for the three reports.

**A day's three reports change in one step.** Each run writes them to a new
folder ``versions/<id>/<report>/of_day=<day>``, then creates one empty file in ``current/<day>``
whose name holds the version of the fact table, a running number and that id. Readers follow
the file with the greatest name, so they see either all old or all new reports, even if the
publishing job is killed at any point. A rerun gives identical reports, other days are
never touched, and a day with no rows reads as empty. Earlier versions stay for
readers that still use them, until whoever keeps the folder removes them.

**Days out of date.** A live fact table knows which change last touched the rows of a day, and a
published day knows the version it was made from. :func:`publish_changed_days` compares the two,
so a run that stopped before it published is made up for by the next one.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.operators.topk import top_n_per_group
from logstats.plans.ingest import KEPT
from logstats.plans.reports import video_rows
from logstats.schemas import DAY_CITY_TOP_VIDEOS, DAY_VIDEO_TRAFFIC, DAY_VIDEO_VISITS, LIVE_ROWS
from logstats.sinks import live
from logstats.sinks.catalog import replace_table_day
from logstats.sinks.fs import create_file, list_data_files, list_folders, remove_tree
from logstats.sources.parquet import read_fact_table

VISITS_TABLE = "video_visits"
CITY_TOP_TABLE = "city_top_videos"
TRAFFIC_TABLE = "video_traffic"
REPORT_TABLES = {
    VISITS_TABLE: DAY_VIDEO_VISITS,
    CITY_TOP_TABLE: DAY_CITY_TOP_VIDEOS,
    TRAFFIC_TABLE: DAY_VIDEO_TRAFFIC,
}
# Videos per city kept in the city ranking.
CITY_TOP_N = 3

_DAY_FORMAT = re.compile(r"\A[0-9]{8}\Z")


class InvalidDayError(ValueError):
    """The day is not eight digits."""


@dataclass(frozen=True)
class DayReports:
    video_visits: DataFrame
    city_top_videos: DataFrame
    video_traffic: DataFrame

    def as_tables(self) -> dict[str, DataFrame]:
        return {
            VISITS_TABLE: self.video_visits,
            CITY_TOP_TABLE: self.city_top_videos,
            TRAFFIC_TABLE: self.video_traffic,
        }


def check_day(day: str) -> str:
    if not isinstance(day, str) or not _DAY_FORMAT.match(day):
        raise InvalidDayError(f"day must be eight digits yyyyMMdd, got {day!r}")
    return day


def city_video_aggregate(facts: DataFrame) -> DataFrame:
    """Video rows reduced to ``day, city, cms_id, times, traffics``."""
    return (
        video_rows(facts)
        .groupBy("day", "city", "cms_id")
        .agg(F.count(F.lit(1)).alias("times"), F.sum("traffic").alias("traffics"))
    )


def day_reports(per_city: DataFrame, n: int = CITY_TOP_N) -> DayReports:
    """The three reports of every day in the city-video aggregate."""
    per_video = per_city.groupBy("day", "cms_id").agg(
        F.sum("times").alias("times"), F.sum("traffics").alias("traffics")
    )
    top = top_n_per_group(
        per_city.select("day", "city", "cms_id", "times"),
        ["day", "city"],
        [F.desc("times"), F.asc("cms_id")],
        n,
        rank_col="times_rank",
    )
    return DayReports(
        video_visits=per_video.select("day", "cms_id", "times"),
        city_top_videos=top.select(
            "day", "cms_id", "city", "times", F.col("times_rank").cast("int").alias("times_rank")
        ),
        video_traffic=per_video.select("day", "cms_id", "traffics"),
    )


def _pointers(reports_root: str) -> str:
    return f"{reports_root.rstrip('/')}/current"


def _published(spark: SparkSession, reports_root: str, day: str) -> tuple[int, int, str]:
    """Facts version, running number and folder id of the day's current reports; zeros and '' without any."""
    names = list_data_files(spark, f"{_pointers(reports_root)}/{day}")
    if not names:
        return 0, 0, ""
    facts_version, number, version = names[-1].split("-")
    return int(facts_version), int(number), version


def read_report(spark: SparkSession, reports_root: str, table: str, day: str | None = None) -> DataFrame:
    """A published report table, ``day`` as text; one day only when given."""
    days = [day] if day is not None else list_folders(spark, _pointers(reports_root))
    versions: dict[str, list[str]] = {}
    for d in days:
        version = _published(spark, reports_root, d)[2]
        if version:
            versions.setdefault(f"{reports_root.rstrip('/')}/versions/{version}/{table}", []).append(f"of_day={d}")
    paths = [f"{path}/{d}" for path, wanted in versions.items() for d in set(wanted).intersection(list_folders(spark, path))]
    if not paths:
        return spark.createDataFrame([], REPORT_TABLES[table])
    return spark.read.schema(REPORT_TABLES[table]).parquet(*sorted(paths))


def publish_daily_reports(
    spark: SparkSession, facts_path: str, day: str, reports_root: str, n: int = CITY_TOP_N
) -> None:
    """Compute the day's three reports from the fact table and republish them.

    ``facts_path`` is the day-partitioned access fact table; only the day's
    folder is read. See the module documentation for the publishing steps.
    """
    check_day(day)
    facts_version = live.read_version(spark, facts_path).number
    _publish(spark, read_fact_table(spark, facts_path, day), facts_version, [day], reports_root, n)


def publish_changed_days(spark: SparkSession, facts_path: str, reports_root: str, n: int = CITY_TOP_N) -> list[str]:
    """Republish every day of a live fact table whose rows changed since its reports were made; returns the days."""
    version = live.read_version(spark, facts_path)
    stale = [day for day, changed in version.changed if changed > _published(spark, reports_root, day)[0]]
    if stale:
        facts = live.read_rows(spark, facts_path, LIVE_ROWS, version.of(KEPT, stale))
        _publish(spark, facts, version.number, stale, reports_root, n)
    return stale


def _publish(spark: SparkSession, facts: DataFrame, facts_version: int, days: list[str], reports_root: str, n: int) -> None:
    """Write the reports of ``days``, whose rows ``facts`` holds, then switch each day to them."""
    version = uuid.uuid4().hex
    target = f"{reports_root.rstrip('/')}/versions/{version}"
    slim = facts.select("day", "cms_type", "city", "cms_id", "traffic")
    per_city = city_video_aggregate(slim).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for table, df in day_reports(per_city, n).as_tables().items():
            df.withColumn("of_day", F.col("day")).hint("rebalance", "of_day").write.partitionBy("of_day").parquet(f"{target}/{table}")
    except BaseException:
        remove_tree(spark, target)
        raise
    finally:
        per_city.unpersist(blocking=True)
    for day in days:
        number = _published(spark, reports_root, day)[1] + 1
        create_file(spark, f"{_pointers(reports_root)}/{day}/{facts_version:010d}-{number:010d}-{version}")


def replace_catalog_day(
    spark: SparkSession, facts: DataFrame, day: str, tables: dict[str, str], files_path: str, n: int = CITY_TOP_N
) -> None:
    """Compute the day's three reports and put them in place of that day in catalog tables.

    ``tables`` names the catalog table of each report. A day without video rows is cleared. See
    :func:`logstats.sinks.catalog.replace_table_day` for what a failure leaves.
    """
    day_facts = facts.where(F.col("day") == check_day(day))
    per_city = city_video_aggregate(day_facts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports = day_reports(per_city, n).as_tables()
        replace_table_day(spark, day, {tables[name]: df for name, df in reports.items()}, files_path)
    finally:
        per_city.unpersist(blocking=True)


def published_day(spark: SparkSession, reports_root: str, day: str) -> DataFrame:
    """The day's three published reports as one tagged table, see :func:`published_reports`."""
    return published_reports(spark, reports_root, check_day(day))


def published_reports(spark: SparkSession, reports_root: str, day: str | None = None) -> DataFrame:
    """The three published reports of all days, or of one, as one tagged table.

    Columns ``report, day, cms_id, city, value, rank``: ``report`` is
    ``visits``, ``traffic`` or ``city_top``; ``city`` and ``rank`` are set
    only for ``city_top``.
    """
    return tag_reports({table: read_report(spark, reports_root, table, day) for table in REPORT_TABLES})


def tag_reports(tables: dict[str, DataFrame]) -> DataFrame:
    """The three report tables as one: ``report, day, cms_id, city, value, rank``."""
    no_city, no_rank = F.lit(None).cast("string").alias("city"), F.lit(None).cast("int").alias("rank")
    visits = tables[VISITS_TABLE].select(F.lit("visits").alias("report"), "day", "cms_id", no_city, F.col("times").alias("value"), no_rank)
    traffic = tables[TRAFFIC_TABLE].select(F.lit("traffic").alias("report"), "day", "cms_id", no_city, F.col("traffics").alias("value"), no_rank)
    top = tables[CITY_TOP_TABLE]
    city_top = top.select(F.lit("city_top").alias("report"), "day", "cms_id", "city", F.col("times").alias("value"), F.col("times_rank").alias("rank"))
    return visits.unionByName(traffic).unionByName(city_top)
