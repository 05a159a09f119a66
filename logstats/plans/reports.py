"""Reports over the access fact table.

Every function takes the fact rows (``url, cms_type, cms_id, traffic, ip,
city, time, day``) and returns a DataFrame. Repeated fact rows count every
time. Aggregations are plain ``groupBy``: Spark aggregates partially in each
task before the shuffle, so a hot video or address is collapsed to one row per
task early and does not skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.functions.logtime import hour_of_time
from logstats.operators.topk import top_n, top_n_per_group

VIDEO = "video"


def video_rows(facts: DataFrame, content_type: str = VIDEO) -> DataFrame:
    """Fact rows of one content type; the comparison is case-sensitive."""
    return facts.where(F.col("cms_type") == content_type)


def day_video_rows(facts: DataFrame, day: str, content_type: str = VIDEO) -> DataFrame:
    """One day's rows of one content type, the input of every daily report.

    Both predicates are on plain columns, so on a day-partitioned table the
    day prunes folders and the type is pushed into the Parquet scan.
    """
    return facts.where((F.col("day") == day) & (F.col("cms_type") == content_type))


def video_visits(facts: DataFrame, ordered: bool = True) -> DataFrame:
    """Visits per day and video: ``day, cms_id, times``, most visited first.

    No limit is applied. ``ordered=False`` skips the global sort when the
    result only feeds a table.
    """
    out = video_rows(facts).groupBy("day", "cms_id").agg(F.count(F.lit(1)).alias("times"))
    return out.orderBy(F.desc("times"), "day", "cms_id") if ordered else out


def city_video_visits(facts: DataFrame) -> DataFrame:
    """Visits per day, city and video: ``day, city, cms_id, times``."""
    return (
        video_rows(facts)
        .groupBy("day", "city", "cms_id")
        .agg(F.count(F.lit(1)).alias("times"))
    )


def city_top_videos(facts: DataFrame, n: int = 3) -> DataFrame:
    """Each day and city, the ``n`` most visited videos ranked 1..n.

    Ties on visits go to the lower ``cms_id`` so ranks are distinct and stable.
    Columns ``day, city, cms_id, times, times_rank``.
    """
    ranked = top_n_per_group(
        city_video_visits(facts),
        ["day", "city"],
        [F.desc("times"), F.asc("cms_id")],
        n,
        rank_col="times_rank",
    )
    return ranked.select(
        "day", "city", "cms_id", "times", F.col("times_rank").cast("int").alias("times_rank")
    )


def video_traffic(facts: DataFrame, ordered: bool = True) -> DataFrame:
    """Traffic per day and video: ``day, cms_id, traffics``, largest first."""
    out = video_rows(facts).groupBy("day", "cms_id").agg(F.sum("traffic").alias("traffics"))
    return out.orderBy(F.desc("traffics"), "day", "cms_id") if ordered else out


def total_traffic(facts: DataFrame, day: str) -> DataFrame:
    """One row: the day's total video traffic, null when the day has no video row."""
    return day_video_rows(facts, day).agg(F.sum("traffic").alias("traffics"))


# The one-day visits report as a single statement; ``:day`` is bound as a
# parameter, never spliced into the text.
VIDEO_VISITS_FOR_DAY_SQL = """
SELECT day, cms_id, count(1) AS times
FROM {facts}
WHERE day = :day AND cms_type = 'video'
GROUP BY day, cms_id
ORDER BY times DESC, cms_id
"""


def video_visits_sql(spark: SparkSession, facts: DataFrame, day: str) -> DataFrame:
    """The one-day visits report in SQL with the day as a bound parameter."""
    return spark.sql(VIDEO_VISITS_FOR_DAY_SQL, args={"day": day}, facts=facts)


def top_videos_overall(facts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most visited videos over all days: ``rank, cms_id, times``."""
    per_video = video_rows(facts).groupBy("cms_id").agg(F.count(F.lit(1)).alias("times"))
    ranked = top_n(per_video, [F.desc("times"), F.asc("cms_id")], n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "cms_id", "times")


def daily_traffic_summary(facts: DataFrame) -> DataFrame:
    """Per day: visits, video visits, distinct client addresses, total traffic."""
    return facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("cms_type") == VIDEO).alias("videos"),
        F.count_distinct("ip").alias("visitors"),
        F.sum("traffic").alias("traffic"),
    )


def content_type_mix(facts: DataFrame) -> DataFrame:
    """Visits and traffic per day and content type, ``''`` included."""
    return facts.groupBy("day", "cms_type").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("traffic").alias("traffic")
    )


def city_traffic(facts: DataFrame) -> DataFrame:
    """Visits and traffic per day and city, all content types."""
    return facts.groupBy("day", "city").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("traffic").alias("traffic")
    )


def hourly_visits(facts: DataFrame) -> DataFrame:
    """Video visits per day and local hour of day (null hour is its own group)."""
    return (
        video_rows(facts)
        .groupBy("day", hour_of_time("time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def unknown_city_share(facts: DataFrame, unknown: str = "unknown") -> DataFrame:
    """Per day: rows, rows without a city, and their share of the day's rows."""
    return (
        facts.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("city") == unknown).alias("unknown_rows"),
        )
        .withColumn("share", F.col("unknown_rows").cast("double") / F.col("rows"))
    )


def video_unique_visitors(facts: DataFrame) -> DataFrame:
    """Exact distinct client addresses per day and video."""
    return (
        video_rows(facts)
        .groupBy("day", "cms_id")
        .agg(F.count_distinct("ip").alias("visitors"))
    )


# Relative standard error of the distinct-visitor sketch. 2% gives 4,096
# registers (about 3 KB) per group.
DEFAULT_VISITOR_RSD = 0.02


def approx_video_unique_visitors(facts: DataFrame, rsd: float = DEFAULT_VISITOR_RSD) -> DataFrame:
    """Estimated distinct client addresses per day and video (HyperLogLog++).

    Memory per group is fixed by ``rsd``, however many addresses a video has.
    """
    return (
        video_rows(facts)
        .groupBy("day", "cms_id")
        .agg(F.approx_count_distinct("ip", rsd).cast("double").alias("visitors_est"))
    )


# Rank accuracy of the quantile sketch: the rank error is at most n / accuracy.
DEFAULT_QUANTILE_ACCURACY = 1000


def approx_traffic_quantiles(
    facts: DataFrame, accuracy: int = DEFAULT_QUANTILE_ACCURACY
) -> DataFrame:
    """Estimated median and 95th-percentile traffic per video over all days."""
    q = F.percentile_approx("traffic", [0.5, 0.95], accuracy)
    return (
        video_rows(facts)
        .groupBy("cms_id")
        .agg(q.alias("_q"))
        .select("cms_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def top_visitors_by_traffic(facts: DataFrame, n: int = 10) -> DataFrame:
    """Per day, the ``n`` client addresses with the most traffic, ranked 1..n.

    Ties go to the lower address text by code point.
    """
    per_ip = facts.groupBy("day", "ip").agg(
        F.sum("traffic").alias("traffic"), F.count(F.lit(1)).alias("rows")
    )
    ranked = top_n_per_group(per_ip, ["day"], [F.desc("traffic"), F.asc("ip")], n)
    return ranked.select(
        "day", F.col("rank").cast("int").alias("rank"), "ip", "traffic", "rows"
    )


def crawler_share(facts: DataFrame, n: int = 10) -> DataFrame:
    """Per day, the share of requests and traffic from the ``n`` busiest
    client addresses, to tell crawler load from real visitors.

    The busiest addresses of a day are those with the most fact rows, ties to
    the lower address text by code point. Columns: ``day``, ``visits`` and
    ``traffic`` (all rows of the day), ``top_visits`` and ``top_traffic``
    (rows and traffic of the busiest addresses) and the two shares (null
    when the day's total is zero).

    Both halves start from one per-(day, address) aggregate, whose shuffle
    is reused. The day totals are a second, small aggregation; the busiest
    addresses come from a per-task top-``n`` before the window shuffle, so no
    task holds all addresses of a day.
    """
    per_ip = facts.groupBy("day", "ip").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("traffic").alias("traffic")
    )
    totals = per_ip.groupBy("day").agg(
        F.sum("visits").alias("visits"), F.sum("traffic").alias("traffic")
    )
    busiest = (
        top_n_per_group(per_ip, ["day"], [F.desc("visits"), F.asc("ip")], n)
        .groupBy("day")
        .agg(F.sum("visits").alias("top_visits"), F.sum("traffic").alias("top_traffic"))
    )
    return totals.join(busiest, "day").select(
        "day",
        "visits",
        "top_visits",
        F.try_divide(F.col("top_visits").cast("double"), F.col("visits")).alias("visit_share"),
        "traffic",
        "top_traffic",
        F.try_divide(F.col("top_traffic").cast("double"), F.col("traffic")).alias("traffic_share"),
    )


def rank_by_measure(report: DataFrame, measure: str, keys: list[str], limit: int | None = None) -> DataFrame:
    """Order a report by its measure, largest first, ties by ``keys`` ascending.

    ``limit`` keeps only the first rows (a top-k, planned as a per-task
    partial sort); without it the whole report is sorted.
    """
    ordered = report.orderBy(F.desc(measure), *[F.asc(k) for k in keys])
    return ordered.limit(limit) if limit is not None else ordered


#: The day of rows whose log time did not parse.
UNPARSED_DAY = "19700101"


def first_seen_visitors(facts: DataFrame) -> DataFrame:
    """Per day, client addresses whose first visit (over all days) is that day.

    ``day, new_visitors``. Each address is reduced to its first day in one
    aggregation (partial per task, so a crawler's millions of rows become one
    row per task), then the first days are counted. Rows whose time did not
    parse, which stand under the epoch day, do not count as visits.
    """
    first = facts.where(F.col("day") != UNPARSED_DAY).groupBy("ip").agg(F.min("day").alias("day"))
    return first.groupBy("day").agg(F.count(F.lit(1)).alias("new_visitors"))


def video_city_reach(facts: DataFrame) -> DataFrame:
    """Per day and video, the number of distinct cities its visits came from
    (``unknown`` counts as one)."""
    return (
        video_rows(facts)
        .groupBy("day", "cms_id")
        .agg(F.count_distinct("city").alias("cities"))
    )
