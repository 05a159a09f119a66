"""Ready-to-run jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder that holds the input
tables as ``<name>.parquet`` (``access_lines``, ``formatted_lines``,
``ip_ranges``, ``people_lines``, ``student_lines``, ``info_lines``,
``employees``, ``departments``, ``profiles``) and returns a lazy DataFrame.
Jobs that write files take their output locations from the caller; see
:mod:`logstats.plans.publish` and :mod:`logstats.sinks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.functions import fields as fl
from logstats.functions import ipaddr, logtime, urls
from logstats.operators.dedupe import dedupe_by_key
from logstats.operators.iprange import attach_city, range_conflicts
from logstats.operators.ranges import merge_adjacent_ranges
from logstats.plans import ingest, people, quality, reports, visitors
from logstats.sources.files import read_parquet_columns
from logstats.sources.tables import read_table, table_path

# Day the single-day reports are run for unless another is given.
REPORT_DAY = "20240315"


def access_facts(spark: SparkSession, root: str) -> DataFrame:
    """The access fact rows of the formatted log, with city."""
    return ingest.clean_access_log(
        read_table(spark, root, "formatted_lines"), read_table(spark, root, "ip_ranges")
    )


def access_facts_without_city(spark: SparkSession, root: str) -> DataFrame:
    """The access fact rows of the formatted log without the city lookup, for
    the reports that never read the city (no range join, no range check)."""
    return ingest.facts_without_city(
        ingest.classify_formatted_lines(read_table(spark, root, "formatted_lines"))
    )


def shipped_facts(spark: SparkSession, root: str) -> DataFrame:
    """The facts of the shipped raw log, each line once, without the city lookup.

    Lines are parsed before redelivered copies are dropped, so only the parsed fields are shuffled.
    """
    key = ["file_name", "line_no"]
    classified = ingest.classify_raw_lines(read_table(spark, root, "access_lines"), carry=key)
    return dedupe_by_key(ingest.facts_without_city(classified, carry=key), key).drop(*key)


# ---------------------------------------------------------------- ingest


def format_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Raw server lines as ``time, url, traffic, ip`` text."""
    return ingest.format_access_log(read_table(spark, root, "access_lines"))


def clean_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Formatted lines as typed access fact rows with city."""
    return access_facts(spark, root)


def rejected_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Formatted lines the clean job sets aside, with the first failing check."""
    return ingest.rejected_log_lines(read_table(spark, root, "formatted_lines"))


def ingest_raw_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines straight to access fact rows (format, clean, city)."""
    return ingest.ingest_raw_access_log(
        read_table(spark, root, "access_lines"), read_table(spark, root, "ip_ranges")
    )


def dedupe_access_lines(spark: SparkSession, root: str) -> DataFrame:
    """One shipped raw line per (file_name, line_no); redelivered copies dropped."""
    return dedupe_by_key(read_table(spark, root, "access_lines"), ["file_name", "line_no"])


def late_lines_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Lines shipped in a later day's file than their event day, per day pair."""
    return quality.late_lines_by_day(read_table(spark, root, "access_lines"))


def status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, kept raw lines by HTTP status class and their share."""
    return quality.status_mix(read_table(spark, root, "access_lines"))


def edge_node_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per edge node and ship day, late lines and the median shipping delay."""
    return quality.edge_node_lag(read_table(spark, root, "access_lines"))


def reject_reasons_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rejected formatted lines per input file and reason, with their share."""
    return quality.reject_reasons_by_file(read_table(spark, root, "formatted_lines"))


# ------------------------------------------------------------ lookups


def _formatted_field(spark: SparkSession, root: str, position: int, name: str) -> DataFrame:
    parts = fl.split_dropping_trailing_empty(F.col("line"), "\t")
    return (
        read_table(spark, root, "formatted_lines")
        .where(F.size(parts) >= ingest.FORMATTED_MIN_FIELDS)
        .select(fl.field(parts, position).alias(name))
        .distinct()
    )


def ip_city_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct client address of the formatted log with its city."""
    ips = _formatted_field(spark, root, 3, "ip").withColumn(
        "ip_num", ipaddr.ipv4_to_number(F.col("ip"))
    )
    looked_up = attach_city(ips, F.col("ip_num"), read_table(spark, root, "ip_ranges"))
    return looked_up.select("ip", "ip_num", "city")


def _distinct_raw_times(spark: SparkSession, root: str) -> DataFrame:
    tokens = fl.split_all(F.col("line"), " ")
    return (
        read_table(spark, root, "access_lines")
        .where(F.size(tokens) >= ingest.RAW_MIN_TOKENS)
        .select(F.concat_ws(" ", fl.field(tokens, 3), fl.field(tokens, 4)).alias("raw_time"))
        .distinct()
    )


def log_time_to_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct bracketed log time as epoch milliseconds (0 when unparsable)."""
    return _distinct_raw_times(spark, root).select(
        "raw_time", logtime.log_time_to_epoch_millis("raw_time").alias("epoch_ms")
    )


def normalize_log_time(
    spark: SparkSession, root: str, zone: str = logtime.DEFAULT_ZONE
) -> DataFrame:
    """Each distinct bracketed log time as wall-clock text in ``zone``."""
    return _distinct_raw_times(spark, root).select(
        "raw_time", logtime.normalize_log_time("raw_time", zone).alias("time")
    )


def url_content_id(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct visited URL split into content type and id."""
    parsed = urls.url_content_id(F.col("url"))
    return _formatted_field(spark, root, 1, "url").select(
        "url", parsed["cms_type"].alias("cms_type"), parsed["cms_id"].alias("cms_id")
    )


def split_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every formatted line split on tabs: the field count (trailing empty
    fields not counted) and the four fields by position, null when missing."""
    parts = fl.split_dropping_trailing_empty(F.col("line"), "\t")
    return read_table(spark, root, "formatted_lines").select(
        "line",
        F.size(parts).alias("n_fields"),
        *[fl.field(parts, i).alias(name) for i, name in enumerate(["time", "url", "traffic", "ip"])],
    )


def concat_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every kept raw line's four formatted fields joined by tabs."""
    formatted = ingest.format_access_log(read_table(spark, root, "access_lines"))
    return ingest.formatted_line(formatted).select("line")


def strip_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct URL token of the raw lines with every double quote removed."""
    tokens = fl.split_all(F.col("line"), " ")
    raw = (
        read_table(spark, root, "access_lines")
        .where(F.size(tokens) >= ingest.RAW_MIN_TOKENS)
        .select(fl.field(tokens, 11).alias("raw_url"))
        .distinct()
    )
    return raw.select("raw_url", fl.strip_double_quotes("raw_url").alias("url"))


def parse_integers(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct traffic text of the formatted log read as a strict 64-bit integer."""
    return _formatted_field(spark, root, 2, "traffic_text").select(
        "traffic_text", fl.parse_long("traffic_text").alias("traffic")
    )


def day_key(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct formatted time of at least ten characters with its day key."""
    return (
        _formatted_field(spark, root, 0, "time")
        .where(F.length("time") >= 10)
        .select("time", logtime.day_key("time").alias("day"))
    )


def ip_range_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping or inverted address ranges; empty when the table is valid."""
    return range_conflicts(read_table(spark, root, "ip_ranges"))


def merge_ip_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent same-city address ranges coalesced into maximal ranges."""
    return merge_adjacent_ranges(read_table(spark, root, "ip_ranges"))


# ------------------------------------------------------------ reports


def city_top_videos(spark: SparkSession, root: str) -> DataFrame:
    """Each day and city, the three most visited videos, ranked."""
    return reports.city_top_videos(access_facts(spark, root))


def video_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits per day and video, most visited first."""
    return reports.video_visits(access_facts_without_city(spark, root))


def city_video_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits per day, city and video."""
    return reports.city_video_visits(access_facts(spark, root))


def video_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Traffic per day and video, largest first."""
    return reports.video_traffic(access_facts_without_city(spark, root))


def total_traffic(spark: SparkSession, root: str, day: str = REPORT_DAY) -> DataFrame:
    """One day's total video traffic."""
    return reports.total_traffic(access_facts_without_city(spark, root), day)


def video_visits_sql(spark: SparkSession, root: str, day: str = REPORT_DAY) -> DataFrame:
    """One day's visits report as a parameterised SQL statement."""
    return reports.video_visits_sql(spark, access_facts_without_city(spark, root), day)


def top_videos_overall(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most visited videos over the whole period."""
    return reports.top_videos_overall(access_facts_without_city(spark, root))


def daily_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day: visits, video visits, distinct addresses and traffic."""
    return reports.daily_traffic_summary(access_facts_without_city(spark, root))


def content_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Visits and traffic per day and content type."""
    return reports.content_type_mix(access_facts_without_city(spark, root))


def city_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Visits and traffic per day and city."""
    return reports.city_traffic(access_facts(spark, root))


def hourly_visits(spark: SparkSession, root: str) -> DataFrame:
    """Video visits per day and local hour."""
    return reports.hourly_visits(access_facts_without_city(spark, root))


def unknown_city_share(spark: SparkSession, root: str) -> DataFrame:
    """Per day, rows without a city and their share."""
    return reports.unknown_city_share(access_facts(spark, root))


def video_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct client addresses per day and video."""
    return reports.video_unique_visitors(access_facts_without_city(spark, root))


def approx_video_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct client addresses per day and video."""
    return reports.approx_video_unique_visitors(access_facts_without_city(spark, root))


def approx_traffic_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 95th-percentile traffic per video."""
    return reports.approx_traffic_quantiles(access_facts_without_city(spark, root))


def first_seen_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Per day, client addresses seen for the first time that day."""
    return reports.first_seen_visitors(access_facts_without_city(spark, root))


def video_city_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per day and video, the number of distinct cities it was watched from."""
    return reports.video_city_reach(access_facts(spark, root))


def top_visitors_by_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the ten client addresses with the most traffic."""
    return reports.top_visitors_by_traffic(access_facts_without_city(spark, root))


def crawler_share(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the share of requests and traffic from the ten busiest addresses."""
    return reports.crawler_share(access_facts_without_city(spark, root))


# ------------------------------------------------------------ visitors


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every visitor's sessions on the site."""
    return visitors.visitor_sessions(shipped_facts(spark, root))


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many visitors of each first day came back later."""
    return visitors.visitor_retention(shipped_facts(spark, root))


def video_paths(spark: SparkSession, root: str) -> DataFrame:
    """Which video visitors open after which, and where they leave."""
    return visitors.video_paths(shipped_facts(spark, root))


def trending_videos(spark: SparkSession, root: str) -> DataFrame:
    """Each day's videos with the largest rise over the week before."""
    return visitors.trending_videos(shipped_facts(spark, root))


# ------------------------------------------------------- table programs


def _people(spark: SparkSession, root: str) -> DataFrame:
    return people.people_from_json(read_table(spark, root, "people_lines"))


def _students(spark: SparkSession, root: str) -> DataFrame:
    return people.students_from_lines(read_table(spark, root, "student_lines"))


def json_scan(spark: SparkSession, root: str) -> DataFrame:
    """People JSON lines as ``name, age``."""
    return _people(spark, root)


def delimited_explicit_schema(spark: SparkSession, root: str) -> DataFrame:
    """Comma-delimited people lines as ``id, name, age``."""
    return people.infos_from_lines(read_table(spark, root, "info_lines"))


def delimited_record_schema(spark: SparkSession, root: str) -> DataFrame:
    """Pipe-delimited student lines as ``id, name, phone, email``."""
    return _students(spark, root)


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """Profiles' name and favourite colour, only those columns read."""
    return read_parquet_columns(spark, table_path(root, "profiles"), ["name", "favorite_color"])


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """People's names."""
    return people.names(_people(spark, root))


def project_computed(spark: SparkSession, root: str) -> DataFrame:
    """People's names with their age ten years on."""
    return people.age_in_ten_years(_people(spark, root))


def rename_column(spark: SparkSession, root: str) -> DataFrame:
    """Student ids with the name column renamed."""
    return people.rename_name(_students(spark, root))


def filter_comparison(spark: SparkSession, root: str) -> DataFrame:
    """People older than nineteen."""
    return people.older_than(_people(spark, root), 19)


def filter_empty_string(spark: SparkSession, root: str) -> DataFrame:
    """Students whose name is the empty string."""
    return people.name_is_empty(_students(spark, root))


def filter_missing_markers(spark: SparkSession, root: str) -> DataFrame:
    """Students whose name is empty or the text NULL."""
    return people.name_is_missing_marker(_students(spark, root))


def filter_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Students whose name starts with upper-case B."""
    return people.name_starts_with(_students(spark, root), "B")


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """People per age, the missing age as its own group."""
    return people.count_by_age(_people(spark, root))


def sort_single_key(spark: SparkSession, root: str) -> DataFrame:
    """Students by name descending."""
    return people.by_name_descending(_students(spark, root))


def sort_multi_key(spark: SparkSession, root: str) -> DataFrame:
    """Students by name ascending, then id descending."""
    return people.by_name_then_id_descending(_students(spark, root))


def inner_self_join(spark: SparkSession, root: str) -> DataFrame:
    """The student list joined to itself on id."""
    return people.self_join_on_id(_students(spark, root))


def temp_view_sql(spark: SparkSession, root: str) -> DataFrame:
    """Comma-delimited people registered as a view; those over 30 selected in SQL."""
    infos = people.infos_from_lines(read_table(spark, root, "info_lines"))
    return people.older_than_30_in_sql(spark, infos)


def filter_day_type(spark: SparkSession, root: str, day: str = REPORT_DAY) -> DataFrame:
    """One day's video fact rows, the input of the daily reports."""
    return reports.day_video_rows(access_facts(spark, root), day)


def rank_by_measure(spark: SparkSession, root: str, day: str = REPORT_DAY) -> DataFrame:
    """One day's video traffic ordered by traffic, largest first."""
    traffic = reports.video_traffic(access_facts_without_city(spark, root), ordered=False)
    return reports.rank_by_measure(traffic.where(F.col("day") == day), "traffics", ["cms_id"])


def first_n_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first twenty students by name, then id (a top-k after a sort)."""
    students = _students(spark, root).orderBy(
        F.col("name").asc_nulls_first(), F.col("id").asc_nulls_first(),
        F.col("phone").asc_nulls_first(), F.col("email").asc_nulls_first(),
    )
    return people.first_rows(students, n)
