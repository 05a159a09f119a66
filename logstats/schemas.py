"""Schemas of the tables the pipeline reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The access fact table, day-partitioned; ``day`` is ``yyyyMMdd`` text.
ACCESS_FACT = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("cms_type", T.StringType()),
        T.StructField("cms_id", T.LongType()),
        T.StructField("traffic", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)
ACCESS_FACT_COLUMNS = tuple(f.name for f in ACCESS_FACT.fields)

# Raw log lines as shipped by the collectors.
ACCESS_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("shipped_at", T.TimestampType()),
    ]
)

# Lines set aside by the format or clean job.
REJECTED_LINE = T.StructType(
    [T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())]
)

# Rows of a live table: facts with the place of their line, or rejected lines.
LIVE_ROWS = T.StructType(
    [
        *ACCESS_FACT.fields,
        *REJECTED_LINE.fields,
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)

# Runs of line numbers that a live table has taken from each log file.
TAKEN_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("first", T.LongType()),
        T.StructField("last", T.LongType()),
        T.StructField("day", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)

# Address ranges to city; bounds inclusive, addresses as unsigned 32-bit numbers.
IP_RANGES = T.StructType(
    [
        T.StructField("ip_start", T.LongType()),
        T.StructField("ip_end", T.LongType()),
        T.StructField("city", T.StringType()),
    ]
)

# The three daily report tables, each partitioned by ``day``.
DAY_VIDEO_VISITS = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("cms_id", T.LongType()),
        T.StructField("times", T.LongType()),
    ]
)
DAY_CITY_TOP_VIDEOS = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("cms_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("times", T.LongType()),
        T.StructField("times_rank", T.IntegerType()),
    ]
)
DAY_VIDEO_TRAFFIC = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("cms_id", T.LongType()),
        T.StructField("traffics", T.LongType()),
    ]
)
